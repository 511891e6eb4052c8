"""P&L model computed from the base tables with a flat commission rate for all products."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stallbook.defaults import AS_OF, FLAT_COMMISSION_PERCENT, TAX_PERCENT
from stallbook.functions.amounts import (
    MONEY_TYPE,
    net_of_fees,
    precise_divide,
    sum_money,
    sum_where,
)
from stallbook.functions.periods import trailing_days
from stallbook.functions.text import normalize_account_key
from stallbook.operators.shaping import union_all
from stallbook.plans.ads.spend import spend_by_daily_owner
from stallbook.plans.catalog.articles import with_article
from stallbook.plans.profit.books import (
    ACCOUNT_DAY,
    ARTICLE_DAY,
    PnlInputs,
    finalize_measures,
    pnl_table_spec,
    upsert_pnl,
)
from stallbook.plans.profit.costs import with_same_day_cost

PNL_FLAT_RATE = pnl_table_spec("pnl_flat_rate")


def pnl_flat_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    first_day: date | None = None,
    last_day: date | None = None,
    tax_percent: Decimal = TAX_PERCENT,
    commission_percent: Decimal = FLAT_COMMISSION_PERCENT,
) -> DataFrame:
    """Recompute and upsert P&L per account at a flat tax and commission. Defaults to 28 days through `as_of`."""
    inputs = PnlInputs(
        spark, data_dir, trailing_days(as_of, 27, 0).overridden(first_day, last_day)
    )
    return upsert_pnl(
        spark,
        output_dir,
        PNL_FLAT_RATE,
        flat_rate_pnl(inputs, tax_percent, commission_percent),
    )


def flat_rate_pnl(
    books: PnlInputs,
    tax_percent: Decimal = TAX_PERCENT,
    commission_percent: Decimal = FLAT_COMMISSION_PERCENT,
) -> DataFrame:
    """Compute P&L for each account and day in the funnel. Only realized sales count, and bonuses are not income."""
    ad_spend = spend_by_daily_owner(
        books.dated("advert_spend"), books.dated("advert_stat")
    )
    account_days = _union_orders_and_sales(books).join(ad_spend, ACCOUNT_DAY, "left")

    net_orders, net_sales = (
        net_of_fees(col(amount_col), tax_percent, commission_percent)
        for amount_col in ("orders_sum", "sales_sum")
    )
    sales_profit = F.round(net_sales, 2) - col("cost_price_sales")
    profits = {
        "profit_by_ind_cond_orders": net_orders - col("cost_price_orders"),
        "profit_by_ind_cond_sales": sales_profit,
        "profit_cond_sales_minus_adv_spend": sales_profit - col("adv_spend"),
    }
    return finalize_measures(account_days.withColumns(profits))


def _union_orders_and_sales(books: PnlInputs) -> DataFrame:
    """Aggregate orders, sales and general profit, unioned so that articles and costs are each joined once.

    A sale's missing cost is imputed with the mean cost of the account's other sales that day.
    """
    family_days = (
        books.funnel()
        .groupBy(
            normalize_account_key(), "date", col("wild").alias("local_vendor_code")
        )
        .agg(
            F.sum("orders_sum").alias("orders_sum"),
            F.sum("order_count").alias("ordered"),
            count("*").alias("records"),
        )
    )
    facts = union_all(
        books.dated("mp_sales").filter("is_realization"), books.dated("product_days")
    )
    product_days = facts.groupBy(*ARTICLE_DAY).agg(
        sum_money("price_with_disc").alias("amount"),
        count("is_realization").alias("units"),
        count("price_with_disc").alias("priced_units"),
        sum_money("sum_net_profit").alias("profit"),
    )
    assigned = with_article(product_days, books.whole_table("articles")).filter(
        col("account").isNotNull()
    )
    known_cost = F.sum(col("units") * col("cost"))
    units_with_cost = sum_where(col("cost").isNotNull(), "units")
    account_days = (
        with_same_day_cost(union_all(family_days, assigned), books.dated("cost_price"))
        .groupBy(*ACCOUNT_DAY)
        .agg(
            F.sum("records").alias("records"),
            F.sum("orders_sum").alias("orders_sum"),
            F.sum("ordered").alias("order_count"),
            F.sum(col("ordered") * col("cost"))
            .cast(MONEY_TYPE)
            .alias("cost_price_orders"),
            F.sum("amount").alias("sales_sum"),
            F.sum("units").alias("sales_count"),
            precise_divide(F.sum("priced_units") * known_cost, units_with_cost).alias(
                "cost_price_sales"
            ),
            F.sum("profit").alias("general_profit_orders"),
        )
    )
    return account_days.filter(col("records") > 0)
