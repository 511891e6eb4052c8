"""P&L model that applies negotiated category commission rates to orders."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from stallbook.defaults import AS_OF, FLAT_COMMISSION_PERCENT, MISSING_TEXT, TAX_PERCENT
from stallbook.functions.amounts import (
    margin_percent,
    net_of_fees,
    or_zero,
    precise_divide,
    sum_money,
    sum_where,
    round_to_integer,
)
from stallbook.functions.periods import trailing_days
from stallbook.plans.ads.spend import spend_by_campaign_owners
from stallbook.plans.orders.lines import buyout_flag
from stallbook.plans.profit.books import (
    ACCOUNT_DAY,
    ARTICLE_DAY,
    PnlInputs,
    pnl_table_spec,
    upsert_pnl,
)
from stallbook.plans.profit.unit_economics import (
    RateMode,
    aggregate_product_days,
    with_unit_profit,
)

# Integer measures in table column order. Downstream consumers depend on the spelling `buyot_count`.
MEASURES = (
    "revenue",
    "sum_sales",
    "profit_by_cond_general_orders",
    "profit_by_cond_general_sales",
    "buyot_count",
    "orders_count",
    "adv_spend",
    "bonuses",
    "profit_cond_minus_adv_spend",
    "purchase_orders_price",
    "purchase_sales_price",
    "non_cond_profit",
)
_COLUMNS = {**dict.fromkeys(MEASURES, "bigint"), "profit_percent": "decimal(10,2)"}
TABLES = {
    RateMode.CUTOVER: pnl_table_spec("pnl_category_rate", _COLUMNS),
    RateMode.EFFECTIVE: pnl_table_spec("pnl_effective_rate", _COLUMNS),
}

# Measure -> source column, summed over products that have orders.
_ORDER_SUMS = {
    "revenue": "revenue",
    "profit_by_cond_general_orders": "order_profit",
    "orders_count": "orders_count",
    "purchase_orders_price": "purchase_cost",
}


def pnl_category_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Recompute and upsert P&L per account at category rates. Defaults to the two days before `as_of`."""
    inputs = PnlInputs(
        spark, data_dir, trailing_days(as_of, 2).overridden(first_day, last_day)
    )
    return upsert_pnl(
        spark, output_dir, TABLES[RateMode.CUTOVER], category_rate_pnl(inputs)
    )


def pnl_effective_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    days: int = 30,
) -> DataFrame:
    """Recompute and upsert category-rate P&L at each day's effective rate, leaving no gap on the cutover day."""
    pnl = category_rate_pnl(
        PnlInputs(spark, data_dir, trailing_days(as_of, days)), RateMode.EFFECTIVE
    )
    return upsert_pnl(spark, output_dir, TABLES[RateMode.EFFECTIVE], pnl)


def category_rate_pnl(
    books: PnlInputs, rate_mode: RateMode = RateMode.CUTOVER
) -> DataFrame:
    """Compute P&L for each account and day with orders. Bonuses count as income.

    Products without an account are reported under account '0', which has no sales or ad measures. Profit
    after ad spend treats null terms as 0, whereas the margin percent is 0 if any term is null.
    """
    sales = books.dated("mp_sales").select(
        *ARTICLE_DAY,
        "is_realization",
        col("price_with_disc").alias("sale_price"),
        lit(True).alias("is_sale"),
    )
    product_days = aggregate_product_days(
        books,
        sales,
        rows=count("is_sale"),
        amount=sum_money("sale_price"),
        priced_rows=count("sale_price"),
        buyouts=F.sum(buyout_flag()),
        net_profit=sum_money("net_profit"),
    )
    product_profits = with_unit_profit(
        product_days.filter("has_orders OR rows > 0"), books, rate_mode
    )
    has_orders = col("has_orders")
    has_account = col("account") != MISSING_TEXT
    account_days = (
        product_profits.fillna(MISSING_TEXT, ["account"])
        .groupBy(*ACCOUNT_DAY)
        .agg(
            F.max(has_orders).alias("has_orders"),
            *(
                F.sum(when(has_orders, col(source))).alias(name)
                for name, source in _ORDER_SUMS.items()
            ),
            *(
                when(has_account, measure).alias(name)
                for name, measure in _sales_measures().items()
            ),
        )
    )
    ad_spend = spend_by_campaign_owners(
        books.dated("advert_spend"), books.whole_table("advert_stat")
    )
    account_days = account_days.filter(has_orders).join(
        ad_spend.filter(has_account), ACCOUNT_DAY, "left"
    )

    profit, bonuses, spend = map(
        col, ("profit_by_cond_general_sales", "bonuses", "adv_spend")
    )
    profit_after_ads = or_zero(profit) + or_zero(bonuses) - or_zero(spend)
    return account_days.withColumn(
        "profit_cond_minus_adv_spend", profit_after_ads
    ).select(
        "account",
        *(or_zero(round_to_integer(name)).alias(name) for name in MEASURES),
        margin_percent(profit + bonuses - spend, col("revenue")).alias(
            "profit_percent"
        ),
        "date",
    )


def _sales_measures() -> dict[str, Column]:
    """Build sales aggregates. Averages cover an account's sales and returns, then are scaled by its buyout count."""

    def count_non_null(column: str) -> Column:
        return sum_where(col(column).isNotNull(), "rows")

    row_count = col("rows")
    buyouts = F.sum("buyouts")
    avg_price = round_to_integer(precise_divide(F.sum("amount"), F.sum("priced_rows")))
    avg_cost = try_divide(
        F.sum(precise_divide(row_count * col("cost_sum"), col("cost_count"))),
        count_non_null("cost_sum"),
    )
    unit_profit = round_to_integer(
        net_of_fees(avg_price, TAX_PERCENT, FLAT_COMMISSION_PERCENT) - avg_cost
    )
    return {
        "sum_sales": F.sum("amount"),
        "buyot_count": buyouts,
        "profit_by_cond_general_sales": unit_profit * buyouts,
        "purchase_sales_price": avg_cost * buyouts,
        "non_cond_profit": precise_divide(
            F.sum(row_count * col("net_profit")) * buyouts, count_non_null("net_profit")
        ),
    }
