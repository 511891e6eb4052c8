"""Daily product mart, built from the seller's own orders, sales, ad charges, prices and rates."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from stallbook.defaults import MISSING_TEXT, TAX_PERCENT
from stallbook.functions.amounts import (
    MONEY_TYPE,
    PRICE_TYPE,
    to_money,
    or_zero,
    sum_money,
)
from stallbook.functions.periods import Period
from stallbook.operators.joins import adaptive_lookup
from stallbook.operators.shaping import all_not_null, union_all
from stallbook.plans.ads.spend import CAMPAIGN_DAY, is_cash, advertised_products
from stallbook.plans.catalog.articles import with_article
from stallbook.plans.profit.books import ARTICLE_DAY, PnlInputs
from stallbook.plans.profit.costs import with_same_day_cost
from stallbook.plans.profit.rates import rate_card, with_effective_rate
from stallbook.schema import TableSpec
from stallbook.session import checkpoint
from stallbook.sinks.warehouse import Warehouse

_ACTIVITY = {
    "orders_count": "bigint",
    "orders_sum_rub": MONEY_TYPE,
    "sales_count": "bigint",
    "sales_sum": MONEY_TYPE,
    "adv_spend": "double",
    "bonuses": "double",
}
PRODUCT_MART = TableSpec(
    "product_mart",
    {
        "article_id": "bigint",
        "date": "date",
        "account": "string",
        **_ACTIVITY,
        "purchase_price": PRICE_TYPE,
        "rate": "decimal(5,2)",
        "profit_by_cond_orders": MONEY_TYPE,
        "profit_by_cond_sales": MONEY_TYPE,
    },
    tuple(ARTICLE_DAY),
    "date",
)


def product_mart_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
    tax_percent: Decimal = TAX_PERCENT,
) -> DataFrame:
    """Rebuild the mart of orders, sales, ad spend and profit per product for a date range (all dates by default).

    Each ad charge is allocated equally across the products its campaign advertised that day. Orders, sales and
    charges with no product or date are aggregated and quarantined under `rejects/product_mart`.
    """
    warehouse = Warehouse(spark, output_dir)
    rebuild_mart(
        warehouse, PnlInputs(spark, data_dir, Period(first_day, last_day)), tax_percent
    )
    return warehouse.table(PRODUCT_MART).read()


def rebuild_mart(
    warehouse: Warehouse, inputs: PnlInputs, tax_percent: Decimal = TAX_PERCENT
) -> DataFrame:
    """Overwrite the mart's date partitions within `inputs.period` and read back only those partitions."""
    first_day, last_day = inputs.period
    activity = checkpoint(_aggregate_activity(inputs))
    rejects = Warehouse(warehouse.spark, warehouse.root, f"{first_day}_{last_day}")
    rejects.set_aside(PRODUCT_MART.name, activity.filter(~all_not_null(*ARTICLE_DAY)))

    product_days = with_article(
        activity.filter(all_not_null(*ARTICLE_DAY)), inputs.whole_table("articles")
    )
    with_cost = with_same_day_cost(
        product_days, inputs.dated("cost_price")
    ).withColumnRenamed("cost", "purchase_price")
    with_rate = with_effective_rate(
        with_cost, rate_card(inputs.whole_table("rate_sheet"))
    )

    def compute_profit(amount_col: str, count_col: str) -> Column:
        net_fraction = (lit(100 - Decimal(tax_percent)) - col("rate")) * Decimal("0.01")
        return F.round(
            col(amount_col) * net_fraction - col(count_col) * col("purchase_price"), 2
        )

    mart_rows = with_rate.fillna(MISSING_TEXT, ["account"]).withColumns(
        {
            "profit_by_cond_orders": compute_profit("orders_sum_rub", "orders_count"),
            "profit_by_cond_sales": compute_profit("sales_sum", "sales_count"),
        }
    )
    mart = warehouse.table(PRODUCT_MART)

    def list_period_partitions() -> list[str]:
        return [
            day
            for day in mart.shards()
            if first_day <= date.fromisoformat(day) <= last_day
        ]

    mart.replace(mart_rows, list_period_partitions())
    return mart.read(list_period_partitions())


def _aggregate_activity(inputs: PnlInputs) -> DataFrame:
    """Sum activity per product and day, including null dates. Unallocated ad charges keep their `advert_id`."""

    def read_facts(name: str) -> DataFrame:
        return inputs.whole_table(name).filter(
            inputs.period.holds() | col("date").isNull()
        )

    def select_measures(df: DataFrame, count_col: str, amount_col: str) -> DataFrame:
        return df.select(
            *ARTICLE_DAY,
            lit(1).alias(count_col),
            col("price_with_disc").alias(amount_col),
        )

    charges = (
        read_facts("advert_spend")
        .groupBy(*CAMPAIGN_DAY)
        .agg(
            sum_money("upd_sum", is_cash()).alias("adv_spend"),
            sum_money("upd_sum", ~is_cash()).alias("bonuses"),
        )
    )
    campaign_products = advertised_products(inputs.dated("advert_stat"))
    charges_with_counts = charges.join(
        campaign_products.groupBy(*CAMPAIGN_DAY).count(), CAMPAIGN_DAY, "left"
    )
    shares = {
        name: col(name).cast("double") / coalesce("count", lit(1))
        for name in ("adv_spend", "bonuses")
    }
    allocations = charges_with_counts.withColumns(shares)
    activity = union_all(
        select_measures(read_facts("mp_orders"), "orders_count", "orders_sum_rub"),
        select_measures(
            read_facts("mp_sales").filter("is_realization"), "sales_count", "sales_sum"
        ),
        adaptive_lookup(campaign_products, allocations, CAMPAIGN_DAY, "inner").drop(
            "advert_id"
        ),
        allocations.filter(col("count").isNull()),
    )
    sums = {
        name: to_money(sum_money(name)) if dtype == MONEY_TYPE else or_zero(F.sum(name))
        for name, dtype in _ACTIVITY.items()
    }
    return activity.groupBy(*ARTICLE_DAY, "advert_id").agg(
        *(total.alias(name) for name, total in sums.items())
    )
