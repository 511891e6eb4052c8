"""Order lifecycle and outcome reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    unix_date,
    when,
)

from stallbook.functions.amounts import to_money, sum_money
from stallbook.functions.periods import week_start
from stallbook.functions.text import has_order_id
from stallbook.operators.joins import lookup
from stallbook.operators.shaping import union_all
from stallbook.plans.catalog.articles import with_article, with_family
from stallbook.plans.ledger.lines import net_payout
from stallbook.plans.orders.lines import buyout_flag, order_events, order_outcomes
from stallbook.plans.profit.costs import with_forward_filled_cost
from stallbook.session import checkpoint
from stallbook.sources.inputs import read_inputs

BUYOUT_HORIZONS = (3, 7, 14)


def sales_with_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale or return with its earliest order date and the lag in days."""
    sales, orders = read_inputs(spark, data_dir, "mp_sales", "mp_orders")
    return with_order_lag(lookup(sales, first_order_dates(orders), ["srid"]))


def first_order_dates(orders: DataFrame) -> DataFrame:
    """Return the earliest date of each order line, as `order_date`."""
    return (
        orders.filter(has_order_id())
        .groupBy("srid")
        .agg(F.min("date").alias("order_date"))
    )


def with_order_lag(sales: DataFrame) -> DataFrame:
    """Add the buyout flag and days since the order to sales that already have an `order_date` column."""
    return sales.select(
        "srid",
        "article_id",
        "date",
        "price_with_disc",
        buyout_flag().alias("buyout"),
        "order_date",
        datediff("date", "order_date").alias("lag_days"),
    )


def sales_cost_carried_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realized sales with both the forward-filled cost and the same-day cost used by the profit models."""
    sales, articles, cost_price = read_inputs(
        spark, data_dir, "mp_sales", "articles", "cost_price"
    )
    # Use a non-null day number as the join key so that sales with a null date still match their product family.
    realized = sales.filter("is_realization").withColumn(
        "day_no", coalesce(unix_date("date"), lit(-(2**31)))
    )
    product_days = checkpoint(
        with_family(
            realized.select("article_id", "day_no", "date").distinct(), articles
        )
    )
    return lookup(
        realized,
        with_forward_filled_cost(product_days, cost_price).drop("date"),
        ["article_id", "day_no"],
    ).select(
        "srid",
        "article_id",
        "date",
        "local_vendor_code",
        when(col("cost_date") == col("date"), col("cost")).alias("same_day_cost"),
        col("cost").alias("carried_cost"),
        "cost_date",
    )


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line with its status, net payout, and order, sale, return and settlement dates."""
    orders, sales, ledger = read_inputs(
        spark, data_dir, "mp_orders", "mp_sales", "daily_ledger"
    )
    settlements = ledger.filter(has_order_id()).select(
        "srid", "date_from", net_payout().alias("paid")
    )
    lifecycles = (
        union_all(order_events(orders, sales), settlements)
        .groupBy("srid")
        .agg(
            *(
                F.min(date_col).alias(date_col)
                for date_col in ("order_date", "sale_date", "return_date")
            ),
            F.max("date_from").alias("last_settled"),
            count("paid").alias("ledger_lines"),
            to_money(sum_money("paid")).alias("net_payout"),
        )
    )
    status = (
        when(col("return_date").isNotNull(), "returned")
        .when(col("sale_date").isNotNull(), "sold")
        .when(col("ledger_lines") > 0, "charged")
        .otherwise("open")
    )
    return lifecycles.select("srid", status.alias("status"), *lifecycles.columns[1:])


def buyout_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders, buyouts (total and within each horizon) and returns per account and weekly order cohort."""
    orders, sales, articles = read_inputs(
        spark, data_dir, "mp_orders", "mp_sales", "articles"
    )
    lag_days = datediff("sale_date", "date")
    count_conditions = {
        "order_count": lit(True),
        **{f"bought_{days}d": lag_days <= days for days in BUYOUT_HORIZONS},
        "bought": lag_days.isNotNull(),
        "returned": lag_days.isNotNull() & col("came_back"),
    }
    product_counts = (
        order_outcomes(orders, sales)
        .groupBy("article_id", week_start("date"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    cohorts = with_article(product_counts, articles).groupBy("account", "week_start")
    return cohorts.agg(*(F.sum(name).alias(name) for name in count_conditions))
