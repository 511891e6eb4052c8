"""Funnel consistency checks and reconciliations against the monthly feed and order lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, datediff, lag, size

from stallbook.functions.amounts import or_zero, total
from stallbook.operators.ranking import deduplicate
from stallbook.operators.shaping import all_not_null
from stallbook.plans.funnel.records import (
    PRODUCT_DAY,
    deduplicate_per_load,
    filter_valid_keys,
    monthly_entries,
    read_current_funnel,
    record_versions,
)
from stallbook.plans.orders.lines import daily_demand
from stallbook.sources.inputs import read_input
from stallbook.sources.pages import latest_first, read_pages


def funnel_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product-days with conflicting versions in one load, and the order value lost to deduplication.

    Exact duplicates count as one version, so they are not conflicts.
    """
    records = filter_valid_keys(read_input(spark, data_dir, "funnel_records"))
    key_stats = (
        record_versions(records)
        .groupBy("load_date", *PRODUCT_DAY)
        .agg(
            F.sum("copies").alias("record_count"),
            count("*").alias("version_count"),
            size(collect_set("account")).cast("bigint").alias("account_count"),
            or_zero(F.sum("orders_sum") - F.max("orders_sum")).alias(
                "dropped_orders_sum"
            ),
        )
    )
    return key_stats.filter(col("version_count") > 1)


def funnel_revision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how often and how much refetched days change, by age, to help size the reload window."""
    fetches = deduplicate_per_load(
        filter_valid_keys(read_input(spark, data_dir, "funnel_records"))
    )
    load_window = Window.partitionBy(*PRODUCT_DAY).orderBy("load_date")
    changes = fetches.select(
        datediff("load_date", "date").alias("age_days"),
        *(
            (or_zero(measure) - lag(or_zero(measure)).over(load_window)).alias(measure)
            for measure in ("order_count", "orders_sum", "buyout_sum")
        ),
    )
    refetches = changes.filter(col("order_count").isNotNull())
    return refetches.groupBy("age_days").agg(
        count("*").alias("refetch_count"),
        count_if((col("order_count") != 0) | (col("orders_sum") != 0)).alias(
            "changed_count"
        ),
        F.sum("orders_sum").alias("orders_sum_change"),
        F.sum(F.abs("orders_sum")).alias("orders_sum_abs_change"),
        F.sum("buyout_sum").alias("buyout_sum_change"),
    )


def funnel_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product-days whose order count differs between the funnel and the order lines."""
    demand = daily_demand(read_input(spark, data_dir, "mp_orders")).withColumnRenamed(
        "article_id", "nm_id"
    )
    comparison = (
        read_current_funnel(spark, data_dir)
        .join(demand, list(PRODUCT_DAY), "full")
        .select(
            *PRODUCT_DAY,
            col("record_id").isNotNull().alias("in_funnel"),
            or_zero("order_count").alias("funnel_orders"),
            or_zero("demand").alias("line_orders"),
            (or_zero("order_count") - or_zero("demand")).alias("difference"),
        )
    )
    return comparison.filter(col("difference") != 0)


def funnel_month_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each monthly or month-to-date snapshot with the daily funnel totals for the same period."""
    valid_entries = monthly_entries(read_pages(spark, data_dir)).filter(
        all_not_null("nm_id", "first_day", "date")
    )
    snapshots = deduplicate(
        valid_entries, ["nm_id", "account", "date"], latest_first()
    ).select(
        "nm_id",
        "account",
        col("first_day").alias("period_start"),
        col("date").alias("period_end"),
        or_zero("order_count").alias("month_orders"),
        or_zero("orders_sum").alias("month_sum"),
    )
    daily_funnel = read_current_funnel(spark, data_dir).withColumnsRenamed(
        {"nm_id": "product", "account": "seller"}
    )
    # Both sides are deduplicated to one row per join key and date, so the number of dates bounds the fan-out.
    join_condition = (
        (col("product") == col("nm_id"))
        & (col("seller") == col("account"))
        & col("date").between(col("period_start"), col("period_end"))
    )
    comparison = (
        snapshots.join(daily_funnel, join_condition, "left")
        .groupBy(*snapshots.columns)
        .agg(
            count("date").alias("day_count"),
            total("order_count").alias("daily_orders"),
            total("orders_sum").alias("daily_sum"),
        )
    )
    totals_match = (col("month_orders") == col("daily_orders")) & (
        col("month_sum") == col("daily_sum")
    )
    return comparison.withColumn("agrees", totals_match)
