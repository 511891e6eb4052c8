"""Approximate ledger statistics from fixed-size sketches that are built per partition and then merged."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    to_date,
    unix_date,
    when,
)

from stallbook.functions.periods import month_start
from stallbook.functions.text import has_order_id
from stallbook.plans.ledger.lines import (
    has_product,
    is_return,
    is_sale,
    read_dated_lines,
)
from stallbook.sources.inputs import read_input

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
HLL_BITS = 15

# A quantile's rank error is at most 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# Tracking this many products keeps each count's error within 0.03% of the account's total returns.
TRACKED_PRODUCTS = 10_000


def approx_rolling_distinct_orders(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Estimate each account's distinct orders and products over a rolling window, for every report day."""
    daily_sketches = (
        read_dated_lines(spark, data_dir)
        .groupBy("account", "date_from")
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg(when(has_order_id(), col("srid")), HLL_BITS).alias("orders"),
            hll_sketch_agg(when(has_product(), col("nm_id")), HLL_BITS).alias(
                "products"
            ),
        )
    )
    rolling_window = (
        Window.partitionBy("account").orderBy("day_no").rangeBetween(1 - days, 0)
    )
    return daily_sketches.withColumn("day_no", unix_date("date_from")).select(
        "account",
        "date_from",
        F.sum("lines").over(rolling_window).alias("line_count"),
        hll_sketch_estimate(hll_union_agg("orders").over(rolling_window)).alias(
            "order_estimate"
        ),
        hll_sketch_estimate(hll_union_agg("products").over(rolling_window)).alias(
            "product_estimate"
        ),
    )


def approx_delivery_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 time from order to sale, per warehouse and month."""
    lines = read_input(spark, data_dir, "daily_ledger")
    sales = lines.filter(is_sale() & (col("sale_dt") >= col("order_dt")))
    delivery_seconds = (col("sale_dt") - col("order_dt")).cast("bigint")
    monthly_stats = sales.groupBy("office_name", month_start(to_date("sale_dt"))).agg(
        count("*").alias("line_count"),
        percentile_approx(
            delivery_seconds, list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantiles = {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
    return monthly_stats.withColumns(quantiles).drop("quantiles")


def approx_heavy_return_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the products that make up at least `min_share` of an account's returns, with estimated counts.

    The threshold is set 25% below `min_share` so that underestimated counts do not cause false negatives.
    """
    threshold = 0.75 * min_share
    returns = read_input(spark, data_dir, "daily_ledger").filter(
        is_return() & has_product()
    )
    candidate_count = math.ceil(2 / min_share)
    top_products = call_function(
        "approx_top_k", col("nm_id"), lit(candidate_count), lit(TRACKED_PRODUCTS)
    )
    accounts = returns.groupBy("account").agg(
        count("*").alias("account_returns"), top_products.alias("top")
    )
    products = accounts.select(
        "account", "account_returns", inline("top").alias("nm_id", "return_estimate")
    )
    return products.filter(
        col("return_estimate") >= threshold * col("account_returns")
    ).select("account", "nm_id", "account_returns", "return_estimate")
