"""Exact medians of groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stallbook.operators.joins import build_hot_key_predicate, lookup
from stallbook.operators.ordered import running_total
from stallbook.session import checkpoint


def median_and_deviation(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute `row_count`, `median` and median absolute `deviation` per key, ignoring null keys and values.

    Even-sized groups use the lower median. Rows are first aggregated to counts per distinct value. Keys that
    are still hot after that are ranked in parallel slices instead of in a single task.
    """
    values = df.select(key, col(value_col).alias("value")).dropna()
    counts = checkpoint(values.groupBy(key, "value").count())
    is_hot = build_hot_key_predicate(counts, [key])
    if is_hot is None:
        return _median_stats_by_window(counts, key)
    return _median_stats_by_window(counts.filter(~is_hot), key).unionByName(
        _median_stats_by_slice(counts.filter(is_hot), key)
    )


def _median_stats_by_window(counts: DataFrame, key: str) -> DataFrame:
    key_window = Window.partitionBy(key)

    def mask_below_median(value: Column) -> Column:
        return when(
            2 * F.sum("count").over(key_window.orderBy(value)) >= col("row_count"),
            value,
        )

    stats = counts.withColumn("row_count", F.sum("count").over(key_window))
    stats = stats.withColumn("median", mask_below_median(col("value"))).withColumn(
        "median", F.min("median").over(key_window)
    )
    deviations = stats.withColumn("deviation", mask_below_median(_absolute_deviation()))
    return deviations.groupBy(key, "row_count", "median").agg(
        F.min("deviation").alias("deviation")
    )


def _median_stats_by_slice(counts: DataFrame, key: str) -> DataFrame:
    def filter_upper_half(df: DataFrame, *order: Column | str) -> DataFrame:
        cumulative_counts = running_total(df, col("count"), order, [key])
        return cumulative_counts.filter(2 * col("running_total") >= col("group_total"))

    medians = (
        filter_upper_half(counts, "value")
        .groupBy(key)
        .agg(F.min("value").alias("median"))
    )
    upper_deviations = filter_upper_half(
        lookup(counts, checkpoint(medians), [key]), _absolute_deviation(), "value"
    )
    grouped = upper_deviations.groupBy(
        key, col("group_total").alias("row_count"), "median"
    )
    return grouped.agg(F.min(_absolute_deviation()).alias("deviation"))


def _absolute_deviation() -> Column:
    return F.abs(col("value") - col("median"))
