"""Skew-aware many-to-one joins. None of them duplicates fact rows."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    last,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from stallbook.operators.shaping import all_not_null

MAX_BROADCAST_ROWS = 50_000

# A key is hot if it has at least 1/MAX_HOT_KEYS of all rows and at least MIN_HOT_ROWS rows (unless overridden).
MAX_HOT_KEYS = 1000
MIN_HOT_ROWS = 20_000

# Per-partition sketches are merged into at most this many sketches, one per task.
SKETCH_COUNT = 256


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a DataFrame that is expected to be small, and add a broadcast hint if it is within MAX_BROADCAST_ROWS."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def build_hot_key_predicate(
    rows: DataFrame, keys: Sequence[str], min_hot_rows: int | None = None
) -> Column | None:
    """Return a predicate matching at most MAX_HOT_KEYS hot keys, or None if there are none.

    Scans the key columns once, using a fixed-size frequent-items sketch per partition.
    """
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(dtypes[key]) for key in keys))
    sketches = rows.groupBy(spark_partition_id() % SKETCH_COUNT).agg(
        F.count("*").alias("rows"),
        call_function("approx_top_k", key_hash, lit(MAX_HOT_KEYS)).alias("top"),
    )
    frequent_items = F.filter(
        "top", lambda entry: entry["count"] * MAX_HOT_KEYS >= col("rows")
    )
    row_count, estimated_counts = 0, Counter()
    for sketch_row_count, entries in sketches.select("rows", frequent_items).collect():
        row_count += sketch_row_count
        estimated_counts.update(dict(entries))
    threshold = max(min_hot_rows or MIN_HOT_ROWS, row_count / MAX_HOT_KEYS)
    hot_hashes = [
        value
        for value, count in estimated_counts.most_common(MAX_HOT_KEYS)
        if count >= threshold
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def lookup(
    facts: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_facts: float = math.inf,
    min_hot_rows: int | None = None,
) -> DataFrame:
    """Join facts that are cheap to scan to a lookup table of any size with at most one row per join key.

    Facts with a hot key, which may be null, are never shuffled: they are broadcast-joined to the matching
    lookup rows, of which there are at most MAX_HOT_KEYS. All other facts use a regular join. Pass an upper
    bound on the fact count as `max_facts` to skip hot key detection for small inputs.
    """
    is_hot = (
        build_hot_key_predicate(facts, on, min_hot_rows)
        if max_facts >= MIN_HOT_ROWS
        else None
    )
    if is_hot is None:
        return facts.join(lookup_df, list(on), how)
    hot_joined = facts.filter(is_hot).join(
        broadcast(lookup_df.filter(all_not_null(*on) & is_hot)), list(on), how
    )
    return facts.filter(~is_hot).join(lookup_df, list(on), how).unionByName(hot_joined)


def adaptive_lookup(
    facts: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like `lookup`, but let adaptive query execution handle skew. Use when facts are expensive to recompute.

    Spark splits a skewed join only if both sides come directly from a shuffle, which a table grouped by the
    join key does not. Adding a hash of the key to the join forces that shuffle and gives a cheap leading sort key.
    """
    dtypes = dict(facts.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(dtypes[key]) for key in on)).alias("_hash")
    return (
        facts.select("*", key_hash)
        .join(lookup_df.select("*", key_hash), ["_hash", *on], how)
        .drop("_hash")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns of the left side."""
    aliases = {key: f"_right_{key}" for key in on}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def join_as_of(
    facts: DataFrame, versions: DataFrame, key: str, day: str, valid_from: str
) -> DataFrame:
    """Join each fact to the latest version of its key that takes effect on or before its `day`.

    `versions` must have one row per key and `valid_from`. Versions are forward-filled over each key's distinct
    fact dates, so window size is bounded by the date range and no range join is needed.
    """
    version_cols = [column for column in versions.columns if column != key]
    version_starts = versions.filter(all_not_null(key, valid_from)).select(
        key,
        col(valid_from).alias(day),
        struct(*version_cols).alias("_version"),
        lit(False).alias("_asked"),
    )
    fact_dates = (
        facts.select(key, day).dropna().distinct().withColumn("_asked", lit(True))
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(day, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    effective_versions = (
        version_starts.unionByName(fact_dates, allowMissingColumns=True)
        .withColumn("_version", last("_version", ignorenulls=True).over(fill_window))
        .filter("_asked")
        .select(key, day, "_version.*")
    )
    return adaptive_lookup(facts, effective_versions, [key, day])
