"""Top-N selection and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, per: Sequence[str], order: Order, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies the limit within each input partition before the shuffle (WindowGroupLimit), so even
    a very large group sends only `n` rows per partition to the task that ranks it.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*per).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def deduplicate(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Keep the first row per key according to `order`. Null keys are treated as equal."""
    return top_n_per_group(df, keys, order, 1, "_place").drop("_place")


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Return all rows where `column` equals its maximum.

    The maximum is collected first so that the second scan can skip files using their statistics.
    """
    max_value = df.agg(F.max(column)).first()[0]
    return df.filter(col(column) == lit(max_value).cast(df.schema[column].dataType))
