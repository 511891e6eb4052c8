"""Running totals, row numbers and lagged values over groups of any size.

A plain window sends a whole group to one task. These operators split each group into contiguous slices,
process the slices in parallel, and combine only one or two rows per slice.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    first,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    when,
)

from stallbook.functions.amounts import or_zero
from stallbook.operators.ranking import Order
from stallbook.operators.shaping import union_all
from stallbook.session import checkpoint


def running_total(
    df: DataFrame,
    value: Column,
    order: Order,
    per: Sequence[str] = (),
    slice_by: Column | None = None,
) -> DataFrame:
    """Add `running_total`, the sum of `value` up to and including each row, and `group_total`.

    `order` must be unique within each group. `slice_by` must be non-null and non-decreasing in that order.
    If it is omitted, the rows are range-partitioned into slices of similar size and checkpointed.
    """
    if slice_by is None:
        # The constant column serves as the grouping key for a global total.
        partitioned = df.repartitionByRange(*per, *order)
        sliced = checkpoint(
            partitioned.withColumns({"_all": lit(0), "_slice": spark_partition_id()})
        )
    else:
        sliced = df.withColumns({"_all": lit(0), "_slice": slice_by})
    group_keys = list(per) or ["_all"]
    slice_keys = [*group_keys, "_slice"]

    group_window = Window.partitionBy(*group_keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.sum(value).alias("_sum"))
        .select(
            *slice_keys,
            or_zero(F.sum("_sum").over(preceding_window)).alias("_opening"),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )

    # Prepend each slice's starting offset as an extra row to avoid a join.
    is_data_row = col("_opening").isNull()
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(is_data_row, *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        "running_total": F.sum(coalesce("_opening", value)).over(running_window),
        "group_total": first("group_total").over(running_window),
    }
    return (
        union_all(sliced, slice_offsets)
        .withColumns(totals)
        .filter(is_data_row)
        .select(*df.columns, *totals)
    )


def add_row_numbers(df: DataFrame, order: Order, per: Sequence[str] = ()) -> DataFrame:
    """Prepend a `row_no` column with the 1-based row number within each group."""
    numbered = running_total(df, lit(1), order, per)
    return numbered.select(col("running_total").alias("row_no"), *df.columns)


def sort_and_number_rows(df: DataFrame, order: Order) -> DataFrame:
    """Number all rows like `add_row_numbers` and return them sorted, avoiding a second sort on write."""
    # monotonically_increasing_id stores the partition id in the upper bits and the row index in the lower 33 bits.
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id() % (1 << 33),
    }
    sorted_df = checkpoint(df.orderBy(*order).withColumns(position_cols))
    slice_sizes = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            slice_sizes.get(slice_id, 0)
            for slice_id in range(max(slice_sizes, default=0))
        ),
        initial=1,
    )
    offset = split(lit(" ".join(map(str, offsets))), " ").cast("array<bigint>")[
        col("_slice")
    ]
    return sorted_df.select((offset + col("_place")).alias("row_no"), *df.columns)


def with_previous(
    df: DataFrame, value: Column, order: Order, per: Sequence[str], slice_by: Column
) -> DataFrame:
    """Add `previous`, the `value` of the preceding row in the group, or null for the group's first row.

    `slice_by` must be non-null and non-decreasing in `order`.
    """
    slice_window = Window.partitionBy(*per, "_slice").orderBy(*order)
    lagged = df.withColumn("_slice", slice_by).withColumns(
        {
            "previous": lag(value).over(slice_window),
            "_opens": lag("_slice").over(slice_window).isNull(),
            "_closes": lead("_slice").over(slice_window).isNull(),
        }
    )
    # A group's slice boundary rows share one window partition; interior rows stay partitioned by slice.
    interior_slice = when(~(col("_opens") | col("_closes")), col("_slice"))
    boundary_window = Window.partitionBy(*per, interior_slice).orderBy(*order)
    previous = when(col("_opens"), lag(value).over(boundary_window)).otherwise(
        col("previous")
    )
    return lagged.withColumn("previous", previous).drop("_slice", "_opens", "_closes")


def allocate(
    df: DataFrame, amount_col: str, weight_col: str, order: Order, per: Sequence[str]
) -> DataFrame:
    """Add `allocated`: each row's share of its group's `amount_col`, in proportion to `weight_col`.

    Both columns must have two decimal places, and each group's total weight must be positive. Each share is the
    difference between consecutive truncated cumulative shares, so its rounding error is less than one kopeck
    and the shares sum exactly to the group's amount.
    """

    def to_cumulative_kopecks(cumulative_weight: Column) -> Column:
        numerator = (col(amount_col) * 100).cast(
            "decimal(18,0)"
        ) * cumulative_weight.cast("decimal(19,2)")
        return call_function("div", numerator, col("group_total").cast("decimal(19,2)"))

    kopecks = to_cumulative_kopecks(col("running_total")) - to_cumulative_kopecks(
        col("running_total") - col(weight_col)
    )
    allocated = (kopecks.cast("decimal(20,0)") / 100).cast("decimal(22,2)")
    return running_total(df, col(weight_col), order, per).select(
        *df.columns, allocated.alias("allocated")
    )
