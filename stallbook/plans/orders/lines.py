"""Order lines, keyed by `srid`. The source has duplicate keys, sometimes with a different date or price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, when

from stallbook.functions.text import has_order_id
from stallbook.operators.shaping import all_not_null, union_all


def buyout_flag() -> Column:
    """Return 1 for a realized sale, 0 for a return, and null if unknown."""
    return col("is_realization").cast("int")


def daily_demand(orders: DataFrame) -> DataFrame:
    """Count distinct order lines per product and day, as `demand`."""
    valid_orders = orders.filter(has_order_id() & all_not_null("article_id", "date"))
    return valid_orders.groupBy("article_id", "date").agg(
        count_distinct("srid").alias("demand")
    )


def order_events(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Union order and sale rows so that a single aggregation by `srid` can replace a join.

    Partial aggregation collapses duplicates before the shuffle, whereas a join would fan them out.
    """
    is_realized = col("is_realization")
    return union_all(
        orders.select("srid", "article_id", col("date").alias("order_date")),
        sales.select(
            "srid",
            when(is_realized, col("date")).alias("sale_date"),
            when(~is_realized, col("date")).alias("return_date"),
            "is_realization",
        ),
    ).filter(has_order_id())


def order_outcomes(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row per dated order, with its earliest date, product, and buyout and return flags."""
    events = order_events(orders.filter(col("date").isNotNull()), sales)
    outcomes = events.groupBy("srid").agg(
        F.min("article_id").alias("article_id"),
        F.min("order_date").alias("date"),
        F.min("sale_date").alias("sale_date"),
        bool_or(col("is_realization").eqNullSafe(True)).alias("bought"),
        bool_or(col("is_realization").eqNullSafe(False)).alias("came_back"),
    )
    return outcomes.filter(col("date").isNotNull())
