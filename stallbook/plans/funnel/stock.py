"""Stock cover and stockout analysis based on the funnel's stock levels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    unix_date,
    when,
)

from stallbook.defaults import AS_OF
from stallbook.functions.amounts import or_zero, safe_ratio, total
from stallbook.functions.periods import trailing_days
from stallbook.plans.funnel.records import read_current_funnel

RATE_DAYS = 28


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, target_days: int = 30
) -> DataFrame:
    """Compute each product's days of stock cover and reorder quantity from its trailing four-week order rate."""
    recent_funnel = read_current_funnel(spark, data_dir).filter(
        trailing_days(as_of, RATE_DAYS).holds()
    )
    stock_date = when(coalesce("stocks_wb", "stocks_mp").isNotNull(), col("date"))
    products = recent_funnel.groupBy("nm_id").agg(
        F.max(stock_date).alias("stock_date"),
        max_by(or_zero("stocks_wb") + or_zero("stocks_mp"), stock_date).alias("stock"),
        total("order_count").alias("orders_28d"),
    )
    stock = col("stock")
    orders = col("orders_28d")
    target_stock = ceil((orders * target_days).cast("decimal(20,0)") / RATE_DAYS).cast(
        "bigint"
    )
    return products.withColumns(
        {
            "cover_days": when(orders > 0, safe_ratio(stock * RATE_DAYS, orders)),
            "reorder_quantity": when(
                stock.isNotNull(), greatest(target_stock - stock, lit(0))
            ),
        }
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's periods of consecutive out-of-stock days, with estimated lost orders."""
    return find_stockout_periods(read_current_funnel(spark, data_dir))


def find_stockout_periods(funnel: DataFrame) -> DataFrame:
    """Group consecutive out-of-stock days into periods. A missing day or unknown stock level ends a period.

    Lost orders are estimated from the average of the in-stock days in the preceding week.
    """
    is_stockout = col("stocks_wb").eqNullSafe(0) & col("stocks_mp").eqNullSafe(0)
    day_window = Window.partitionBy("nm_id").orderBy("day_no")
    daily_funnel = funnel.withColumn("day_no", unix_date("date")).withColumns(
        {
            # Gaps and islands: the day number minus the running stockout count is constant within a period.
            "spell": col("day_no") - count_if(is_stockout).over(day_window),
            "usual_orders": avg(when(~is_stockout, col("order_count"))).over(
                day_window.rangeBetween(-7, -1)
            ),
        }
    )
    periods = (
        daily_funnel.filter(is_stockout)
        .groupBy("nm_id", "spell")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            count("*").alias("day_count"),
            total("open_count").alias("views"),
            (count("*") * min_by("usual_orders", "date")).alias("lost_orders"),
        )
    )
    return periods.drop("spell")
