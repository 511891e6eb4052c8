"""Daily close: rebuild the seller's product mart from the data loaded so far and publish the P&L report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from stallbook.defaults import AS_OF, MISSING_TEXT
from stallbook.functions.amounts import or_zero, round_to_integer
from stallbook.functions.periods import trailing_days
from stallbook.operators.ordered import sort_and_number_rows
from stallbook.plans.profit.books import (
    ACCOUNT_DAY,
    PNL_MEASURES,
    PnlInputs,
    pnl_table_spec,
)
from stallbook.plans.profit.exports import PUBLISHED_SINCE
from stallbook.plans.profit.mart import mart_measures
from stallbook.plans.profit.product_mart import rebuild_mart
from stallbook.sinks.warehouse import Warehouse

# The seller's product mart has no column for profit under general terms.
_MEASURES = [name for name in PNL_MEASURES if name != "general_profit_orders"]
_FIGURES = {
    **dict.fromkeys(_MEASURES, "bigint"),
    "unpriced_rows": "bigint",
    "as_of": "date",
}

PNL_CLOSED = pnl_table_spec("pnl_daily_close", _FIGURES)


def pnl_daily_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    days: int = 30,
    until_days_ago: int = 1,
    since: date = PUBLISHED_SINCE,
    opened_on: date = date(2025, 12, 30),
) -> DataFrame:
    """Rebuild the trailing days of the seller's product mart, recompute P&L from it, and publish the report.

    Each run reads the orders and sales loaded before its date and leaves days before its window unchanged. A row's
    `as_of` identifies the run that wrote it. If the table does not exist yet, it is first loaded as of `opened_on`.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(PNL_CLOSED)

    def rebuild_pnl(close_date: date) -> DataFrame:
        inputs = PnlInputs(
            spark,
            data_dir,
            trailing_days(close_date, days, until_days_ago),
            loaded_before=close_date,
        )
        return own_mart_pnl(rebuild_mart(warehouse, inputs)).withColumn(
            "as_of", lit(close_date)
        )

    is_initial_load = not table.is_complete()
    if is_initial_load:
        table.replace(rebuild_pnl(min(opened_on, as_of)))
    if opened_on < as_of or not is_initial_load:
        table.upsert_distinct(rebuild_pnl(as_of))

    pnl = table.read().filter(col("date") >= since).select(*ACCOUNT_DAY, *_FIGURES)
    return warehouse.report(PNL_CLOSED.name).replace(
        sort_and_number_rows(pnl, ["date", "account"])
    )


def own_mart_pnl(mart: DataFrame) -> DataFrame:
    """Compute P&L per assigned account and day. `unpriced_rows` counts order or sale rows with no price or rate."""
    # Ad charges were allocated as doubles, so round their sums first to remove floating-point error.
    measures = mart_measures(
        lambda column: F.round(F.sum(column), 4).cast("decimal(24,4)")
    )
    has_orders_or_sales = (col("orders_count") > 0) | (col("sales_count") > 0)
    return (
        mart.filter(col("account") != MISSING_TEXT)
        .groupBy(*ACCOUNT_DAY)
        .agg(
            *(
                or_zero(round_to_integer(measures[name])).alias(name)
                for name in _MEASURES
            ),
            count_if(has_orders_or_sales & col("profit_by_cond_orders").isNull()).alias(
                "unpriced_rows"
            ),
        )
    )
