"""Funnel reports: family rollup, year-to-date snapshots and weekly conversion."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, unix_date

from stallbook.defaults import AS_OF, REFRESHED_AT
from stallbook.functions.amounts import PRICE_TYPE, mean, safe_ratio, total
from stallbook.functions.periods import week_start, year_to_date
from stallbook.operators.ordered import sort_and_number_rows
from stallbook.operators.shaping import zero_fill
from stallbook.plans.funnel.loads import (
    FUNNEL_DAILY,
    FUNNEL_MONTH,
    build_monthly_snapshots,
)
from stallbook.plans.funnel.records import read_current_funnel
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources.pages import is_loaded_by, read_pages

ROLLUP_SUMS = (
    "open_count",
    "cart_count",
    "order_count",
    "orders_sum",
    "buyout_count",
    "buyout_sum",
    "cancel_count",
    "cancel_sum",
)
FUNNEL_STEPS = (
    "open_count",
    "cart_count",
    "order_count",
    "buyout_count",
    "cancel_count",
)

# Columns of the year-to-date report, in the order that downstream consumers expect.
YEAR_TO_DATE_COLUMNS = (
    "nm_id",
    "brand_name",
    "title",
    "date",
    *ROLLUP_SUMS,
    "avg_price",
    "avg_orders_count_per_day",
    "add_to_wish_list",
    "localization_percent",
    "time_to_ready",
    "stocks_mp",
    "stocks_wb",
    "wild",
    "account",
    "month",
)


def funnel_family_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refreshed_at: datetime = REFRESHED_AT,
    from_stored_funnel: bool = False,
) -> DataFrame:
    """Publish the daily funnel aggregated by month, product family and account.

    Reads all fetched records, or the stored daily funnel table if `from_stored_funnel` is set.
    """
    warehouse = Warehouse(spark, output_dir)
    funnel = (
        warehouse.table(FUNNEL_DAILY).read()
        if from_stored_funnel
        else read_current_funnel(spark, data_dir)
    )
    return warehouse.report("funnel_family_rollup").replace(
        family_rollup(funnel), refreshed_at=refreshed_at
    )


def family_rollup(funnel: DataFrame) -> DataFrame:
    """Build the rollup with row numbers. Month labels sort as strings, so `01-2026` precedes `12-2025`."""
    totals = funnel.groupBy("month", "wild", "account").agg(
        *(F.sum(measure).alias(measure) for measure in ROLLUP_SUMS),
        mean("avg_price").cast(PRICE_TYPE).alias("avg_price"),
    )
    sort_order = [
        "month",
        desc_nulls_first("orders_sum"),
        "account",
        asc_nulls_last("wild"),
    ]
    return zero_fill(sort_and_number_rows(totals, sort_order))


def funnel_year_to_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    refreshed_at: datetime = REFRESHED_AT,
) -> DataFrame:
    """Publish year-to-date snapshots from the monthly funnel table, or from landed pages if it does not exist."""
    warehouse = Warehouse(spark, output_dir)
    this_year = year_to_date(as_of)
    if (table := warehouse.table(FUNNEL_MONTH)).exists():
        snapshots = table.read()
    else:
        snapshots = build_monthly_snapshots(
            read_pages(spark, data_dir).filter(is_loaded_by(as_of, this_year.first_day))
        )
    report_rows = zero_fill(
        snapshots.filter(this_year.holds()).select(*YEAR_TO_DATE_COLUMNS)
    )
    return warehouse.report("funnel_year_to_date").replace(
        report_rows, ["date", "account", "nm_id"], refreshed_at
    )


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly conversion from card view to cart, order and buyout, per account and category."""
    return weekly_conversion(read_current_funnel(spark, data_dir))


def weekly_conversion(funnel: DataFrame) -> DataFrame:
    """Compute conversion rates from weekly totals. `order_change` is null if the previous week has no row."""
    weekly_totals = funnel.groupBy("account", "subject_name", week_start("date")).agg(
        *(total(step).alias(step) for step in FUNNEL_STEPS)
    )
    opens, carts, orders, buyouts, cancellations = map(col, FUNNEL_STEPS)
    week_window = Window.partitionBy("account", "subject_name").orderBy(
        unix_date("week_start")
    )
    return weekly_totals.withColumns(
        {
            "cart_rate": safe_ratio(carts, opens),
            "order_rate": safe_ratio(orders, carts),
            "buyout_rate": safe_ratio(buyouts, buyouts + cancellations),
            "order_change": orders
            - F.max(orders).over(week_window.rangeBetween(-7, -7)),
        }
    )
