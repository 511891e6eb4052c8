"""Purchase prices, which arrive as daily snapshots per product family."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    lag,
    lead,
    lit,
)

from stallbook.defaults import OPEN_END
from stallbook.functions.amounts import sum_money
from stallbook.operators.joins import adaptive_lookup, join_as_of
from stallbook.operators.shaping import all_not_null
from stallbook.schema import TableSpec, by_month
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources.database import connect
from stallbook.sources.inputs import read_input

FAMILY_DAY = ["local_vendor_code", "date"]

COST_SNAPSHOTS = TableSpec(
    "cost_snapshots",
    {"local_vendor_code": "string", "date": "date", "purchase_price": "decimal(12,2)"},
)
DAILY_COST = TableSpec(
    "daily_cost",
    {**COST_SNAPSHOTS.columns, "snapshot_rows": "bigint"},
    tuple(FAMILY_DAY),
    by_month("date"),
)


def daily_costs(cost_price: DataFrame) -> DataFrame:
    """Aggregate non-null prices per family and day: `cost` is the maximum, `cost_sum / cost_count` the mean."""
    return (
        cost_price.filter(all_not_null(*FAMILY_DAY, "purchase_price"))
        .groupBy(*FAMILY_DAY)
        .agg(
            F.max("purchase_price").alias("cost"),
            sum_money("purchase_price").alias("cost_sum"),
            count("*").alias("cost_count"),
        )
    )


def with_same_day_cost(facts: DataFrame, cost_price: DataFrame) -> DataFrame:
    """Join `daily_costs` to the facts on family and exact date, without forward filling."""
    return adaptive_lookup(facts, daily_costs(cost_price), FAMILY_DAY)


def with_forward_filled_cost(facts: DataFrame, cost_price: DataFrame) -> DataFrame:
    """Add the family's latest `cost` and its `cost_date` to each fact, using an as-of join on the fact's date."""
    cost_history = daily_costs(cost_price).select(
        "local_vendor_code", "cost", col("date").alias("cost_date")
    )
    return join_as_of(facts, cost_history, "local_vendor_code", "date", "cost_date")


def cost_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse daily snapshots into contiguous price periods (SCD type 2). A missing day does not end a period."""
    family_window = Window.partitionBy("local_vendor_code").orderBy("date")
    costs_with_period = (
        daily_costs(read_input(spark, data_dir, "cost_price"))
        .withColumn("changed", ~col("cost").eqNullSafe(lag("cost").over(family_window)))
        .withColumn("period", count_if("changed").over(family_window))
    )
    periods = costs_with_period.groupBy("local_vendor_code", "period", "cost").agg(
        F.min("date").alias("date"), count("*").alias("snapshot_days")
    )
    return periods.select(
        "local_vendor_code",
        col("date").alias("date_from"),
        coalesce(date_sub(lead("date").over(family_window), 1), lit(OPEN_END)).alias(
            "date_to"
        ),
        col("cost").alias("purchase_price"),
        "snapshot_days",
    )


def database_daily_cost(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    url: str | None = None,
    second_batch_from: date = date(2026, 1, 1),
) -> DataFrame:
    """Append cost snapshots to a relational database, read them back and store the maximum price per family and day.

    `url` is a JDBC URL. If it is omitted, a database private to this process is used.
    """
    snapshots = read_input(spark, data_dir, "cost_price")
    is_first_batch = col("date") < second_batch_from
    table = Warehouse(spark, output_dir).table(DAILY_COST)
    with connect(spark, url) as database:
        database.append(COST_SNAPSHOTS, snapshots.filter(is_first_batch))
        database.append(
            COST_SNAPSHOTS, snapshots.filter(~is_first_batch | col("date").isNull())
        )
        grouped = database.read(COST_SNAPSHOTS, split_by="date").groupBy(*FAMILY_DAY)
        table.replace(
            grouped.agg(
                F.max("purchase_price").alias("purchase_price"),
                count("*").alias("snapshot_rows"),
            )
        )
    return table.read()
