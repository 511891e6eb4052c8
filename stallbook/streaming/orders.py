"""Streaming jobs for orders and sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from stallbook.functions.amounts import MONEY_TYPE, PRICE_TYPE, to_money, sum_money
from stallbook.functions.text import has_order_id
from stallbook.operators.shaping import union_all
from stallbook.schema import TableSpec, by_week
from stallbook.session import cached
from stallbook.sinks.small_writes import AppendOnlyTable
from stallbook.sinks.warehouse import Warehouse
from stallbook.streaming.runner import (
    BATCHES,
    LARGE_STATE_SETTINGS,
    run_available_now,
    stream_input,
)

# An order's version columns, in order of precedence. Deduplication keeps the highest version.
ORDER_VERSION = ("loaded_at", "date", "price_with_disc", "article_id")

CURRENT_ORDERS = TableSpec(
    "current_orders",
    {
        "srid": "string",
        "date": "date",
        "price_with_disc": PRICE_TYPE,
        "article_id": "bigint",
    },
    ("srid", "date"),
    "date",
)
DAILY_ORDERS = TableSpec(
    "daily_orders",
    {
        "article_id": "bigint",
        "date": "date",
        "order_count": "bigint",
        "orders_sum": MONEY_TYPE,
    },
    ("article_id", "date"),
    "date",
)
EVENTS = TableSpec(
    "order_sale_events",
    {"srid": "string", "date": "date", "is_sale": "boolean"},
    ("srid", "date", "is_sale"),
    "date",
)
MATCHES = TableSpec(
    "order_sale_matches",
    {"srid": "string", "order_date": "date", "sale_date": "date", "lag_days": "int"},
    ("srid", "order_date", "sale_date"),
    by_week("sale_date"),
)


def stream_daily_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain order counts and revenue per product and day, handling duplicate and corrected orders.

    Spark's RocksDB state store holds each order's highest version and every date partition it has appeared in.
    """
    warehouse = Warehouse(spark, output_dir)
    orders = stream_input(warehouse, data_dir, "mp_orders", batches).filter(
        has_order_id()
    )
    latest_orders = orders.groupBy("srid").agg(
        F.max(struct(*ORDER_VERSION)).alias("version"),
        collect_set(warehouse.table(CURRENT_ORDERS).shard()).alias("days"),
    )
    run_available_now(
        warehouse,
        DAILY_ORDERS.name,
        latest_orders,
        lambda updates, _: apply_orders(warehouse, updates),
        LARGE_STATE_SETTINGS,
    )
    return warehouse.table(DAILY_ORDERS).read()


def apply_orders(warehouse: Warehouse, updates: DataFrame) -> None:
    """Write updated orders to their current date partitions and recompute totals. Only affected days are read."""
    orders_table = warehouse.table(CURRENT_ORDERS)
    with cached(updates):
        affected_days = [
            day for (day,) in updates.select(explode("days")).distinct().collect()
        ]
        if not affected_days:
            return
        unchanged_orders = orders_table.read(affected_days).join(
            updates, "srid", "left_anti"
        )
        orders_table.replace(
            union_all(unchanged_orders, updates.select("srid", "version.*")),
            affected_days,
        )
    totals = (
        orders_table.read(affected_days)
        .groupBy(*DAILY_ORDERS.keys)
        .agg(
            count("*").alias("order_count"),
            to_money(sum_money("price_with_disc")).alias("orders_sum"),
        )
    )
    warehouse.table(DAILY_ORDERS).replace(totals, affected_days)


def stream_order_sale_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    max_lag_days: int = 30,
) -> DataFrame:
    """Match realized sales to their orders, regardless of arrival order, and append each match once."""
    warehouse = Warehouse(spark, output_dir)
    orders = stream_input(warehouse, data_dir, "mp_orders", batches)
    sales = stream_input(warehouse, data_dir, "mp_sales", batches).filter(
        "is_realization"
    )
    events = union_all(
        orders.select("srid", "date", lit(False).alias("is_sale")),
        sales.select("srid", "date", lit(True).alias("is_sale")),
    ).filter(has_order_id() & col("date").isNotNull())
    run_available_now(
        warehouse,
        MATCHES.name,
        events,
        lambda batch_df, _: match_events(warehouse, max_lag_days, batch_df),
    )
    return warehouse.table(MATCHES).read()


def match_events(warehouse: Warehouse, max_lag_days: int, events: DataFrame) -> None:
    """Insert new events, then join orders to sales across the date partitions within the lag window.

    Events are deduplicated, so an order line has at most one stored event per event type and day.
    """
    events_table = warehouse.table(EVENTS)
    AppendOnlyTable(events_table).insert_missing(events.distinct())
    lags = sequence(lit(0), when(col("is_sale"), -max_lag_days).otherwise(max_lag_days))
    date_offsets = (
        events.select("date", "is_sale").distinct().withColumn("lag", explode(lags))
    )
    candidate_days = events_table.shards_of(
        date_offsets.select(date_add("date", "lag").alias("date"))
    )
    candidates = events_table.read(candidate_days).join(
        events.select("srid").distinct(), "srid", "left_semi"
    )
    orders = candidates.filter("NOT is_sale").select(
        "srid", col("date").alias("order_date")
    )
    sales = candidates.filter("is_sale").select("srid", col("date").alias("sale_date"))
    pairs = orders.join(sales, "srid").withColumn(
        "lag_days", datediff("sale_date", "order_date")
    )
    AppendOnlyTable(warehouse.table(MATCHES)).insert_missing(
        pairs.filter(col("lag_days").between(0, max_lag_days))
    )
