"""Orders, sales and ledger lines bucketed by order id, with lookups of the records needed for disputes."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallbook.operators.shaping import union_all
from stallbook.plans.orders.reports import first_order_dates, with_order_lag
from stallbook.session import materialize, path_fingerprint
from stallbook.sinks.buckets import BucketedTables, estimate_uncompressed_bytes
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources.inputs import SCHEMAS, input_path, read_input

# Target in-memory size, since a single task sorts each bucket. The size on disk is much smaller.
BUCKET_BYTES = 64 << 20
MIN_BUCKETS = 8

# Table name -> (source label, columns to select).
_SOURCES = {
    "mp_orders": ("order", "date, article_id, price_with_disc AS amount"),
    "mp_sales": ("sale", "date, article_id, price_with_disc AS amount, is_realization"),
    "daily_ledger": (
        "ledger",
        "date_from AS date, nm_id AS article_id, ppvz_for_pay AS amount, "
        "rrd_id, supplier_oper_name, bonus_type_name, delivery_rub, penalty",
    ),
}


def order_evidence_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write orders, sales and ledger lines bucketed by order id, and return all records of penalised orders."""
    tables = store_order_records(Warehouse(spark, output_dir), data_dir)
    penalised_ids = materialize(
        tables.read("daily_ledger").filter(col("penalty") > 0).select("srid").distinct()
    )
    return _union_order_sources(lambda name: tables.matching(name, penalised_ids))


def look_up_orders(
    spark: SparkSession, output_dir: str, srids: Sequence[str]
) -> DataFrame:
    """Return the stored order, sale and ledger lines for one or more order ids, without reading input tables.

    Ids are matched exactly, and an empty id matches nothing.
    """
    tables = order_records(Warehouse(spark, output_dir))
    return _union_order_sources(
        lambda name: tables.find(name, [srids] if isinstance(srids, str) else srids)
    )


def stored_sales_with_order_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the order date to each sale or return, using a bucketed join on the stored tables."""
    tables = store_order_records(Warehouse(spark, output_dir), data_dir)
    return with_order_lag(tables.lookup("mp_sales", "mp_orders", first_order_dates))


def order_records(warehouse: Warehouse) -> BucketedTables:
    """Return the bucketed order, sale and ledger tables as last written."""
    return BucketedTables(
        warehouse.staged("lookups", "orders"),
        {name: SCHEMAS[name] for name in _SOURCES},
        "srid",
    )


def store_order_records(warehouse: Warehouse, data_dir: str) -> BucketedTables:
    """Fully refresh the three bucketed tables, unless their input files are unchanged since the last write."""
    spark = warehouse.spark
    tables = order_records(warehouse)
    fingerprint = "".join(
        path_fingerprint(spark, input_path(data_dir, name)) for name in _SOURCES
    )
    if not tables.is_from(fingerprint):
        inputs = {name: read_input(spark, data_dir, name) for name in _SOURCES}
        target = max(
            MIN_BUCKETS,
            *(
                ceil(estimate_uncompressed_bytes(df) / BUCKET_BYTES)
                for df in inputs.values()
            ),
        )
        num_buckets = min(
            target, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        tables.replace(inputs, num_buckets, fingerprint)
    return tables


def _union_order_sources(read_table: Callable[[str], DataFrame]) -> DataFrame:
    return union_all(
        *(
            read_table(name).selectExpr(
                "srid", f"'{source}' AS source", *columns.split(", ")
            )
            for name, (source, columns) in _SOURCES.items()
        )
    )
