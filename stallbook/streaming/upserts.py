"""Streaming upserts that keep the highest-ranked record per key, regardless of arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallbook.plans.catalog.cards import (
    VAT_RATES,
    parse_card_entries,
    stored_vat_rates,
    extract_vat_rate,
)
from stallbook.plans.funnel.records import PRODUCT_DAY, dedup_order, filter_valid_keys
from stallbook.plans.funnel.reports import ROLLUP_SUMS
from stallbook.plans.ledger.load import (
    ledger_lineage,
    ledger_pages,
    merge_pages,
    page_tables,
    read_full_ledger,
    settlement_pages,
)
from stallbook.schema import TableSpec, by_week
from stallbook.session import cached
from stallbook.sinks.loading import Load
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources.pages import filter_bad_pages
from stallbook.streaming.runner import BATCHES, run_available_now, stream_input

FUNNEL_CURRENT = TableSpec(
    "funnel_current",
    {
        "nm_id": "bigint",
        "date": "date",
        "record_id": "bigint",
        "load_date": "date",
        "account": "string",
        "wild": "string",
        **dict.fromkeys((*ROLLUP_SUMS, "stocks_wb", "stocks_mp"), "bigint"),
        "avg_price": "decimal(12,2)",
    },
    PRODUCT_DAY,
    by_week("date"),
)


def stream_funnel_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert the highest-ranked funnel record per product and day as refetched records arrive."""
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(FUNNEL_CURRENT)
    records = filter_valid_keys(
        stream_input(warehouse, data_dir, "funnel_records", batches)
    )
    run_available_now(
        warehouse,
        FUNNEL_CURRENT.name,
        records.select(*FUNNEL_CURRENT.columns),
        lambda batch_df, _: table.upsert_best(batch_df, dedup_order()),
    )
    return table.read()


def stream_vat_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert each product's VAT rate as card pages arrive, instead of running a periodic full refresh.

    A page's products are scattered across the table, so batches are appended as deltas; see `BufferedTable`.
    """
    warehouse = Warehouse(spark, output_dir)
    table = stored_vat_rates(warehouse)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as entries:
            warehouse.for_batch(batch_id).set_aside(
                "vat_rate_pages", filter_bad_pages(entries)
            )
            table.upsert(entries.filter("states_rate"))

    pages = stream_input(warehouse, data_dir, "api_pages", batches)
    run_available_now(
        warehouse,
        VAT_RATES.name,
        extract_vat_rate(parse_card_entries(pages)),
        apply_batch,
    )
    return table.read().drop("position")


def stream_ledger_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Merge new and resent settlement pages into the 82-column ledger, reading each page once."""
    warehouse = Warehouse(spark, output_dir)
    landed_pages = ledger_pages(spark, data_dir)

    def apply_batch(table_name: str, pages: DataFrame, batch_id: int) -> None:
        with Load(
            Warehouse(spark, warehouse.root, f"{table_name}-batch-{batch_id}"),
            "stream_ledger_ingest",
        ) as load:
            merge_pages(load, ledger_lineage(warehouse).next_batch(pages, landed_pages))

    # Run one query per table, because a source cannot be added to an existing streaming query later.
    for table_name, resent in page_tables(spark, data_dir).items():
        pages = settlement_pages(
            stream_input(warehouse, data_dir, table_name, batches), resent
        )
        run_available_now(
            warehouse,
            f"ledger_from_{table_name}",
            pages,
            partial(apply_batch, table_name),
        )
    return read_full_ledger(warehouse)
