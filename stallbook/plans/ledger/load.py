"""Parse weekly settlement pages and merge them into the full ledger table."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    datediff,
    desc,
    expr,
    inline,
    lit,
    nullif,
)

from stallbook.defaults import AS_OF
from stallbook.functions.json_values import lenient_cast, variant_to_text
from stallbook.functions.periods import trailing_weeks, week_start
from stallbook.operators.shaping import union_all
from stallbook.plans.ledger.fields import LEDGER_COLUMNS, LINE_KEY, SOURCE_FIELDS
from stallbook.schema import TableSpec
from stallbook.session import cached, list_paths, run_concurrently
from stallbook.sinks.lineage import Lineage, PageBatch
from stallbook.sinks.loading import Load
from stallbook.sinks.logs import ChangeFeed
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources import feeds
from stallbook.sources.inputs import input_path, read_input
from stallbook.sources.pages import (
    is_loaded_by,
    filter_records,
    parse_entries_with_variant_fields,
)

RELOAD_WEEKS = 2

# Report IDs are assigned in issue order, so a reload touches only the last few ID ranges.
REPORTS_PER_SHARD = 1000

# These columns identify a line's source and arrival order. `resent` marks pages re-requested outside the schedule.
PAGE_KEY = ["page_id", "resent"]
ARRIVAL = {"page_id": "bigint", "resent": "boolean", "position": "int"}

# Store the arrival order with each line so that an old page loaded late cannot overwrite a correction.
FULL_LEDGER = TableSpec(
    "fin_reports_full",
    {**LEDGER_COLUMNS, **ARRIVAL},
    LINE_KEY,
    shard=f"realizationreport_id div {REPORTS_PER_SHARD}",
    lookup_column="srid",
)


def ledger_weekly_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    weeks: int = RELOAD_WEEKS,
    landed_since: date | None = None,
) -> DataFrame:
    """Parse unmerged settlement pages and upsert the latest version of each line into the 82-column ledger.

    Shards lost or corrupted since the last run are rebuilt from their source pages. Pages that landed `weeks` or
    more weeks after their period are deferred to `ledger_backfill` and listed under `rejects/late_ledger_pages`
    until it has run.
    """
    warehouse = Warehouse(spark, output_dir, as_of)
    pages = ledger_pages(spark, data_dir)
    lineage = ledger_lineage(warehouse)
    recent_pages = pages.filter(is_loaded_by(as_of, landed_since))
    late_pages = recent_pages.filter(is_late(weeks)).drop("body")
    steps = {
        "late pages": lambda: warehouse.set_aside(
            "late_ledger_pages", lineage.unmerged(late_pages)
        ),
        "due pages": lambda: lineage.next_batch(
            recent_pages.filter(~is_late(weeks)), pages
        ),
    }
    with Load(warehouse, "ledger_weekly_load") as load:
        merge_pages(load, run_concurrently(spark, steps)["due pages"])
    return read_full_ledger(warehouse)


def ledger_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    weeks: int = 52,
) -> DataFrame:
    """Backfill the 82-column ledger with the full weeks up to `as_of`, including late-arriving pages.

    Previously merged pages are reprocessed, which also overwrites any line modified since it was loaded.
    """
    warehouse = Warehouse(spark, output_dir, f"backfill-{as_of}")
    pages = ledger_pages(spark, data_dir)
    backfill_pages = pages.filter(trailing_weeks(as_of, weeks).holds("period_start"))
    with Load(warehouse, "ledger_backfill") as load:
        merge_pages(
            load,
            ledger_lineage(warehouse).next_batch(backfill_pages, pages, again=True),
        )
    return read_full_ledger(warehouse)


def look_up_ledger_lines(
    spark: SparkSession, output_dir: str, srids: Sequence[str]
) -> DataFrame:
    """Return the stored weekly lines for one or more order IDs. Row groups without these orders are skipped."""
    order_ids = filter(None, [srids] if isinstance(srids, str) else srids)
    return read_full_ledger(Warehouse(spark, output_dir)).filter(
        col("srid").isin(*order_ids)
    )


def page_tables(spark: SparkSession, data_dir: str) -> dict[str, bool]:
    """Map each input table of settlement pages to its `resent` flag. The `ledger_resends` table is optional."""
    has_resends = list_paths(spark, input_path(data_dir, "ledger_resends"))
    return (
        {"api_pages": False, "ledger_resends": True}
        if has_resends
        else {"api_pages": False}
    )


def ledger_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the settlement pages from all `page_tables`."""
    tables = page_tables(spark, data_dir).items()
    return union_all(
        *(
            settlement_pages(read_input(spark, data_dir, name), resent)
            for name, resent in tables
        )
    )


def settlement_pages(pages: DataFrame, resent: bool) -> DataFrame:
    """Filter a table or stream to settlement pages and add the `resent` flag."""
    return pages.filter(col("feed") == feeds.LEDGER.name).withColumn(
        "resent", lit(resent)
    )


def is_late(weeks: int) -> Column:
    """Check whether a page landed too long after its period for the scheduled load."""
    return (datediff("load_date", "period_end") >= 7 * weeks).eqNullSafe(True)


def read_full_ledger(
    warehouse: Warehouse, shards: Collection[str] | None = None
) -> DataFrame:
    """Read the stored ledger, optionally limited to `shards`, without the arrival metadata columns."""
    return warehouse.table(FULL_LEDGER).read(shards).drop(*ARRIVAL)


def ledger_lineage(warehouse: Warehouse) -> Lineage:
    """Return the lineage that maps merged pages to the shards and report weeks of their lines."""
    return Lineage(warehouse, FULL_LEDGER, PAGE_KEY, {"week_start": "date"})


def ledger_changes(warehouse: Warehouse) -> ChangeFeed:
    """Return the change feed of report weeks in which lines were added or removed."""
    return ChangeFeed(
        warehouse.spark,
        warehouse.path("changes", FULL_LEDGER.name),
        week_start("date_from"),
        "date",
    )


def shards_for_weeks(warehouse: Warehouse, weeks: Collection[date | None]) -> list[str]:
    """Return the shards for the given report weeks (as Mondays). None matches lines with a null report date."""
    week = col("week_start")
    return ledger_lineage(warehouse).fed_shards(
        week.isin(*filter(None, weeks)) | (week.isNull() & (None in weeks))
    )


def merge_pages(load: Load, batch: PageBatch) -> None:
    """Upsert the latest version of each line in the batch and record page-to-shard lineage.

    Malformed or overflowing values are stored as null and written to the rejects. Dropping the line instead would
    lose its amounts over something as minor as an invalid percentage. A whole line is rejected only if its key or
    account cannot be stored, because with a null there it would overwrite other lines.
    """
    if not batch.count:
        return
    lineage = ledger_lineage(load.warehouse)
    changes = ledger_changes(load.warehouse)
    load.label_rejects(batch.name)
    with cached(validate_entries(batch.pages)) as entries:
        lines = filter_records(entries)
        quarantine = load.warehouse.set_aside
        latest_first = [desc(name) for name in ARRIVAL]
        writes = {
            "pages": lambda: load.take_pages(
                "ledger_pages", entries, lit(True), is_valid_line()
            ),
            "values": lambda: quarantine(
                "ledger_values", lines.select(*ARRIVAL, *LINE_KEY, inline("unreadable"))
            ),
            "lines": lambda: quarantine("ledger_lines", lines.filter(~is_valid_line())),
            FULL_LEDGER.name: lambda: load.table(FULL_LEDGER).upsert_best(
                lines.filter(is_valid_line()),
                latest_first,
                cache=False,
                damaged=batch.damaged,
                on_change=changes.note,
            ),
        }
        run_concurrently(load.warehouse.spark, writes, first_alone=True)
        lineage.record(entries.select("*", week_start("date_from")), is_valid_line())


def validate_entries(pages: DataFrame) -> DataFrame:
    """Return `ledger_entries` with a `problem` column listing the key or account fields that cannot be stored."""
    invalid_fields = concat_ws(
        ",", "lost_keys", nullif(FULL_LEDGER.misfits(pages), lit(""))
    )
    return ledger_entries(pages).withColumn("problem", invalid_fields).drop("lost_keys")


def is_valid_line() -> Column:
    """Check whether a row from `validate_entries` is a ledger line with no validation errors."""
    return col("position").isNotNull() & (col("problem") == "")


def ledger_entries(pages: DataFrame) -> DataFrame:
    """Parse settlement pages into entries, leniently casting each field to its declared type.

    `unreadable` lists the `field` and `text` of each malformed or overflowing source value. `lost_keys` has one
    element per key field: its name if the cast failed, otherwise null. Filtering on `lost_keys` does not require
    casting the other fields.
    """
    text_cols, typed_cols, error_cols = _typed_fields()
    typed_df = (
        parse_entries_with_variant_fields(pages, feeds.LEDGER, SOURCE_FIELDS)
        .withColumns(text_cols)
        .withColumns(typed_cols)
    )
    return typed_df.withColumns(error_cols).drop("record", *text_cols)


@cache
def _typed_fields() -> tuple[dict[str, Column], dict[str, Column], dict[str, Column]]:
    """Build the text, typed and cast-error column expressions.

    Cached because building them takes about a thousand JVM calls and a stream needs them for every micro-batch.
    """
    text_cols = {}
    typed_cols = {}
    cast_failed = {}
    error_exprs = []
    for field, data_type in SOURCE_FIELDS.items():
        value = expr(f"record.{field}")
        raw_text_sql = f"cast(record.{field} AS string)"
        text_cols[f"_{field}"] = variant_to_text(value, data_type)
        typed_cols[field] = lenient_cast(value, data_type, col(f"_{field}"))
        cast_failed[field] = f"{field} IS NULL AND {raw_text_sql} != ''"
        error_exprs.append(
            f"if({cast_failed[field]}, array(struct('{field}' AS field, {raw_text_sql} AS text)), array())"
        )
    invalid_keys_sql = ", ".join(
        f"if({cast_failed[field]}, '{field}', NULL)" for field in LINE_KEY
    )
    # `flatten` supports codegen, whereas `array_compact` and its child expressions would be interpreted.
    cast_errors = expr(f"flatten(array({', '.join(error_exprs)}))")
    return (
        text_cols,
        typed_cols,
        {"unreadable": cast_errors, "lost_keys": expr(f"array({invalid_keys_sql})")},
    )
