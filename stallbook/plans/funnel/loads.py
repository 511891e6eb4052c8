"""Load jobs for the daily and monthly funnel tables."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    lit,
    max_by,
    size,
    struct,
    trunc,
    when,
)

from stallbook.defaults import AS_OF
from stallbook.functions.amounts import or_zero
from stallbook.functions.periods import trailing_days
from stallbook.operators.shaping import all_not_null, union_all
from stallbook.plans.funnel.records import (
    FUNNEL_COLUMNS,
    PRODUCT_DAY,
    dedup_order,
    flatten,
    filter_valid_keys,
    monthly_entries,
    record_versions,
)
from stallbook.schema import TableSpec, by_month, by_week
from stallbook.session import cached, run_concurrently
from stallbook.sinks.lineage import Lineage, PageBatch
from stallbook.sinks.loading import Load, validate_and_deduplicate
from stallbook.sinks.tables import Table
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources import feeds
from stallbook.sources.inputs import read_input
from stallbook.sources.pages import (
    ARRIVAL,
    is_loaded_by,
    latest_first,
    read_feed,
    filter_records,
)

RELOAD_DAYS = 28
RELOAD_MONTHS = 13

FUNNEL_DAILY = TableSpec("funnel_daily", FUNNEL_COLUMNS, PRODUCT_DAY, by_week("date"))
FUNNEL_MONTH = TableSpec(
    "funnel_month",
    {**FUNNEL_COLUMNS, **ARRIVAL},
    (*PRODUCT_DAY, "account"),
    by_month("date"),
)
FUNNEL_RESTATED = TableSpec(
    "funnel_restated",
    {
        "nm_id": "bigint",
        "date": "date",
        "account": "string",
        **dict.fromkeys(
            ("open_count", "order_count", "orders_sum", "buyout_count", "buyout_sum"),
            "bigint",
        ),
        "record_id": "bigint",
        "load_date": "date",
        "load_count": "bigint",
    },
    PRODUCT_DAY,
    by_week("date"),
)


def funnel_daily_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    days: int = RELOAD_DAYS,
) -> DataFrame:
    """Upsert the top-ranked record for each product and day before `as_of` into the daily funnel table.

    The marketplace keeps revising recent days, so every run reloads the last `days` days.
    """
    warehouse = Warehouse(spark, output_dir, as_of)
    records = flatten(
        read_input(spark, data_dir, "funnel_records").filter(is_loaded_by(as_of))
    )
    # Include records with a null date so that they are quarantined.
    in_scope = trailing_days(as_of, days).holds() | col("date").isNull()
    has_key = all_not_null(*PRODUCT_DAY)
    with Load(warehouse, "funnel_daily_load") as load:
        steps = {
            "totals": lambda: load.take_rows(records, in_scope, has_key),
            FUNNEL_DAILY.name: lambda: load.save_preferred(
                FUNNEL_DAILY, records.filter(in_scope), dedup_order(), has_key
            ),
        }
        run_concurrently(spark, steps)
    return warehouse.table(FUNNEL_DAILY).read()


def funnel_monthly_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    landed_since: date | None = None,
) -> DataFrame:
    """Upsert landed monthly and month-to-date snapshots into the monthly funnel table.

    Each load covers its own month and the previous twelve. Snapshots are keyed by end date, so all of a month's
    month-to-date snapshots are retained and must never be summed. Only unmerged pages and pages needed to
    rebuild a lost shard are parsed.
    """
    warehouse = Warehouse(spark, output_dir, as_of)
    pages = read_feed(spark, data_dir, feeds.FUNNEL_MONTH)
    lineage = Lineage(warehouse, FUNNEL_MONTH)
    with Load(warehouse, "funnel_monthly_load") as load:
        batch = lineage.next_batch(
            pages.filter(is_loaded_by(as_of, landed_since)), pages
        )
        if batch.count:
            _merge_snapshots(load, lineage, batch)
    return warehouse.table(FUNNEL_MONTH).read().drop(*ARRIVAL)


def _merge_snapshots(load: Load, lineage: Lineage, batch: PageBatch) -> None:
    load.label_rejects(batch.name)
    has_key = all_not_null(*FUNNEL_MONTH.keys)
    upsert = partial(
        Table.upsert_best,
        order=latest_first(),
        cache=False,
        damaged=batch.damaged,
        distinct=True,
    )
    with cached(monthly_entries(batch.pages)) as entries:
        records = filter_records(entries).filter(_is_due_snapshot())
        conflicts = _find_conflicting_keys(records)
        writes = {
            "pages": lambda: load.take_pages(
                "funnel_month_pages", entries, _is_due_snapshot(), has_key
            ),
            "conflicts": lambda: load.warehouse.set_aside(
                "funnel_month_conflicts", conflicts
            ),
            FUNNEL_MONTH.name: lambda: load.save_preferred(
                FUNNEL_MONTH, records, latest_first(), has_key, upsert
            ),
        }
        run_concurrently(load.warehouse.spark, writes, first_alone=True)
        lineage.record(entries, _is_due_snapshot() & has_key)


def build_monthly_snapshots(pages: DataFrame) -> DataFrame:
    """Build the monthly table's rows from `pages` alone, without writing anything."""
    records = filter_records(monthly_entries(pages)).filter(_is_due_snapshot())
    validated = validate_and_deduplicate(
        FUNNEL_MONTH, records, latest_first(), all_not_null(*FUNNEL_MONTH.keys)
    )
    return FUNNEL_MONTH.conform(validated.filter(col("problem") == ""))


def _is_due_snapshot() -> Column:
    start_date = add_months(trunc("load_date", "month"), 1 - RELOAD_MONTHS)
    return (
        col("date").between(start_date, date_sub("load_date", 1)) | col("date").isNull()
    )


def _find_conflicting_keys(records: DataFrame) -> DataFrame:
    versions = record_versions(records.dropna(subset=PRODUCT_DAY))
    version_counts = versions.groupBy("load_date", *FUNNEL_MONTH.keys).agg(
        count("*").alias("version_count")
    )
    return version_counts.filter(col("version_count") > 1)


def funnel_restate_trailing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = RELOAD_DAYS,
    merge_from: date = date(2026, 1, 1),
) -> DataFrame:
    """Replay every funnel load as a restatement of its trailing days, counting the loads that wrote each key.

    Loads before `merge_from` build the initial table; the rest are merged incrementally.
    """
    table = Warehouse(spark, output_dir).table(FUNNEL_RESTATED)
    records = read_input(spark, data_dir, "funnel_records")
    restate(table, records.filter(col("load_date") < merge_from), days)
    restate(table, records.filter(col("load_date") >= merge_from), days)
    return table.read()


def restate(table: Table, records: DataFrame, days: int = RELOAD_DAYS) -> None:
    """Apply any number of loads in one pass, equivalent to applying them sequentially in date order.

    Each load ignores corrections older than `days` days. Replaying a load already applied to a key is a no-op.
    """
    recent_records = filter_valid_keys(records).filter(
        datediff("load_date", "date").between(1, days)
    )
    stored = table.read(
        _affected_weeks(table, records, days) if table.exists() else None
    )
    table.overwrite_shards(_apply_loads(stored, recent_records))


def _affected_weeks(table: Table, records: DataFrame, days: int) -> list[str]:
    """Return the stored weekly shards that the loads can affect. Only `load_date` is read from `records`."""
    first_load, last_load = records.agg(F.min("load_date"), F.max("load_date")).first()
    if first_load is None:
        return []
    return [
        week
        for week in table.shards()
        if first_load - timedelta(days + 6) <= date.fromisoformat(week) < last_load
    ]


def _apply_loads(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Find each key's top-ranked row and its loads (at most one per trailing day) in a single aggregation."""
    is_stored = col("load_count").isNotNull()
    priority = struct(
        "load_date", is_stored, "orders_sum", "open_count", -col("record_id")
    )
    aggregated = (
        union_all(stored, records)
        .groupBy(*PRODUCT_DAY)
        .agg(
            max_by(struct(*stored.drop("load_count").columns), priority).alias("best"),
            collect_set("load_date").alias("loads"),
            F.max(when(is_stored, col("load_date"))).alias("seen_through"),
            F.max("load_count").alias("seen_count"),
        )
    )
    new_loads = F.filter(
        "loads", lambda load_date: coalesce(load_date > col("seen_through"), lit(True))
    )
    return aggregated.select(
        "best.*", (or_zero("seen_count") + size(new_loads)).alias("load_count")
    )
