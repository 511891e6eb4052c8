"""The weekly close: load the settlement pages, then summarise the stored ledger."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallbook.defaults import AS_OF
from stallbook.operators.shaping import union_all
from stallbook.plans.ledger.load import (
    FULL_LEDGER,
    RELOAD_WEEKS,
    ledger_changes,
    ledger_weekly_load,
    read_full_ledger,
    shards_for_weeks,
)
from stallbook.plans.ledger.summaries import SUMMARIES, WEEKLY, Summary, filter_by_weeks
from stallbook.session import run_concurrently
from stallbook.sinks.tables import shard_name
from stallbook.sinks.warehouse import Warehouse

# Prefix the table names to keep them separate from the daily ledger's summary tables.
CLOSED_SUMMARIES = tuple(
    replace(summary, spec=replace(summary.spec, name=f"closed_{summary.spec.name}"))
    for summary in SUMMARIES
)

_GROUP_COLUMNS = (
    "summary",
    "date_from",
    "account",
    "nm_id",
    "bonus_type_name",
    "is_loan",
    "line_count",
)
_AMOUNTS = tuple(
    column for column in WEEKLY.spec.columns if column not in WEEKLY.spec.keys
)


def ledger_weekly_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    weeks: int = RELOAD_WEEKS,
    opened_on: date = date(2026, 1, 20),
) -> DataFrame:
    """Load the weekly pages and refresh the penalty, deduction and weekly summaries from the stored ledger.

    Resent lines are deduplicated to their latest version. Refreshes are incremental: they read only the report weeks
    changed by any load, stream or repair since the summary's last refresh. If the ledger does not exist yet, an
    initial close runs as of `opened_on`. A failed summary keeps its previous content, and its error is raised after
    the others are refreshed. Returns the union of all three summaries, labelled by the `summary` column.
    """
    warehouse = Warehouse(spark, output_dir)
    needs_initial_close = (
        opened_on < as_of and not warehouse.table(FULL_LEDGER).exists()
    )
    for close_date in [opened_on, as_of] if needs_initial_close else [as_of]:
        ledger_weekly_load(spark, data_dir, warehouse.root, close_date, weeks)
        ledger_changes(warehouse).open()
        run_concurrently(
            spark,
            {
                summary.name: partial(_refresh_summary, warehouse, summary)
                for summary in CLOSED_SUMMARIES
            },
        )

    summary_dfs = (
        warehouse.table(summary.spec).read().withColumn("summary", lit(summary.name))
        for summary in CLOSED_SUMMARIES
    )
    aligned_dfs = (
        df.withColumnRenamed("week_start", "date_from") for df in summary_dfs
    )
    return union_all(*aligned_dfs).select(*_GROUP_COLUMNS, *_AMOUNTS)


def _refresh_summary(warehouse: Warehouse, summary: Summary) -> None:
    table = warehouse.table(summary.spec)
    with ledger_changes(warehouse).unseen_by(summary.spec.name) as weeks:
        if weeks is None or not table.is_complete():
            table.replace(summary.build(read_full_ledger(warehouse)))
        elif weeks:
            lines = filter_by_weeks(
                read_full_ledger(warehouse, shards_for_weeks(warehouse, weeks)), weeks
            )
            table.replace(summary.build(lines), [shard_name(week) for week in weeks])
