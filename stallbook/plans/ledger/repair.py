"""Validate the stored ledger line by line against the landed pages and repair discrepancies."""

import logging
from collections import Counter
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from stallbook.defaults import AS_OF
from stallbook.functions.periods import week_start
from stallbook.operators.joins import broadcast_if_small, join_null_safe
from stallbook.operators.shaping import all_not_null, union_all
from stallbook.plans.ledger.fields import LEDGER_COLUMNS, LINE_KEY
from stallbook.plans.ledger.load import (
    ARRIVAL,
    FULL_LEDGER,
    PAGE_KEY,
    RELOAD_WEEKS,
    validate_entries,
    is_late,
    is_valid_line,
    ledger_changes,
    ledger_lineage,
    ledger_pages,
    shards_for_weeks,
)
from stallbook.session import cached, checkpoint
from stallbook.sinks.lineage import Lineage, PageBatch
from stallbook.sinks.logs import RunLog
from stallbook.sinks.tables import Table
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources.pages import is_loaded_by

ACTIONS = ("restored", "corrected", "removed")

# A line stored in the wrong shard counts as unexpected in that shard and as missing from the correct one.
_SHARDED_LINE_KEY = [*LINE_KEY, "shard"]

logger = logging.getLogger(__name__)


def repair_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date = AS_OF,
    weeks: Sequence[date] | None = None,
    reload_weeks: int = RELOAD_WEEKS,
) -> DataFrame:
    """Find ledger lines that were lost or modified after loading and restore them from the source pages.

    The expected lines are the latest versions across all pages that were ever merged or are due by `as_of`. An
    expected line that is missing or in an unreadable file is `restored`; one that differs or is duplicated is
    `corrected`; a stored line that appears on no page is `removed`. Lines from merged pages that are no longer in
    the landing data are assumed correct. `weeks` limits the repair to the report weeks containing the given dates.

    Only affected shards are rewritten. The previous rows are saved under `rejects/ledger_repairs`, and the line
    count per action under `repairs/`. Returns the checked lines, re-read from the table, each with its `action`.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(FULL_LEDGER)
    lineage = ledger_lineage(warehouse)
    pages = ledger_pages(spark, data_dir)
    week_starts = (
        None if weeks is None else [day - timedelta(day.weekday()) for day in weeks]
    )
    week_shards = (
        None if week_starts is None else shards_for_weeks(warehouse, week_starts)
    )

    def in_selected_weeks(date_col: str) -> Column:
        return (
            lit(True)
            if week_starts is None
            else week_start(date_col).isin(week_starts).eqNullSafe(True)
        )

    is_due_page = is_loaded_by(as_of) & ~is_late(reload_weeks)
    if week_shards is None:
        source_pages, unparsed_pages = _find_source_pages(lineage, pages, is_due_page)
    else:
        due_page_keys = pages.filter(is_due_page).select(*PAGE_KEY)
        source_pages = lineage.pick(
            pages,
            lineage.unmerged(due_page_keys).union(lineage.pages_behind(week_shards)),
        )
        unparsed_pages = lineage.pages_behind().join(
            source_pages, PAGE_KEY, "left_anti"
        )
    entries = validate_entries(PageBatch.of(source_pages).pages)
    # Cache only when repairing selected weeks, which takes an extra pass over the entries to find their shards.
    with nullcontext() if week_shards is None else cached(entries):
        source_lines = FULL_LEDGER.conform(entries.filter(is_valid_line())).withColumn(
            "shard", table.shard()
        )
        shards = (
            None
            if week_shards is None
            else [
                *week_shards,
                *table.shards_of(source_lines.filter(in_selected_weeks("date_from"))),
            ]
        )
        source_lines = (
            source_lines
            if shards is None
            else source_lines.filter(col("shard").isin(shards))
        )
        discrepancies = checkpoint(
            _faults(table, source_lines, table.salvage(shards), unparsed_pages)
        )

    should_repair = (
        in_selected_weeks("true_line.date_from")
        | in_selected_weeks("found.date_from")
        | (col("shard") != table.shard())
    )
    shard_stats = (
        discrepancies.groupBy("shard", "action", should_repair.alias("is_due"))
        .count()
        .collect()
    )
    unresolved_shards = {row.shard for row in shard_stats if not row.is_due}
    verified_shards = (
        {*table.shards(), *lineage.fed_shards()}
        if week_shards is None
        else set(week_shards)
    )
    unsealed_shards = verified_shards - unresolved_shards - set(table.sealed_shards())

    repair_log = repairs_journal(warehouse)
    if shards_to_rewrite := unsealed_shards | {
        row.shard for row in shard_stats if row.is_due
    }:
        _repair_shards(
            Warehouse(spark, output_dir, repair_log.last_run() + 1),
            discrepancies.filter(should_repair),
            sorted(shards_to_rewrite),
        )
        table.seal((shards_to_rewrite & verified_shards) - unresolved_shards)
    action_counts = sum(
        (Counter({row.action: row["count"]}) for row in shard_stats if row.is_due),
        Counter(),
    )
    logger.info(
        "Repaired %s: %s", table.path, dict(action_counts) or "every line is intact"
    )
    repair_log.append_row(
        as_of=as_of, **{action: action_counts[action] for action in ACTIONS}
    )

    actions = discrepancies.filter(should_repair).select(*_SHARDED_LINE_KEY, "action")
    lines = join_null_safe(
        table.salvage(shards).filter(in_selected_weeks("date_from")),
        actions,
        _SHARDED_LINE_KEY,
        "left",
    )
    return lines.select(
        *LEDGER_COLUMNS, coalesce("action", lit("intact")).alias("action")
    )


def repairs_journal(warehouse: Warehouse) -> RunLog:
    """Return the run log of restored, corrected and removed line counts for each repair."""
    columns = {"as_of": "date", **dict.fromkeys(ACTIONS, "bigint")}
    return RunLog(warehouse.spark, warehouse.path("repairs", FULL_LEDGER.name), columns)


def _find_source_pages(
    lineage: Lineage, pages: DataFrame, is_due: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the due or previously merged pages, and the keys of merged pages missing from the landing data.

    Due pages are selected with a filter to keep their bodies out of joins. A single aggregation over the page keys
    finds the rest.
    """
    is_due_flag = is_due.eqNullSafe(True)
    landed_keys = pages.select(
        *PAGE_KEY, is_due_flag.alias("is_wanted"), is_due_flag.alias("is_due")
    )
    merged_keys = lineage.pages_behind().withColumn("is_wanted", lit(True))
    page_flags = (
        union_all(landed_keys, merged_keys)
        .groupBy(*PAGE_KEY)
        .agg(
            bool_or("is_wanted").alias("is_wanted"), bool_and("is_due").alias("is_due")
        )
    )
    # `is_due` is false for a page that landed but is not due, and null for one missing from the landing data.
    remaining_keys = checkpoint(page_flags.filter("is_wanted AND is_due IS NOT TRUE"))
    not_due_keys, missing_keys = (
        remaining_keys.filter(condition).select(*PAGE_KEY)
        for condition in ("NOT is_due", "is_due IS NULL")
    )
    source_pages = pages.filter(is_due & all_not_null(*PAGE_KEY)).unionByName(
        lineage.pick(pages.filter(~is_due_flag), not_due_keys)
    )
    return source_pages, broadcast_if_small(missing_keys)


def _faults(
    table: Table, sent: DataFrame, stored: DataFrame, unparsed_pages: DataFrame
) -> DataFrame:
    """Return the expected row (`true_line`), stored row (`found`) and repair `action` for each mismatched key.

    A single aggregation both selects the latest version and pairs it with the stored row for comparison.
    """
    line = struct(*FULL_LEDGER.columns)
    flagged_lines = stored.join(
        unparsed_pages.withColumn("_unparsed", lit(True)), PAGE_KEY, "left"
    )
    is_trusted = col("_unparsed") & (col("shard") == table.shard())
    versions = union_all(
        sent.select(*_SHARDED_LINE_KEY, line.alias("version")),
        flagged_lines.select(
            *_SHARDED_LINE_KEY,
            when(is_trusted, line).alias("version"),
            line.alias("found"),
        ),
    )
    arrival_order = when(
        col("version").isNotNull(), struct(*(f"version.{name}" for name in ARRIVAL))
    )
    compared = versions.groupBy(*_SHARDED_LINE_KEY).agg(
        max_by("version", arrival_order).alias("true_line"),
        F.max("found").alias("found"),
        count("found").alias("copies"),
    )
    column_diffs_sql = ", ".join(
        f"if(true_line.{name} <=> found.{name}, NULL, '{name}')"
        for name in LEDGER_COLUMNS
    )
    action = (
        when(col("copies") == 0, "restored")
        .when(col("true_line").isNull(), "removed")
        .when((col("copies") > 1) | (col("differing") != ""), "corrected")
    )
    diff_df = compared.withColumn(
        "differing", expr(f"concat_ws(',', {column_diffs_sql})")
    )
    return diff_df.withColumn("action", action).filter(col("action").isNotNull())


def _repair_shards(
    warehouse: Warehouse, discrepancies: DataFrame, shards: list[str]
) -> None:
    table = warehouse.table(FULL_LEDGER)
    warehouse.set_aside(
        "ledger_repairs",
        discrepancies.select(*LINE_KEY, "action", "differing", "copies", "found"),
    )
    actual_lines, expected_lines = (
        discrepancies.filter(col(side).isNotNull()).select(f"{side}.*")
        for side in ("found", "true_line")
    )
    ledger_changes(warehouse).note(actual_lines, expected_lines)
    unchanged_lines = join_null_safe(
        table.salvage(shards),
        discrepancies.select(*_SHARDED_LINE_KEY),
        _SHARDED_LINE_KEY,
        "left_anti",
    )
    table.replace(unchanged_lines.drop("shard").unionByName(expected_lines), shards)
