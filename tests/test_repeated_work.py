"""Tests that jobs avoid redundant computation and scans. All pages, records and failures are synthetic."""

import pytest
from pyspark.sql import DataFrame

from stallbook.plans.funnel.loads import funnel_monthly_load
from stallbook.plans.ledger import load, repair
from stallbook.plans.ledger.load import FULL_LEDGER, ledger_backfill, ledger_weekly_load
from stallbook.plans.ledger.repair import repair_ledger
from stallbook.plans.operations.nightly import nightly_run
from stallbook.sinks.loading import COUNTS, totals_journal
from stallbook.sinks.tables import Table
from stallbook.sinks.warehouse import Warehouse
from tests.helpers import (
    funnel_record,
    make_rows,
    page,
    plan_of,
    power_cut,
    format_rows,
    track_parsed_pages,
)
from tests.test_funnel import make_month_page

LINE_COLUMNS = "realizationreport_id rrd_id penalty"


def get_cache_materialization_flags(df: DataFrame) -> list[bool]:
    """Return whether each cached relation in the DataFrame's plan is fully materialized."""
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    caches = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "InMemoryRelation"
    )
    return [cache.cacheBuilder().isCachedColumnBuffersLoaded() for cache in caches]


def test_load_materializes_cache_before_writing_table(
    spark, inputs, tmp_path, monkeypatch
):
    pages = [
        page(
            1,
            "ledger",
            make_rows(
                LINE_COLUMNS, (1, 1, 10), (1, 1, 11), (None, None, 12), (1, "x", 13)
            ),
        ),
        page(2, "ledger", None),
        make_month_page(
            3, (7, "2026-01-27", 30), (7, "2026-01-27", 31), (None, "2026-01-27", 32)
        ),
    ]
    records = [
        funnel_record(1, 7, "2026-01-27"),
        funnel_record(1, 7, "2026-01-27"),
        funnel_record(2, None, None),
    ]
    cache_flags, original_merge = {}, Table.merge

    def spy_merge(table: Table, df: DataFrame, *args) -> None:
        cache_flags[table.spec.name] = get_cache_materialization_flags(df)
        original_merge(table, df, *args)

    monkeypatch.setattr(Table, "merge", spy_merge)
    jobs = ["funnel_daily_load", "funnel_monthly_load", "ledger_weekly_load"]
    outcomes_df = nightly_run(
        spark, inputs(api_pages=pages, funnel_records=records), tmp_path, jobs=jobs
    )
    assert format_rows(outcomes_df, "job", "row_count") == [
        f"{job} {count}" for job, count in zip(jobs, (1, 1, 2))
    ]
    assert cache_flags == {
        "funnel_daily": [True],
        "funnel_month": [True],
        "fin_reports_full": [True],
    }


def test_first_write_failure_does_not_block_other_writes(
    spark, inputs, tmp_path, monkeypatch
):
    monkeypatch.setattr("stallbook.sinks.loading.Load.take_pages", power_cut)
    with pytest.raises(ExceptionGroup, match="Failed: pages"):
        ledger_weekly_load(
            spark,
            inputs(api_pages=[page(1, "ledger", make_rows(LINE_COLUMNS, (1, 1, 10)))]),
            tmp_path,
        )
    assert format_rows(
        Warehouse(spark, tmp_path).table(FULL_LEDGER).read(), "penalty"
    ) == ["10.00"]


def test_full_repair_scans_due_pages_once_without_joining_bodies(
    spark, inputs, tmp_path, monkeypatch
):
    plans, original_faults = [], repair._faults

    def spy_faults(
        table: Table, source_df: DataFrame, stored_df: DataFrame, unparsed_df: DataFrame
    ) -> DataFrame:
        plans.extend(map(plan_of, (source_df, unparsed_df)))
        return original_faults(table, source_df, stored_df, unparsed_df)

    monkeypatch.setattr(repair, "_faults", spy_faults)
    data_dir = inputs(
        api_pages=[page(1, "ledger", make_rows(LINE_COLUMNS, (1, 1, 10)))]
    )
    assert format_rows(
        repair_ledger(spark, data_dir, tmp_path), "penalty", "action"
    ) == ["10.00 restored"]
    source_plan, unparsed_plan = plans
    assert (
        source_plan.count("FileScan") == 2
        and "Join" not in source_plan
        and "FileScan" not in unparsed_plan
    )


def test_full_repair_distinguishes_due_late_missing_and_irregular_pages(
    spark, inputs, tmp_path, monkeypatch
):
    def make_ledger_page(page_id: int | None, rrd_id: int, **columns) -> dict:
        return page(
            page_id,
            "ledger",
            make_rows(LINE_COLUMNS, (1, rrd_id, 10)),
            period_start="2026-01-05",
            **columns,
        )

    late = {"period_end": "2026-01-11"}
    merged = [
        make_ledger_page(1, 1),
        make_ledger_page(2, 2, **late),
        make_ledger_page(3, 3, load_date=None),
    ]
    ledger_backfill(
        spark, inputs(api_pages=[*merged, make_ledger_page(4, 4)]), tmp_path
    )
    never_due = [
        make_ledger_page(5, 5, **late),
        make_ledger_page(6, 6, load_date="2026-01-29"),
        make_ledger_page(None, 7),
    ]
    duplicate_ids = [
        make_ledger_page(8, 8),
        make_ledger_page(8, 8),
        make_ledger_page(9, 9),
        make_ledger_page(9, 10, **late),
    ]
    resends = [make_ledger_page(4, 11), make_ledger_page(1, 12, **late)]
    data_dir = inputs(
        api_pages=[*merged, *never_due, *duplicate_ids], ledger_resends=resends
    )

    parsed_page_ids = track_parsed_pages(monkeypatch, load, "ledger_entries")
    actions = format_rows(repair_ledger(spark, data_dir, tmp_path), "rrd_id", "action")
    assert actions == [
        *(f"{line} intact" for line in (1, 2, 3, 4)),
        *(f"{line} restored" for line in (8, 9, 10, 11)),
    ]
    assert parsed_page_ids == [1, 2, 3, 4, 8, 8, 9, 9]


def test_monthly_snapshots_are_reranked_only_against_stored_rows(
    spark, inputs, tmp_path, monkeypatch
):
    window_counts = []
    original_overwrite = Table.overwrite_shards

    def spy_overwrite(table: Table, df: DataFrame, *args) -> None:
        window_counts.append(
            df._jdf.queryExecution().analyzed().toString().count("Window [row_number()")
        )
        original_overwrite(table, df, *args)

    monkeypatch.setattr(Table, "overwrite_shards", spy_overwrite)
    newer = make_month_page(
        5,
        (7, "2026-01-27", 50),
        (7, "2026-01-27", 51),
        (None, "2026-01-27", 52),
        (7, None, 53),
    )
    older = make_month_page(1, (7, "2026-01-27", 10), (8, "2026-01-27", 11))
    for pages, expected in (
        ([newer, newer, make_month_page(6)], ["7 51"]),
        ([newer, older], ["7 51", "8 11"]),
    ):
        assert (
            format_rows(
                funnel_monthly_load(spark, inputs(api_pages=pages), tmp_path),
                "nm_id",
                "orders_sum",
            )
            == expected
        )
    totals_df = totals_journal(Warehouse(spark, tmp_path), "funnel_monthly_load").read()
    assert format_rows(totals_df, "run_no", *COUNTS) == [
        "1 0 8 0 4 3 1",
        "2 0 2 0 0 1 1",
    ]
    assert window_counts == [1, 2]
