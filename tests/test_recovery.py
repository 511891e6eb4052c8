"""Tests that incremental loads parse each page once and still recover lost data. All corruption is simulated."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from stallbook.plans.funnel import loads
from stallbook.plans.funnel.loads import funnel_monthly_load
from stallbook.plans.ledger import load
from stallbook.plans.ledger.load import FULL_LEDGER, ledger_backfill, ledger_weekly_load
from stallbook.plans.ledger.repair import repair_ledger, repairs_journal
from stallbook.sinks.lineage import Lineage
from stallbook.sinks.warehouse import Warehouse
from tests.helpers import (
    list_data_files,
    parse_date,
    make_rows,
    page,
    power_cut,
    read_rejects,
    format_rows,
    to_sorted_tuples,
    track_parsed_pages,
)
from tests.test_funnel import make_month_page

LINE_COLUMNS = "realizationreport_id rrd_id date_from penalty"
WEEK = {"period_start": "2026-01-19"}

# Reports 1, 1001 and 2001 map to shards 0, 1 and 2. Page 3 corrects a line from page 1, and page 5 arrives late.
PAGES = [
    page(
        1,
        "ledger",
        make_rows(
            LINE_COLUMNS,
            (1, 1, "2026-01-05", 10),
            (1, 2, "2026-01-12", 20),
            (1, "x", None, 9),
        ),
        **WEEK,
    ),
    page(2, "ledger", make_rows(LINE_COLUMNS, (1001, 3, "2026-01-12", 30)), **WEEK),
    page(3, "ledger", make_rows(LINE_COLUMNS, (1, 1, "2026-01-05", 11)), **WEEK),
    page(4, "ledger", make_rows(LINE_COLUMNS, (2001, 4, "2026-01-19", 40)), **WEEK),
    page(
        5,
        "ledger",
        make_rows(LINE_COLUMNS, (1, 5, "2026-01-05", 50)),
        period_end="2026-01-11",
        **WEEK,
    ),
    page(6, "ledger", "[{", **WEEK),
]


@pytest.fixture
def data_dir(inputs):
    return inputs(api_pages=PAGES)


@pytest.fixture
def ledger(spark, data_dir, tmp_path):
    ledger_weekly_load(spark, data_dir, tmp_path)
    return Warehouse(spark, tmp_path).table(FULL_LEDGER)


def simulate_folder_loss(folder: str | Path, tmp_path: Path) -> None:
    Path(folder).rename(tmp_path / f"lost-{Path(folder).name}")


def truncate_data_files(folder: str) -> None:
    for file in list_data_files(folder):
        file.write_bytes(file.read_bytes()[:100])


def test_missing_and_corrupt_shards_are_rebuilt_from_only_their_source_pages(
    spark, data_dir, ledger, tmp_path, monkeypatch
):
    original_rows = to_sorted_tuples(ledger.read())
    untouched_files = list_data_files(ledger.folder("2"))
    simulate_folder_loss(ledger.folder("0"), tmp_path)
    truncate_data_files(ledger.folder("1"))
    parsed_page_ids = track_parsed_pages(monkeypatch, load, "ledger_entries")
    for _ in range(2):
        ledger_weekly_load(
            spark, data_dir, tmp_path, landed_since=parse_date("2026-01-29")
        )
        assert to_sorted_tuples(ledger.read()) == original_rows and parsed_page_ids == [
            1,
            2,
            3,
        ]
    assert list_data_files(ledger.folder("2")) == untouched_files


def test_backfill_reprocesses_pages_and_late_arriving_lines_are_recoverable(
    spark, data_dir, ledger, tmp_path
):
    ledger.overwrite_shards(ledger.read(["1"]).withColumn("penalty", lit(0)))
    ledger.seal(["1"])
    expected = ["11.00", "20.00", "30.00", "40.00", "50.00"]
    assert (
        format_rows(ledger_backfill(spark, data_dir, tmp_path), "penalty") == expected
    )
    simulate_folder_loss(ledger.path, tmp_path)
    assert (
        format_rows(ledger_weekly_load(spark, data_dir, tmp_path), "penalty")
        == expected
    )


def test_corrupt_shard_with_missing_source_pages_fails_load_until_repaired(
    spark, inputs, ledger, tmp_path
):
    ledger.overwrite_shards(ledger.read(["0"]).filter("rrd_id = 1"))
    purged_dir = inputs(
        api_pages=[api_page for api_page in PAGES if api_page["page_id"] != 3]
    )
    with pytest.raises(ExceptionGroup) as exc_info:
        ledger_weekly_load(spark, purged_dir, tmp_path)
    assert exc_info.group_contains(RuntimeError, match="1 of their pages gone")
    repaired_df = repair_ledger(spark, purged_dir, tmp_path).filter(
        "realizationreport_id = 1"
    )
    assert format_rows(repaired_df, "penalty", "action") == [
        "11.00 intact",
        "20.00 restored",
    ]
    assert ledger_weekly_load(spark, purged_dir, tmp_path).count() == 4


def test_repair_fixes_all_corruption_types_and_is_idempotent(
    spark, data_dir, ledger, tmp_path
):
    original_rows = to_sorted_tuples(ledger.read())
    untouched_files = list_data_files(ledger.folder("2"))
    altered_df = ledger.read(["0"]).withColumn("kiz", expr("if(rrd_id = 1, '', NULL)"))
    duplicate_df = altered_df.filter("rrd_id = 2")
    ledger.overwrite_shards(
        altered_df.union(duplicate_df).union(duplicate_df.withColumn("rrd_id", lit(99)))
    )
    truncate_data_files(ledger.folder("1"))
    ledger.seal(["0", "1"])

    repaired_df = repair_ledger(spark, data_dir, tmp_path)
    assert format_rows(repaired_df, "rrd_id", "action") == [
        "1 corrected",
        "2 corrected",
        "3 restored",
        "4 intact",
    ]
    assert (
        to_sorted_tuples(ledger.read()) == original_rows
        and list_data_files(ledger.folder("2")) == untouched_files
    )

    files = list_data_files(ledger.path)
    assert (
        format_rows(repair_ledger(spark, data_dir, tmp_path), "action")
        == ["intact"] * 4
    )
    assert list_data_files(ledger.path) == files
    journal_df = repairs_journal(Warehouse(spark, tmp_path)).read()
    assert format_rows(journal_df, "run_no", "restored", "corrected", "removed") == [
        "1 1 2 1",
        "2 0 0 0",
    ]
    corrections_df = read_rejects(spark, tmp_path, "ledger_repairs").filter(
        "action = 'corrected'"
    )
    assert to_sorted_tuples(corrections_df, "rrd_id", "differing", "copies") == [
        (1, "kiz", 1),
        (2, "", 2),
    ]


def test_partial_repair_defers_other_weeks_to_next_load(
    spark, data_dir, ledger, tmp_path, monkeypatch
):
    ledger.overwrite_shards(ledger.read().withColumn("penalty", lit(0)))
    parsed_page_ids = track_parsed_pages(monkeypatch, load, "ledger_entries")
    repaired_df = repair_ledger(
        spark, data_dir, tmp_path, weeks=[parse_date("2026-01-14")]
    )
    assert format_rows(repaired_df, "rrd_id", "action") == [
        "2 corrected",
        "3 corrected",
    ] and parsed_page_ids == [1, 2, 3]
    assert format_rows(ledger.read(), "rrd_id", "penalty") == [
        "1 0.00",
        "2 20.00",
        "3 30.00",
        "4 0.00",
    ]
    assert format_rows(ledger_weekly_load(spark, data_dir, tmp_path), "penalty") == [
        "11.00",
        "20.00",
        "30.00",
        "40.00",
    ]


def test_monthly_funnel_reparses_pages_only_after_crash_or_data_loss(
    spark, inputs, tmp_path, monkeypatch
):
    pages = [
        make_month_page(3, (7, "2026-01-27", 30)),
        make_month_page(2, (7, "2025-12-31", 20)),
    ]
    parsed_page_ids = track_parsed_pages(monkeypatch, loads, "monthly_entries")

    def run_load() -> list[int]:
        parsed_page_ids.clear()
        assert format_rows(
            funnel_monthly_load(spark, inputs(api_pages=pages), tmp_path), "orders_sum"
        ) == ["20", "30"]
        return parsed_page_ids

    assert run_load() == [2, 3] and run_load() == []
    pages.append(make_month_page(1, (7, "2026-01-27", 10)))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Lineage, "record", power_cut)
        run_load()
    assert parsed_page_ids == [1] and run_load() == [1, 3]
    simulate_folder_loss(tmp_path / "tables/funnel_month/shard=2025-12-01", tmp_path)
    assert run_load() == [2] and run_load() == []
