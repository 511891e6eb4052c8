"""Tests for which records the ledger load stores, rejects or skips, and for the downstream weekly close."""

import pytest

from stallbook.plans.ledger import load
from stallbook.plans.ledger.close import ledger_weekly_close
from stallbook.plans.ledger.load import ledger_backfill, ledger_weekly_load
from stallbook.sinks import lineage
from tests.helpers import (
    list_data_files,
    make_rows,
    page,
    plan_of,
    read_rejects,
    format_rows,
)


def test_json_like_strings_are_preserved_and_nested_values_become_null(spark, inputs):
    values = ["[123]", "{}", [123], {}, 2.0, 2.5, 7, True]
    lines = make_rows("rrd_id bonus_type_name", *enumerate(values))
    stored_df = ledger_weekly_load(spark, inputs(api_pages=[page(1, "ledger", lines)]))
    expected = ["0 [123]", "1 {}", "2 -", "3 -", "4 2.0", "5 2.5", "6 7", "7 true"]
    assert format_rows(stored_df, "rrd_id", "bonus_type_name") == expected


def test_valid_line_filter_does_not_cast_non_key_fields_twice(spark, inputs, configure):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    values = [-1.005, 900, 1e-7, "12,5", "1e2", 1e30, True, [1], "", None]
    data_dir = inputs(
        api_pages=[
            page(1, "ledger", make_rows("rrd_id payment_schedule", *enumerate(values)))
        ]
    )
    valid_df = load.validate_entries(load.ledger_pages(spark, data_dir)).filter(
        load.is_valid_line()
    )
    assert plan_of(valid_df).count("as decimal(10,2)") == 1
    assert format_rows(valid_df, "rrd_id", "payment_schedule") == [
        "0 -1.01",
        "1 900.00",
        "2 0.00",
        "3 12.50",
        "4 -",
        "5 -",
        "6 -",
        "7 -",
        "8 -",
        "9 -",
    ]
    parse_errors_df = valid_df.selectExpr("rrd_id", "inline(unreadable)")
    assert format_rows(parse_errors_df, "rrd_id", "text") == [
        "4 1e2",
        "5 1.0E30",
        "6 true",
        "7 [1]",
    ]


def test_batch_partition_count_rounds_up_to_multiple_of_core_count(spark, monkeypatch):
    monkeypatch.setattr(lineage, "BODY_BYTES_PER_TASK", 10)
    cores = spark.sparkContext.defaultParallelism
    pages_df = spark.range(2 * cores + 1).selectExpr(
        "id AS page_id", "repeat(' ', 10) AS body"
    )
    assert lineage.PageBatch.of(pages_df).pages.rdd.getNumPartitions() == 3 * cores


def test_lines_with_invalid_key_or_account_are_rejected(spark, inputs, tmp_path):
    invalid_lines = make_rows(
        "realizationreport_id rrd_id penalty",
        (3 * 10**9, 1, 10),
        (3 * 10**9 + 1, 1, 20),
        ("5", "x", 30),
    )
    valid_line = {"realizationreport_id": "5", "rrd_id": "6", "penalty": 40}
    pages = [
        page(1, "ledger", [*invalid_lines, valid_line]),
        page(2, "ledger", [{**valid_line, "penalty": 50}], account="a" * 51),
    ]
    assert format_rows(
        ledger_weekly_load(spark, inputs(api_pages=pages), tmp_path),
        "rrd_id",
        "penalty",
    ) == ["6 40.00"]
    assert format_rows(
        read_rejects(spark, tmp_path, "ledger_lines"), "penalty", "problem"
    ) == [
        "10.00 realizationreport_id",
        "20.00 realizationreport_id",
        "30.00 rrd_id",
        "50.00 account",
    ]


def test_late_arriving_page_is_reported_until_backfilled(spark, inputs, tmp_path):
    pages = [
        page(
            page_id,
            "ledger",
            [{"rrd_id": page_id}],
            period_start="2026-01-05",
            period_end=period_end,
        )
        for page_id, period_end in enumerate(["2026-01-15", "2026-01-14"])
    ]
    data_dir = inputs(ledger_resends=pages)
    assert format_rows(ledger_weekly_load(spark, data_dir, tmp_path), "rrd_id") == ["0"]
    assert format_rows(
        read_rejects(spark, tmp_path, "late_ledger_pages"), "page_id"
    ) == ["1"]
    ledger_backfill(spark, data_dir, tmp_path)
    assert format_rows(ledger_weekly_load(spark, data_dir, tmp_path), "rrd_id") == [
        "0",
        "1",
    ]
    assert format_rows(read_rejects(spark, tmp_path, "late_ledger_pages")) == []


def test_rerun_parses_only_new_pages_and_skips_rewrite_when_unchanged(
    spark, inputs, tmp_path, monkeypatch
):
    pages = [page(page_id, "ledger", [{"rrd_id": page_id}]) for page_id in (1, 3, 2)]
    ledger_weekly_load(spark, inputs(api_pages=pages[:2]), tmp_path)
    files_before = list_data_files(tmp_path / "tables")
    parsed_page_ids = []
    original_parse = load.ledger_entries
    monkeypatch.setattr(
        load,
        "ledger_entries",
        lambda df: parsed_page_ids.extend(format_rows(df, "page_id"))
        or original_parse(df),
    )

    ledger_weekly_load(spark, inputs(api_pages=pages[:2]), tmp_path)
    assert list_data_files(tmp_path / "tables") == files_before
    assert ledger_weekly_load(
        spark, inputs(api_pages=pages), tmp_path
    ).count() == 3 and parsed_page_ids == ["2"]


@pytest.mark.parametrize("resent_as", [1, 2])
def test_weekly_close_removes_resent_line_from_its_previous_group(
    spark, inputs, tmp_path, resent_as
):
    initial_lines = make_rows(
        "rrd_id bonus_type_name penalty",
        (1, "брак", 100),
        (2, "брак", 5),
        date_from="2026-01-13",
    )
    resent_lines = make_rows(
        "rrd_id bonus_type_name penalty deduction",
        (1, "кредит", 0, 30),
        (2, "срок", 7, 0),
    )
    data_dir = inputs(
        api_pages=[page(1, "ledger", initial_lines, load_date="2026-01-19")],
        ledger_resends=[
            page(
                resent_as,
                "ledger",
                [{**line, "date_from": "2026-01-20"} for line in resent_lines],
            )
        ],
    )
    closed_df = ledger_weekly_close(spark, data_dir, tmp_path)
    assert format_rows(
        closed_df,
        "summary",
        "date_from",
        "bonus_type_name",
        "is_loan",
        "penalty",
        "deduction",
        "credit",
    ) == [
        "deductions 2026-01-20 кредит True - 30.00 -",
        "penalties 2026-01-20 срок - 7.00 - -",
        "weekly 2026-01-19 - - 7.00 30.00 30.00",
    ]
    assert not (tmp_path / "tables/penalties_summary").exists()
