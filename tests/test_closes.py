"""Tests for jobs that refresh derived tables: the weekly close, the daily close and the ad placement load."""

from dataclasses import replace
from datetime import datetime

import pytest

from stallbook.plans.ads.placements import ad_placement_load
from stallbook.plans.ledger import close
from stallbook.plans.ledger.close import CLOSED_SUMMARIES, ledger_weekly_close
from stallbook.plans.ledger.load import ledger_weekly_load, read_full_ledger
from stallbook.plans.profit.daily_close import pnl_daily_close
from stallbook.sinks.reports import Report
from stallbook.sinks.warehouse import Warehouse
from tests.helpers import (
    assert_matches_sql,
    list_data_files,
    parse_date,
    make_rows,
    page,
    power_cut,
    read_report_lines,
    read_rejects,
    format_rows,
    to_sorted_tuples,
)


def test_weekly_close_reads_only_changed_weeks_and_recovers_failed_summary(
    spark, inputs, tmp_path, monkeypatch
):
    columns = "realizationreport_id rrd_id date_from penalty"
    initial_rows = make_rows(
        columns,
        (1, 1, "2025-12-01", 1),
        (1001, 2, "2026-01-05", 2),
        (2001, 3, "2026-01-06", 4),
    )
    changed_rows = make_rows(columns, (1001, 2, "2026-01-19", 8), (1001, 4, None, 16))
    pages = [page(1, "ledger", initial_rows), page(2, "ledger", changed_rows)]
    ledger_weekly_close(
        spark, inputs(api_pages=pages[:1]), tmp_path, opened_on=parse_date("2026-01-28")
    )
    december_files = set(tmp_path.glob("tables/closed_*/shard=2025-12-01/part-*"))
    data_dir = inputs(api_pages=pages)
    ledger_weekly_load(spark, data_dir, tmp_path)

    read_calls = []
    monkeypatch.setattr(
        close,
        "read_full_ledger",
        lambda *args: read_calls.append(args[1:]) or read_full_ledger(*args),
    )
    with monkeypatch.context() as patch, pytest.raises(
        ExceptionGroup, match="penalties"
    ):
        penalties, *other_summaries = CLOSED_SUMMARIES
        patch.setattr(
            close,
            "CLOSED_SUMMARIES",
            [replace(penalties, build=power_cut), *other_summaries],
        )
        ledger_weekly_close(spark, data_dir, tmp_path)
    for _ in range(2):
        closed_df = ledger_weekly_close(spark, data_dir, tmp_path)
    assert (
        read_calls == [(["1", "2"],)] * 4
        and december_files
        and december_files < list_data_files(tmp_path / "tables")
    )
    assert format_rows(
        closed_df.filter("summary = 'penalties'"), "date_from", "penalty"
    ) == [
        "- 16.00",
        "2025-12-01 1.00",
        "2026-01-06 4.00",
        "2026-01-19 8.00",
    ]
    warehouse = Warehouse(spark, tmp_path)
    for summary in CLOSED_SUMMARIES:
        full_rebuild_df = summary.spec.conform(
            summary.build(read_full_ledger(warehouse))
        )
        assert to_sorted_tuples(
            warehouse.table(summary.spec).read()
        ) == to_sorted_tuples(full_rebuild_df)


def test_daily_close_restates_only_its_date_range_and_keeps_report_on_failure(
    spark, inputs, tmp_path, monkeypatch
):
    early = datetime(2025, 12, 29, 23, 59)
    late = datetime(2025, 12, 30)
    orders = [
        ("2025-12-28", early),
        ("2025-12-28", late),
        ("2025-12-29", early),
        ("2025-12-29", late),
    ]
    orders += [("2026-01-27", late), ("2026-01-27", datetime(2026, 1, 28))]
    data_dir = inputs(
        articles=[
            {
                "nm_id": 1,
                "account": "a",
                "local_vendor_code": "wild1",
                "subject_name": "Чай",
            }
        ],
        mp_orders=make_rows(
            "date loaded_at", *orders, article_id=1, price_with_disc=100
        ),
        cost_price=make_rows(
            "date",
            ("2025-12-28",),
            ("2025-12-29",),
            local_vendor_code="wild1",
            purchase_price=30,
        ),
        rate_sheet=[
            {
                "row_no": 1,
                "subject_name": "Чай",
                "date_from": "2025-01-01",
                "fbs_individual_conditions": 14,
            }
        ],
        advert_spend=[
            {
                "advert_id": 5,
                "date": "2025-12-29",
                "payment_type": "Счет",
                "upd_sum": 7.5,
            }
        ],
        advert_stat=make_rows(
            "article_id", (1,), (2,), (3,), campaign_id=5, date="2025-12-29"
        ),
    )
    columns = "row_no date order_count profit_by_ind_cond_orders profit_cond_sales_minus_adv_spend unpriced_rows as_of"
    expected = [
        "1 2025-12-28 1 50 0 0 2025-12-30",
        "2 2025-12-29 2 100 -3 0 2026-01-28",
        "3 2026-01-27 1 0 0 1 2026-01-28",
    ]
    assert (
        format_rows(pnl_daily_close(spark, data_dir, tmp_path), *columns.split())
        == expected
    )
    published_lines = read_report_lines(tmp_path / "reports")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Report, "_write", power_cut)
        pnl_daily_close(spark, data_dir, tmp_path)
    assert read_report_lines(tmp_path / "reports") == published_lines


def make_advert_stats(advert_id, spend, *apps) -> dict:
    days = [
        {"apps": [{"appType": app_type, "nms": make_rows("nmId views", *products)}]}
        for app_type, products in apps
    ]
    return {"advertId": advert_id, "sum": spend, "days": days}


def test_spend_is_allocated_by_views_and_resent_campaign_day_is_overwritten(
    spark, inputs, tmp_path
):
    initial_stats = [
        make_advert_stats(
            1, 12, (1, [(7, 1), (8, -5)]), (1, [(7, 1)]), (2**40, [("7", 4)])
        ),
        make_advert_stats(2, 3.5, (1, [(7, None), (8, 1.5)]), (2, [])),
        {"advertId": 3, "sum": "9", "days": {"apps": 5}},
        make_advert_stats(None, 9),
    ]
    pages = [
        page(
            1,
            "ad_stats",
            initial_stats,
            period_start="2026-01-25",
            load_date="2026-01-26",
        ),
        page(
            2,
            "ad_stats",
            [make_advert_stats(1, 9), make_advert_stats(1, 6, (2, [(9, 3)]))],
            period_start="2026-01-25",
        ),
        page(3, "ad_stats", [make_advert_stats(4, 1)]),
        page(4, "ad_stats", "null", period_start="2026-01-25"),
    ]
    data_dir = inputs(api_pages=pages)
    columns = ("advert_id", "app_type", "nm_id", "view_count", "spend")
    unchanged_rows = ["2 1 7 0 1.75", "2 1 8 0 1.75", "3 - - 0 0.0"]
    stored_df = ad_placement_load(spark, data_dir, tmp_path, parse_date("2026-01-26"))
    assert format_rows(stored_df, *columns) == [
        "1 - - 4 8.0",
        "1 1 7 2 4.0",
        "1 1 8 0 0.0",
        *unchanged_rows,
    ]
    for as_of in ("2026-01-28", "2026-01-26"):
        stored_df = ad_placement_load(spark, data_dir, tmp_path, parse_date(as_of))
        assert format_rows(stored_df, *columns) == ["1 2 9 3 6.0", *unchanged_rows]
    assert_matches_sql(stored_df, data_dir, "ad_placement_load")
    assert format_rows(
        read_rejects(spark, tmp_path, "ad_placement_pages"), "page_id", "state"
    ) == ["4 error"]
