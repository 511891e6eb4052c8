"""Tests for the row count metrics that load jobs report."""

import pytest

from stallbook.plans.ads.campaigns import campaign_registry
from stallbook.plans.funnel.loads import funnel_daily_load
from stallbook.plans.ledger.load import ledger_weekly_load
from stallbook.plans.operations.nightly import nightly_run
from stallbook.plans.profit.rates import rate_card_load
from stallbook.sinks.loading import COUNTS, totals_journal
from stallbook.sinks.tables import Table
from stallbook.sinks.warehouse import Warehouse
from tests.helpers import funnel_record, make_rows, page, power_cut, format_rows


@pytest.fixture
def journal(spark, tmp_path):
    """Read a job's metrics per run: status, bad pages, and rows read, skipped, rejected, superseded and saved."""
    return lambda job: format_rows(
        totals_journal(Warehouse(spark, tmp_path), job).read(),
        "run_no",
        "status",
        *COUNTS
    )


def test_funnel_records_count_in_first_matching_category_in_nested_and_direct_runs(
    spark, inputs, tmp_path, journal
):
    records = [
        funnel_record(1, 7, "2026-01-27", loaded="2026-01-29"),
        funnel_record(2, None, "2025-11-03"),
        funnel_record(3, 7, None, loaded="2025-11-03"),
        funnel_record(4, 7, "2026-01-27", product={"title": "x" * 256}, orderSum=9),
        funnel_record(5, 7, "2026-01-27"),
        funnel_record(6, 7, "2026-01-26"),
        funnel_record(7, 8, "2026-01-27"),
    ]
    data_dir = inputs(funnel_records=records)
    nightly_run(spark, data_dir, tmp_path, jobs=["funnel_daily_load"])
    assert funnel_daily_load(spark, data_dir, tmp_path, days=1).count() == 2
    assert journal("funnel_daily_load") == ["1 done 0 6 1 2 1 2", "2 done 0 6 2 2 1 1"]


def test_line_outranked_by_stored_row_counts_as_superseded_not_saved(
    spark, inputs, tmp_path, journal
):
    newer = page(9, "ledger", make_rows("rrd_id", (1,), (2,), (2,)))
    older = page(1, "ledger", make_rows("rrd_id", (1,), (3,), ("x",)))
    for pages in ([newer], [newer, older, page(2, "ledger", "")], [newer]):
        ledger_weekly_load(spark, inputs(api_pages=pages), tmp_path)
    assert journal("ledger_weekly_load") == [
        "1 done 0 3 0 0 1 2",
        "2 done 1 3 0 1 1 1",
        "3 done 0 0 0 0 0 0",
    ]


def test_registry_saves_no_rows_when_all_campaigns_exist(
    spark, inputs, tmp_path, journal
):
    campaigns = make_rows(
        "advertId status", (1, 9), (1, 9), (2, None), (None, 4), (None, 9)
    )
    for _ in range(2):
        campaign_registry(
            spark, inputs(api_pages=[page(1, "campaigns_unified", campaigns)]), tmp_path
        )
    assert journal("campaign_registry") == ["1 done 0 5 2 1 1 1", "2 done 0 5 2 1 2 0"]


def test_failed_write_reports_zero_saved_rows(
    spark, inputs, tmp_path, journal, monkeypatch
):
    categories = enumerate(["Чай", "я" * 256, "я" * 256])
    rates = make_rows(
        "row_no subject_name", *categories, upload_no=1, date_from="2026-01-01"
    )
    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(Table, "overwrite_shards", power_cut)
        rate_card_load(spark, inputs(rate_sheet=rates), tmp_path)
    rate_card_load(spark, inputs(rate_sheet=rates), tmp_path)
    assert journal("rate_card_load") == ["1 failed 0 3 0 2 - 0", "2 done 0 3 0 2 0 1"]
