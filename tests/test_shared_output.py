"""Tests for jobs that share an output directory."""

from pathlib import Path

import pytest

from stallbook.plans.ads.campaigns import campaign_registry
from stallbook.plans.catalog.unit_sheet import unit_sheet_column_patch, vat_enrichment
from stallbook.plans.funnel.loads import funnel_monthly_load
from stallbook.plans.funnel.reports import funnel_year_to_date
from stallbook.plans.operations.nightly import nightly_run
from stallbook.plans.profit.exports import (
    Model,
    pnl_export,
    pnl_history_append,
    pnl_models_publish,
)
from stallbook.plans.profit.mart import pnl_from_mart
from tests.helpers import (
    list_data_files,
    parse_date,
    funnel_record,
    make_rows,
    page,
    format_rows,
)


@pytest.mark.parametrize("report", [pnl_export, pnl_history_append])
def test_stored_profit_takes_precedence_over_changed_or_deleted_source_rows(
    spark, inputs, tmp_path, report
):
    def write_mart(*rows):
        return inputs(
            product_days=make_rows("account orders_sum_rub", *rows, date="2026-01-27")
        )

    pnl_from_mart(spark, write_mart(("A", 10), ("B", 20)), tmp_path)
    files = list_data_files(tmp_path / "tables")
    published_df = report(spark, write_mart(("A", 99), ("C", 30)), tmp_path)
    assert format_rows(published_df, "row_no", "account", "orders_sum") == [
        "1 A 10",
        "2 B 20",
        "3 C 30",
    ]
    assert list_data_files(tmp_path / "tables") == files


def test_each_model_is_published_from_its_own_table(spark, inputs, empty_dir, tmp_path):
    days = ["2025-11-30", "2025-12-01"]
    data_dir = inputs(
        funnel_records=[
            funnel_record(n, 1, day, account="007", orderSum=100)
            for n, day in enumerate(days)
        ],
        mp_orders=make_rows("date", *zip(days), article_id=1),
    )
    columns = "model", "row_no", "account", "date", "orders_sum", "revenue"
    expected = [
        "category 1 0 2025-12-01 - 0",
        "effective 1 0 2025-12-01 - 0",
        "flat 1 007 2025-12-01 100 -",
    ]
    assert (
        format_rows(pnl_models_publish(spark, data_dir, tmp_path), *columns) == expected
    )
    files = list_data_files(tmp_path / "tables")
    assert (
        format_rows(
            pnl_models_publish(spark, "nowhere", tmp_path, publish_only=True), *columns
        )
        == expected
    )
    assert format_rows(
        pnl_export(spark, empty_dir, tmp_path, model=Model.FLAT),
        "account",
        "orders_sum",
    ) == ["007 100"]
    assert list_data_files(tmp_path / "tables") == files


def test_backdated_report_does_not_modify_monthly_funnel(spark, inputs, tmp_path):
    def make_snapshot(page_id: int, load_date: str, orders_sum: int) -> dict:
        selected = {
            "period": {"start": "2026-01-01", "end": "2026-01-09"},
            "orderSum": orders_sum,
        }
        product = {"product": {"nmId": 1}, "statistic": {"selected": selected}}
        return page(
            page_id,
            "funnel_month",
            {"data": {"products": [product]}},
            load_date=load_date,
        )

    data_dir = inputs(
        api_pages=[
            make_snapshot(1, "2026-01-10", 10),
            make_snapshot(2, "2026-01-20", 99),
        ]
    )
    assert format_rows(
        funnel_year_to_date(spark, data_dir, tmp_path, parse_date("2026-01-15")),
        "orders_sum",
    ) == ["10"]
    assert not (tmp_path / "tables").exists()
    funnel_monthly_load(spark, data_dir, tmp_path)
    files = list_data_files(tmp_path / "tables")
    assert format_rows(
        funnel_year_to_date(spark, data_dir, tmp_path, parse_date("2026-01-15")),
        "orders_sum",
    ) == ["99"]
    assert list_data_files(tmp_path / "tables") == files


@pytest.mark.parametrize(
    "jobs",
    [
        (vat_enrichment, unit_sheet_column_patch),
        (unit_sheet_column_patch, vat_enrichment),
    ],
)
def test_sheet_patches_accumulate_and_reset_on_new_upload(
    spark, inputs, tmp_path, jobs
):
    card = {"nmID": 1, "characteristics": [{"name": "Ставка НДС", "value": ["20"]}]}
    data_dir = inputs(
        unit_sheet=[{"row_no": 2, "article": "1", "price": "old", "vat": "old"}],
        api_pages=[page(1, "cards", {"cards": [card]})],
        articles=[{"nm_id": 1}],
        mp_orders=[{"article_id": 1, "date": "2026-01-27", "price_with_disc": 5}],
    )
    jobs[0](spark, data_dir, tmp_path)
    assert format_rows(jobs[1](spark, data_dir, tmp_path), "price", "vat") == [
        "5,00 20"
    ]
    assert format_rows(
        jobs[0](spark, inputs(unit_sheet=[{"row_no": 3}]), tmp_path), "row_no"
    ) == ["3"]


def test_failed_ledger_load_does_not_block_payout(spark, inputs, tmp_path):
    data_dir = inputs()
    # Simulate a corrupt input file.
    (Path(data_dir) / "api_pages.parquet").write_bytes(b"not a table")
    jobs = [
        "ledger_summaries_refresh",
        "ledger_weekly_close",
        "ledger_weekly_load",
        "payout_by_account",
    ]
    with pytest.raises(ExceptionGroup):
        nightly_run(spark, data_dir, tmp_path, jobs=jobs)
    assert format_rows(spark.read.parquet(f"{tmp_path}/journal"), "job", "status") == [
        f"{job} {status}"
        for job, status in zip(jobs, ["done", "failed", "failed", "done"])
    ]


def test_rollup_can_be_limited_to_stored_daily_funnel(spark, inputs):
    data_dir = inputs(
        funnel_records=[
            funnel_record(1, 1, "2026-01-27"),
            funnel_record(2, 1, "2025-11-03"),
        ]
    )
    for from_stored_funnel, month_count in ((False, 2), (True, 1)):
        jobs = ["funnel_daily_load", "funnel_family_rollup"]
        outcomes_df = nightly_run(
            spark, data_dir, jobs=jobs, from_stored_funnel=from_stored_funnel
        )
        assert format_rows(outcomes_df) == [
            "funnel_daily_load done 1",
            f"funnel_family_rollup done {month_count}",
        ]


def test_campaign_registry_is_append_only(spark, inputs, tmp_path):
    def register(*campaigns):
        pages = [
            page(
                1, "campaigns_unified", make_rows("advertId nmId", *campaigns, status=9)
            )
        ]
        return format_rows(
            campaign_registry(spark, inputs(api_pages=pages), tmp_path),
            "advert_id",
            "nm_id",
        )

    register((1, 10))
    files = list_data_files(tmp_path / "tables")
    assert register((1, 11), (2, 20)) == ["1 10", "2 20"] and files < list_data_files(
        tmp_path / "tables"
    )
