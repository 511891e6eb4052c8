"""Tests for the physical plan properties that jobs need to scale to 1000x the data volume."""

import re

import pytest

from stallbook.defaults import AS_OF
from stallbook.functions.periods import trailing_days
from stallbook.jobs import JOBS
from stallbook.plans.profit.books import PnlInputs
from stallbook.plans.profit.flat_rate import flat_rate_pnl
from tests.helpers import plan_of


def test_funnel_applies_filter_pushdown_column_pruning_and_group_limit_before_shuffle(
    spark, sample_dir
):
    report_df = JOBS["stock_cover"](spark, sample_dir)
    formatted_plan = plan_of(report_df, "formatted")
    assert (
        "GreaterThanOrEqual(statistic.selected.period.end,2025-12-31)" in formatted_plan
    )
    assert "title" not in re.search("ReadSchema: .*", formatted_plan)[0]
    assert re.search("WindowGroupLimit .* Partial", plan_of(report_df))


@pytest.mark.parametrize(
    "name",
    [
        "supply_lookup",
        "funnel_month_reconciliation",
        "ledger_corrections",
        "vat_due_by_month",
    ],
)
def test_feed_filter_is_pushed_down_and_json_is_parsed_in_one_plan_node(
    spark, sample_dir, name
):
    report_df = JOBS[name](spark, sample_dir)
    assert "EqualTo(feed," in plan_of(report_df, "formatted")
    assert sum("from_json" in line for line in plan_of(report_df).splitlines()) == 1


@pytest.mark.parametrize("name", ["order_lifecycle", "ledger_sales_reconciliation"])
def test_order_lines_from_multiple_tables_are_combined_in_one_shuffle(
    spark, sample_dir, name
):
    assert plan_of(JOBS[name](spark, sample_dir)).count("Exchange") == 1


def test_pnl_plan_size_is_independent_of_period_length(spark, sample_dir):
    plans = [
        plan_of(
            flat_rate_pnl(PnlInputs(spark, sample_dir, trailing_days(AS_OF, days))),
            "formatted",
        )
        for days in (1, 365)
    ]
    assert len(plans[0].splitlines()) == len(plans[1].splitlines())
    dated_scans = [
        scan
        for scan in re.findall(r"PushedFilters: .*\nReadSchema: .*", plans[0])
        if ":date" in scan
    ]
    assert dated_scans and all("GreaterThanOrEqual" in scan for scan in dated_scans)
