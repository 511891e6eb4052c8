import bisect
import re
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, raise_error

from stallbook.defaults import AS_OF
from stallbook.plans.ledger import estimates, summaries
from stallbook.plans.ledger.audits import ledger_overflow_audit, ledger_schema_drift
from stallbook.plans.ledger.fields import LEDGER_COLUMNS, LINE_KEY, SOURCE_FIELDS
from stallbook.plans.ledger.load import ledger_backfill, ledger_weekly_load
from stallbook.plans.ledger.payout import payout_by_account, payout_total
from stallbook.plans.ledger.statements import overhead_allocation
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources import feeds
from stallbook.sources.inputs import read_input
from stallbook.streaming.upserts import stream_ledger_ingest
from tests.helpers import (
    JsonNumber,
    assert_matches_sql,
    assert_same_rows,
    parse_date,
    connect_duckdb,
    read_valid_records,
    read_input_rows,
    page,
    read_report_lines,
    read_rejects,
    to_sorted_tuples,
)

# Exclusive upper bound on the absolute value for each numeric type.
TYPE_LIMITS = {
    "smallint": 2**15,
    "int": 2**31,
    "bigint": 2**63,
    "decimal(5,2)": 10**3,
    "decimal(10,2)": 10**8,
    "decimal(12,2)": 10**10,
}


def parse_cell(value, data_type: str):
    if value is None or isinstance(value, list | dict):
        return None
    text = str(value).lower() if isinstance(value, bool) else str(value)
    if data_type == "string":
        return text
    if data_type in ("date", "timestamp_ntz"):
        try:
            timestamp = datetime.fromisoformat(text).replace(tzinfo=None)
        except ValueError:
            return None
        return timestamp.date() if data_type == "date" else timestamp
    is_number = isinstance(value, JsonNumber) or re.fullmatch(
        r" *-?[0-9]+([.,][0-9]+)? *", text
    )
    number = Decimal(text.replace(",", ".")) if is_number else None
    if data_type == "boolean":
        return number != 0 if is_number else {"true": True, "false": False}.get(text)
    rounded = number and number.quantize(
        Decimal("0.01" if "decimal" in data_type else "1"), ROUND_HALF_UP
    )
    if rounded is None or abs(rounded) >= TYPE_LIMITS[data_type]:
        return None
    return rounded if "decimal" in data_type else int(rounded)


def expected_ledger(data_dir: str, page_filter) -> list[tuple]:
    lines_by_key = {}
    for source, _, record in read_valid_records(
        data_dir, feeds.LEDGER, ("api_pages", "ledger_resends")
    ):
        line = {
            name: parse_cell(record.get(name), data_type)
            for name, data_type in SOURCE_FIELDS.items()
        }
        has_invalid_key = any(
            line[key] is None and record.get(key) not in (None, "") for key in LINE_KEY
        )
        if page_filter(source) and not has_invalid_key and len(source["account"]) <= 50:
            lines_by_key[tuple(line[key] for key in LINE_KEY)] = {
                **line,
                "account": source["account"],
            }
    return [
        tuple(line[name] for name in LEDGER_COLUMNS) for line in lines_by_key.values()
    ]


def is_due(source: dict) -> bool:
    lag_days = (
        source["load_date"] - (source["period_end"] or source["load_date"])
    ).days
    return source["load_date"] <= AS_OF and lag_days < 14


@pytest.mark.parametrize(
    "job, is_wanted",
    [
        (ledger_weekly_load, is_due),
        (
            ledger_backfill,
            lambda source: source["period_start"]
            and source["period_start"] <= parse_date("2026-01-25"),
        ),
        (stream_ledger_ingest, lambda source: True),
    ],
)
def test_full_ledger_keeps_latest_version_of_each_line(spark, data_dir, job, is_wanted):
    stored_df = job(spark, data_dir)
    assert stored_df.columns == list(LEDGER_COLUMNS) and len(stored_df.columns) == 82
    assert_same_rows(to_sorted_tuples(stored_df), expected_ledger(data_dir, is_wanted))


def test_overflowing_percent_is_reported_without_dropping_line(spark, inputs, tmp_path):
    line = {
        "rrd_id": 1,
        "ppvz_kvw_prc": 1234.5,
        "ppvz_for_pay": "10,005",
        "sale_percent": 12.5,
        "rr_dt": "soon",
    }
    stored_df = ledger_weekly_load(
        spark, inputs(api_pages=[page(1, "ledger", [line])]), tmp_path
    )
    assert to_sorted_tuples(
        stored_df, "ppvz_kvw_prc", "ppvz_for_pay", "sale_percent"
    ) == [(None, Decimal("10.01"), 13)]
    rejected_values = to_sorted_tuples(
        read_rejects(spark, tmp_path, "ledger_values"), "rrd_id", "field", "text"
    )
    assert rejected_values == [(1, "ppvz_kvw_prc", "1234.5"), (1, "rr_dt", "soon")]


def test_backfill_does_not_overwrite_later_correction(spark, inputs, tmp_path):
    ledger_weekly_load(
        spark,
        inputs(api_pages=[page(9, "ledger", [{"rrd_id": 1, "penalty": 0}])]),
        tmp_path,
    )
    stale_page = page(
        1, "ledger", [{"rrd_id": 1, "penalty": 50}], period_start="2025-11-03"
    )
    assert to_sorted_tuples(
        ledger_backfill(spark, inputs(api_pages=[stale_page]), tmp_path),
        "rrd_id",
        "penalty",
    ) == [(1, 0)]


@pytest.mark.parametrize(
    "absolute, expected",
    [(False, [1000.5, 999.99, 1e60]), (True, [1000.5, -5000, 999.99, 1e60])],
)
def test_overflow_audit_compares_unrounded_values(spark, inputs, absolute, expected):
    values = ["1000,50", 999.99, -5000, "x", "999.99000000000000000001", 1e60]
    data_dir = inputs(
        api_pages=[page(1, "ledger", [{"penalty": value} for value in values])]
    )
    assert to_sorted_tuples(
        ledger_overflow_audit(spark, data_dir, absolute=absolute)
    ) == [("penalty", len(expected), 1e60, expected)]


def test_schema_drift_counts_every_field(spark, data_dir):
    records = read_valid_records(data_dir, feeds.LEDGER)
    expected = []
    for field in set(SOURCE_FIELDS).union(*(record for _, _, record in records)):
        load_dates = [
            source["load_date"] for source, _, record in records if field in record
        ]
        null_count = sum(record.get(field, 0) is None for _, _, record in records)
        counts = (len(load_dates), null_count, len(records) - len(load_dates))
        expected.append(
            (
                field,
                field in SOURCE_FIELDS,
                *counts,
                min(load_dates, default=None),
                max(load_dates, default=None),
            )
        )
    assert_same_rows(to_sorted_tuples(ledger_schema_drift(spark, data_dir)), expected)


def make_daily_report_rows(penalty: int | None) -> list[dict]:
    base_line = {"rrd_id": 1, "account": "A", "date_from": "2026-01-27"}
    return [
        {
            **base_line,
            "doc_type_name": "Продажа",
            "ppvz_for_pay": 1000,
            "delivery_rub": 50,
            "penalty": penalty,
        },
        {
            **base_line,
            "doc_type_name": "Возврат",
            "ppvz_for_pay": 200,
            "deduction": 30,
            "storage_fee": 77,
        },
        {**base_line, "deduction": 100, "bonus_type_name": "Погашение ЗАЙМА"},
    ]


@pytest.mark.parametrize("penalty, payable", [(10, "610.00"), (None, "0.00")])
def test_payout_is_published_with_display_headers(
    spark, inputs, tmp_path, penalty, payable
):
    payout_by_account(
        spark,
        inputs(daily_ledger=make_daily_report_rows(penalty)),
        tmp_path,
        refreshed_at=datetime(2026, 2, 1, 7),
    )
    assert read_report_lines(tmp_path) == [
        ["date_from", "Итого к оплате", "Кредит", "account", "updated_at"],
        ["2026-01-27", payable, "100.00", "A", "2026-02-01 07:00:00"],
    ]


def test_total_payout_skips_null_account_payouts_and_appends(spark, inputs, tmp_path):
    data_dir = inputs(
        daily_ledger=make_daily_report_rows(10)
        + [{**line, "account": "B"} for line in make_daily_report_rows(None)]
    )
    for _ in range(2):
        assert to_sorted_tuples(payout_total(spark, data_dir, tmp_path)) == [
            (parse_date("2026-01-27"), 610)
        ]
    assert [line[1] for line in read_report_lines(tmp_path)] == [
        "Итого к оплате",
        "610.00",
        "610.00",
    ]


def test_refreshed_summaries_match_full_rebuild(spark, messy_dir, tmp_path):
    for _ in range(2):
        summaries.ledger_summaries_refresh(spark, messy_dir, tmp_path)
    for summary in summaries.SUMMARIES:
        assert_matches_sql(
            Warehouse(spark, tmp_path).table(summary.spec).read(),
            messy_dir,
            summary.spec.name,
        )


def test_failed_summary_refresh_preserves_data_and_does_not_block_others(
    spark, messy_dir, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    lines_df = read_input(spark, messy_dir, "daily_ledger")
    old_df = lines_df.filter("rrd_id < 20")
    new_df = lines_df.filter("rrd_id >= 20")
    summaries.refresh_summaries(warehouse, old_df.limit(0), old_df)
    rows_before = to_sorted_tuples(warehouse.table(summaries.PENALTIES.spec).read())

    def fail_while_writing(df):
        return summaries.penalties_by_reason(df).withColumn(
            "penalty", raise_error(lit("disk full"))
        )

    failing_summary = replace(summaries.PENALTIES, build=fail_while_writing)
    with pytest.raises(ExceptionGroup) as exc_info:
        summaries.refresh_summaries(
            warehouse, old_df, new_df, [failing_summary, summaries.WEEKLY]
        )
    assert ["disk full" in str(error) for error in exc_info.value.exceptions] == [True]
    assert to_sorted_tuples(warehouse.table(failing_summary.spec).read()) == rows_before
    assert_matches_sql(
        warehouse.table(summaries.WEEKLY.spec).read(),
        messy_dir,
        "weekly_ledger_summary",
    )


def test_overhead_is_allocated_pro_rata_by_sales_within_one_kopeck(spark, data_dir):
    overheads, sales = Counter(), defaultdict(Counter)
    for line in read_input_rows(data_dir, "daily_ledger"):
        if line["date_from"]:
            account_month = (line["account"], line["date_from"].replace(day=1))
            is_loan = re.search(
                "заём|займ|кредит", (line["bonus_type_name"] or "").lower()
            )
            overhead_columns = ["storage_fee", "acceptance"] + (
                [] if is_loan else ["deduction"]
            )
            overheads[account_month] += sum(
                line[name] or 0 for name in overhead_columns
            )
            if line["doc_type_name"] == "Продажа" and line["nm_id"]:
                sales[account_month][line["nm_id"]] += line["retail_amount"] or 0

    allocations = defaultdict(list)
    for row in overhead_allocation(spark, data_dir).collect():
        allocations[row.account, row.month_start].append(row)
    assert allocations.keys() == overheads.keys()
    for account_month, rows in allocations.items():
        positive_sales = +sales[account_month]
        assert sorted((row.nm_id, row.sales_amount) for row in rows) == (
            sorted(positive_sales.items()) or [(None, 0)]
        )
        assert (
            sum(row.allocated for row in rows)
            == overheads[account_month]
            == rows[0].overhead
        )
        for row in rows if positive_sales else ():
            exact_share = (
                Fraction(row.overhead)
                * Fraction(row.sales_amount)
                / Fraction(positive_sales.total())
            )
            assert abs(Fraction(row.allocated) - exact_share) < Fraction(1, 100)


def test_rolling_distinct_counts_are_within_five_percent(spark, large_sample_dir):
    exact = connect_duckdb(large_sample_dir).sql(
        """SELECT DISTINCT account, date_from, count(*) OVER days, count(DISTINCT nullif(srid, '')) OVER days,
                  count(DISTINCT nullif(nm_id, 0)) OVER days
           FROM daily_ledger WHERE date_from IS NOT NULL
           WINDOW days AS (PARTITION BY account ORDER BY date_from RANGE INTERVAL 27 DAYS PRECEDING)"""
    )
    approx_rows = to_sorted_tuples(
        estimates.approx_rolling_distinct_orders(spark, large_sample_dir)
    )
    for approx_row, exact_row in zip(
        approx_rows, sorted(exact.fetchall()), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(approx_row[3:], exact_row[3:])
        )


def test_rolling_distinct_counts_are_zero_without_orders_and_products(spark, inputs):
    lines = [
        {"rrd_id": 1, "account": "A", "date_from": "2026-01-01", "srid": "", "nm_id": 0}
    ]
    approx_df = estimates.approx_rolling_distinct_orders(
        spark, inputs(daily_ledger=lines)
    )
    assert to_sorted_tuples(approx_df) == [("A", parse_date("2026-01-01"), 1, 0, 0)]


def test_delivery_time_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    delivery_seconds = defaultdict(list)
    for line in read_input_rows(data_dir, "daily_ledger"):
        ordered_at = line["order_dt"]
        sold_at = line["sale_dt"]
        if (
            line["doc_type_name"] == "Продажа"
            and ordered_at
            and sold_at
            and sold_at >= ordered_at
        ):
            bisect.insort(
                delivery_seconds[line["office_name"], sold_at.date().replace(day=1)],
                int((sold_at - ordered_at).total_seconds()),
            )
    for office, month, count, *quantiles in estimates.approx_delivery_time_quantiles(
        spark, data_dir
    ).collect():
        values = delivery_seconds.pop((office, month))
        assert count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect.bisect_left(values, value) + 1,
                bisect.bisect_right(values, value) + 1,
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )
    assert not delivery_seconds


def test_heavy_return_products_include_all_heavy_hitters_within_error_bounds(
    spark, large_sample_dir
):
    return_counts = defaultdict(Counter)
    for line in read_input_rows(large_sample_dir, "daily_ledger"):
        if line["doc_type_name"] == "Возврат" and line["nm_id"]:
            return_counts[line["account"]][line["nm_id"]] += 1
    heavy_hitters = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(
            estimates.approx_heavy_return_products(spark, large_sample_dir)
        )
    }
    for (account, nm_id), (account_returns, estimate) in heavy_hitters.items():
        count, total_returns = (
            return_counts[account][nm_id],
            return_counts[account].total(),
        )
        assert (
            account_returns == total_returns
            and count >= 0.005 * total_returns >= abs(estimate - count)
        )
    for account, counts in return_counts.items():
        assert all(
            (account, nm_id) in heavy_hitters
            for nm_id, count in counts.items()
            if 100 * count >= counts.total()
        )
