from stallbook.plans.funnel.loads import (
    FUNNEL_RESTATED,
    funnel_daily_load,
    funnel_monthly_load,
    funnel_restate_trailing,
    restate,
)
from stallbook.plans.funnel.reports import funnel_family_rollup, funnel_year_to_date
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources.inputs import read_input
from tests.helpers import (
    assert_matches_sql,
    parse_date,
    funnel_record,
    page,
    read_report_lines,
    read_rejects,
    to_sorted_tuples,
)


def make_month_page(page_id: int, *snapshots: tuple, **columns) -> dict:
    products = [
        {
            "product": {"nmId": nm_id},
            "statistic": {"selected": {"period": {"end": end}, "orderSum": amount}},
        }
        for nm_id, end, amount in snapshots
    ]
    return page(page_id, "funnel_month", {"data": {"products": products}}, **columns)


def test_daily_load_upserts_recent_days_and_preserves_older_days(
    spark, inputs, tmp_path
):
    data_dir = inputs(
        funnel_records=[
            funnel_record(1, 7, "2026-01-19", loaded="2026-01-21", orderSum=10),
            funnel_record(2, 7, "2026-01-20", loaded="2026-01-21", orderSum=20),
            funnel_record(3, 7, "2026-01-19", loaded="2026-01-22", orderSum=11),
            funnel_record(4, 7, "2026-01-20", loaded="2026-01-22", orderSum=None),
            funnel_record(5, None, "2026-01-21", loaded="2026-01-22"),
            funnel_record(
                6, 8, "2026-01-21", loaded="2026-01-22", product={"title": "x" * 256}
            ),
        ]
    )
    for as_of in ("2026-01-21", "2026-01-22", "2026-01-22"):
        stored_df = funnel_daily_load(
            spark, data_dir, tmp_path, parse_date(as_of), days=2
        )
    assert to_sorted_tuples(stored_df, "date", "orders_sum") == [
        (parse_date("2026-01-19"), 10),
        (parse_date("2026-01-20"), None),
    ]
    assert to_sorted_tuples(
        read_rejects(spark, tmp_path, "funnel_daily"), "record_id", "problem"
    ) == [(5, "null key"), (6, "title")]


def test_monthly_load_reports_invalid_pages_and_conflicts(spark, inputs, tmp_path):
    pages = [
        make_month_page(
            1,
            (7, "2026-01-27", 10),
            (7, "2026-01-27", 20),
            (8, "2026-01-27", 5),
            (8, "2026-01-27", 5),
        ),
        make_month_page(2, (None, "2026-01-27", 1), (9, "2024-12-31", 1)),
        page(3, "funnel_month", '{"data":'),
    ]
    stored_df = funnel_monthly_load(spark, inputs(api_pages=pages), tmp_path)
    assert to_sorted_tuples(stored_df, "nm_id", "orders_sum") == [(7, 20), (8, 5)]
    assert to_sorted_tuples(
        read_rejects(spark, tmp_path, "funnel_month_conflicts"),
        "nm_id",
        "version_count",
    ) == [(7, 2)]
    assert to_sorted_tuples(
        read_rejects(spark, tmp_path, "funnel_month_pages"), "page_id", "body"
    ) == [(3, '{"data":')]
    assert to_sorted_tuples(
        read_rejects(spark, tmp_path, "funnel_month"), "page_id", "position"
    ) == [(2, 0)]


def test_incremental_monthly_load_matches_full_load(spark, sample_dir, tmp_path):
    funnel_monthly_load(spark, sample_dir, tmp_path, as_of=parse_date("2026-01-10"))
    stored_df = funnel_monthly_load(
        spark, sample_dir, tmp_path, landed_since=parse_date("2026-01-11")
    )
    assert_matches_sql(stored_df, sample_dir, "funnel_monthly_load")


def test_year_to_date_is_empty_on_new_years_day(spark, sample_dir):
    assert (
        funnel_year_to_date(spark, sample_dir, as_of=parse_date("2026-01-01")).count()
        == 0
    )


def test_repeated_restatement_does_not_double_count_loads(spark, messy_dir, tmp_path):
    table = Warehouse(spark, tmp_path).table(FUNNEL_RESTATED)
    restate(
        table,
        read_input(spark, messy_dir, "funnel_records").filter(
            "load_date < '2026-01-27'"
        ),
    )
    assert_matches_sql(
        funnel_restate_trailing(spark, messy_dir, tmp_path),
        messy_dir,
        "funnel_restate_trailing",
    )


def test_family_rollup_is_published_in_row_number_order(
    spark, spread_out, sample_dir, tmp_path
):
    row_count = funnel_family_rollup(spark, sample_dir, tmp_path).count()
    row_numbers = [
        line[0]
        for line in read_report_lines(tmp_path / "reports")
        if line[0] != "row_no"
    ]
    assert row_numbers == [str(index + 1) for index in range(row_count)]
