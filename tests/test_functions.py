from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from stallbook.functions import amounts, parsing, periods, text
from stallbook.functions.periods import Period
from tests.helpers import parse_date, create_df


def evaluate(spark, input_type: str, values: list, column_fn) -> list:
    df = create_df(spark, f"value {input_type}", *((value,) for value in values))
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def test_family_code_returns_first_case_sensitive_match(spark):
    codes = ["xwild12d_wild3", "WILD5", "wild", None]
    assert evaluate(spark, "string", codes, text.family_code) == [
        "wild12",
        None,
        None,
        None,
    ]
    assert evaluate(spark, "string", codes, text.family_codes) == [
        ["wild12", "wild3"],
        [],
        [],
        None,
    ]


def test_contains_any_matches_literal_keywords_case_insensitively(spark):
    reasons = ["Погашение ЗАЙМА", "ЗАЁМ", "заем", "a.c", "abc", None]
    matches = evaluate(
        spark,
        "string",
        reasons,
        lambda reason: text.contains_any(reason, ["заём", "займ", "a.c"]),
    )
    assert matches == [True, True, False, True, False, False]


def test_parse_digits_tolerates_only_space_padding_and_leading_zeros(spark):
    cells = [" 20 ", "007", "20.0", "-1", "+1", "2 0", "7\n", "٣", "9" * 19, ""]
    assert (
        evaluate(spark, "string", cells, parsing.parse_digits) == [20, 7] + [None] * 8
    )


def test_parse_number_accepts_decimal_comma_and_rounds_half_away_from_zero(spark):
    cells = ["1000,50", "-0.005", "1e3", ".5", "1,000.5", "9999999999.995", "NaN"]
    parsed = evaluate(
        spark,
        "string",
        cells,
        lambda cell: parsing.parse_number(cell, amounts.PRICE_TYPE),
    )
    assert parsed == [Decimal("1000.50"), Decimal("-0.01")] + [None] * 5


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_parse_local_time_preserves_wall_clock_time(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    raw_timestamps = [
        "2025-11-03T23:30:00+03:00",
        "2025-03-09T02:30:00Z",
        "2026-02-30",
        "2025",
        "",
    ]
    parsed = evaluate(spark, "string", raw_timestamps, parsing.parse_local_time)
    assert parsed == [
        datetime(2025, 11, 3, 23, 30),
        datetime(2025, 3, 9, 2, 30),
        None,
        None,
        None,
    ]


def test_parse_flag_accepts_boolean_and_numeric_strings(spark):
    flags = ["true", "false", "0", "0.0", "0.35", "-2", "maybe", None]
    assert evaluate(spark, "string", flags, parsing.parse_flag) == [
        True,
        False,
        False,
        False,
        True,
        True,
        None,
        None,
    ]


def test_duration_treats_missing_fields_as_zero(spark):
    durations = [{"days": 1, "hours": 2, "mins": 3}, {"mins": 5}, None]
    assert evaluate(
        spark,
        "struct<days int, hours int, mins int>",
        durations,
        periods.duration_minutes,
    ) == [1563, 5, 0]


def test_sum_of_quotients_rounds_half_away_from_zero(spark):
    def round_quotient_sum(sign):
        return amounts.round_to_integer(
            sum(amounts.precise_divide(sign, lit(divisor)) for divisor in (3, 3, 3, 2))
        )

    assert evaluate(spark, "bigint", [1, -1], round_quotient_sum) == [2, -2]


def test_mean_just_below_midpoint_avoids_double_rounding(spark):
    prices_df = spark.range(100_001).select(
        when(col("id") < 50_000, Decimal("0.01")).otherwise(0).alias("price")
    )
    assert prices_df.agg(F.round(amounts.mean("price"), 2)).first()[0] == 0


def test_sum_money_is_exact_across_magnitudes(spark):
    kopecks = expr("xxhash64(id) % cast(pow(10, id % 15 + 1) AS bigint)")
    df = spark.range(300_000).select(
        "id", (kopecks * Decimal("0.01")).cast("decimal(15,2)").alias("amount")
    )
    comparison_df = df.groupBy(col("id") % 100_000).agg(
        (amounts.sum_money("amount") == F.sum("amount")).alias("equal")
    )
    assert comparison_df.filter("equal").count() == 100_000


def test_margin_is_zero_without_revenue(spark):
    margins = evaluate(
        spark,
        amounts.MONEY_TYPE,
        [2000, 0, None],
        lambda revenue: amounts.margin_percent(lit(300), revenue),
    )
    assert margins == [15, 0, 0]


@pytest.mark.parametrize("as_of", ["2025-11-09", "2025-11-10", "2025-11-15"])
def test_latest_week_ends_on_sunday_on_or_before_as_of_date(as_of):
    assert periods.week_periods(parse_date(as_of), 2) == [
        Period(parse_date("2025-11-03"), parse_date("2025-11-09")),
        Period(parse_date("2025-10-27"), parse_date("2025-11-02")),
    ]


def test_month_periods_exclude_empty_current_month():
    months = periods.month_periods(parse_date("2026-01-01"), 13)
    assert (len(months), months[0].last_day, months[-1].first_day) == (
        12,
        parse_date("2025-12-31"),
        parse_date("2025-01-01"),
    )


@given(st.dates(parse_date("1990-01-01"), parse_date("2090-01-01")), st.integers(2, 30))
def test_periods_are_contiguous_and_in_descending_order(as_of, count):
    for build_periods in (
        periods.day_periods,
        periods.week_periods,
        periods.month_periods,
    ):
        date_ranges = build_periods(as_of, count)
        assert all(
            period.first_day <= period.last_day <= as_of for period in date_ranges
        )
        assert all(
            (later.first_day - earlier.last_day).days == 1
            for later, earlier in zip(date_ranges, date_ranges[1:])
        )
