"""Compare operators with brute-force results, using cluster-style query plans so that groups span partitions."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_first,
    floor,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from stallbook.operators import joins
from stallbook.operators.components import connected_components
from stallbook.operators.medians import median_and_deviation
from stallbook.operators.ordered import (
    allocate,
    add_row_numbers,
    running_total,
    with_previous,
)
from stallbook.operators.ranking import top_n_per_group, deduplicate, rows_at_max
from stallbook.operators.shaping import stringify, union_all, update_columns, zero_fill
from tests.helpers import parse_date, create_df, plan_of, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def skewed() -> list[tuple]:
    """Return (key, position, value) rows in random order, with about half of them sharing one key."""
    rng = random.Random(3)
    rows = [
        (rng.choice([1, 1, 1, 2, 3, None]), position, rng.choice([None, -4, 0, 5, 9]))
        for position in range(400)
    ]
    return rng.sample(rows, len(rows))


def group_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups


def test_deduplicate_keeps_one_whole_row_per_key(spark):
    df = create_df(
        spark,
        "k int, account string, amount int, opens int",
        (1, "A", 100, 9),
        (1, "B", 200, 1),
        (1, "C", 200, 5),
        (1, "D", None, 99),
        (None, "E", 1, None),
        (None, "F", 0, 1),
    )
    deduplicated_df = deduplicate(df, ["k"], [desc("amount"), desc("opens")])
    assert to_sorted_tuples(deduplicated_df) == [(None, "E", 1, None), (1, "C", 200, 5)]


def test_top_n_per_group_assigns_ranks(spark, skewed):
    ranked_df = top_n_per_group(
        create_df(spark, "k int, at int, v int", *skewed), ["k"], ["at"], 2
    )
    expected = [
        (row[1], index + 1)
        for group in group_by_key(skewed).values()
        for index, row in enumerate(group[:2])
    ]
    assert to_sorted_tuples(ranked_df, "at", "place") == sorted(expected)


def test_rows_at_max_keeps_ties_and_ignores_nulls(spark):
    assert to_sorted_tuples(
        rows_at_max(create_df(spark, "v int", (2,), (None,), (2,), (1,)), "v")
    ) == [(2,), (2,)]
    assert to_sorted_tuples(rows_at_max(create_df(spark, "v int", (None,)), "v")) == []


@pytest.mark.parametrize("slice_width", [None, 7])
def test_running_total_matches_brute_force(spark, skewed, slice_width):
    slice_by = floor(col("at") / slice_width) if slice_width else None
    totals_df = running_total(
        create_df(spark, "k int, at int, v int", *skewed),
        col("v"),
        ["at"],
        ["k"],
        slice_by,
    )
    expected = []
    for group in group_by_key(skewed).values():
        values = [value or 0 for _, _, value in group]
        expected += [
            (row[1], sum(values[: index + 1]), sum(values))
            for index, row in enumerate(group)
        ]
    assert to_sorted_tuples(totals_df, "at", "running_total", "group_total") == sorted(
        expected
    )


def test_add_row_numbers_respects_mixed_sort_directions_and_null_ordering(
    spark, skewed
):
    numbered_df = add_row_numbers(
        create_df(spark, "k int, at int, v int", *skewed), [desc_nulls_first("v"), "at"]
    )
    sorted_rows = sorted(
        skewed, key=lambda row: (row[2] is not None, -(row[2] or 0), row[1])
    )
    assert to_sorted_tuples(numbered_df) == [
        (number, *row) for number, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.parametrize("slice_width", [1, 7, 1000])
def test_with_previous_lags_across_slice_boundaries(spark, skewed, slice_width):
    df = create_df(spark, "k int, at int, v int", *skewed)
    lagged_df = with_previous(
        df, col("v"), ["at"], ["k"], floor(col("at") / slice_width)
    )
    expected = [
        (row[1], prev_row[2])
        for group in group_by_key(skewed).values()
        for prev_row, row in zip([(None,) * 3, *group], group)
    ]
    assert to_sorted_tuples(lagged_df, "at", "previous") == sorted(expected)


@pytest.mark.parametrize("min_hot_rows", [100, 10**6])
def test_median_and_deviation_uses_lower_median(
    spark, skewed, monkeypatch, min_hot_rows
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", min_hot_rows)
    values = [
        (key or 0, position**2 % 1009) for key, position, _ in skewed + skewed[:90]
    ] + [(8, 1), (8, 2)]
    expected = []
    for key, rows in group_by_key(values).items():
        median = statistics.median_low(value for _, value in rows)
        expected.append(
            (
                key,
                len(rows),
                median,
                statistics.median_low(abs(value - median) for _, value in rows),
            )
        )
    rows = create_df(spark, "k int, v int", *values, (8, None), (None, 1))
    assert to_sorted_tuples(median_and_deviation(rows, "k", "v")) == sorted(expected)


@pytest.mark.parametrize("amount", ["0", "0.01", "-100.00", "999999999999.99"])
def test_allocation_is_proportional_and_preserves_total(spark, amount):
    weights = [
        Decimal(weight)
        for weight in ["0.01", "1", "1", "1", "33.33", "9999999999999.99"] * 9
    ]
    df = create_df(
        spark,
        "k int, id int, amount decimal(22,2), weight decimal(22,2)",
        *((1, index, amount, weight) for index, weight in enumerate(weights)),
    )
    shares = [
        share
        for _, share in to_sorted_tuples(
            allocate(df, "amount", "weight", ["id"], ["k"]), "id", "allocated"
        )
    ]
    assert sum(shares) == Decimal(amount)
    for share, weight in zip(shares, weights):
        assert abs(
            Fraction(share)
            - Fraction(amount) * Fraction(weight) / Fraction(sum(weights))
        ) < Fraction(1, 100)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_plain_join_with_hot_keys(spark, skewed, monkeypatch, how):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 100)
    facts_df = create_df(
        spark, "k bigint, at int, v int", *skewed, *[(None, 0, 0)] * 100, (4, 0, 0)
    )
    lookup_df = create_df(
        spark,
        "k int, name string",
        (1, "hot"),
        (2, "cold"),
        (None, "never"),
        (9, "unused"),
    )
    assert to_sorted_tuples(
        joins.lookup(facts_df, lookup_df, ["k"], how)
    ) == to_sorted_tuples(facts_df.join(lookup_df, "k", how))


def test_lookup_distributes_hot_key_rows_across_partitions(spark):
    facts_df = spark.range(600_000, numPartitions=8).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("k")
    )
    lookup_df = (
        spark.range(600_000).groupBy(col("id").alias("k")).agg(F.max("id").alias("v"))
    )
    partition_sizes = (
        joins.lookup(facts_df, lookup_df, ["k"])
        .groupBy(spark_partition_id())
        .agg(count("v"))
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == 600_000
    assert max(size for _, size in partition_sizes) < 600_000 / 8


def test_adaptive_lookup_enables_aqe_skew_join_against_aggregate(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts_df = spark.range(100_000, numPartitions=8).select(
        "id", greatest("id", lit(90_000)).alias("k")
    )
    joined_df = joins.adaptive_lookup(
        facts_df, facts_df.groupBy("k").count(), ["k"]
    ).agg(count("count"), F.max("id"))
    assert joined_df.collect() == [(100_000, 99_999)]
    assert "skew=true" in plan_of(joined_df)


def test_join_as_of_selects_latest_effective_version(spark):
    days = [parse_date("2026-01-01") + timedelta(n) for n in range(7)]
    prices = [
        (1, days[2], 10),
        (1, days[4], None),
        (1, days[5], 30),
        (None, days[0], 99),
        (1, None, 98),
    ]
    fact_rows = [
        *((1, day) for day in days),
        (1, None),
        (None, days[0]),
        (2, days[0]),
        (1, days[2]),
    ]
    facts_df = create_df(
        spark,
        "id int, k int, on date",
        *((row_id, *fact) for row_id, fact in enumerate(fact_rows)),
    )
    joined_df = joins.join_as_of(
        facts_df,
        create_df(spark, "k int, since date, price int", *prices),
        "k",
        "on",
        "since",
    )
    matched_prices = [price for _, price in to_sorted_tuples(joined_df, "id", "price")]
    assert matched_prices == [None, None, 10, 10, None, 30, 30, None, None, None, 10]


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain_df = spark.range(10_000, 60_000).selectExpr("id AS a", "id + 1 AS b")
    star_edges = [(1000, n) for n in range(1001, 1200)]
    edges_df = chain_df.union(
        create_df(
            spark,
            "a int, b int",
            *star_edges,
            (5000, 5001),
            (5001, 5000),
            (7000, 7000),
            (8000, None),
        )
    )
    members = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(1000, 1200)),
        {5000, 5001},
        set(range(10_000, 60_001)),
    ]


def test_zero_fill_skips_date_and_boolean_columns(spark):
    df = create_df(
        spark, "n bigint, d decimal(5,2), t string, on date, flag boolean", (None,) * 5
    )
    assert to_sorted_tuples(zero_fill(df)) == [(0, 0, "0", None, None)]


def test_union_all_aligns_by_name_and_stringify_casts_to_string(spark):
    union_df = union_all(
        create_df(spark, "n int, on date", (-5, "2026-01-02")),
        create_df(spark, "t string, n int", ("x", 1)),
    )
    assert to_sorted_tuples(stringify(union_df)) == [
        ("-5", "2026-01-02", None),
        ("1", None, "x"),
    ]


def test_update_columns_writes_nulls_and_rejects_unknown_columns(spark):
    sheet_df = create_df(spark, "row_no int, vat string", (2, "20"), (3, "20"))
    assert to_sorted_tuples(
        update_columns(sheet_df, {"vat": lit(None)}, col("row_no") == 2)
    ) == [(2, None), (3, "20")]
    with pytest.raises(ValueError, match="'tax'"):
        update_columns(sheet_df, {"tax": lit("1")}, lit(True))
