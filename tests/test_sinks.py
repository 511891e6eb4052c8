from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from stallbook.schema import TableSpec
from stallbook.sinks.loading import Load
from stallbook.sinks.warehouse import Warehouse
from tests.helpers import create_df, read_report_lines, read_rejects, to_sorted_tuples

SPEC = TableSpec(
    "things", {"id": "int", "name": "varchar(3)"}, ("id",), shard="id div 10"
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


@pytest.fixture
def table(warehouse):
    return warehouse.table(SPEC)


@pytest.fixture
def things(spark):
    return lambda *rows: create_df(spark, "id int, name string", *rows)


@pytest.mark.parametrize("kind", ["money", "int(3)", "", "string; drop table t"])
def test_unknown_type_names_are_rejected(kind):
    with pytest.raises(ValueError, match="unknown type"):
        TableSpec("t", {"a": kind})


def test_conform_aligns_columns_and_rounds_values(spark):
    spec = TableSpec("t", {"missing": "date", "amount": "bigint"})
    df = create_df(
        spark, "amount decimal(5,2), extra int", ("2.5", 1), ("-2.5", 1), ("2.4", 1)
    )
    assert spec.conform(df).dtypes == [("missing", "date"), ("amount", "bigint")]
    assert to_sorted_tuples(spec.conform(df)) == [(None, -3), (None, 2), (None, 3)]


def test_overflowing_values_are_flagged_and_fail_conform(spark):
    spec = TableSpec("t", {"percent": "decimal(5,2)", "name": "varchar(3)"})
    df = create_df(
        spark,
        "percent decimal(9,3), name string",
        ("999.994", "яяя"),
        ("999.995", "a"),
        (None, "long"),
    )
    assert to_sorted_tuples(df.select(spec.misfits(df))) == [
        ("",),
        ("name",),
        ("percent",),
    ]
    for name, message in (
        ("a", "NUMERIC_VALUE_OUT_OF_RANGE"),
        ("long", "longer than 3"),
    ):
        with pytest.raises(Exception, match=message):
            spec.conform(df.filter(col("name") == name)).collect()


def test_upsert_replaces_whole_rows_and_matches_null_keys(table, things):
    assert to_sorted_tuples(table.read()) == []
    table.upsert(things((1, "a"), (2, "b"), (None, "n")))
    for _ in range(2):
        table.upsert(things((2, None), (3, "c"), (None, "m")))
        assert to_sorted_tuples(table.read()) == [
            (None, "m"),
            (1, "a"),
            (2, None),
            (3, "c"),
        ]


def test_upsert_does_not_rewrite_other_partitions(table, things, tmp_path):
    table.upsert(things((1, "a"), (11, "b")))
    files = sorted(tmp_path.glob("tables/things/shard=0/*"))
    table.upsert(things((11, "c")))
    assert files and sorted(tmp_path.glob("tables/things/shard=0/*")) == files


def test_upsert_fails_on_duplicate_key_and_leaves_table_unchanged(table, things):
    table.upsert(things((1, "a")))
    with pytest.raises(Exception, match="repeats the key"):
        table.upsert(things((1, "x"), (1, "y")))
    assert to_sorted_tuples(table.read()) == [(1, "a")]


def test_insert_missing_keeps_first_row_per_key(table, things):
    table.insert_missing(things((1, None), (1, "y")), ["name"])
    table.insert_missing(things((1, "a"), (2, "b")), ["name"])
    assert to_sorted_tuples(table.read()) == [(1, None), (2, "b")]


def test_append_keeps_duplicates(table, things):
    table.append(things((1, "a")))
    table.append(things((1, "a")))
    assert to_sorted_tuples(table.read()) == [(1, "a"), (1, "a")]


def test_replace_removes_stale_partitions_in_scope(table, things):
    table.replace(things((1, "a"), (11, "b"), (21, "c")))
    table.replace(things((2, "d")), shards=["0", "1"])
    assert to_sorted_tuples(table.read()) == [(2, "d"), (21, "c")]
    table.replace(things())
    assert to_sorted_tuples(table.read()) == []


def test_replace_keys_deletes_keys_without_replacement_rows(table, things):
    table.upsert(things((1, "a"), (2, "b"), (11, "c")))
    table.replace_keys(things((1, None), (11, None)), things((1, "z")))
    assert to_sorted_tuples(table.read()) == [(1, "z"), (2, "b")]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 25), st.text("abc", max_size=3)), max_size=20
        ),
        max_size=3,
    )
)
def test_upsert_best_keeps_top_ranked_row_regardless_of_batching(
    spark, things, batches
):
    table = Warehouse(spark).table(SPEC)
    for batch in batches + batches[:1]:
        table.upsert_best(things(*batch), [desc("name")])
    assert to_sorted_tuples(table.read()) == sorted(
        dict(sorted(sum(batches, []))).items()
    )


def test_load_rejects_invalid_row_without_promoting_lower_ranked_row(
    spark, warehouse, things, tmp_path
):
    df = things((1, "a"), (1, "long"), (2, "b"), (None, "c"))
    Load(warehouse, "things").save_preferred(
        SPEC, df, [desc("name")], col("id").isNotNull()
    )
    assert to_sorted_tuples(warehouse.table(SPEC).read()) == [(2, "b")]
    assert to_sorted_tuples(
        read_rejects(spark, tmp_path, "things"), "name", "problem"
    ) == [("c", "null key"), ("long", "name")]


def test_report_replace_sorts_rows_renames_headers_and_adds_timestamp(
    warehouse, things, tmp_path
):
    report = warehouse.report("r", {"name": "Имя"})
    report.replace(things((7, "old"), (8, "old"), (9, "old")), ["id"])
    report.replace(things((2, "b"), (1, "a")), ["id"], datetime(2026, 1, 28, 6, 30))
    header = ["id", "Имя", "updated_at"]
    timestamp = "2026-01-28 06:30:00"
    lines = read_report_lines(tmp_path / "reports/r")
    assert lines[0] == header
    assert [line for line in lines if line != header] == [
        ["1", "a", timestamp],
        ["2", "b", timestamp],
    ]


def test_report_append_writes_one_header_and_keeps_duplicates(
    warehouse, things, tmp_path
):
    report = warehouse.report("r")
    report.append(things((2, "b"), (1, "a")), ["id"])
    assert to_sorted_tuples(report.append(things((1, "a")), ["id"])) == [(1, "a")]
    assert read_report_lines(tmp_path / "reports/r") == [
        ["id", "name"],
        ["1", "a"],
        ["2", "b"],
        ["1", "a"],
    ]
    with pytest.raises(ValueError, match="has the columns"):
        report.append(things((3, "c")).select("name", "id"), ["id"])


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.none() | st.text(" \t\r\n\",\\#'a\x00я✨﻿", max_size=6),
        min_size=150,
        max_size=200,
    )
)
def test_report_round_trips_arbitrary_text(spark, cells):
    df = create_df(
        spark,
        "first string, id int, last string",
        *((cell, n, cell) for n, cell in enumerate(cells))
    )
    assert to_sorted_tuples(
        Warehouse(spark).report("r").replace(df, ["id"])
    ) == to_sorted_tuples(df)
