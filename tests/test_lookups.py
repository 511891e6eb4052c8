"""Tests for the order lookup tables, using Spark metrics and query plans to check what lookups and joins read."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from stallbook.plans.ledger.load import FULL_LEDGER, look_up_ledger_lines
from stallbook.plans.orders.evidence import (
    look_up_orders,
    order_evidence_lookup,
    order_records,
    stored_sales_with_order_date,
)
from stallbook.plans.orders.reports import sales_with_order_date
from stallbook.sinks import tables
from stallbook.sinks.warehouse import Warehouse
from tests.helpers import (
    list_data_files,
    make_rows,
    plan_of,
    collect_scan_metrics,
    format_rows,
    to_sorted_tuples,
)

ROW_COUNT = 90_000


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Return the input and output directories of a skewed dataset.

    One hot order key accounts for a third of all rows, and a tenth of the rest have a null key.
    """
    data_dir, output_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("skewed", "stored")
    )
    df = spark.range(ROW_COUNT, numPartitions=4).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 = 0 THEN NULL ELSE concat('s', id) END AS srid",
        "date_add(DATE '2026-01-01', cast(id % 7 AS int)) AS date",
        "cast(if(id < 3, 5, 0) AS decimal(12,2)) AS penalty",
    )
    for name in ("mp_orders", "mp_sales", "daily_ledger"):
        df.write.parquet(f"{data_dir}/{name}.parquet")
    evidence_df = order_evidence_lookup(spark, data_dir, output_dir)
    assert format_rows(evidence_df.groupBy("srid").count()) == [
        f"hot {ROW_COUNT}",
        "s1 3",
        "s2 3",
    ]
    return data_dir, output_dir


def test_order_point_lookup_scans_small_fraction_of_rows(spark, skewed):
    result_df = look_up_orders(spark.newSession(), skewed[1], "s50002")
    assert format_rows(result_df, "source") == ["ledger", "order", "sale"]
    assert collect_scan_metrics(result_df)["numOutputRows"] < 3 * ROW_COUNT / 10
    assert (
        collect_scan_metrics(look_up_orders(spark, skewed[1], "s50002-unknown"))[
            "numOutputRows"
        ]
        == 0
    )


def test_bucketed_join_avoids_shuffle_and_hot_key_skew(spark, spread_out, skewed):
    joined_df = stored_sales_with_order_date(spark, *skewed)
    bucketed_plan, hot_key_plan = plan_of(joined_df).split("BroadcastHashJoin")
    assert (
        "SortMergeJoin" in bucketed_plan
        and "Exchange"
        not in bucketed_plan + hot_key_plan.partition("BroadcastExchange")[0]
    )
    assert (
        len(order_records(Warehouse(spark, skewed[1])).spread("mp_sales").inputFiles())
        == 4
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < ROW_COUNT / 8
    )
    assert (
        joined_df.count() == ROW_COUNT
        and joined_df.exceptAll(sales_with_order_date(spark, skewed[0])).isEmpty()
    )


def test_lookups_match_keys_exactly_and_reload_is_idempotent(spark, inputs, tmp_path):
    output_dir = tmp_path / "seller's books"
    with pytest.raises(FileNotFoundError, match="Nothing is stored"):
        look_up_orders(spark, output_dir, "a")
    orders = make_rows(
        "srid price_with_disc",
        ("a", 1),
        ("a", 1),
        ("A", 2),
        ("a ", 3),
        ("", 4),
        (None, 5),
        ("b", 6),
    )
    lines = make_rows("srid penalty", ("a", 7), ("a", 8), ("", 9), ("b", -1))
    order_evidence_lookup(spark, inputs(mp_orders=orders[:1]), output_dir)
    data_dir = inputs(mp_orders=orders, daily_ledger=lines)
    evidence_rows = to_sorted_tuples(order_evidence_lookup(spark, data_dir, output_dir))
    files_before = list_data_files(output_dir)
    assert (
        to_sorted_tuples(order_evidence_lookup(spark, data_dir, output_dir))
        == evidence_rows
        and list_data_files(output_dir) == files_before
    )
    assert to_sorted_tuples(look_up_orders(spark, output_dir, "a")) == evidence_rows
    assert format_rows(
        look_up_orders(spark, output_dir, ["a", "a", "b", "", None]),
        "srid",
        "amount",
        "penalty",
    ) == [
        "a - 7.00",
        "a - 8.00",
        "a 1.00 -",
        "a 1.00 -",
        "b - -1.00",
        "b 6.00 -",
    ]
    assert to_sorted_tuples(look_up_orders(spark, output_dir, [])) == []


def test_in_memory_bucket_size_is_bounded_for_highly_compressed_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("stallbook.plans.orders.evidence.BUCKET_BYTES", 1_000_000)
    df = spark.range(16_000).selectExpr(
        "concat('s', id) AS srid", "repeat('x', 1000) AS bonus_type_name"
    )
    for name in ("mp_orders", "mp_sales", "daily_ledger"):
        df.write.parquet(f"{tmp_path}/in/{name}.parquet")
    order_evidence_lookup(spark, tmp_path / "in", tmp_path / "out")
    bucket_files = list_data_files(
        tmp_path / "out/lookups/orders/daily_ledger/bucketed"
    )
    row_counts = [pq.read_metadata(file).num_rows for file in bucket_files]
    assert sum(row_counts) == 16_000 and max(row_counts) * 1000 <= 1_000_000


def test_weekly_ledger_lookup_prunes_to_one_row_group(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "LOOKUP_ROW_GROUP_BYTES", 50_000)
    lines_df = spark.range(30_000).selectExpr(
        "id % 3 * 1000 AS realizationreport_id", "md5(string(id)) AS srid"
    )
    Warehouse(spark, tmp_path).table(FULL_LEDGER).append(lines_df)
    footers = [pq.read_metadata(file).to_dict() for file in list_data_files(tmp_path)]
    row_group_sizes = [
        group["num_rows"] for footer in footers for group in footer["row_groups"]
    ]
    lookup_dfs = [
        look_up_ledger_lines(spark, tmp_path, line.srid).select("srid")
        for line in lines_df.take(10)
    ]
    assert len(row_group_sizes) > 10 and all(
        len(df.collect()) == 1 for df in lookup_dfs
    )
    # Sorting alone would still scan one row group in each of the three shards. Allow for Bloom filter false positives.
    assert sum(
        collect_scan_metrics(df.select("*"))["numOutputRows"] for df in lookup_dfs
    ) <= 12 * max(row_group_sizes)
