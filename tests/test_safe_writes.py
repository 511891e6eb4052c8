"""Tests for staged publishing, deltas and compaction, with failures injected at every step."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import desc, lit, raise_error, upper

from stallbook.plans.models.buyout import BuyoutModel
from stallbook.plans.operations.nightly import Journal
from stallbook.schema import TableSpec, by_hash
from stallbook.sinks import small_writes, staging
from stallbook.sinks.small_writes import BufferedTable, AppendOnlyTable
from stallbook.sinks.tables import Table
from stallbook.sinks.warehouse import Warehouse
from tests.helpers import (
    list_data_files,
    create_df,
    power_cut,
    read_report_lines,
    read_rejects,
    to_sorted_tuples,
)

VERSIONS_SPEC = TableSpec(
    "versions", {"id": "bigint", "version": "int"}, ("id",), by_hash("id", 4)
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


def make_sheet(spark, cell):
    return (
        spark.range(2, 3, numPartitions=1)
        .toDF("row_no")
        .withColumn("cell", lit(cell).cast("string"))
    )


def test_failed_write_preserves_previous_report_and_sheet(spark, warehouse, tmp_path):
    report = warehouse.report("r")
    for write in (
        lambda df: report.replace(df, ["row_no"]),
        lambda df: warehouse.write_sheet("s", df, "v1"),
    ):
        write(make_sheet(spark, "good"))
        with pytest.raises(Exception, match="power cut"):
            write(make_sheet(spark, raise_error("power cut")))
    assert read_report_lines(tmp_path / "reports") == [
        ["row_no", "cell"],
        ["2", "good"],
    ]
    assert to_sorted_tuples(warehouse.read_sheet("s", "v1")) == [(2, "good")]

    report.replace(make_sheet(spark, "none").limit(0), ["row_no"])
    assert read_report_lines(tmp_path / "reports") == [["row_no", "cell"]]
    assert read_report_lines(tmp_path / "editions") == [
        ["row_no", "cell"],
        ["2", "good"],
    ]


def test_rejects_survive_failed_write_and_are_archived_on_retry(
    spark, warehouse, tmp_path
):
    warehouse.set_aside("cells", make_sheet(spark, "first"))
    with pytest.raises(Exception, match="power cut"):
        warehouse.set_aside(
            "cells", make_sheet(spark, raise_error("power cut")), gather=False
        )
    assert to_sorted_tuples(read_rejects(spark, tmp_path, "cells"), "cell") == [
        ("first",)
    ]

    warehouse.set_aside("cells", make_sheet(spark, "second"))
    assert to_sorted_tuples(read_rejects(spark, tmp_path, "cells"), "cell") == [
        ("second",)
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/editions/rejects/cells/*/*/replaced"), "cell"
    ) == [("first",)]


def test_model_is_replaced_atomically(spark, warehouse):
    def fail_after_partial_save(path: str) -> None:
        make_sheet(spark, "new").write.parquet(f"{path}/products")
        power_cut()

    def load_model_state() -> tuple:
        model = BuyoutModel.load(spark, warehouse.path("models", "m"))
        return to_sorted_tuples(model.products, "cell"), model.overall_rate

    warehouse.save_model("m", BuyoutModel(make_sheet(spark, "old"), 0.25).save)
    with pytest.raises(RuntimeError, match="power cut"):
        warehouse.save_model("m", fail_after_partial_save)
    assert load_model_state() == ([("old",)], 0.25)
    warehouse.save_model("m", BuyoutModel(make_sheet(spark, "new"), 0.5).save)
    assert load_model_state() == ([("new",)], 0.5)


def test_job_error_is_archived_after_successful_retry(spark, warehouse, tmp_path):
    journal = Journal(warehouse, date(2026, 1, 28))
    journal.record("load", "failed", error="power cut")
    journal.record("load", "done", 3)
    assert to_sorted_tuples(journal.read(), "job", "status") == [("load", "done")]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/editions/journal/*/*/*/replaced"), "error"
    ) == [("power cut",)]


def test_interrupted_section_is_appended_exactly_once_on_retry(
    spark, warehouse, tmp_path, monkeypatch
):
    report = warehouse.report("r")
    report.append(make_sheet(spark, "first"), ["row_no"])
    with pytest.raises(Exception, match="power cut"):
        report.append(make_sheet(spark, raise_error("power cut")), ["row_no"])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(staging, "move", power_cut)
        report.append(make_sheet(spark, "second"), ["row_no"])
    report.append(make_sheet(spark, "second"), ["row_no"])
    assert read_report_lines(tmp_path / "reports") == [
        ["row_no", "cell"],
        ["2", "first"],
        ["2", "second"],
    ]
    assert len(report.folder.marks("section-*")) == 3


@pytest.mark.parametrize("moves_done", [0, 1])
def test_interrupted_swap_is_completed_by_next_job(
    spark, warehouse, monkeypatch, moves_done
):
    warehouse.write_sheet("s", make_sheet(spark, "old"), "v1")
    moves = iter([staging.move] * moves_done + [power_cut])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(staging, "move", lambda *paths: next(moves)(*paths))
        warehouse.write_sheet(
            "s", warehouse.read_sheet("s", "v1").withColumn("cell", upper("cell")), "v1"
        )
    assert to_sorted_tuples(warehouse.read_sheet("s", "v1")) == [(2, "OLD")]


@pytest.mark.parametrize("fold_share, is_folded", [(0.01, True), (100, False)])
def test_deltas_are_merged_on_read_and_file_count_is_bounded(
    spark, warehouse, monkeypatch, fold_share, is_folded
):
    monkeypatch.setattr(small_writes, "MAX_SMALL_FILES", 2)
    monkeypatch.setattr(small_writes, "FOLD_SHARE", fold_share)
    table = BufferedTable(warehouse.table(VERSIONS_SPEC), [desc("version")])
    rng = random.Random(1)
    table.table.append(spark.range(50).withColumn("version", lit(3)))
    expected = dict.fromkeys(range(50), 3)
    base_files = list_data_files(table.table.path)
    batches = [
        [(rng.randrange(40, 60), rng.randrange(9)) for _ in range(10)] for _ in range(3)
    ]
    for batch in batches + batches[:1]:
        table.upsert(create_df(spark, VERSIONS_SPEC.ddl, *batch))
        expected = dict(sorted([*expected.items(), *batch]))
        assert (
            to_sorted_tuples(table.read()) == sorted(expected.items())
            and len(list_data_files(table.deltas.path)) <= 2
        )
    assert (list_data_files(table.table.path) != base_files) == is_folded


def test_crash_during_compaction_loses_no_rows(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(small_writes, "MAX_SMALL_FILES", 1)
    table = warehouse.table(TableSpec("ids", {"id": "bigint"}, ("id",)))

    def remove_partition_and_fail(*_) -> None:
        (tmp_path / "tables/ids/shard=all").rename(tmp_path / "lost")
        power_cut()

    AppendOnlyTable(table).insert_missing(spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Table, "overwrite_shards", remove_partition_and_fail)
        AppendOnlyTable(table).insert_missing(spark.range(1, 3))
    AppendOnlyTable(table).insert_missing(spark.range(2, 4))
    assert (
        to_sorted_tuples(table.read()) == [(0,), (1,), (2,), (3,)]
        and len(list_data_files(table.path)) == 1
    )
