from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from stallbook import cli, session
from stallbook.crosscheck import build_crosscheck_sql, has_crosscheck
from stallbook.jobs import JOBS
from stallbook.plans.operations.adhoc import adhoc_sql_report
from stallbook.plans.operations.landing import landed_page_audit
from stallbook.plans.operations.nightly import nightly_run
from stallbook.plans.profit.rates import rate_card_load
from tests.helpers import (
    parse_date,
    connect_duckdb,
    read_input_rows,
    read_rejects,
    to_sorted_tuples,
)


def test_nightly_run_reports_row_count_per_job(spark, sample_dir):
    outcomes = to_sorted_tuples(nightly_run(spark, sample_dir))
    assert len(outcomes) == 8 and {status for _, status, _ in outcomes} == {"done"}
    for job, _, row_count in outcomes:
        if has_crosscheck(job):
            assert row_count == len(
                connect_duckdb(sample_dir).sql(build_crosscheck_sql(job)).fetchall()
            )
        else:
            assert row_count == JOBS[job](spark, sample_dir).count()


def test_nightly_run_skips_only_downstream_jobs_on_failure_and_resumes(
    spark, inputs, tmp_path
):
    data_dir = inputs(
        product_days=[{"account": "A", "date": "2026-01-27"}],
        unit_sheet=[{"row_no": 2}],
    )
    mart_path = Path(data_dir) / "product_days.parquet"
    jobs = ["pnl_export", "pnl_from_mart", "vat_enrichment"]
    original_bytes = mart_path.read_bytes()
    # Simulate a corrupt Parquet file.
    mart_path.write_bytes(b"not a table")
    with pytest.raises(ExceptionGroup):
        nightly_run(spark, data_dir, tmp_path, jobs=jobs)
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/journal"), "job", "status"
    ) == list(zip(jobs, ["skipped", "failed", "done"]))

    sheet_files = sorted(tmp_path.glob("sheets/*/*"))
    mart_path.write_bytes(original_bytes)
    assert to_sorted_tuples(nightly_run(spark, data_dir, tmp_path, jobs=jobs)) == [
        (job, "done", 1) for job in jobs
    ]
    assert sorted(tmp_path.glob("sheets/*/*")) == sheet_files


def test_nightly_run_rejects_unknown_job(spark, empty_dir):
    with pytest.raises(ValueError, match="nonesuch"):
        nightly_run(spark, empty_dir, jobs=["nonesuch"])


def test_invalid_pages_are_quarantined_with_their_bodies(spark, messy_dir, tmp_path):
    states = dict(
        to_sorted_tuples(
            landed_page_audit(spark, messy_dir, tmp_path), "page_id", "state"
        )
    )
    invalid_pages = [
        row
        for row in read_input_rows(messy_dir, "api_pages")
        if states.get(row["page_id"]) not in ("ok", "empty", None)
    ]
    assert to_sorted_tuples(
        read_rejects(spark, tmp_path, "pages"), "page_id", "body"
    ) == [(row["page_id"], row["body"]) for row in invalid_pages]


def test_adhoc_sql_binds_parameters_and_resolves_warehouse_tables(
    spark, messy_dir, tmp_path
):
    rate_card_load(spark, messy_dir, tmp_path)
    statement = "SELECT count(*) > 0, max(subject_name) FROM individual_conditions WHERE subject_name = :name"

    def run_query(name: str):
        return to_sorted_tuples(
            adhoc_sql_report(spark, messy_dir, tmp_path, statement, {"name": name})
        )

    assert run_query("Чай") == [(True, "Чай")]
    assert run_query("x' OR '1' = '1") == [(False, "0")]


def test_cli_parses_each_parameter_type():
    def parse_command(command: str) -> dict:
        return vars(
            cli.build_parser().parse_args([*command.split(), "--data-dir", "in"])
        )

    nightly_args = parse_command(
        "nightly_run --output-dir out --as-of 2026-02-01 --jobs a b"
    )
    assert (
        nightly_args["as_of"],
        nightly_args["jobs"],
        "landed_since" in nightly_args,
    ) == (parse_date("2026-02-01"), ["a", "b"], False)
    audit_args = parse_command("ledger_overflow_audit --limit 9.99 --absolute")
    assert (audit_args["limit"], audit_args["absolute"]) == (Decimal("9.99"), True)
    assert parse_command("adhoc_sql_report --parameters a=b=c")["parameters"] == {
        "a": "b=c"
    }
    refreshed_at = parse_command(
        "payout_by_account --output-dir out --refreshed-at 2026-02-01T06:00"
    )["refreshed_at"]
    assert refreshed_at == datetime(2026, 2, 1, 6)
    with pytest.raises(SystemExit):
        parse_command("nightly_run --output-dir out")


def test_cli_runs_job(spark, messy_dir, tmp_path):
    cli.main(
        [
            "stock_cover",
            "--data-dir",
            messy_dir,
            "--as-of",
            "2026-01-28",
            "--save-to",
            f"{tmp_path}/result",
        ]
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/result")
    ) == to_sorted_tuples(JOBS["stock_cover"](spark, messy_dir))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert session.scratch_folder(configured_spark).startswith(
        "hdfs:///shared/stallbook-"
    )


def test_temporary_tables_removes_only_tables_materialized_in_scope(spark):
    outer_df = session.materialize(spark.range(3))
    with session.temporary_tables(spark):
        temp_file = session.materialize(outer_df).inputFiles()[0]
        assert session.list_paths(spark, temp_file)
    assert not session.list_paths(spark, temp_file) and outer_df.count() == 3
