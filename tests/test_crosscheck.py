"""Run every job on empty tables and check its physical plans for operations that do not scale."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from stallbook.jobs import JOBS
from stallbook.session import checkpoint

# These jobs report on a fixed list of items, so they return rows even when the inputs are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "ledger_schema_drift": 81,
    "ledger_summaries_refresh": 3,
    "load_control_totals": 5,
    "nightly_run": 8,
}

# Simulate cluster scale, where no table is small enough for an automatic broadcast join.
DISABLE_BROADCAST_CONF = "spark.sql.autoBroadcastJoinThreshold", "-1"
INSTRUMENTED_JOB = "tests.watched.job"


@pytest.fixture(scope="module")
def plans(spark):
    """Capture, per job, the physical plan of every DataFrame written or checkpointed in an instrumented session."""
    plans_by_job = defaultdict(list)
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint

    def record_plan(df):
        if name := df.sparkSession.conf.get(INSTRUMENTED_JOB, None):
            plans_by_job[name].append(
                df.select("*")._jdf.queryExecution().executedPlan().toString()
            )
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(lambda df: original_write(record_plan(df)))
        )
        patch.setattr(
            df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        yield plans_by_job


@pytest.fixture(scope="module")
def results(request, spark, plans):
    """Yield futures for the selected jobs, run concurrently because each is mostly idle on tables this small."""
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, input_fixture): pool.submit(
                run_alone,
                spark,
                name,
                request.getfixturevalue(input_fixture),
                watched=input_fixture == "messy_dir",
            )
            for name, input_fixture in dict.fromkeys(
                (case["name"], case["tables"]) for case in selected_cases
            )
        }
        pool.shutdown(cancel_futures=True)


def run_alone(spark, name: str, data_dir: str, watched: bool):
    session = spark.newSession()
    if watched:
        session.conf.set(INSTRUMENTED_JOB, name)
        session.conf.set(*DISABLE_BROADCAST_CONF)
    return checkpoint(JOBS[name](session, data_dir))


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(results, name, tables):
    assert results[name, tables].result().count() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("tables", ["messy_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_plans_avoid_cross_joins_single_partition_shuffles_and_python_udfs(
    results, plans, name, tables
):
    results[name, tables].result()
    assert plans[name]
    # Allow global aggregates: they shuffle one partial result per task to a single partition, not the input rows.
    single_partition_pattern = (
        r"SinglePartition(?!.*\n.*Aggregate\(keys=\[\], functions=\[partial_)"
    )
    assert not re.search(
        f"CartesianProduct|NestedLoopJoin|{single_partition_pattern}|EvalPython|InPandas",
        "".join(plans[name]),
    )
