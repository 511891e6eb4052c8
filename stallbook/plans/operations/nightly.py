"""Nightly orchestration of the scheduled loads and their downstream reports."""

import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stallbook.defaults import AS_OF
from stallbook.plans.ads.placements import ad_placement_load
from stallbook.plans.catalog.unit_sheet import vat_enrichment
from stallbook.plans.funnel.loads import funnel_daily_load, funnel_monthly_load
from stallbook.plans.funnel.reports import funnel_family_rollup
from stallbook.plans.ledger.close import ledger_weekly_close
from stallbook.plans.ledger.load import ledger_weekly_load
from stallbook.plans.ledger.payout import payout_by_account
from stallbook.plans.ledger.summaries import ledger_summaries_refresh
from stallbook.plans.profit.daily_close import pnl_daily_close
from stallbook.plans.profit.exports import pnl_export
from stallbook.plans.profit.mart import pnl_from_mart
from stallbook.session import list_paths, run_concurrently
from stallbook.sinks.warehouse import Warehouse

Job = Callable[..., DataFrame]

# Jobs within a chain run sequentially. Chains write to separate outputs and run concurrently.
CHAINS: tuple[tuple[Job, ...], ...] = (
    (funnel_daily_load, funnel_family_rollup),
    (funnel_monthly_load,),
    (
        ledger_weekly_load,
        ledger_weekly_close,
        ledger_summaries_refresh,
        payout_by_account,
    ),
    (pnl_from_mart, pnl_export),
    (vat_enrichment,),
    (ad_placement_load,),
    (pnl_daily_close,),
)
ON_DEMAND_JOBS = (
    ledger_weekly_close,
    ledger_summaries_refresh,
    ad_placement_load,
    pnl_daily_close,
)


class Journal:
    """Job status log for one run date: `done`, `failed`, or `skipped` because an upstream job failed."""

    def __init__(self, warehouse: Warehouse, as_of: date):
        self.spark = warehouse.spark
        self.folder = warehouse.staged("journal", f"as_of={as_of}")
        self.path = self.folder.path

    def record(
        self,
        job_name: str,
        status: str,
        row_count: int | None = None,
        error: str | None = None,
    ) -> None:
        """Record a job's status, replacing any previous entry. The old version is retained under `editions/`."""
        status_df = self.spark.range(1, numPartitions=1).select(
            lit(status).alias("status"),
            lit(row_count).cast("bigint").alias("row_count"),
            lit(error).cast("string").alias("error"),
        )
        self.folder.inside(f"job={job_name}").publish(status_df.write.parquet)

    def read(self) -> DataFrame:
        """Return one row per job with a recorded status."""
        return self.spark.read.schema(
            "status string, row_count bigint, error string, job string"
        ).parquet(self.path)

    def done(self) -> set[str]:
        """Return the names of the jobs that completed successfully."""
        if not list_paths(self.spark, self.path):
            return set()
        return {
            row.job for row in self.read().filter(col("status") == "done").collect()
        }


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    jobs: Sequence[str] | None = None,
    landed_since: date | None = None,
    from_stored_funnel: bool = False,
) -> DataFrame:
    """Run the scheduled loads and reports for one date, or only the given jobs, and return their statuses.

    Jobs already completed for that date are not repeated, so rerunning resumes an interrupted or failed run.
    A failure blocks only its downstream jobs and is raised after the remaining jobs finish.
    """
    jobs_by_name = {job.__name__: job for chain in CHAINS for job in chain}
    selected = list(
        jobs
        or (name for name, job in jobs_by_name.items() if job not in ON_DEMAND_JOBS)
    )
    if unknown := sorted(set(selected) - set(jobs_by_name)):
        raise ValueError(
            f"Unknown jobs {unknown}; the nightly run has {list(jobs_by_name)}"
        )

    warehouse = Warehouse(spark, output_dir)
    journal = Journal(warehouse, as_of)
    pending = set(selected) - journal.done()
    settings = {
        "as_of": as_of,
        "refreshed_at": datetime.combine(as_of, time.min),
        "landed_since": landed_since,
        "from_stored_funnel": from_stored_funnel,
    }
    upstream_jobs = {
        pnl_export: pnl_from_mart,
        funnel_family_rollup: funnel_daily_load if from_stored_funnel else None,
    }

    def run_chain(chain: Sequence[Job]) -> None:
        failures = {}
        for job in (job for job in chain if job.__name__ in pending):
            if upstream_jobs.get(job) in failures:
                journal.record(job.__name__, "skipped")
                continue
            job_kwargs = {
                name: settings[name]
                for name in inspect.signature(job).parameters
                if name in settings
            }
            try:
                journal.record(
                    job.__name__,
                    "done",
                    job(spark, data_dir, warehouse.root, **job_kwargs).count(),
                )
            except Exception as error:
                journal.record(job.__name__, "failed", error=str(error))
                failures[job] = error
        if failures:
            raise ExceptionGroup(
                f"Failed: {', '.join(job.__name__ for job in failures)}",
                list(failures.values()),
            )

    run_concurrently(
        spark,
        {
            " > ".join(job.__name__ for job in chain): partial(run_chain, chain)
            for chain in CHAINS
        },
    )
    return (
        journal.read()
        .filter(col("job").isin(selected))
        .select("job", "status", "row_count")
    )
