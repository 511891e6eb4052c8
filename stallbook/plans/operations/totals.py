"""Control totals for reconciling the row counts of each load."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallbook.defaults import AS_OF
from stallbook.operators.shaping import union_all
from stallbook.plans.ads.campaigns import campaign_registry
from stallbook.plans.funnel.loads import funnel_daily_load, funnel_monthly_load
from stallbook.plans.ledger.load import ledger_weekly_load
from stallbook.plans.profit.rates import rate_card_load
from stallbook.session import run_concurrently
from stallbook.sinks.loading import COUNTS, totals_journal
from stallbook.sinks.warehouse import Warehouse


def load_control_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the five loads and report how many rows each one read, skipped, rejected, superseded and saved.

    Each load writes its own totals under `totals/`, regardless of how it is triggered.
    """
    warehouse = Warehouse(spark, output_dir)
    extra_args = dict.fromkeys(
        (funnel_daily_load, funnel_monthly_load, ledger_weekly_load), (as_of,)
    )
    extra_args |= dict.fromkeys((campaign_registry, rate_card_load), ())
    loads = {
        load.__name__: partial(load, spark, data_dir, warehouse.root, *args)
        for load, args in extra_args.items()
    }
    run_concurrently(spark, loads)
    return union_all(*(latest_totals(warehouse, job_name) for job_name in loads))


def latest_totals(warehouse: Warehouse, job_name: str) -> DataFrame:
    """Return the control totals from a load's latest run as a single row."""
    journal = totals_journal(warehouse, job_name)
    return journal.read(after=journal.last_run() - 1).select(
        lit(job_name).alias("job"), *COUNTS
    )
