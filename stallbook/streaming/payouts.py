"""Running payout totals."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.amounts import MONEY_TYPE
from stallbook.plans.ledger.payout import daily_payable
from stallbook.schema import TableSpec, by_month
from stallbook.sinks.warehouse import Warehouse
from stallbook.streaming.runner import BATCHES, run_available_now, stream_input

# Every state store partition writes files in every micro-batch, regardless of its size.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

PAYOUT_TOTALS = TableSpec(
    "payout_totals",
    {
        "date_from": "date",
        "account": "string",
        "line_count": "bigint",
        "total_payable": MONEY_TYPE,
        "credit": MONEY_TYPE,
    },
    ("date_from", "account"),
    by_month("date_from"),
)


def stream_payout_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Update each account's daily amount payable and loan repayments as ledger lines arrive.

    The running sums are held in Spark's state store, with one entry per account and day.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(PAYOUT_TOTALS)
    ledger_lines = stream_input(warehouse, data_dir, "daily_ledger", batches).filter(
        "date_from IS NOT NULL"
    )
    totals = daily_payable(ledger_lines).fillna(0)
    run_available_now(
        warehouse,
        PAYOUT_TOTALS.name,
        totals,
        lambda updates, _: table.upsert_distinct(updates),
        SMALL_STATE_SETTINGS,
    )
    return table.read()
