"""Alerts on daily advertising budgets."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by

from stallbook.functions.amounts import MONEY_TYPE, sum_money
from stallbook.operators.joins import lookup
from stallbook.operators.ordered import running_total
from stallbook.operators.shaping import all_not_null
from stallbook.plans.ads.spend import CAMPAIGN_DAY, is_cash
from stallbook.schema import TableSpec, by_week
from stallbook.session import checkpoint
from stallbook.sinks.small_writes import AppendOnlyTable
from stallbook.sinks.warehouse import Warehouse
from stallbook.streaming.runner import BATCHES, run_available_now, stream_input

BUDGET_ALERTS = TableSpec(
    "ad_budget_alerts",
    {
        "advert_id": "bigint",
        "date": "date",
        "crossed_at": "timestamp_ntz",
        "spend_at_crossing": MONEY_TYPE,
        "day_spend": MONEY_TYPE,
    },
    tuple(CAMPAIGN_DAY),
    by_week("date"),
)
CHARGE_COLUMNS = {
    "advert_id": "bigint",
    "date": "date",
    "upd_time": "timestamp_ntz",
    "upd_sum": MONEY_TYPE,
}

# The batch ID is part of the key, so replaying a batch after a restart inserts no duplicates.
CASH_CHARGES = TableSpec(
    "ad_cash_charges",
    {**CHARGE_COLUMNS, "batch_id": "bigint"},
    (*CAMPAIGN_DAY, "upd_time", "batch_id"),
    "date",
)


def stream_ad_budget_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    daily_limit: Decimal = Decimal("100.00"),
) -> DataFrame:
    """Record when each campaign's daily cash spend first exceeded the limit."""
    warehouse = Warehouse(spark, output_dir)
    charges = stream_input(warehouse, data_dir, "advert_spend", batches)
    cash_charges = charges.filter(is_cash() & all_not_null(*CHARGE_COLUMNS))
    run_available_now(
        warehouse,
        BUDGET_ALERTS.name,
        cash_charges,
        partial(apply_charges, warehouse, daily_limit),
    )
    return warehouse.table(BUDGET_ALERTS).read()


def apply_charges(
    warehouse: Warehouse, daily_limit: Decimal, charges: DataFrame, batch_id: int
) -> None:
    """Recompute the affected campaign-days, since a late charge or refund can shift or invalidate an alert."""
    history_table = warehouse.table(CASH_CHARGES)
    AppendOnlyTable(history_table).insert_missing(
        _sum_by_timestamp(charges).withColumn("batch_id", lit(batch_id))
    )

    affected_keys = checkpoint(charges.select(*CAMPAIGN_DAY).distinct())
    spend = _sum_by_timestamp(
        lookup(
            history_table.read(history_table.shards_of(affected_keys)),
            affected_keys,
            CAMPAIGN_DAY,
            "inner",
        )
    )
    minute_of_day = expr(
        "cast(upd_time - cast(date AS timestamp_ntz) AS bigint) div 60"
    )
    cumulative_spend = running_total(
        spend, col("upd_sum"), ["upd_time"], CAMPAIGN_DAY, slice_by=minute_of_day
    )
    alerts = (
        cumulative_spend.filter(col("running_total") > daily_limit)
        .groupBy(*CAMPAIGN_DAY)
        .agg(
            F.min("upd_time").alias("crossed_at"),
            min_by("running_total", "upd_time").alias("spend_at_crossing"),
            F.max("group_total").alias("day_spend"),
        )
    )
    warehouse.table(BUDGET_ALERTS).replace_keys(affected_keys, alerts)


def _sum_by_timestamp(charges: DataFrame) -> DataFrame:
    return charges.groupBy(*CAMPAIGN_DAY, "upd_time").agg(
        sum_money("upd_sum").alias("upd_sum")
    )
