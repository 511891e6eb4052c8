"""Reports built from the stored P&L tables. Publishing never modifies a table."""

from collections.abc import Sequence
from datetime import date, datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from stallbook.defaults import AS_OF, REFRESHED_AT
from stallbook.functions.periods import Period, trailing_days
from stallbook.operators.ordered import add_row_numbers
from stallbook.operators.shaping import stringify, union_all
from stallbook.plans.profit.books import PnlInputs
from stallbook.plans.profit.category_rate import TABLES, category_rate_pnl
from stallbook.plans.profit.flat_rate import PNL_FLAT_RATE, flat_rate_pnl
from stallbook.plans.profit.mart import PNL_MART, mart_pnl
from stallbook.plans.profit.unit_economics import RateMode
from stallbook.session import run_concurrently
from stallbook.sinks.warehouse import Warehouse

PUBLISHED_SINCE = date(2025, 12, 1)


class Model(StrEnum):
    """Supported P&L models."""

    MART = "mart"
    FLAT = "flat"
    CATEGORY = "category"
    EFFECTIVE = "effective"


# Model -> (table spec, function that computes its rows).
_MODELS = {
    Model.MART: (PNL_MART, mart_pnl),
    Model.FLAT: (PNL_FLAT_RATE, flat_rate_pnl),
    Model.CATEGORY: (TABLES[RateMode.CUTOVER], category_rate_pnl),
    Model.EFFECTIVE: (
        TABLES[RateMode.EFFECTIVE],
        partial(category_rate_pnl, rate_mode=RateMode.EFFECTIVE),
    ),
}
_SHARED_COLUMNS = ("model", "row_no", "account", "date", "adv_spend", "bonuses")


def pnl_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = PUBLISHED_SINCE,
    model: Model = Model.MART,
) -> DataFrame:
    """Publish a model's stored P&L from `since` onward, sorted by date and account.

    Account-days missing from the model's table are computed for the report; stored rows take precedence.
    """
    warehouse = Warehouse(spark, output_dir)
    return _publish(
        warehouse,
        "pnl_export",
        _read_or_compute(warehouse, data_dir, model, Period(since, date.max)),
    )


def pnl_history_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    days: int = 52,
    refreshed_at: datetime = REFRESHED_AT,
    model: Model = Model.MART,
) -> DataFrame:
    """Append the trailing days of stored P&L to the history report as strings, newest first.

    Account-days missing from the model's table are computed for the report; stored rows take precedence.
    """
    warehouse = Warehouse(spark, output_dir)
    pnl = _read_or_compute(warehouse, data_dir, model, trailing_days(as_of, days))
    numbered = add_row_numbers(pnl, [desc("date"), "account"])
    return warehouse.report("pnl_history").append(
        stringify(numbered, pnl.columns), ["row_no"], refreshed_at
    )


def pnl_models_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[Model] = (Model.FLAT, Model.CATEGORY, Model.EFFECTIVE),
    since: date = PUBLISHED_SINCE,
    publish_only: bool = False,
) -> DataFrame:
    """Backfill each model's full history, then publish a sorted report using only its stored table.

    With `publish_only`, no input is read and no table is written. Returns the union of the reports.
    """
    warehouse = Warehouse(spark, output_dir)

    def backfill(model: Model) -> None:
        spec, compute = _MODELS[model]
        warehouse.table(spec).upsert(compute(PnlInputs(spark, data_dir)))

    def publish(model: Model) -> DataFrame:
        stored = warehouse.table(_MODELS[model][0]).read().filter(col("date") >= since)
        return _publish(warehouse, f"pnl_{model}", stored).withColumn(
            "model", lit(str(model))
        )

    if not publish_only:
        run_concurrently(spark, {model: partial(backfill, model) for model in models})
    reports = union_all(*map(publish, dict.fromkeys(models)))
    return reports.select(*_SHARED_COLUMNS, *reports.drop(*_SHARED_COLUMNS).columns)


def _read_or_compute(
    warehouse: Warehouse, data_dir: str, model: Model, period: Period
) -> DataFrame:
    spec, compute = _MODELS[model]
    table = warehouse.table(spec)
    stored = table.read().filter(period.holds())
    computed = spec.conform(compute(PnlInputs(warehouse.spark, data_dir, period)))
    return stored.unionByName(table.without_keys(computed, stored))


def _publish(warehouse: Warehouse, name: str, pnl: DataFrame) -> DataFrame:
    return warehouse.report(name).replace(
        add_row_numbers(pnl, ["date", "account"]), ["row_no"]
    )
