"""Shared inputs and output table schemas for the P&L models."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.amounts import or_zero, round_to_integer
from stallbook.functions.periods import Period
from stallbook.plans.funnel.records import read_current_funnel
from stallbook.schema import TableSpec, by_month
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources.inputs import read_input

ACCOUNT_DAY = ["account", "date"]
ARTICLE_DAY = ["article_id", "date"]

# Measures of the mart and flat-rate models, in table column order.
PNL_MEASURES = (
    "orders_sum",
    "sales_sum",
    "profit_by_ind_cond_orders",
    "profit_by_ind_cond_sales",
    "sales_count",
    "order_count",
    "adv_spend",
    "bonuses",
    "profit_cond_sales_minus_adv_spend",
    "cost_price_orders",
    "cost_price_sales",
    "general_profit_orders",
)


@dataclass(frozen=True)
class PnlInputs:
    """Reader for the P&L input tables, with an optional period filter on dated tables.

    The models include the date in every grouping and join key, so one plan covers any number of days. If
    `loaded_before` is set, only orders and sales loaded before that day are read.
    """

    spark: SparkSession
    data_dir: str
    period: Period | None = None
    loaded_before: date | None = None

    def whole_table(self, name: str) -> DataFrame:
        """Read an input table without the period filter. `loaded_before` still applies."""
        df = read_input(self.spark, self.data_dir, name)
        if self.loaded_before and "loaded_at" in df.columns:
            return df.filter(f"loaded_at < TIMESTAMP_NTZ '{self.loaded_before}'")
        return df

    def dated(self, name: str) -> DataFrame:
        """Read the rows of an input table whose date falls in the period."""
        return self._in_period(self.whole_table(name))

    def funnel(self) -> DataFrame:
        """Read the current funnel records for the period."""
        return self._in_period(read_current_funnel(self.spark, self.data_dir))

    def _in_period(self, df: DataFrame) -> DataFrame:
        return df.filter(self.period.holds() if self.period else "date IS NOT NULL")


def pnl_table_spec(name: str, measures: dict[str, str] | None = None) -> TableSpec:
    """Build a table spec keyed by account and day. Measures default to PNL_MEASURES as bigint columns."""
    columns = {
        "account": "string",
        **(measures or dict.fromkeys(PNL_MEASURES, "bigint")),
        "date": "date",
    }
    return TableSpec(name, columns, tuple(ACCOUNT_DAY), by_month("date"))


def finalize_measures(df: DataFrame) -> DataFrame:
    """Round the PNL_MEASURES and fill nulls with 0. Apply this last, so nulls propagate through the formulas."""
    return df.select(
        "account",
        *(or_zero(round_to_integer(name)).alias(name) for name in PNL_MEASURES),
        "date",
    )


def upsert_pnl(
    spark: SparkSession, output_dir: str | None, spec: TableSpec, df: DataFrame
) -> DataFrame:
    """Upsert a model's rows into its table and return the updated table."""
    table = Warehouse(spark, output_dir).table(spec)
    table.upsert(df)
    return table.read()
