"""Build and incrementally refresh summary tables derived from the daily ledger."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stallbook.functions.amounts import MONEY_TYPE, to_money, sum_money
from stallbook.functions.periods import week_start
from stallbook.operators.shaping import union_all
from stallbook.plans.ledger.lines import (
    FEES,
    WITHHELD,
    is_loan,
    loan_repayments,
    payable_terms,
    total_payable,
)
from stallbook.schema import TableSpec, by_week
from stallbook.session import run_concurrently
from stallbook.sinks.tables import shard_name
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources.inputs import read_input


@dataclass(frozen=True)
class Summary:
    """A derived table, sharded by report week. `control_column` is summed to validate a refresh."""

    name: str
    spec: TableSpec
    build: Callable[[DataFrame], DataFrame]
    control_column: str


def penalties_by_reason(lines: DataFrame) -> DataFrame:
    """Aggregate penalties per report date, account, product and reason."""
    return _aggregate_charge(
        lines, "penalty", ["date_from", "account", "nm_id", "bonus_type_name"]
    )


def deductions_by_reason(lines: DataFrame) -> DataFrame:
    """Aggregate deductions per report date, account and reason, with loan repayments flagged."""
    return _aggregate_charge(
        lines, "deduction", ["date_from", "account", "bonus_type_name"]
    ).withColumn("is_loan", is_loan())


def _aggregate_charge(
    lines: DataFrame, charge_col: str, group_keys: Sequence[str]
) -> DataFrame:
    charged_lines = lines.filter(col(charge_col) != 0)
    return charged_lines.groupBy(*group_keys).agg(
        count("*").alias("line_count"), sum_money(charge_col).alias(charge_col)
    )


def weekly_totals(lines: DataFrame) -> DataFrame:
    """Aggregate proceeds, returns, each charge type, loan repayments and the amount payable per week and account."""
    measures = {
        **payable_terms(),
        **{fee: sum_money(fee) for fee in FEES},
        "credit": loan_repayments(),
        "total_payable": total_payable(),
    }
    grouped = lines.filter(col("date_from").isNotNull()).groupBy(
        week_start("date_from"), "account"
    )
    return grouped.agg(
        *(to_money(amount).alias(name) for name, amount in measures.items())
    )


def _summary_spec(
    name: str, keys: dict[str, str], measures: dict[str, str]
) -> TableSpec:
    date_col = next(iter(keys))
    return TableSpec(name, {**keys, **measures}, tuple(keys), by_week(date_col))


PENALTIES = Summary(
    "penalties",
    _summary_spec(
        "penalties_summary",
        {
            "date_from": "date",
            "account": "string",
            "nm_id": "bigint",
            "bonus_type_name": "string",
        },
        {"line_count": "bigint", "penalty": MONEY_TYPE},
    ),
    penalties_by_reason,
    "penalty",
)
DEDUCTIONS = Summary(
    "deductions",
    _summary_spec(
        "deductions_summary",
        {"date_from": "date", "account": "string", "bonus_type_name": "string"},
        {"is_loan": "boolean", "line_count": "bigint", "deduction": MONEY_TYPE},
    ),
    deductions_by_reason,
    "deduction",
)
WEEKLY = Summary(
    "weekly",
    _summary_spec(
        "weekly_ledger_summary",
        {"week_start": "date", "account": "string"},
        dict.fromkeys(
            ("sales_pay", "returns_pay", *WITHHELD, *FEES, "credit", "total_payable"),
            MONEY_TYPE,
        ),
    ),
    weekly_totals,
    "sales_pay",
)
SUMMARIES = (PENALTIES, DEDUCTIONS, WEEKLY)


def penalties_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of penalties per report date, account, product and reason."""
    return _rebuild_summary(spark, data_dir, output_dir, PENALTIES)


def deductions_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of deductions per report date, account and reason, with loan repayments flagged."""
    return _rebuild_summary(spark, data_dir, output_dir, DEDUCTIONS)


def weekly_ledger_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of weekly settlement totals per account."""
    return _rebuild_summary(spark, data_dir, output_dir, WEEKLY)


def _rebuild_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None, summary: Summary
) -> DataFrame:
    table = Warehouse(spark, output_dir).table(summary.spec)
    table.replace(summary.build(read_input(spark, data_dir, "daily_ledger")))
    return table.read()


def ledger_summaries_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    issued_since: date = date(2026, 1, 21),
) -> DataFrame:
    """Refresh the three ledger summaries for lines issued on or after `issued_since` and return their control totals.

    A summary that has never been built is first initialized from the lines issued before that date.
    """
    warehouse = Warehouse(spark, output_dir)
    lines = read_input(spark, data_dir, "daily_ledger")
    is_old = col("create_dt") < issued_since
    refresh_summaries(
        warehouse,
        lines.filter(is_old),
        lines.filter(~is_old | col("create_dt").isNull()),
    )
    return union_all(*(_control_totals(warehouse, summary) for summary in SUMMARIES))


def refresh_summaries(
    warehouse: Warehouse,
    old_lines: DataFrame,
    new_lines: DataFrame,
    summaries: Sequence[Summary] = SUMMARIES,
) -> None:
    """Recompute every report week that contains new lines, regardless of its age.

    A summary that fails to refresh keeps its previous contents. The others are still refreshed, and then all
    failures are raised together.
    """
    affected_weeks = [
        week
        for (week,) in new_lines.select(week_start("date_from")).distinct().collect()
    ]
    affected_lines = filter_by_weeks(old_lines, affected_weeks).unionByName(new_lines)

    def refresh(summary: Summary) -> None:
        table = warehouse.table(summary.spec)
        if not table.is_complete():
            table.replace(summary.build(old_lines))
        table.replace(
            summary.build(affected_lines), [shard_name(week) for week in affected_weeks]
        )

    run_concurrently(
        warehouse.spark,
        {summary.name: partial(refresh, summary) for summary in summaries},
    )


def filter_by_weeks(lines: DataFrame, weeks: Collection[date | None]) -> DataFrame:
    """Filter lines to the given report weeks. None matches lines with a null report date."""
    week_starts = [week for week in weeks if week]
    # The lower bound is logically redundant, but unlike the week predicate it is pushed down to the file scan.
    in_weeks = (col("date_from") >= min(week_starts, default=None)) & week_start(
        "date_from"
    ).isin(week_starts)
    return lines.filter(
        in_weeks | col("date_from").isNull() if None in weeks else in_weeks
    )


def _control_totals(warehouse: Warehouse, summary: Summary) -> DataFrame:
    return (
        warehouse.table(summary.spec)
        .read()
        .select(
            lit(summary.name).alias("summary"),
            count("*").alias("row_count"),
            to_money(F.sum(summary.control_column)).alias("amount"),
        )
    )
