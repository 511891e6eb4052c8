"""Reports on the amounts payable by the marketplace to the seller."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    date_sub,
    explode,
    lead,
    sequence,
    unix_date,
    when,
)

from stallbook.defaults import AS_OF, CREDIT_HEADER, PAYABLE_HEADER, REFRESHED_AT
from stallbook.functions.amounts import to_money, sum_money
from stallbook.plans.ledger.lines import (
    loan_repayments,
    net_payout,
    payable_terms,
    read_dated_lines,
    total_payable,
)
from stallbook.sinks.warehouse import Warehouse

HEADERS = {"total_payable": PAYABLE_HEADER, "credit": CREDIT_HEADER}


def daily_payable(lines: DataFrame) -> DataFrame:
    """Aggregate line count, amount payable and loan repayments per report date and account. Supports streaming."""
    return lines.groupBy("date_from", "account").agg(
        count("*").alias("line_count"),
        total_payable().alias("total_payable"),
        loan_repayments().alias("credit"),
    )


def payout_by_account(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = date(2026, 1, 1),
    refreshed_at: datetime = REFRESHED_AT,
) -> DataFrame:
    """Publish the amount payable and the loan repayment deductions per account and report date."""
    daily_totals = daily_payable(
        read_dated_lines(spark, data_dir).filter(col("date_from") >= since)
    )
    report_df = daily_totals.select(
        "date_from", *(to_money(name).alias(name) for name in HEADERS), "account"
    )
    report = Warehouse(spark, output_dir).report("payout_by_account", HEADERS)
    return report.replace(report_df, ["date_from", "account"], refreshed_at)


def payout_total(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    days: int = 1,
    refreshed_at: datetime = REFRESHED_AT,
) -> DataFrame:
    """Append the daily amount payable across all accounts to a running report, starting `days` days before `as_of`.

    Amounts are aggregated per account first, so an account with an unknown (null) amount contributes nothing.
    """
    lines = read_dated_lines(spark, data_dir).filter(
        col("date_from") >= as_of - timedelta(days)
    )
    report_df = (
        daily_payable(lines)
        .groupBy("date_from")
        .agg(to_money(F.sum("total_payable")).alias("total_payable"))
    )
    return (
        Warehouse(spark, output_dir)
        .report("payout_total", HEADERS)
        .append(report_df, ["date_from"], refreshed_at)
    )


def payout_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling seven-day and cumulative amounts payable per account, filling date gaps."""
    daily_totals = (
        read_dated_lines(spark, data_dir)
        .groupBy("account", "date_from")
        .agg(sum_money(net_payout()).alias("paid"), loan_repayments().alias("repaid"))
    )
    # After aggregation there is one row per account and day, so the window partitions are small.
    next_report_date = lead("date_from").over(
        Window.partitionBy("account").orderBy("date_from")
    )
    date_ranges = daily_totals.withColumn(
        "until", coalesce(date_sub(next_report_date, 1), "date_from")
    )
    date_spine = date_ranges.withColumn("date", explode(sequence("date_from", "until")))
    paid, repaid = (
        when(col("date") == col("date_from"), col(name)) for name in ("paid", "repaid")
    )
    running_window = Window.partitionBy("account").orderBy("day_no")
    return date_spine.withColumn("day_no", unix_date("date")).select(
        "account",
        "date",
        to_money(paid).alias("payable"),
        to_money(F.sum(paid).over(running_window.rangeBetween(-6, 0))).alias(
            "payable_7d"
        ),
        to_money(F.sum(paid).over(running_window)).alias("balance"),
        to_money(F.sum(repaid).over(running_window)).alias("loans_repaid"),
    )


def payout_incomplete_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report dates that the payout report shows as 0 only because an amount column is entirely null.

    `known_payable` is the amount payable computed from the available columns.
    """
    terms = payable_terms()
    missing_terms = concat_ws(
        ",", *(when(amount.isNull(), name) for name, amount in terms.items())
    )
    daily_totals = (
        read_dated_lines(spark, data_dir)
        .groupBy("date_from", "account")
        .agg(
            count("*").alias("line_count"),
            missing_terms.alias("missing"),
            sum_money(net_payout()).alias("known_payable"),
        )
    )
    return daily_totals.filter(col("missing") != "")
