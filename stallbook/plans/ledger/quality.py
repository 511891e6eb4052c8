"""Data quality metrics for the daily ledger: arrival delays and duplicate lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from stallbook.functions.amounts import to_money, safe_ratio, sum_money
from stallbook.plans.ledger.fields import LINE_KEY
from stallbook.plans.ledger.lines import net_payout, read_dated_lines


def ledger_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count and payout by days from report date to issue date, to help size the reload window.

    `share_arrived` is the cumulative share of the account's lines that arrive within the given delay.
    """
    lines = read_dated_lines(spark, data_dir).filter(col("create_dt").isNotNull())
    delays = lines.groupBy(
        "account", datediff("create_dt", "date_from").alias("delay_days")
    ).agg(count("*").alias("line_count"), sum_money(net_payout()).alias("net_payout"))
    account_window = Window.partitionBy("account")
    line_count_over = F.sum("line_count").over
    return delays.withColumn(
        "share_arrived",
        safe_ratio(
            line_count_over(account_window.orderBy("delay_days")),
            line_count_over(account_window),
        ),
    )


def ledger_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate line counts and the resulting excess payout per report date and account.

    Payout reports do not deduplicate. If duplicates differ in amount, the highest payout is treated as correct.
    """
    key_counts = (
        read_dated_lines(spark, data_dir)
        .groupBy("date_from", "account", *LINE_KEY)
        .agg(
            count("*").alias("copies"),
            (sum_money(net_payout()) - F.max(net_payout())).alias("extra"),
        )
    )
    return (
        key_counts.filter(col("copies") > 1)
        .groupBy("date_from", "account")
        .agg(
            count("*").alias("repeated_lines"),
            F.sum(col("copies") - 1).alias("extra_copies"),
            to_money(F.sum("extra")).alias("extra_payout"),
        )
    )
