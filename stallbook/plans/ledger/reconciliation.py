"""Reconcile the daily ledger against the sales feed and the weekly settlement pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when

from stallbook.functions.amounts import to_money, sum_money
from stallbook.functions.text import has_order_id
from stallbook.operators.joins import lookup
from stallbook.operators.ranking import deduplicate
from stallbook.operators.shaping import union_all
from stallbook.plans.ledger.audits import PAYOUT_AMOUNTS, parse_payout_records
from stallbook.plans.ledger.lines import is_sale
from stallbook.session import checkpoint
from stallbook.sources.inputs import read_input, read_inputs
from stallbook.sources.pages import latest_first, read_pages


def ledger_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unsettled sales, settlements without a sale, and orders with mismatched amounts or row counts."""
    sales, lines = read_inputs(spark, data_dir, "mp_sales", "daily_ledger")
    combined = union_all(
        sales.filter("is_realization").select(
            "srid", "price_with_disc", lit(1).alias("sold")
        ),
        lines.filter(is_sale()).select(
            "srid", "retail_amount", lit(1).alias("settled")
        ),
    )
    orders = (
        combined.filter(has_order_id())
        .groupBy("srid")
        .agg(
            count("sold").alias("sale_rows"),
            count("settled").alias("ledger_lines"),
            to_money(sum_money("price_with_disc")).alias("sale_amount"),
            to_money(sum_money("retail_amount")).alias("ledger_amount"),
        )
    )
    difference = to_money(col("ledger_amount") - col("sale_amount"))
    status = (
        when(col("ledger_lines") == 0, "not_settled")
        .when(col("sale_rows") == 0, "no_sale")
        .when(col("sale_rows") != col("ledger_lines"), "count_differs")
        .when(difference != 0, "amount_differs")
    )
    compared = orders.select(
        "srid",
        status.alias("status"),
        *orders.columns[1:],
        difference.alias("difference")
    )
    return compared.filter(col("status").isNotNull())


def ledger_weekly_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly settlement lines with a matching, mismatched or missing daily line, per account and week."""
    records = parse_payout_records(read_pages(spark, data_dir))
    latest_records = deduplicate(
        records.filter(col("rrd_id").isNotNull()), ["rrd_id"], latest_first()
    )
    weekly = checkpoint(
        latest_records.select("rrd_id", "account", "period_start", *PAYOUT_AMOUNTS)
    )
    daily = read_input(spark, data_dir, "daily_ledger")

    # Each daily line joins to at most one weekly line, so duplicate daily lines cannot cause join fan-out.
    amounts = struct(*PAYOUT_AMOUNTS)
    joined = lookup(
        daily, weekly.select("rrd_id", amounts.alias("weekly")), ["rrd_id"], "inner"
    )
    match_flags = joined.groupBy("rrd_id").agg(
        bool_or(amounts == col("weekly")).alias("equal")
    )
    reconciled = weekly.join(match_flags, "rrd_id", "left").withColumn(
        "matched", col("equal").eqNullSafe(True)
    )
    return reconciled.groupBy("account", "period_start").agg(
        count("*").alias("line_count"),
        count_if("matched").alias("matched_count"),
        count_if(~col("equal")).alias("differing_count"),
        count_if(col("equal").isNull()).alias("missing_count"),
        to_money(sum_money("ppvz_for_pay", ~col("matched"))).alias("unmatched_for_pay"),
    )
