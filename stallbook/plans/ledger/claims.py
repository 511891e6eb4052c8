"""Settlement lines that are candidates for claims against the marketplace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, to_date

from stallbook.functions.amounts import MONEY_TYPE, PRICE_TYPE
from stallbook.operators.joins import lookup
from stallbook.operators.medians import median_and_deviation
from stallbook.operators.ranking import rows_at_max
from stallbook.plans.ledger.lines import has_product, is_sale
from stallbook.plans.profit.rates import rate_card, with_effective_rate
from stallbook.session import checkpoint
from stallbook.sources.inputs import read_input, read_inputs


def ledger_max_cashback_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settlement lines with the maximum cashback discount, including ties."""
    return rows_at_max(
        read_input(spark, data_dir, "daily_ledger"), "cashback_discount"
    ).select(
        "rrd_id",
        "realizationreport_id",
        "account",
        "date_from",
        "srid",
        "nm_id",
        "doc_type_name",
        "retail_amount",
        "cashback_discount",
    )


def commission_overcharge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settled sales whose commission exceeds the negotiated rate in effect on the order date."""
    lines, rate_sheet = read_inputs(spark, data_dir, "daily_ledger", "rate_sheet")
    sales = lines.filter(is_sale()).withColumn(
        "order_date", coalesce(to_date("order_dt"), "date_from")
    )
    sales_with_rate = with_effective_rate(sales, rate_card(rate_sheet), "order_date")
    excess_percent = col("commission_percent") - col("rate")
    return sales_with_rate.filter(excess_percent > 0).select(
        "rrd_id",
        "account",
        "srid",
        "nm_id",
        "subject_name",
        "order_date",
        "commission_percent",
        col("rate").alias("agreed_percent"),
        (col("retail_amount") * excess_percent / 100)
        .cast(MONEY_TYPE)
        .alias("overcharge"),
    )


def delivery_charge_outliers(
    spark: SparkSession, data_dir: str, min_lines: int = 20, deviations: int = 6
) -> DataFrame:
    """Find delivery charges that are high outliers for their product.

    A charge is flagged if it is above twice the product's median and more than `deviations` median absolute
    deviations above the median. Both medians are exact.
    """
    charge = col("delivery_rub")
    median = col("median")
    lines = read_input(spark, data_dir, "daily_ledger").filter(
        (charge > 0) & has_product()
    )
    product_stats = median_and_deviation(lines, "nm_id", "delivery_rub").filter(
        col("row_count") >= min_lines
    )
    lines_with_stats = lookup(lines, checkpoint(product_stats), ["nm_id"], "inner")
    return lines_with_stats.filter(
        charge > greatest(2 * median, median + deviations * col("deviation"))
    ).select(
        "rrd_id",
        "account",
        "date_from",
        "nm_id",
        "delivery_rub",
        median.alias("median_charge"),
        col("deviation").cast(PRICE_TYPE).alias("median_deviation"),
    )
