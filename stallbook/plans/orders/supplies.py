"""Parsing and reports for the supply orders feed, which maps orders to supplies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from stallbook.sources import feeds
from stallbook.sources.pages import read_pages, filter_records, parse_entries


def supply_orders(pages: DataFrame) -> DataFrame:
    """Parse supply order records. Each record has its own account, which may differ from the page's account."""
    records = filter_records(parse_entries(pages, feeds.SUPPLY_ORDERS))
    return records.select(
        "page_id",
        "position",
        col("record_account").alias("account"),
        "supply_id",
        "order_id",
    )


def supply_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, distinct orders and distinct supplies per account."""
    return (
        supply_orders(read_pages(spark, data_dir))
        .groupBy("account")
        .agg(
            count("*").alias("record_count"),
            count_distinct("order_id").alias("order_count"),
            count_distinct("supply_id").alias("supply_count"),
        )
    )


def supply_lookup(
    spark: SparkSession,
    data_dir: str,
    account: str = "Зорвина",
    supply_id: str = "SUP-7100",
) -> DataFrame:
    """Return the orders for the given account and supply."""
    records = supply_orders(read_pages(spark, data_dir))
    return records.filter((col("account") == account) & (col("supply_id") == supply_id))
