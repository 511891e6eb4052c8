"""Flattening and deduplication of funnel records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count, desc, expr

from stallbook.functions.periods import duration_minutes, month_label
from stallbook.functions.text import family_code
from stallbook.operators.ranking import deduplicate
from stallbook.operators.shaping import all_not_null
from stallbook.sources import feeds
from stallbook.sources.inputs import read_input
from stallbook.sources.pages import parse_entries

PRODUCT_DAY = ("nm_id", "date")

# Schema of the stored funnel tables, in column order.
FUNNEL_COLUMNS = {
    "account": "varchar(255)",
    "nm_id": "bigint",
    "vendor_code": "varchar(255)",
    "title": "varchar(255)",
    "subject_id": "bigint",
    "subject_name": "varchar(255)",
    "brand_name": "varchar(255)",
    "product_rating": "decimal(5,2)",
    "feedback_rating": "decimal(5,2)",
    "stocks_wb": "bigint",
    "stocks_mp": "bigint",
    "balance_sum": "bigint",
    "open_count": "bigint",
    "cart_count": "bigint",
    "order_count": "bigint",
    "orders_sum": "bigint",
    "buyout_count": "bigint",
    "buyout_sum": "bigint",
    "cancel_count": "bigint",
    "cancel_sum": "bigint",
    "avg_price": "decimal(12,2)",
    "avg_orders_count_per_day": "decimal(10,2)",
    "share_order_percent": "decimal(10,2)",
    "add_to_wish_list": "bigint",
    "time_to_ready": "bigint",
    "localization_percent": "decimal(10,2)",
    "date": "date",
    "month": "string",
    "wild": "string",
}

# Maps each flattened column to its nested field path in the feed.
_FIELD_PATHS = {
    "vendor_code": "product.vendorCode",
    "title": "product.title",
    "subject_id": "product.subjectId",
    "subject_name": "product.subjectName",
    "brand_name": "product.brandName",
    "product_rating": "product.productRating",
    "feedback_rating": "product.feedbackRating",
    "stocks_wb": "product.stocks.wb",
    "stocks_mp": "product.stocks.mp",
    "balance_sum": "product.stocks.balanceSum",
    "open_count": "statistic.selected.openCount",
    "cart_count": "statistic.selected.cartCount",
    "order_count": "statistic.selected.orderCount",
    "orders_sum": "statistic.selected.orderSum",
    "buyout_count": "statistic.selected.buyoutCount",
    "buyout_sum": "statistic.selected.buyoutSum",
    "cancel_count": "statistic.selected.cancelCount",
    "cancel_sum": "statistic.selected.cancelSum",
    "avg_price": "statistic.selected.avgPrice",
    "avg_orders_count_per_day": "statistic.selected.avgOrdersCountPerDay",
    "share_order_percent": "statistic.selected.shareOrderPercent",
    "add_to_wish_list": "statistic.selected.addToWishlist",
    "localization_percent": "statistic.selected.localizationPercent",
    "first_day": "statistic.selected.period.start",
    "date": "statistic.selected.period.end",
}


def flatten(records: DataFrame) -> DataFrame:
    """Flatten the `product` and `statistic` structs. Each record covers `first_day` through `date`."""
    flattened = records.selectExpr(
        "*", *(f"{path} AS {name}" for name, path in _FIELD_PATHS.items())
    )
    derived_columns = {
        "time_to_ready": duration_minutes(col("statistic.selected.timeToReady")),
        "month": month_label("date"),
        "wild": family_code("vendor_code"),
    }
    return flattened.withColumns(derived_columns).drop("product", "statistic")


def monthly_entries(pages: DataFrame) -> DataFrame:
    """Parse and flatten the entries of the monthly feed."""
    return flatten(
        parse_entries(pages, feeds.FUNNEL_MONTH).withColumn(
            "nm_id", col("product.nmId")
        )
    )


def dedup_order() -> list[Column]:
    """Return the deduplication sort order: latest load, highest order value, most views, lowest record ID."""
    return [desc("load_date"), desc("orders_sum"), desc("open_count"), asc("record_id")]


def filter_valid_keys(records: DataFrame) -> DataFrame:
    """Flatten the records and keep those with a non-null product ID and date."""
    return flatten(records).filter(all_not_null(*PRODUCT_DAY))


def current_funnel(records: DataFrame) -> DataFrame:
    """Deduplicate to one record per product and day across all accounts."""
    return deduplicate(filter_valid_keys(records), PRODUCT_DAY, dedup_order())


def read_current_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the funnel records and deduplicate them with `current_funnel`."""
    return current_funnel(read_input(spark, data_dir, "funnel_records"))


def deduplicate_per_load(flat_records: DataFrame) -> DataFrame:
    """Deduplicate to one record per product and day within each load."""
    return deduplicate(flat_records, [*PRODUCT_DAY, "load_date"], dedup_order())


def record_versions(flat_records: DataFrame) -> DataFrame:
    """Return the distinct versions per load, product and day, with their account, `orders_sum` and `copies`.

    A 64-bit fingerprint is shuffled instead of the other columns; it only needs to distinguish versions of
    the same key. Hashing skips nulls, so each column's null flag is hashed too.
    """
    hash_args = ", ".join(
        f"{column}, {column} IS NULL"
        for column in FUNNEL_COLUMNS
        if column not in ("month", "wild")
    )
    hashed = flat_records.withColumn("fingerprint", expr(f"xxhash64({hash_args})"))
    versions = hashed.groupBy(
        "load_date", *PRODUCT_DAY, "account", "orders_sum", "fingerprint"
    )
    return versions.agg(count("*").alias("copies"))
