"""Consistency audit of account names across input tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, lit, trim

from stallbook.functions.text import normalize_account_key
from stallbook.operators.shaping import union_all
from stallbook.sources.inputs import read_input

# Input tables, grouped by how the profit models match their account names.
EXACT_MATCH_TABLES = ("product_days",)
UPPERCASE_MATCH_TABLES = ("advert_stat", "articles", "funnel_records")
UNJOINED_TABLES = ("api_pages", "daily_ledger")


def account_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, per table, the account names that differ from their most frequent spelling in case or padding.

    `splits_profit` flags variants that a profit model reading that table would treat as a separate account.
    The mart model groups by the exact string; the others are case-insensitive but do not trim.
    """
    counts = union_all(
        *(
            read_input(spark, data_dir, table)
            .groupBy(lit(table).alias("table_name"), "account")
            .count()
            for table in (
                *EXACT_MATCH_TABLES,
                *UPPERCASE_MATCH_TABLES,
                *UNJOINED_TABLES,
            )
        )
    )
    spellings = counts.filter(col("account").isNotNull()).toDF(
        "table_name", "spelling", "row_count"
    )
    with_frequency = spellings.withColumn(
        "uses", F.sum("row_count").over(Window.partitionBy("spelling"))
    )
    by_frequency = Window.partitionBy(normalize_account_key(trim("spelling"))).orderBy(
        desc("uses"), "spelling"
    )
    with_canonical = with_frequency.select(
        first("spelling").over(by_frequency).alias("account"), *spellings.columns
    )
    variants = with_canonical.filter(col("spelling") != col("account"))
    source = col("table_name")
    splits_profit = source.isin(*EXACT_MATCH_TABLES) | (
        source.isin(*UPPERCASE_MATCH_TABLES)
        & (normalize_account_key("spelling") != normalize_account_key())
    )
    return variants.withColumn("splits_profit", splits_profit)
