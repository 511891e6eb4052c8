"""Load and apply the rate card: negotiated commission percentages per category, versioned by effective date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    date_sub,
    desc,
    explode,
    lead,
    least,
    length,
    lit,
    when,
)

from stallbook.defaults import OPEN_END, RATE_CUTOVER
from stallbook.operators.joins import broadcast_if_small
from stallbook.operators.ranking import deduplicate
from stallbook.operators.shaping import all_not_null, require_columns
from stallbook.schema import TableSpec
from stallbook.sinks.loading import Load
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources.inputs import read_upload

# Rates are negotiated for two fulfilment schemes; all profit formulas use this one.
APPLIED_RATE = "fbs_individual_conditions"

MAX_CATEGORY_CHARS = 255

RATE_CARD = TableSpec(
    "individual_conditions",
    {
        "subject_name": f"varchar({MAX_CATEGORY_CHARS})",
        "fbo_individual_conditions": "decimal(5,2)",
        "fbs_individual_conditions": "decimal(5,2)",
        "date_from": "date",
        "date_to": "date",
    },
    ("subject_name", "date_from"),
)


def rate_card_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the uploaded commission workbooks into the rate card, keeping the last row per key.

    Every version is stored with an open-ended `date_to`. Duplicate keys within an upload are reported as likely typos.
    """
    uploads_df = read_upload(spark, data_dir, "rate_sheet").withColumn(
        "date_to", lit(OPEN_END)
    )
    require_columns(
        uploads_df.columns,
        [*RATE_CARD.columns, "row_no", "upload_no"],
        "The rate sheet",
    )
    warehouse = Warehouse(spark, output_dir)
    key_counts_df = (
        uploads_df.filter(all_not_null(*RATE_CARD.keys))
        .groupBy("upload_no", *RATE_CARD.keys)
        .count()
    )
    warehouse.set_aside(
        "individual_conditions_repeats", key_counts_df.filter(col("count") > 1)
    )
    with Load(warehouse, "rate_card_load") as load:
        load.take_rows(uploads_df, lit(True), has_valid_key())
        load.save_preferred(RATE_CARD, uploads_df, [desc("row_no")], has_valid_key())
    return warehouse.table(RATE_CARD).read()


def has_valid_key() -> Column:
    """Return a predicate checking that category and start date are non-null and the category is not too long."""
    return all_not_null(*RATE_CARD.keys) & (
        length("subject_name") <= MAX_CATEGORY_CHARS
    )


def rate_card(rate_sheet_df: DataFrame, end_date: date = date.max) -> DataFrame:
    """Return the last row per category and start date, with `date_to` set to `end_date`."""
    versions_df = deduplicate(
        rate_sheet_df.filter(all_not_null(*RATE_CARD.keys)),
        RATE_CARD.keys,
        [desc("row_no")],
    )
    return versions_df.withColumn("date_to", lit(end_date))


def with_effective_rate(
    facts_df: DataFrame, rate_card_df: DataFrame, date_col: str = "date"
) -> DataFrame:
    """Add `rate` and `rate_from` via an as-of join to the category's latest version starting on or before `date_col`."""
    next_start = lead("date_from").over(
        Window.partitionBy("subject_name").orderBy("date_from")
    )
    versions_df = rate_card_df.select(
        col("subject_name").alias("_category"),
        col("date_from").alias("rate_from"),
        least(date_sub(next_start, 1), "date_to").alias("_rate_to"),
        col(APPLIED_RATE).alias("rate"),
    )
    is_effective = col(date_col).between(col("rate_from"), col("_rate_to"))
    joined_df = facts_df.join(
        broadcast_if_small(versions_df),
        (col("subject_name") == col("_category")) & is_effective,
        "left",
    )
    return joined_df.drop("_category", "_rate_to")


def with_cutover_rates(
    facts_df: DataFrame, rate_card_df: DataFrame, cutover: date = RATE_CUTOVER
) -> DataFrame:
    """Add `rate_sum` and `rate_count` over the category's versions in the fact's period (before or after cutover).

    A version starting on the cutover date counts in both periods. Facts on the cutover date get no rate.
    """
    start_date = col("date_from")
    fact_date = col("date")
    rate_periods = array_compact(
        array(
            when(start_date <= cutover, "before"), when(start_date >= cutover, "after")
        )
    )
    rates_df = (
        rate_card_df.withColumn("_side", explode(rate_periods))
        .groupBy("subject_name", "_side")
        .agg(
            F.sum(APPLIED_RATE).alias("rate_sum"),
            count(APPLIED_RATE).alias("rate_count"),
        )
    )
    fact_period = when(fact_date < cutover, "before").when(fact_date > cutover, "after")
    joined_df = facts_df.withColumn("_side", fact_period).join(
        broadcast_if_small(rates_df), ["subject_name", "_side"], "left"
    )
    return joined_df.drop("_side")
