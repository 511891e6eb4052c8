"""Import commission workbooks from CSV exports and report the impact of each import."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, struct, when

from stallbook.functions.amounts import to_money, or_zero, sum_money
from stallbook.functions.parsing import format_decimal_comma
from stallbook.operators.joins import broadcast_if_small
from stallbook.operators.ranking import deduplicate
from stallbook.operators.shaping import require_columns, union_all
from stallbook.plans.catalog.articles import with_article
from stallbook.plans.profit.books import ARTICLE_DAY, PnlInputs
from stallbook.plans.profit.rate_screening import (
    ERROR_STATES,
    HEADERS,
    RATES,
    merge_workbooks,
)
from stallbook.plans.profit.rates import APPLIED_RATE, RATE_CARD
from stallbook.session import checkpoint
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources.inputs import read_upload
from stallbook.sources.sheets import CSV_DIALECT

_ENTRY_KEY = ["upload_no", *RATE_CARD.keys]


def rate_workbook_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbooks: Sequence[str] | None = None,
) -> DataFrame:
    """Merge commission workbooks into the rate card and report each one's rate changes and repriced orders.

    `workbooks` lists CSV files in upload order. If omitted, each upload in `rate_sheet` is first exported to CSV.
    Rows are parsed and validated as in `screen_rate_workbooks`, and each file is deduplicated to its last valid
    row per category and start date.

    Each entry's `action` is `new`, `same` or `changed`. An order counts as repriced by an entry if the entry
    applies to it right after the workbook is imported and its rate was different right before.
    """
    warehouse = Warehouse(spark, output_dir)
    paths_by_upload = (
        dict(enumerate(workbooks, 1))
        if workbooks
        else _export_uploads(warehouse, data_dir)
    )
    # Treat the existing rate card as a baseline upload: its null upload_no sorts first.
    existing_rates_df = checkpoint(warehouse.table(RATE_CARD).read().drop("date_to"))
    valid_df = merge_workbooks(warehouse, paths_by_upload).filter(
        ~col("state").isin(*ERROR_STATES)
    )
    history_df = checkpoint(
        union_all(
            deduplicate(valid_df, _ENTRY_KEY, [desc("line_no")]).select(
                *_ENTRY_KEY, *RATES
            ),
            existing_rates_df,
        )
    )

    previous_rates = lag(struct(*RATES)).over(
        Window.partitionBy(*RATE_CARD.keys).orderBy("upload_no")
    )
    action = (
        when(previous_rates.isNull(), "new")
        .when(previous_rates == struct(*RATES), "same")
        .otherwise("changed")
    )
    actions_df = history_df.withColumn("action", action).filter(
        col("upload_no").isNotNull()
    )
    return actions_df.join(
        _reprice_orders(history_df, PnlInputs(spark, data_dir)), _ENTRY_KEY, "left"
    ).withColumns(
        {
            "repriced_orders": or_zero("repriced_orders"),
            "repriced_sum": to_money(col("repriced_sum")),
        }
    )


def _export_uploads(warehouse: Warehouse, data_dir: str) -> dict[int, str]:
    sheet_df = read_upload(warehouse.spark, data_dir, "rate_sheet")
    require_columns(
        sheet_df.columns, ["row_no", "upload_no", *HEADERS], "The rate sheet"
    )
    formatted_df = sheet_df.withColumns(
        {name: format_decimal_comma(col(name)) for name in RATES}
    )
    paths_by_upload = {}
    for (upload_no,) in sheet_df.select("upload_no").distinct().collect():
        folder = warehouse.staged("sheets", f"rate_workbook_{upload_no}")
        workbook_df = (
            formatted_df.filter(col("upload_no") == upload_no)
            .orderBy("row_no")
            .select(*HEADERS)
        )
        folder.publish(
            workbook_df.write.options(**CSV_DIALECT).option("header", True).csv
        )
        paths_by_upload[upload_no] = folder.path
    return paths_by_upload


def _reprice_orders(history_df: DataFrame, inputs: PnlInputs) -> DataFrame:
    """Count and sum the orders repriced by each entry, pre-aggregating orders by category and day."""
    product_days_df = (
        inputs.dated("mp_orders")
        .groupBy(*ARTICLE_DAY)
        .agg(count("*").alias("orders"), sum_money("price_with_disc").alias("amount"))
    )
    by_category_day = with_article(
        product_days_df, inputs.whole_table("articles")
    ).groupBy("subject_name", "date")
    joined_df = by_category_day.agg(
        F.sum("orders").alias("orders"), F.sum("amount").alias("amount")
    ).join(broadcast_if_small(history_df), "subject_name")
    candidates_df = deduplicate(
        joined_df.filter("date_from <= date"),
        ["subject_name", "date", "upload_no"],
        [desc("date_from")],
    )

    prior_uploads = (
        Window.partitionBy("subject_name", "date")
        .orderBy("upload_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    compared_df = candidates_df.withColumn(
        "before",
        F.max(struct("date_from", "upload_no", APPLIED_RATE)).over(prior_uploads),
    )
    is_effective = col("before").isNull() | (
        col("date_from") >= col("before.date_from")
    )
    repriced_df = compared_df.filter(
        is_effective & ~col(APPLIED_RATE).eqNullSafe(col("before")[APPLIED_RATE])
    )
    return repriced_df.groupBy(*_ENTRY_KEY).agg(
        F.sum("orders").alias("repriced_orders"), F.sum("amount").alias("repriced_sum")
    )
