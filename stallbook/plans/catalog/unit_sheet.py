"""Updates and imports of the manually maintained unit-economics sheet, whose cells are all strings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, trim, when

from stallbook.defaults import ARTICLE_HEADER, AS_OF, VAT_CHARACTERISTIC, VAT_HEADER
from stallbook.functions.amounts import PRICE_TYPE, mean
from stallbook.functions.parsing import parse_digits, parse_number, format_decimal_comma
from stallbook.operators.joins import lookup
from stallbook.operators.shaping import require_columns, update_columns
from stallbook.plans.catalog.cards import (
    parse_card_entries,
    current_rates,
    extract_vat_rate,
)
from stallbook.plans.profit.costs import daily_costs
from stallbook.session import cached, run_concurrently, path_fingerprint
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources.inputs import input_path, read_inputs, read_upload
from stallbook.sources.pages import filter_bad_pages, read_pages
from stallbook.sources.sheets import read_sheet

SHEET = "unit_sheet"
HEADERS = {
    "article": ARTICLE_HEADER,
    "product_name": "product_name",
    "price": "price",
    "purchase_cost": "purchase_cost",
    "vat": VAT_HEADER,
    "note": "note",
}


def vat_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    characteristic: str = VAT_CHARACTERISTIC,
    target_column: str = "vat",
    article_column: str = "article",
) -> DataFrame:
    """Enrich the sheet with VAT rates from product cards. The cell is cleared if the rate is unknown."""
    warehouse = Warehouse(spark, output_dir)
    sheet, fingerprint = _load_current_sheet(warehouse, data_dir)
    require_columns(
        sheet.columns, ["row_no", article_column, target_column], "The sheet"
    )
    with cached(
        extract_vat_rate(
            parse_card_entries(read_pages(spark, data_dir)), characteristic
        )
    ) as entries:
        rates = current_rates(entries).select(
            "nm_id", col("vat_rate").cast("string").alias(target_column)
        )
        cleared = sheet.withColumn(target_column, lit(None).cast("string"))
        writes = {
            "rejects": lambda: warehouse.set_aside(
                "card_pages", filter_bad_pages(entries)
            ),
            "sheet": lambda: warehouse.write_sheet(
                SHEET, patch_by_article(cleared, rates, article_column), fingerprint
            ),
        }
        return run_concurrently(spark, writes, first_alone=True)["sheet"]


def unit_sheet_column_patch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    price_column: str = "price",
    cost_column: str = "purchase_cost",
) -> DataFrame:
    """Overwrite the price and cost cells of known products with values from the day before `as_of`."""
    warehouse = Warehouse(spark, output_dir)
    sheet, fingerprint = _load_current_sheet(warehouse, data_dir)
    require_columns(
        sheet.columns, ["row_no", "article", price_column, cost_column], "The sheet"
    )
    articles, orders, cost_price = read_inputs(
        spark, data_dir, "articles", "mp_orders", "cost_price"
    )
    is_yesterday = col("date") == as_of - timedelta(1)
    grouped_orders = orders.filter(is_yesterday).groupBy(
        col("article_id").alias("nm_id")
    )
    costs = lookup(
        articles, daily_costs(cost_price.filter(is_yesterday)), ["local_vendor_code"]
    )
    updates = costs.join(
        grouped_orders.agg(mean("price_with_disc").alias("mean_price")), "nm_id", "left"
    ).select(
        "nm_id",
        format_decimal_comma(col("mean_price")).alias(price_column),
        format_decimal_comma(col("cost")).alias(cost_column),
    )
    return warehouse.write_sheet(SHEET, patch_by_article(sheet, updates), fingerprint)


def _load_current_sheet(warehouse: Warehouse, data_dir: str) -> tuple[DataFrame, str]:
    """Return the previously patched sheet (or the raw upload if it is new) and the upload's fingerprint."""
    fingerprint = path_fingerprint(warehouse.spark, input_path(data_dir, SHEET))
    patched = warehouse.read_sheet(SHEET, fingerprint)
    return (
        read_upload(warehouse.spark, data_dir, SHEET) if patched is None else patched
    ), fingerprint


def patch_by_article(
    sheet: DataFrame, updates: DataFrame, article_column: str = "article"
) -> DataFrame:
    """Update matching sheet rows with the columns of `updates`, which must have one row per `nm_id`."""
    columns = [name for name in updates.columns if name != "nm_id"]
    patch = updates.select(
        col("nm_id").alias("_product"), struct(*columns).alias("_cells")
    )
    joined = lookup(
        sheet.withColumn("_product", parse_digits(article_column)), patch, ["_product"]
    )
    values = col("_cells")
    return update_columns(
        joined, {name: values[name] for name in columns}, values.isNotNull()
    ).drop(*patch.columns)


def unit_sheet_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the sheet as delimited text, read it back by header and cast its numeric cells leniently."""
    export = Warehouse(spark, output_dir).report(SHEET, HEADERS)
    export.replace(read_upload(spark, data_dir, SHEET), ["row_no"])
    return cast_numeric_cells(read_sheet(spark, export.path, HEADERS))


def cast_numeric_cells(sheet: DataFrame) -> DataFrame:
    """Cast the numeric columns. `bad_cells` counts each row's non-blank cells that fail to parse."""
    parsed = {
        "article": parse_digits("article"),
        "price": parse_number("price", PRICE_TYPE),
        "purchase_cost": parse_number("purchase_cost", PRICE_TYPE),
        "vat": parse_digits("vat", "int"),
    }
    bad_cells = sum(
        when((trim(name) != "") & parsed[name].isNull(), 1).otherwise(0)
        for name in parsed
    )
    return sheet.withColumns({**parsed, "bad_cells": bad_cells}).withColumnRenamed(
        "article", "nm_id"
    )
