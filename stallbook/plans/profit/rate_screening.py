"""Row-level validation of commission workbooks exported from spreadsheets, run before any rate is stored."""

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, struct, when

from stallbook.defaults import OPEN_END
from stallbook.functions.parsing import parse_date, parse_percent
from stallbook.operators.shaping import union_all
from stallbook.plans.profit.rates import APPLIED_RATE, RATE_CARD, has_valid_key
from stallbook.session import checkpoint
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources.sheets import read_sheet

RATES = ("fbo_individual_conditions", APPLIED_RATE)
HEADERS = ("subject_name", "date_from", *RATES)
ERROR_STATES = ("bad_key", "bad_rate")


def screen_rate_workbooks(
    spark: SparkSession, workbooks: Sequence[str], output_dir: str | None = None
) -> DataFrame:
    """Validate commission workbooks, given in upload order, and upsert the valid rows into the rate card.

    The files may differ in delimiter, line endings and encoding. Rates may have a decimal comma and a percent sign.
    A row's `state` is `bad_key` if its category or start date is missing or invalid for the rate card, `bad_rate` if
    a rate is present but unparseable, `superseded` if a later valid row has the same key, and otherwise `stored`.
    Invalid rows are quarantined with their raw values and never change a stored rate.
    """
    return merge_workbooks(Warehouse(spark, output_dir), dict(enumerate(workbooks, 1)))


def merge_workbooks(warehouse: Warehouse, files: Mapping[int, str]) -> DataFrame:
    """Like `screen_rate_workbooks`, for files keyed by `upload_no`. A missing header raises before any write."""
    classified = checkpoint(_classify_rows(_read_workbooks(warehouse.spark, files)))
    batch_id = hashlib.sha256(repr(sorted(files.items())).encode()).hexdigest()[:12]
    raw_rows = classified.select(
        "upload_no", "file", "row_no", "line_no", "state", "cells.*"
    )
    rejects = Warehouse(warehouse.spark, warehouse.root, f"files-{batch_id}")
    rejects.set_aside(
        "rate_workbooks", raw_rows.filter(col("state").isin(*ERROR_STATES))
    )
    updates = classified.filter(col("state") == "stored")
    warehouse.table(RATE_CARD).upsert_distinct(
        updates.withColumn("date_to", lit(OPEN_END)), cache=False
    )
    return classified.select("upload_no", "line_no", *HEADERS, "state")


def _read_workbooks(spark: SparkSession, files: Mapping[int, str]) -> DataFrame:
    read_workbook = partial(
        read_sheet, spark, headers=dict(zip(HEADERS, HEADERS)), numbered_by=None
    )
    sheets = (
        read_workbook(path).withColumns(
            {"upload_no": lit(upload_no), "file": lit(str(path))}
        )
        for upload_no, path in files.items()
    )
    empty_df = spark.range(0).select(
        col("id").alias("row_no"), lit(0).alias("upload_no")
    )
    return union_all(
        empty_df.withColumns(dict.fromkeys(("file", *HEADERS), lit(""))), *sheets
    )


def _classify_rows(raw_rows: DataFrame) -> DataFrame:
    def is_malformed(rate_col: str) -> Column:
        return col(rate_col).isNull() & col("cells")[rate_col].isNotNull()

    parsed = raw_rows.withColumns(
        {
            **{
                rate_col: parse_percent(rate_col, RATE_CARD.types[rate_col])
                for rate_col in RATES
            },
            "date_from": parse_date(col("date_from")),
            "line_no": col("row_no") - 1,
            "cells": struct(*HEADERS),
        }
    )
    error_state = when(~has_valid_key(), "bad_key").when(
        is_malformed(RATES[0]) | is_malformed(RATES[1]), "bad_rate"
    )
    dedup_window = Window.partitionBy(*RATE_CARD.keys, error_state).orderBy(
        desc("upload_no"), desc("row_no")
    )
    dedup_state = when(row_number().over(dedup_window) == 1, "stored").otherwise(
        "superseded"
    )
    return parsed.withColumn("state", coalesce(error_state, dedup_state))
