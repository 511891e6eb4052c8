"""Quality and completeness checks for landed data."""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, count_if, lit, when

from stallbook.defaults import AS_OF
from stallbook.functions.amounts import or_zero
from stallbook.functions.periods import day_periods, month_periods, week_periods
from stallbook.operators.shaping import union_all
from stallbook.plans.funnel.loads import RELOAD_DAYS, RELOAD_MONTHS
from stallbook.plans.ledger.load import RELOAD_WEEKS
from stallbook.session import checkpoint
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources import feeds
from stallbook.sources.inputs import read_inputs
from stallbook.sources.pages import (
    filter_bad_pages,
    classify_pages,
    is_loaded_by,
    parse_records,
    read_pages,
)


def landed_page_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every landed page and quarantine the bad ones so that their requests can be retried."""
    audited = checkpoint(audit_pages(read_pages(spark, data_dir)))
    Warehouse(spark, output_dir).set_aside("pages", filter_bad_pages(audited))
    return audited.select(
        "page_id", "feed", "account", "load_date", "state", "record_count"
    )


def audit_pages(pages: DataFrame) -> DataFrame:
    """Compute `state` and `record_count` for the pages of all known feeds in a single scan."""
    feeds_by_envelope = defaultdict(list)
    for feed in feeds.FEEDS:
        feeds_by_envelope[feed.envelope].append(feed.name)
    records = coalesce(
        *(
            when(col("feed").isin(names), parse_records(col("body"), envelope))
            for envelope, names in feeds_by_envelope.items()
        )
    )
    classified = classify_pages(
        pages.filter(col("feed").isin([feed.name for feed in feeds.FEEDS])), records
    )
    return classified.withColumn(
        "record_count", or_zero(array_size("records")).cast("bigint")
    ).drop("records")


def reload_coverage(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the landed records or pages for each account and each day, week or month in the reload windows."""
    records, pages = read_inputs(spark, data_dir, "funnel_records", "api_pages")
    period = col("statistic.selected.period")
    feed = col("feed")
    landed = union_all(
        records.withColumns(
            {
                "grain": lit("day"),
                "period_start": period["start"],
                "period_end": period["end"],
            }
        ),
        pages.withColumn(
            "grain",
            when(feed == feeds.LEDGER.name, "week").when(
                feed == feeds.FUNNEL_MONTH.name, "month"
            ),
        ),
    )
    key_cols = ["account", "grain", "period_start", "period_end"]
    counts = checkpoint(
        landed.groupBy(*key_cols).agg(count_if(is_loaded_by(as_of)).alias("landed"))
    )

    periods = {
        "day": day_periods(as_of, RELOAD_DAYS),
        "week": week_periods(as_of, RELOAD_WEEKS),
        "month": month_periods(as_of, RELOAD_MONTHS),
    }
    periods_sql = ", ".join(
        f"struct('{grain}', DATE '{first_day}', DATE '{last_day}')"
        for grain in periods
        for first_day, last_day in periods[grain]
    )
    expected = (
        counts.select("account")
        .distinct()
        .selectExpr("account", f"inline(array({periods_sql}))")
        .toDF(*key_cols)
    )
    return expected.join(counts, key_cols, "left").fillna(0, ["landed"])
