"""Ad placements: nested daily campaign statistics, flattened by platform and product."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    desc,
    flatten,
    greatest,
    inline_outer,
    lit,
    rank,
    struct,
    transform,
    try_divide,
    try_variant_get,
)

from stallbook.defaults import AS_OF
from stallbook.functions.amounts import or_zero
from stallbook.functions.json_values import get_integer_field
from stallbook.operators.ranking import deduplicate
from stallbook.operators.shaping import all_not_null
from stallbook.plans.ads.spend import CAMPAIGN_DAY
from stallbook.schema import TableSpec, by_week
from stallbook.session import cached, run_concurrently
from stallbook.sinks.lineage import Lineage
from stallbook.sinks.tables import IS_NEW
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources import feeds
from stallbook.sources.pages import (
    ARRIVAL,
    filter_bad_pages,
    is_loaded_by,
    latest_first,
    read_feed,
    parse_entries,
)

AD_PLACEMENTS = TableSpec(
    "ad_placements",
    {
        "advert_id": "bigint",
        "date": "date",
        "app_type": "int",
        "nm_id": "bigint",
        "account": "string",
        "view_count": "bigint",
        "spend": "double",
        **ARRIVAL,
    },
    (*CAMPAIGN_DAY, "app_type", "nm_id"),
    by_week("date"),
)


def ad_placement_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Flatten the landed campaign statistics into views and spend per campaign, day, platform and product.

    The latest record for a campaign and day replaces all stored rows for that key. The load is incremental: it
    parses only unmerged pages and those needed to rebuild a lost shard. Bad pages are quarantined.
    """
    warehouse = Warehouse(spark, output_dir)
    pages = read_feed(spark, data_dir, feeds.AD_PLACEMENTS)
    table = warehouse.table(AD_PLACEMENTS)
    lineage = Lineage(warehouse, AD_PLACEMENTS)
    batch = lineage.next_batch(pages.filter(is_loaded_by(as_of)), pages)
    if batch.count:
        renames = {"advertId": "advert_id", "sum": "day_spend"}
        parsed = parse_entries(
            batch.pages, feeds.AD_PLACEMENTS, loose_fields=["days"]
        ).withColumnsRenamed(renames)
        with cached(parsed.withColumn("date", col("period_start"))) as entries:
            quarantine = Warehouse(spark, warehouse.root, f"{as_of}-{batch.name}")
            has_key = all_not_null(*CAMPAIGN_DAY)
            placements = explode_placements(
                deduplicate(entries.filter(has_key), CAMPAIGN_DAY, latest_first())
            )
            writes = {
                "rejects": partial(
                    quarantine.set_aside,
                    "ad_placement_pages",
                    filter_bad_pages(entries),
                ),
                AD_PLACEMENTS.name: partial(
                    table.merge, placements, _keep_latest_records, damaged=batch.damaged
                ),
            }
            run_concurrently(spark, writes)
            lineage.record(entries, has_key)
    return table.read().drop(*ARRIVAL)


def explode_placements(records: DataFrame) -> DataFrame:
    """Explode each record into one row per platform and product, or one row with both null if it has no placements.

    The record's spend is allocated in proportion to views, or equally if there are no views. Missing and negative
    view counts are treated as 0.
    """

    def flat_map(parent: Column, path: str, func: Callable[[Column], Column]) -> Column:
        elements = try_variant_get(parent, path, "array<variant>")
        return flatten(array_compact(transform(elements, func)))

    def parse_placement(app: Column, product: Column) -> Column:
        placement = struct(
            get_integer_field(app, "appType").try_cast("int").alias("app_type"),
            get_integer_field(product, "nmId").alias("nm_id"),
            get_integer_field(product, "views").alias("views"),
        )
        return array(placement)

    def parse_app_placements(app: Column) -> Column:
        return flat_map(app, "$.nms", lambda product: parse_placement(app, product))

    placements = flat_map(
        col("days"), "$", lambda day: flat_map(day, "$.apps", parse_app_placements)
    )
    record_cols = [*CAMPAIGN_DAY, "account", "day_spend", *ARRIVAL]
    views = (
        records.select(*record_cols, inline_outer(placements))
        .groupBy(*record_cols, "app_type", "nm_id")
        .agg(F.sum(greatest("views", lit(0))).alias("view_count"))
    )
    window = Window.partitionBy(*CAMPAIGN_DAY)
    share = coalesce(
        try_divide("view_count", F.sum("view_count").over(window)),
        1 / count("*").over(window),
    )
    return views.withColumn("spend", or_zero("day_spend") * share).drop("day_spend")


def _keep_latest_records(stored: DataFrame, batch: DataFrame) -> DataFrame:
    recency_rank = rank().over(
        Window.partitionBy(*CAMPAIGN_DAY).orderBy(*latest_first(), desc(IS_NEW))
    )
    return (
        stored.unionByName(batch)
        .withColumn("place", recency_rank)
        .filter(col("place") == 1)
    )
