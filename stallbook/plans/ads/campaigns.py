"""Campaign lists, the campaign registry and raw daily campaign statistics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_list, count, expr, sort_array

from stallbook.defaults import ACTIVE_STATUSES, AS_OF, REGISTERED_STATUSES
from stallbook.functions.json_values import (
    get_integer_field,
    to_json_with_number_literals,
)
from stallbook.functions.periods import trailing_days
from stallbook.operators.joins import lookup
from stallbook.operators.ordered import add_row_numbers
from stallbook.operators.shaping import union_all
from stallbook.schema import TableSpec
from stallbook.session import cached
from stallbook.sinks.loading import Load
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources import feeds
from stallbook.sources.pages import (
    filter_bad_pages,
    read_pages,
    filter_records,
    parse_entries,
    parse_entries_as_variant,
)

CAMPAIGN_REGISTRY = TableSpec(
    "advert_general_info",
    {"advert_id": "bigint", "nm_id": "bigint", "type": "int", "account": "string"},
    ("advert_id",),
)
AD_STATS = TableSpec(
    "ad_stats",
    {
        "page_id": "bigint",
        "position": "int",
        "account": "string",
        "date": "date",
        "advert_id": "bigint",
        "record": "string",
    },
    ("date", "page_id", "position"),
    shard="date",
)


def parse_campaign_entries(pages: DataFrame) -> DataFrame:
    """Parse and union the unified-bid and manual-bid campaign lists, renaming the id to `advert_id`."""
    return union_all(
        parse_entries(pages, feeds.UNIFIED_CAMPAIGNS).withColumnRenamed(
            "advertId", "advert_id"
        ),
        parse_entries(pages, feeds.MANUAL_CAMPAIGNS).withColumnRenamed(
            "id", "advert_id"
        ),
    )


def active_campaigns(entries: DataFrame) -> DataFrame:
    """Return the distinct running or paused campaigns for each account."""
    active = entries.filter(
        col("status").isin(*ACTIVE_STATUSES) & col("advert_id").isNotNull()
    )
    return active.select("account", "advert_id").distinct()


def campaign_request_batches(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, batch_size: int = 100
) -> DataFrame:
    """Split each account's active campaign ids into comma-separated batches for statistics requests."""
    campaigns = parse_campaign_entries(
        read_pages(spark, data_dir).filter(col("load_date") == as_of)
    )
    numbered = add_row_numbers(
        active_campaigns(campaigns), ["advert_id"], per=["account"]
    )
    return numbered.groupBy(
        "account", expr(f"(row_no - 1) div {batch_size:d}").alias("batch_no")
    ).agg(
        count("*").cast("int").alias("id_count"),
        array_join(
            sort_array(collect_list("advert_id")).cast("array<string>"), ","
        ).alias("ids"),
    )


def ad_stats_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    days: int = 1,
) -> DataFrame:
    """Upsert raw statistics from the `days` days before `as_of` for campaigns that are active on `as_of`."""
    warehouse = Warehouse(spark, output_dir, as_of)
    pages = read_pages(spark, data_dir)
    period = trailing_days(as_of, days)
    with (
        cached(
            parse_campaign_entries(pages.filter(col("load_date") == as_of))
        ) as campaigns,
        cached(
            _parse_statistics_entries(pages.filter(period.holds("period_start")))
        ) as stats,
    ):
        warehouse.set_aside(
            "ad_pages", union_all(filter_bad_pages(campaigns), filter_bad_pages(stats))
        )
        active_stats = lookup(
            filter_records(stats),
            active_campaigns(campaigns),
            ["account", "advert_id"],
            "inner",
        )
        warehouse.table(AD_STATS).upsert_distinct(active_stats)
    return warehouse.table(AD_STATS).read().filter(period.holds())


def _parse_statistics_entries(pages: DataFrame) -> DataFrame:
    record = col("record")
    return parse_entries_as_variant(pages, feeds.AD_STATS).withColumns(
        {
            "date": col("period_start"),
            "advert_id": get_integer_field(record, "advertId"),
            "record": to_json_with_number_literals(record),
        }
    )


def campaign_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statuses: Sequence[int] = REGISTERED_STATUSES,
    campaign_type: int | None = None,
    advert_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Insert new campaigns with their first-seen product, type and account. Existing rows are never updated."""
    warehouse = Warehouse(spark, output_dir)
    matches_filters = col("status").isin(*statuses)
    has_id = col("advertId").isNotNull()
    if campaign_type is not None:
        matches_filters &= col("type") == campaign_type
    if advert_ids is not None:
        matches_filters &= col("advertId").isin(*advert_ids)

    parsed = parse_entries(read_pages(spark, data_dir), feeds.UNIFIED_CAMPAIGNS)
    with Load(warehouse, "campaign_registry") as load, cached(parsed) as entries:
        load.take_pages("campaign_pages", entries, matches_filters, has_id)
        campaigns = entries.filter(matches_filters & has_id).withColumnsRenamed(
            {"advertId": "advert_id", "nmId": "nm_id"}
        )
        load.table(CAMPAIGN_REGISTRY).insert_missing(campaigns, ["page_id", "position"])
    return warehouse.table(CAMPAIGN_REGISTRY).read()
