"""Marketplace feed definitions: response envelopes and record schemas."""

from dataclasses import dataclass

from stallbook.sources.inputs import FUNNEL_PRODUCT_FIELDS, FUNNEL_STATISTIC


@dataclass(frozen=True)
class Feed:
    """An API feed. `envelope` is the key path from the response body to its array of records."""

    name: str
    envelope: tuple[str, ...] = ()
    record_schema: str | None = None


FUNNEL_MONTH = Feed(
    "funnel_month",
    ("data", "products"),
    f"product struct<nmId bigint, {FUNNEL_PRODUCT_FIELDS}>, statistic {FUNNEL_STATISTIC}",
)
CARDS = Feed(
    "cards",
    ("cards",),
    "nmID bigint, characteristics array<struct<name string, value variant>>",
)
UNIFIED_CAMPAIGNS = Feed(
    "campaigns_unified", (), "advertId bigint, status int, type int, nmId bigint"
)
MANUAL_CAMPAIGNS = Feed("campaigns_manual", ("adverts",), "id bigint, status int")
SUPPLY_ORDERS = Feed(
    "supply_orders", (), "account string, order_id bigint, supply_id string"
)

# The remaining settlement line fields are loosely typed, and ad statistics are passed through unparsed.
LEDGER = Feed("ledger", (), "realizationreport_id bigint, rrd_id bigint, srid string")
AD_STATS = Feed("ad_stats")

# The same ad statistics with a record schema, for the job that flattens them.
AD_PLACEMENTS = Feed(AD_STATS.name, (), "advertId bigint, sum double")

FEEDS = (
    FUNNEL_MONTH,
    CARDS,
    UNIFIED_CAMPAIGNS,
    MANUAL_CAMPAIGNS,
    SUPPLY_ORDERS,
    LEDGER,
    AD_STATS,
)
