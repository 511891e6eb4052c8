"""Ad spend attribution. Charges identify only the campaign; accounts and products come from campaign statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from stallbook.defaults import NON_CASH_PAYMENTS
from stallbook.functions.amounts import (
    MONEY_TYPE,
    to_money,
    precise_divide,
    safe_ratio,
    sum_money,
    total,
)
from stallbook.functions.periods import month_start, week_start
from stallbook.functions.text import normalize_account_key
from stallbook.operators.joins import lookup
from stallbook.operators.shaping import all_not_null, union_all
from stallbook.session import checkpoint
from stallbook.sources.inputs import read_inputs

CAMPAIGN_DAY = ["advert_id", "date"]


def is_cash() -> Column:
    """Return whether a charge was paid in cash, or null if its payment type is null."""
    return ~col("payment_type").isin(*NON_CASH_PAYMENTS)


def ad_spend_split_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cash and bonus-funded ad spend per account and day, attributed to the campaign's owner on that day."""
    return spend_by_daily_owner(
        *read_inputs(spark, data_dir, "advert_spend", "advert_stat")
    )


def ad_spend_split_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cash and bonus-funded ad spend, attributed to every account that ever owned the campaign."""
    return spend_by_campaign_owners(
        *read_inputs(spark, data_dir, "advert_spend", "advert_stat")
    )


def spend_by_daily_owner(charges: DataFrame, stats: DataFrame) -> DataFrame:
    """Attribute each charge in full to every account with statistics for its campaign and day."""
    return _spend_by_owner(charges, stats, CAMPAIGN_DAY)


def spend_by_campaign_owners(charges: DataFrame, stats: DataFrame) -> DataFrame:
    """Attribute each charge in full to every account with statistics for its campaign on any day."""
    return _spend_by_owner(charges, stats, ["advert_id"])


def _spend_by_owner(
    charges: DataFrame, stats: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Aggregate cash and bonus spend by account and day, keeping unmatched charges under a null account."""
    spend = (
        charges.filter(col("date").isNotNull())
        .groupBy(*CAMPAIGN_DAY)
        .agg(
            sum_money("upd_sum", is_cash()).alias("adv_spend"),
            sum_money("upd_sum", ~is_cash()).alias("bonuses"),
        )
    )
    owners = (
        stats.withColumnRenamed("campaign_id", "advert_id")
        .select(*join_keys, normalize_account_key())
        .distinct()
    )
    grouped = spend.join(owners, join_keys, "left").groupBy("account", "date")
    return grouped.agg(
        *(
            F.sum(column).cast(MONEY_TYPE).alias(column)
            for column in ("adv_spend", "bonuses")
        )
    )


def advertised_products(stats: DataFrame) -> DataFrame:
    """Return the distinct products advertised per campaign and day."""
    products = stats.select(col("campaign_id").alias("advert_id"), "date", "article_id")
    return products.filter(all_not_null(*products.columns)).distinct()


def product_ad_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ad spend per product and month, and its share of the product's order revenue.

    Each charge is split equally among the products its campaign advertised that day, or attributed to a null
    product if there are none.
    """
    charges, stats, orders = read_inputs(
        spark, data_dir, "advert_spend", "advert_stat", "mp_orders"
    )
    products = checkpoint(advertised_products(stats))
    dated_charges = charges.filter(col("date").isNotNull())
    spend = dated_charges.groupBy(*CAMPAIGN_DAY).agg(
        to_money(sum_money("upd_sum")).alias("charged")
    )
    daily_spend = spend.join(
        products.groupBy(*CAMPAIGN_DAY).count(), CAMPAIGN_DAY, "left"
    )
    attributed = union_all(
        lookup(products, daily_spend, CAMPAIGN_DAY, "inner"),
        daily_spend.filter(col("count").isNull()),
    )

    join_keys = ["article_id", "month_start"]
    share = precise_divide(col("charged"), coalesce("count", lit(1)))
    monthly_spend = attributed.groupBy("article_id", month_start("date")).agg(
        F.sum(share).cast("double").alias("ad_spend")
    )
    revenue = orders.groupBy("article_id", month_start("date")).agg(
        sum_money("price_with_disc").alias("ordered")
    )
    return monthly_spend.join(revenue, join_keys, "left").select(
        *join_keys,
        "ad_spend",
        to_money("ordered").alias("orders_sum"),
        when(col("ordered") > 0, safe_ratio(col("ad_spend"), col("ordered"))).alias(
            "ad_share"
        ),
    )


def ad_campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, clicks, spend, click-through rate and cost per click for each campaign and week.

    Statistics are repeated intraday snapshots, so the maximum of each metric is used per campaign, day and product.
    """
    charges, stats = read_inputs(spark, data_dir, "advert_spend", "advert_stat")
    daily_stats = stats.groupBy(
        col("campaign_id").alias("advert_id"), "date", "article_id"
    ).agg(F.max("view_count").alias("views"), F.max("click_count").alias("clicks"))
    combined = union_all(daily_stats, charges).filter(all_not_null(*CAMPAIGN_DAY))
    weekly_totals = combined.groupBy("advert_id", week_start("date")).agg(
        total("views").alias("views"),
        total("clicks").alias("clicks"),
        to_money(sum_money("upd_sum")).alias("spend"),
    )
    views, clicks, spend = map(col, ("views", "clicks", "spend"))
    return weekly_totals.withColumns(
        {
            "click_rate": safe_ratio(clicks, views),
            "cost_per_click": precise_divide(spend, clicks).cast(MONEY_TYPE),
        }
    )
