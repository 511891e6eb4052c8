"""Compute profit per ordered unit by product and day, using each category's negotiated commission rate."""

from datetime import date
from decimal import Decimal
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode, lit, when

from stallbook.defaults import OPEN_END, RATE_CUTOVER, TAX_PERCENT
from stallbook.functions.amounts import (
    mean,
    to_money,
    precise_divide,
    sum_money,
    round_to_integer,
)
from stallbook.operators.shaping import union_all
from stallbook.plans.catalog.articles import with_article
from stallbook.plans.profit.books import ARTICLE_DAY, PnlInputs
from stallbook.plans.profit.costs import with_same_day_cost
from stallbook.plans.profit.rates import (
    rate_card,
    with_cutover_rates,
    with_effective_rate,
)


class RateMode(StrEnum):
    """Commission lookup strategy: the mean rate before or after the cutover, or the rate effective on the day."""

    CUTOVER = "cutover"
    EFFECTIVE = "effective"


def product_unit_economics(
    spark: SparkSession,
    data_dir: str,
    cutover: date = RATE_CUTOVER,
    tax_percent: Decimal = TAX_PERCENT,
) -> DataFrame:
    """Return unit and total order profit per product and day, using the mean rate before or after the cutover."""
    profit_df = unit_economics(
        PnlInputs(spark, data_dir), RateMode.CUTOVER, cutover, tax_percent
    )
    return profit_df.select(
        *ARTICLE_DAY,
        "account",
        "price",
        *_cast_to_double("rate", "orders_count", "revenue"),
        "unit_profit",
        *_cast_to_double("order_profit", "purchase_cost"),
    )


def unit_economics_effective_rate(
    spark: SparkSession, data_dir: str, tax_percent: Decimal = TAX_PERCENT
) -> DataFrame:
    """Return unit and total order profit per product and day, using the rate effective on that day."""
    profit_df = unit_economics(
        PnlInputs(spark, data_dir), RateMode.EFFECTIVE, tax_percent=tax_percent
    )
    return profit_df.select(
        *ARTICLE_DAY,
        "account",
        "price",
        "rate_from",
        "rate",
        *_cast_to_double("orders_count"),
        "unit_profit",
        *_cast_to_double("order_profit"),
    )


def unit_economics(
    inputs: PnlInputs,
    rate_mode: RateMode,
    cutover: date = RATE_CUTOVER,
    tax_percent: Decimal = TAX_PERCENT,
) -> DataFrame:
    """Compute profit for each product and day with orders. Prices come from order lines, volumes from the data mart."""
    return with_unit_profit(
        aggregate_product_days(inputs).filter("has_orders"),
        inputs,
        rate_mode,
        cutover,
        tax_percent,
    )


def aggregate_product_days(
    inputs: PnlInputs, *extra_fact_dfs: DataFrame, **extra_measures: Column
) -> DataFrame:
    """Union order lines, data mart rows and any extra facts, then aggregate by product and day in one shuffle."""
    orders_df = inputs.dated("mp_orders").select(
        *ARTICLE_DAY, "price_with_disc", lit(True).alias("is_order")
    )
    mart_df = inputs.dated("product_days").filter(col("article_id").isNotNull())
    return (
        union_all(orders_df, mart_df, *extra_fact_dfs)
        .groupBy(*ARTICLE_DAY)
        .agg(
            (count("is_order") > 0).alias("has_orders"),
            round_to_integer(mean("price_with_disc")).alias("price"),
            F.sum("orders_count").alias("volume_sum"),
            count("orders_count").alias("volume_count"),
            mean("orders_sum_rub").alias("revenue"),
            *(measure.alias(name) for name, measure in extra_measures.items()),
        )
    )


def with_unit_profit(
    daily_df: DataFrame,
    inputs: PnlInputs,
    rate_mode: RateMode,
    cutover: date = RATE_CUTOVER,
    tax_percent: Decimal = TAX_PERCENT,
) -> DataFrame:
    """Add master data, commission rate and profit columns to the output of `aggregate_product_days`.

    Means are carried as a sum and a count so that each metric is divided only once, after all multiplications.
    """
    daily_df = _with_master_data(daily_df, inputs)
    rate_card_df = rate_card(inputs.whole_table("rate_sheet"), OPEN_END)
    if RateMode(rate_mode) is RateMode.CUTOVER:
        rate_sum = col("rate_sum")
        rate_count = col("rate_count")
        enriched_df = with_cutover_rates(daily_df, rate_card_df, cutover).withColumn(
            "rate", precise_divide(rate_sum, rate_count)
        )
    else:
        rate_sum, rate_count = col("rate"), lit(1)
        enriched_df = with_effective_rate(daily_df, rate_card_df)

    price = col("price")
    cost_sum = col("cost_sum")
    cost_count = col("cost_count")
    volume_sum = col("volume_sum")
    volume_count = col("volume_count")
    fees = precise_divide(
        price * (rate_count * tax_percent + rate_sum), rate_count * 100
    )
    return enriched_df.withColumn(
        "unit_profit",
        round_to_integer(price - fees - precise_divide(cost_sum, cost_count)),
    ).withColumns(
        {
            "orders_count": precise_divide(volume_sum, volume_count),
            "order_profit": precise_divide(
                col("unit_profit") * volume_sum, volume_count
            ),
            "purchase_cost": precise_divide(
                volume_sum * cost_sum, volume_count * cost_count
            ),
        }
    )


def missing_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders excluded from profit metrics because their article, account, purchase price or rate is missing."""
    inputs = PnlInputs(spark, data_dir)
    orders_df = (
        inputs.dated("mp_orders")
        .groupBy(*ARTICLE_DAY)
        .agg(count("*").alias("rows"), sum_money("price_with_disc").alias("amount"))
    )
    enriched_df = with_effective_rate(
        _with_master_data(orders_df, inputs),
        rate_card(inputs.whole_table("rate_sheet")),
    )
    null_fields = array(
        *(when(col(name).isNull(), name) for name in ("account", "cost", "rate"))
    )
    missing_fields = when(col("listed"), array_compact(null_fields)).otherwise(
        array(lit("article"))
    )
    return (
        enriched_df.withColumn("gap", explode(missing_fields))
        .groupBy("gap", "article_id")
        .agg(
            F.sum("rows").alias("order_rows"),
            to_money(F.sum("amount")).alias("orders_sum"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def _with_master_data(daily_df: DataFrame, inputs: PnlInputs) -> DataFrame:
    return with_same_day_cost(
        with_article(daily_df, inputs.whole_table("articles")),
        inputs.dated("cost_price"),
    )


def _cast_to_double(*columns: str) -> list[Column]:
    return [col(name).cast("double").alias(name) for name in columns]
