"""Multiplicative demand model: product level times day factor.

Comparing daily totals would confound new listings with day effects. Iterative proportional fitting finds the
Poisson maximum-likelihood fit using only the days on which each product was listed.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    arrays_zip,
    col,
    collect_list,
    explode,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
)

from stallbook.functions.amounts import or_zero
from stallbook.plans.funnel.records import read_current_funnel
from stallbook.session import cached, checkpoint

# A day has converged when its expected orders are within either tolerance of its observed orders.
RELATIVE_TOLERANCE = 0.0005
ABSOLUTE_TOLERANCE = 0.025
MAX_PASSES = 2000

# Keeps the smallest factor of a day with orders from underflowing to zero.
MAX_LOG_RANGE = 200


def demand_day_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose demand into product levels and day effects, such as weekends and holidays."""
    funnel = read_current_funnel(spark, data_dir)
    return fit_day_factors(
        funnel.filter(col("order_count") >= 0).select("nm_id", "date", "order_count")
    )


def fit_day_factors(observations: DataFrame) -> DataFrame:
    """Add `level`, `day_factor` (normalized to mean 1) and `expected` to data with one row per product and day.

    Each product's history is collected into one row, whose size is bounded by the number of calendar days. Each
    iteration is then a scan with no join, and only per-day aggregates are collected to the driver.
    """
    history = collect_list(struct("date", "order_count")).alias("history")
    products = checkpoint(
        observations.groupBy("nm_id").agg(F.sum("order_count").alias("orders"), history)
    )
    daily_totals = sorted(
        products.select(inline("history")).groupBy("date").sum("order_count").collect()
    )
    dates = _array_literal([str(day) for day, _ in daily_totals], "date")
    day_indices = transform(
        "history.date", lambda day: (array_position(dates, day) - 1).cast("int")
    )
    indexed_products = products.withColumn("days", day_indices)

    # Products listed on the same days can be aggregated without changing the fit.
    patterns = indexed_products.groupBy(sort_array("days").alias("days")).agg(
        F.sum("orders").alias("orders")
    )
    with cached(patterns):
        factors = _array_literal(
            _solve_day_factors(
                patterns, np.array([orders for _, orders in daily_totals], float)
            ),
            "double",
        )

    product_days = indexed_products.withColumn("level", _level(factors)).select(
        "nm_id", "level", inline(arrays_zip("history", "days"))
    )
    day_factor = factors[col("days")]
    return product_days.select(
        "nm_id",
        "history.*",
        "level",
        day_factor.alias("day_factor"),
        (col("level") * day_factor).alias("expected"),
    )


def _solve_day_factors(patterns: DataFrame, day_orders: np.ndarray) -> list[float]:
    """Iteratively rescale the factors until each day's expected orders match its observed orders.

    Plain rescaling converges slowly when listings barely overlap, so each step is extrapolated from earlier ones
    (Anderson acceleration). If an extrapolation lowers the log-likelihood, the plain step is used instead.
    """
    tolerance = np.maximum(RELATIVE_TOLERANCE * day_orders, ABSOLUTE_TOLERANCE)
    has_orders = day_orders > 0
    if not has_orders.any():
        return [1.0] * len(day_orders)

    log_factors = np.zeros(has_orders.sum())
    best_log_lik = -np.inf
    iterates = []
    residuals = []
    for _ in range(MAX_PASSES):
        factors = np.zeros_like(day_orders)
        factors[has_orders] = np.exp(
            np.maximum(log_factors - log_factors.max(), -MAX_LOG_RANGE)
        )
        factors /= factors.mean()
        level_sums, level_log_lik = _day_sums(patterns, factors)
        if np.all(np.abs(factors * level_sums - day_orders) <= tolerance):
            return factors.tolist()

        log_lik = level_log_lik.sum() + day_orders[has_orders] @ np.log(
            factors[has_orders]
        )
        if log_lik < best_log_lik and len(iterates) > 1:
            log_factors = iterates[-1]
            iterates = []
            residuals = []
            continue
        step = np.log(day_orders[has_orders] / (factors * level_sums)[has_orders])
        best_log_lik = log_lik
        iterates = [*iterates, log_factors + step]
        residuals = [*residuals, step * np.sqrt(day_orders[has_orders])]
        weights = np.linalg.lstsq(
            np.diff(residuals, axis=0).T, residuals[-1], rcond=1e-10
        )[0]
        log_factors = iterates[-1] - np.diff(iterates, axis=0).T @ weights
    raise RuntimeError(f"The day factors did not settle in {MAX_PASSES} passes")


def _day_sums(patterns: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Return the per-day sums of the listed products' levels and log-likelihood contributions."""
    listings = patterns.withColumn(
        "level", _level(_array_literal(factors.tolist(), "double"))
    ).selectExpr("days", "level", "coalesce(orders * ln(level) / size(days), 0) AS fit")
    sums = (
        listings.withColumn("day", explode("days"))
        .groupBy("day")
        .sum("level", "fit")
        .collect()
    )
    return np.array(sorted(sums))[:, 1:].T


def _level(factors: Column) -> Column:
    """Return the demand level at which a product's expected orders equal its observed orders."""
    exposure = aggregate("days", lit(0.0), lambda acc, day: acc + factors[day])
    return or_zero(try_divide("orders", exposure))


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
