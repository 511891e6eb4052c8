"""A week-ahead forecast of each product's daily orders.

The baseline is the product's two-week mean. A single regression across all products predicts each day's
residual from the baseline, using the day of the week and the week-over-week trend as features.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    when,
)

from stallbook.defaults import AS_OF
from stallbook.functions.amounts import sum_where
from stallbook.plans.orders.lines import daily_demand
from stallbook.session import checkpoint
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources.inputs import read_input

WEEK = 7
FEATURE_COUNT = WEEK + 1

# Weight, in orders, of the zero-mean prior on each coefficient. Keeps forecasts near the baseline when data is sparse.
PRIOR_ORDERS = 50.0


def order_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Backtest a week-ahead forecast on the held-out week before `as_of`, training on all earlier orders."""
    cutoff = as_of - timedelta(WEEK + 1)
    demand = checkpoint(
        daily_demand(
            read_input(spark, data_dir, "mp_orders").filter(col("date") < as_of)
        )
    )
    path = Warehouse(spark, output_dir).save_model(
        "order_demand_forecast", fit_forecast(demand, cutoff).save
    )
    return forecast_week(LinearRegressionModel.load(path), demand, cutoff)


def fit_forecast(demand: DataFrame, cutoff: date) -> LinearRegressionModel:
    """Fit the model on every week up to `cutoff` that has two full weeks of prior history."""
    history = demand.filter(col("date") <= cutoff)
    first_day = history.agg(F.min("date")).first()[0] or cutoff
    full_weeks = ((cutoff - first_day).days + 1) // WEEK
    examples = (
        _examples(history, cutoff)
        .filter(col("weeks_back").between(1, full_weeks - 2))
        .select(
            "features",
            (col("actual") - col("baseline")).alias("label"),
            # Inverse-variance weights: a count's variance grows with its mean, so best-sellers would otherwise dominate.
            (1 / (col("baseline") + 0.1)).alias("weight"),
        )
    )
    unit_vector = array(
        *((col("id") == index).cast("double") for index in range(FEATURE_COUNT))
    )
    prior = demand.sparkSession.range(FEATURE_COUNT, numPartitions=1).select(
        array_to_vector(unit_vector), lit(0.0), lit(PRIOR_ORDERS)
    )
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal"
    )
    return regression.fit(examples.union(prior))


def forecast_week(
    model: LinearRegressionModel, demand: DataFrame, cutoff: date
) -> DataFrame:
    """Forecast the seven days after `cutoff` for each product with orders in the two weeks ending on that date."""
    predictions = model.transform(
        _examples(demand, cutoff).filter(col("weeks_back") == 0)
    )
    return predictions.select(
        "article_id",
        date_add(lit(cutoff), col("day") + 1).alias("date"),
        "actual",
        "baseline",
        greatest(col("baseline") + col("prediction"), lit(0.0)).alias("forecast"),
    )


def _examples(demand: DataFrame, cutoff: date) -> DataFrame:
    """Build one feature row per product, forecast origin (`weeks_back` from `cutoff`) and day of the horizon."""
    days_ahead = datediff("date", lit(cutoff)) - 1
    # Each day is a target for one origin (lag 0) and history for the next two (lags 1 and 2).
    lagged = demand.withColumn("lag", explode(lit([0, 1, 2]))).withColumns(
        {
            "day": pmod(days_ahead, WEEK),
            "weeks_back": -floor(days_ahead / WEEK) - col("lag"),
        }
    )
    lag = col("lag")
    origins = lagged.groupBy("article_id", "weeks_back").agg(
        (sum_where(lag > 0, "demand") / (2 * WEEK)).alias("baseline"),
        (sum_where(lag == 1, "demand") / WEEK).alias("last_week"),
        array(
            *(
                sum_where((lag == 0) & (col("day") == day), "demand")
                for day in range(WEEK)
            )
        ).alias("week"),
    )
    days = origins.filter(col("baseline") > 0).select(
        "*", posexplode("week").alias("day", "actual")
    )
    by_weekday = (
        when(col("day") == day, col("baseline")).otherwise(0.0) for day in range(WEEK)
    )
    return days.withColumn(
        "features",
        array_to_vector(array(*by_weekday, col("last_week") - col("baseline"))),
    )
