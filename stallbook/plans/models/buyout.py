"""The probability that an order becomes a realized sale.

A product's buyout rate is shrunk towards its category's rate, and the category's towards the overall rate.
The two prior strengths are chosen by grid search to minimize leave-one-out log loss, which is computed
exactly from per-product counts.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, log

from stallbook.functions.amounts import total
from stallbook.operators.joins import lookup
from stallbook.plans.orders.lines import order_outcomes
from stallbook.session import cached, checkpoint
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources.inputs import read_inputs

# Prior strengths are pseudo-counts: a strength of 10 has the same weight as ten observed orders.
STRENGTHS = (2, 5, 10, 20, 50, 200, 1000)
BASELINE_STRENGTH = 10


@dataclass(frozen=True)
class BuyoutModel:
    """Buyout `probability` and a simple `baseline` per `article_id`, with a fallback rate for unseen products."""

    products: DataFrame
    overall_rate: float

    def save(self, path: str) -> None:
        """Save the model to a new directory at `path`."""
        self.products.write.parquet(f"{path}/products")
        overall_df = self.products.sparkSession.range(1, numPartitions=1).select(
            lit(self.overall_rate)
        )
        overall_df.toDF("rate").write.parquet(f"{path}/overall")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BuyoutModel":
        """Load the model saved at `path`."""
        return cls(
            spark.read.parquet(f"{path}/products"),
            spark.read.parquet(f"{path}/overall").first().rate,
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add `baseline` and `probability` columns by joining on `article_id`."""
        return lookup(orders, self.products, ["article_id"]).fillna(
            self.overall_rate, ["baseline", "probability"]
        )


def buyout_probability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = date(2026, 1, 1),
) -> DataFrame:
    """Train the buyout model on orders before `score_from` and score the orders from that date onward."""
    orders, sales, articles = read_inputs(
        spark, data_dir, "mp_orders", "mp_sales", "articles"
    )
    outcomes = checkpoint(
        order_outcomes(orders, sales).select("srid", "article_id", "date", "bought")
    )
    model = fit_buyout(outcomes.filter(col("date") < score_from), articles)
    path = Warehouse(spark, output_dir).save_model("buyout_probability", model.save)
    scored = BuyoutModel.load(spark, path).score(
        outcomes.filter(col("date") >= score_from)
    )
    return scored.select(*outcomes.columns, "baseline", "probability")


def fit_buyout(outcomes: DataFrame, articles: DataFrame) -> BuyoutModel:
    """Fit the model on orders labelled with `bought`. Catalog products with no orders get their category's rate."""
    counts = outcomes.groupBy("article_id").agg(
        count("*").alias("n"), count_if("bought").alias("b")
    )
    catalog = articles.select(
        col("nm_id").alias("article_id"), col("subject_name").alias("category")
    )
    with cached(
        counts.join(catalog, "article_id", "full").fillna(
            {"n": 0, "b": 0, "category": ""}
        )
    ) as joined:
        categories = joined.groupBy("category").agg(
            F.sum("n").alias("category_n"), F.sum("b").alias("category_b")
        )
        products = checkpoint(lookup(joined, categories, ["category"]))
    order_count, bought_count = products.agg(total("n"), total("b")).first()
    overall_rate = (bought_count + 1) / (order_count + 2)

    def estimate_rate(
        strength: Column | int,
        category_strength: Column | int,
        held_out: int | None = None,
    ) -> Column:
        """Return a product's smoothed rate, optionally leaving out one order with outcome `held_out` (0 or 1)."""
        held_out_n, held_out_b = (0, 0) if held_out is None else (1, held_out)
        prior = _smoothed_rate(
            col("category_b") - held_out_b,
            col("category_n") - held_out_n,
            overall_rate,
            category_strength,
        )
        return _smoothed_rate(
            col("b") - held_out_b, col("n") - held_out_n, prior, strength
        )

    candidates = explode(lit(list(STRENGTHS)))
    grid = (
        products.filter("n > 0")
        .withColumn("strength", candidates)
        .withColumn("category_strength", candidates)
    )
    strengths = col("strength"), col("category_strength")
    positives = col("b")
    negatives = col("n") - col("b")
    log_lik = total(positives * log(estimate_rate(*strengths, 1))) + total(
        negatives * log(1 - estimate_rate(*strengths, 0))
    )
    scores = (
        grid.groupBy(*strengths)
        .agg(F.round(log_lik, 6).alias("fit"))
        .select("fit", *strengths)
        .collect()
    )
    _, *best_strengths = max(scores, default=(0, BASELINE_STRENGTH, BASELINE_STRENGTH))

    baseline = _smoothed_rate(col("b"), col("n"), overall_rate, BASELINE_STRENGTH)
    rates = products.select(
        "article_id",
        baseline.alias("baseline"),
        estimate_rate(*best_strengths).alias("probability"),
    )
    return BuyoutModel(rates.filter(col("article_id").isNotNull()), overall_rate)


def _smoothed_rate(
    bought_count: Column,
    order_count: Column,
    prior: Column | float,
    strength: Column | int,
) -> Column:
    return (bought_count + prior * strength) / (order_count + strength)
