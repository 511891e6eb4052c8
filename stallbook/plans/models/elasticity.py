"""Price elasticity of demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, regr_sxx, regr_sxy, try_divide

from stallbook.operators.shaping import all_not_null
from stallbook.plans.catalog.articles import with_article
from stallbook.sources.inputs import read_inputs


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate elasticity per category by regressing log daily orders on log price with product fixed effects.

    With one intercept per product, the least-squares slope is a ratio of sums of per-product moments.
    """
    orders, articles = read_inputs(spark, data_dir, "mp_orders", "articles")
    valid_orders = orders.filter(
        all_not_null("article_id", "date") & (col("price_with_disc") > 0)
    )
    daily = valid_orders.groupBy("article_id", "date").agg(
        F.max("price_with_disc").alias("price"), count("*").alias("rows")
    )
    log_price = log("price")
    log_orders = log("rows")
    products = daily.groupBy("article_id").agg(
        count("*").alias("days"),
        (F.min("price") < F.max("price")).alias("price_moved"),
        regr_sxy(log_orders, log_price).alias("sxy"),
        regr_sxx(log_orders, log_price).alias("sxx"),
    )
    eligible_products = with_article(products.filter("price_moved"), articles).filter(
        col("subject_name").isNotNull()
    )
    return eligible_products.groupBy("subject_name").agg(
        count("*").alias("product_count"),
        F.sum("days").alias("observation_count"),
        try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
    )
