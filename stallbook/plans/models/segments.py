"""Product segmentation for inventory and advertising planning."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    sqrt,
    stddev_pop,
    when,
)

from stallbook.defaults import AS_OF
from stallbook.functions.amounts import to_money, or_zero, safe_ratio, sum_money
from stallbook.functions.periods import trailing_weeks, week_start
from stallbook.operators.ordered import running_total
from stallbook.plans.funnel.records import read_current_funnel
from stallbook.session import checkpoint
from stallbook.sources.inputs import read_input

FEATURES = ("traffic", "cart_rate", "order_rate")
PRODUCTS_PER_TASK = 250_000
MIN_TASKS = 8


def product_abc_xyz(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, weeks: int = 12
) -> DataFrame:
    """Classify each product by revenue share (ABC) and weekly sales variability (XYZ).

    A and B start within the top 80% and 95% of revenue. X and Y have coefficients of variation up to 0.25 and 0.5.
    """
    sales = read_input(spark, data_dir, "mp_sales").filter(
        "is_realization AND price_with_disc > 0"
    )
    recent_sales = sales.filter(
        trailing_weeks(as_of, weeks).holds() & col("article_id").isNotNull()
    )
    weekly_sales = recent_sales.groupBy("article_id", week_start("date")).agg(
        sum_money("price_with_disc").alias("amount"),
        count("*").cast("decimal(14,0)").alias("units"),
    )
    # The squared coefficient of variation is `spread / level`. Both columns hold integers, so comparisons are exact.
    squared_sum = F.sum("units") * F.sum("units")
    products = weekly_sales.groupBy("article_id").agg(
        to_money(F.sum("amount")).alias("revenue"),
        (weeks * F.sum(col("units") * col("units")) - squared_sum).alias("spread"),
        squared_sum.alias("level"),
    )
    ranked = running_total(products, col("revenue"), [desc("revenue"), "article_id"])
    revenue_before = col("running_total") - col("revenue")
    total = col("group_total")
    scaled_variance = col("spread")
    squared_sum = col("level")
    abc = (
        when(100 * revenue_before < 80 * total, "A")
        .when(100 * revenue_before < 95 * total, "B")
        .otherwise("C")
    )
    xyz = (
        when(16 * scaled_variance <= squared_sum, "X")
        .when(4 * scaled_variance <= squared_sum, "Y")
        .otherwise("Z")
    )
    return ranked.select(
        "article_id",
        "revenue",
        safe_ratio(revenue_before, total).alias("share_before"),
        abc.alias("abc"),
        sqrt(safe_ratio(scaled_variance, squared_sum)).alias("variation"),
        xyz.alias("xyz"),
    )


def product_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster products with views by traffic and conversion. Segments are numbered in ascending order of traffic."""
    opens, carts, orders = (
        F.sum(greatest(step, lit(0)))
        for step in ("open_count", "cart_count", "order_count")
    )
    products = (
        read_current_funnel(spark, data_dir)
        .groupBy("nm_id")
        .agg(
            log(opens / count("*")).alias("traffic"),
            safe_ratio(carts, opens).alias("cart_rate"),
            or_zero(safe_ratio(orders, carts)).alias("order_rate"),
        )
    )
    return cluster(products.filter(col("traffic").isNotNull()), segments)


def cluster(products: DataFrame, segments: int, seed: int = 1) -> DataFrame:
    """Add a `segment` column by running k-means on FEATURES, each scaled to unit variance."""
    products = checkpoint(products)
    stddev_exprs = (
        when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES
    )
    product_count, *stddevs = products.agg(count("*"), *stddev_exprs).first()
    scaled = [col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev]
    if not scaled:
        return products.withColumn("segment", lit(0))

    # Initial centroids are sampled per partition. Deterministic partitioning and row order keep them,
    # and therefore the segments, reproducible across runs.
    partitioned = products.repartition(
        MIN_TASKS + product_count // PRODUCTS_PER_TASK, "nm_id"
    )
    points = partitioned.sortWithinPartitions("nm_id").withColumn(
        "features", array_to_vector(array(*scaled))
    )
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=0.005, solver="row").fit(
        points
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(points).select(
        *products.columns, segment_ids[col("prediction")].alias("segment")
    )
