"""Product families: products that are the same item under different vendor codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode_outer

from stallbook.functions.text import family_codes
from stallbook.operators.components import connected_components
from stallbook.operators.joins import lookup
from stallbook.operators.shaping import union_all
from stallbook.session import checkpoint
from stallbook.sources.inputs import read_inputs


def product_family_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are transitively linked by current or historical family codes."""
    articles, records = read_inputs(spark, data_dir, "articles", "funnel_records")
    vendor_codes = articles.select("nm_id", "local_vendor_code").union(
        records.select("nm_id", "product.vendorCode")
    )
    return build_family_groups(vendor_codes.toDF("nm_id", "vendor_code"))


def build_family_groups(vendor_codes: DataFrame) -> DataFrame:
    """Return each product's group ID (the group's minimum `nm_id`) and the group's product and code counts.

    Graph vertices are codes, not products: each product links its codes to its minimum code. A code shared
    by a million products therefore adds no edges, and only products with multiple codes enter the iteration.
    """
    distinct_codes = vendor_codes.filter(col("nm_id").isNotNull()).distinct()
    codes = checkpoint(
        distinct_codes.select(
            "nm_id", explode_outer(family_codes("vendor_code")).alias("code")
        )
    )
    row_count = codes.count()

    products = codes.groupBy("nm_id").agg(F.min("code").alias("code"))
    edges = lookup(
        codes.toDF("nm_id", "a"),
        products.toDF("nm_id", "b"),
        ["nm_id"],
        max_facts=row_count,
    )
    components = connected_components(edges).toDF("code", "component")

    # One row per product, keyed by its minimum code, plus one row per code. Codes are never numeric, so a
    # product without codes can use its own ID as the group key without collisions.
    members = union_all(products, codes.select("code").dropna().distinct())
    group_key = coalesce("component", "code", col("nm_id").cast("string"))
    members = checkpoint(
        lookup(members, components, ["code"], max_facts=2 * row_count).withColumn(
            "component", group_key
        )
    )
    groups = members.groupBy("component").agg(
        F.min("nm_id").alias("group_id"),
        count("nm_id").alias("group_size"),
        count_if(col("nm_id").isNull()).alias("code_count"),
    )
    product_groups = lookup(
        members.filter(col("nm_id").isNotNull()),
        groups,
        ["component"],
        max_facts=row_count,
    )
    return product_groups.drop("component", "code")
