"""Enrich facts with attributes from the product dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stallbook.functions.text import normalize_account_key


def with_article(facts: DataFrame, articles: DataFrame) -> DataFrame:
    """Add the upper-cased account, family and category by `article_id`; `listed` is null for unmatched products.

    Aggregate the facts to product-day grain or coarser first, so that best-selling products do not skew
    the join.
    """
    products = articles.select(
        col("nm_id").alias("article_id"),
        normalize_account_key(),
        "local_vendor_code",
        "subject_name",
        lit(True).alias("listed"),
    )
    return facts.join(products, "article_id", "left")


def with_family(facts: DataFrame, articles: DataFrame) -> DataFrame:
    """Add only the product family (`local_vendor_code`) using `with_article`."""
    return with_article(facts, articles).select(*facts.columns, "local_vendor_code")
