"""Product category prediction using a decision list over title words (Yarowsky, ACL 1994)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
)

from stallbook.operators.joins import lookup
from stallbook.operators.ranking import deduplicate
from stallbook.operators.shaping import all_not_null
from stallbook.session import checkpoint
from stallbook.sources.inputs import read_inputs


def category_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its latest title, to impute or validate the catalog category."""
    records, articles = read_inputs(spark, data_dir, "funnel_records", "articles")
    titles = records.select("nm_id", "record_id", "product.title").filter(
        all_not_null("nm_id", "title")
    )
    products = deduplicate(titles, ["nm_id"], [desc("record_id")]).join(
        articles, "nm_id", "left"
    )
    return predict_categories(products.select("nm_id", "title", "subject_name"))


def predict_categories(products: DataFrame) -> DataFrame:
    """Add `predicted`: the most frequent category among other products with the title's most predictive feature.

    Counts are leave-one-out, so an incorrect label cannot leak into its own prediction. This only lowers one
    category's count by one, so it is enough to keep the top two categories per feature.
    """
    features = checkpoint(products).withColumn(
        "clue", explode(_title_features(lower("title")))
    )
    category_counts = (
        features.filter(col("subject_name").isNotNull())
        .groupBy("clue", "subject_name")
        .count()
    )
    sort_key = struct(
        (-col("count")).alias("rank"), col("subject_name").alias("category")
    )
    feature_stats = category_counts.groupBy("clue").agg(
        F.sum("count").alias("voters"),
        F.slice(sort_array(collect_list(sort_key)), 1, 2).alias("leaders"),
    )

    def exclude_own_label(candidate: Column) -> Column:
        own_count = candidate["category"].eqNullSafe(col("subject_name")).cast("int")
        return candidate.withField("rank", candidate["rank"] + own_count)

    rules = lookup(features, feature_stats, ["clue"]).withColumn(
        "leader", array_min(transform("leaders", exclude_own_label))
    )
    support = -col("leader.rank")
    sample_size = col("voters") - col("subject_name").isNotNull().cast("int")
    scored_category = when(
        support > 0,
        struct(_wilson_lower_bound(support, sample_size), "leader.category"),
    )
    return rules.groupBy(*products.columns).agg(
        F.max(scored_category)["category"].alias("predicted")
    )


def _title_features(title: Column) -> Column:
    """Extract a title's words, a separate first-word feature, and an empty fallback feature shared by all titles."""
    words = regexp_extract_all(title, lit(r"[\p{L}\p{N}]+"), 0)
    return array_union(
        words, array(concat(lit("^"), substring_index(title, " ", 1)), lit(""))
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval (z = 1), so that 2 of 2 ranks below 90 of 100."""
    return (successes + 0.5 - sqrt(successes * (1 - successes / trials) + 0.25)) / (
        trials + 1
    )
