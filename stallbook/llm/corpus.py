"""Corpus tables and the input conventions shared by all operators.

An operator takes a DataFrame with `doc_id` and `text` and reads no other column unless documented; extra
columns may have any name. Null text is treated as empty. Results reference documents by id, so rows with a null
id are dropped and the rest are deduplicated by id (`deduplicate_documents`). Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from stallbook.operators.joins import lookup
from stallbook.session import materialize
from stallbook.sources.inputs import input_path

MAX_BROADCAST_IDS = 1_000_000
MIN_HOT_GROUP = 500

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(input_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def deduplicate_documents(
    docs: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per non-null id, preserving all columns.

    Keeps the row with the longest `content`, breaking ties by greatest content and then by the other columns.
    Duplicate detection reads only the ids, and full rows are not shuffled if there are no duplicates.
    """
    valid_docs = docs.filter(col(key).isNotNull())
    duplicate_ids = valid_docs.groupBy(key).count().filter(col("count") > 1).select(key)
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicate_ids = store(duplicate_ids)
    duplicates = join_by_id(valid_docs, duplicate_ids, "left_semi", key).select(
        key, struct("*").alias("row")
    )
    text = sanitize_text(f"row.{content}")
    row_json = to_json("row")
    longest_row = max_by("row", struct(length(text), text, length(row_json), row_json))
    deduplicated = duplicates.groupBy(key).agg(longest_row.alias("row")).select("row.*")
    return join_by_id(valid_docs, duplicate_ids, "left_anti", key).unionByName(
        deduplicated
    )


def select_document_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Deduplicate documents and select `doc_id`, sanitized `text` and any `extra_cols`."""
    return deduplicate_documents(docs).select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def join_by_id(
    docs: DataFrame, table: DataFrame, how: str, key: str = "doc_id"
) -> DataFrame:
    """Join documents to a narrow, materialized table with one row per id.

    Broadcasts the table if it has at most MAX_BROADCAST_IDS rows, to avoid shuffling the texts. Otherwise uses
    a shuffle hash join to avoid sorting them.
    """
    return docs.join(
        table.hint(
            "broadcast" if table.count() <= MAX_BROADCAST_IDS else "shuffle_hash"
        ),
        key,
        how,
    )


def join_by_group(
    members: DataFrame, groups: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join each member to its group's single row. Members with hot keys are not shuffled; see `lookup`."""
    return lookup(members, groups, [key], how, min_hot_rows=MIN_HOT_GROUP)


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage so they survive executor loss, and let Spark clean up shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
