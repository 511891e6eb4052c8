"""Count tokens using a persistent cache, to avoid re-encoding the same content with the same tokenizer."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, regexp_replace, sha2, trim, unhex

from stallbook.llm.batches import HALF_BATCH_BYTES, Columns, map_sub_batches
from stallbook.llm.corpus import join_by_group, join_by_id, store, select_document_texts
from stallbook.llm.tokenizer import Vocabulary, get_encoder
from stallbook.session import list_paths

CACHE_SCHEMA = "content_digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Return `doc_id, n_bytes, n_tokens` for each document's full text, without adding special tokens.

    The cache is a Parquet table of content digests and counts, partitioned by the digest of the tokenizer and
    its library. Cache misses are deduplicated by content and encoded, and their counts are appended. Content is
    the text, with ASCII whitespace collapsed if the tokenizer ignores spacing. Concurrent runs may write duplicate
    counts, which is harmless. Null and empty texts have 0 bytes and 0 tokens; long texts are never truncated. Null
    and duplicate ids, extra columns and empty tables follow the rules of the `corpus` module.
    """
    spark = docs.sparkSession
    texts = select_document_texts(docs)
    vocabulary = Vocabulary.load(tokenizer_path)
    cache_path = f"{cache_dir.rstrip('/')}/tokenizer_digest={vocabulary.digest}"

    content = col("text")
    if vocabulary.ignores_spacing:
        content = trim(regexp_replace(content, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    texts = texts.withColumn("content_digest", unhex(sha2(content, 256)))
    digests_df = store(
        texts.select(
            "doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            "content_digest",
        )
    )

    unique_digests_df = digests_df.groupBy("content_digest").agg(
        F.min("doc_id").alias("doc_id")
    )
    cache_misses_df = store(
        unique_digests_df.join(
            _read_cache(spark, cache_path), "content_digest", "left_anti"
        ).select("doc_id")
    )
    if not cache_misses_df.isEmpty():
        _count_uncached_tokens(
            _filter_texts_by_id(texts, cache_misses_df, digests_df), vocabulary
        ).write.mode("append").parquet(cache_path)

    counts_df = (
        _read_cache(spark, cache_path)
        .groupBy("content_digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return join_by_group(digests_df, counts_df, "content_digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _filter_texts_by_id(
    texts: DataFrame, selected_ids_df: DataFrame, all_ids_df: DataFrame
) -> DataFrame:
    """Filter texts with a semi join on the selected ids or an anti join on the rest, whichever set is smaller.

    A cold cache misses nearly all ids, while a warm cache misses few.
    """
    if 2 * selected_ids_df.count() <= all_ids_df.count():
        return join_by_id(texts, selected_ids_df, "left_semi")
    return join_by_id(
        texts,
        store(all_ids_df.select("doc_id").join(selected_ids_df, "doc_id", "left_anti")),
        "left_anti",
    )


def _read_cache(spark: SparkSession, cache: str) -> DataFrame:
    if not list_paths(spark, cache):
        return spark.createDataFrame([], CACHE_SCHEMA).limit(0)
    return spark.read.schema(CACHE_SCHEMA).parquet(cache)


def _count_uncached_tokens(
    cache_misses_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    vocabulary_broadcast = cache_misses_df.sparkSession.sparkContext.broadcast(
        vocabulary
    )

    def count_batch_tokens(batch: pa.RecordBatch) -> Iterator[Columns]:
        _, bounds = get_encoder(vocabulary_broadcast.value).encode(batch["text"])
        yield {"content_digest": batch["content_digest"], "n_tokens": np.diff(bounds)}

    return map_sub_batches(
        cache_misses_df.select("content_digest", "text"),
        count_batch_tokens,
        CACHE_SCHEMA,
        HALF_BATCH_BYTES,
    )
