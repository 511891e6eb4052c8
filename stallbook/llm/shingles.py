"""Build word shingle sets and find the shingles shared between documents.

Shingles are represented as 64-bit hashes. There is one per word in the corpus, so they are shuffled as arrays,
one per batch and hash bucket, rather than as individual rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stallbook.llm.batches import (
    HALF_BATCH_BYTES,
    Columns,
    to_list_array,
    map_groups,
    map_sub_batches,
)
from stallbook.llm.corpus import get_shuffle_partitions, store
from stallbook.llm.key_counts import is_frequent_key
from stallbook.llm.text_arrays import (
    Ragged,
    sizes_to_bounds,
    run_indices,
    positions_in_run,
    run_sums,
    mix64,
    word_hashes,
)

MAX_HOT_SHINGLES = 1 << 20

# A batch only counts towards hot shingle detection if at least this many of its documents contain the shingle.
_MIN_SUB_BATCH_DOC_FREQUENCY = 4

# Hashing makes dozens of passes over its arrays. At this many bytes of text, they stay in the CPU cache.
_HASH_BATCH_SIZE = 1 << 17


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct shingles of `shingle_size` words for each text.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    byte_offsets = sizes_to_bounds(pc.binary_length(texts).to_numpy())[:-1]
    chunks = zip(
        *np.unique(
            byte_offsets // _HASH_BATCH_SIZE, return_index=True, return_counts=True
        )[1:]
    )
    shingles, sizes = zip(
        *(
            _compute_shingles_and_sizes(texts.slice(start, count), shingle_size)
            for start, count in chunks
        )
    )
    return np.concatenate(shingles), sizes_to_bounds(np.concatenate(sizes))


def _compute_shingles_and_sizes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words, word_bounds = word_hashes(texts)
    word_counts = np.diff(word_bounds)
    padded_words = np.zeros(len(words) + shingle_size * len(texts), np.uint64)
    padded_words[np.arange(len(words)) + shingle_size * run_indices(word_bounds)] = (
        words
    )
    rolling_hashes = np.zeros(len(padded_words) - shingle_size, np.uint64)
    for position in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * 0x9E3779B97F4A7C15
            + padded_words[position : position + len(rolling_hashes)]
        )

    bounds = sizes_to_bounds(
        np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    )
    text_starts = word_bounds[:-1] + shingle_size * np.arange(len(texts))
    position = positions_in_run(bounds)
    shingles = mix64(
        rolling_hashes[np.repeat(text_starts, np.diff(bounds)) + position]
    ).view(np.int64)
    for start, end in zip(bounds[:-1], bounds[1:]):
        shingles[start:end].sort()
    is_first_occurrence = (position == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_first_occurrence], run_sums(is_first_occurrence, bounds)


def describe_sets(
    texts: DataFrame, shingle_size: int, hot_threshold: int
) -> tuple[DataFrame, pd.Series]:
    """Return `doc_id, digest, size` per document, and a lower bound on each hot shingle's document frequency.

    Identical sets have the same digest, and an empty set has a null digest. At most MAX_HOT_SHINGLES are returned.
    """

    def summarize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles, bounds = build_shingle_sets(batch["text"], shingle_size)
        digests = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in np.split(shingles, bounds[1:-1])
        ]
        yield {"doc_id": batch["doc_id"], "digest": digests, "size": np.diff(bounds)}
        unique_shingles, doc_freqs = np.unique(shingles, return_counts=True)
        is_frequent = doc_freqs >= _MIN_SUB_BATCH_DOC_FREQUENCY
        yield {
            "shingle": unique_shingles[is_frequent],
            "holders": doc_freqs[is_frequent],
        }

    schema = "doc_id long, digest binary, size long, shingle long, holders long"
    summary_df = store(
        map_sub_batches(texts, summarize_batch, schema, HALF_BATCH_BYTES)
    )
    frequent_df = (
        summary_df.dropna(subset="shingle")
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
    )
    frequent_df = frequent_df.where(col("holders") >= hot_threshold)
    hot_df = frequent_df.where(
        is_frequent_key(frequent_df, "holders", MAX_HOT_SHINGLES)
    )
    sets_df = summary_df.dropna(subset="doc_id").select("doc_id", "digest", "size")
    return sets_df, hot_df.toArrow().to_pandas().set_index("shingle")["holders"]


def find_shared_shingles(
    texts: DataFrame, shingle_size: int, hot_doc_freqs: pd.Series, num_buckets: int
) -> DataFrame:
    """Return packed `doc_id, shingle, holders` arrays for shingles in multiple documents, bucketed by document.

    Each shingle is counted in a single bucket. Hot shingles use precomputed counts and are spread across all
    buckets by document id to avoid skew.
    """
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(hot_doc_freqs)

    def bucket_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles, bounds = build_shingle_sets(batch["text"], shingle_size)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(bounds))
        is_hot = hot_broadcast.value.index.get_indexer(shingles) >= 0
        yield pack_into_buckets(
            np.where(is_hot, doc_ids, shingles),
            num_buckets,
            doc_id=doc_ids,
            shingle=shingles,
        )

    def count_shared_shingles(doc_id: np.ndarray, shingle: np.ndarray) -> Columns:
        codes, unique_shingles = pd.factorize(shingle)
        hot_indices = hot_broadcast.value.index.get_indexer(unique_shingles)
        counts = np.bincount(codes)
        counts[hot_indices >= 0] = hot_broadcast.value.to_numpy()[
            hot_indices[hot_indices >= 0]
        ]
        doc_freqs = counts[codes]
        is_shared = doc_freqs > 1
        return pack_into_buckets(
            doc_id[is_shared],
            num_buckets,
            doc_id=doc_id[is_shared],
            shingle=shingle[is_shared],
            holders=doc_freqs[is_shared],
        )

    bucketed_df = map_sub_batches(
        texts, bucket_shingles, bucket_schema("doc_id", "shingle"), HALF_BATCH_BYTES
    )
    return map_buckets(
        bucketed_df,
        count_shared_shingles,
        bucket_schema("doc_id", "shingle", "holders"),
    )


def bucket_schema(*column_names: str) -> str:
    """Return the DDL schema for rows that pack the given columns into per-bucket arrays."""
    return ", ".join(["bucket int", *(f"{name} array<long>" for name in column_names)])


def pack_into_buckets(
    keys: np.ndarray, num_buckets: int, **columns: np.ndarray
) -> Columns:
    """Hash-partition the columns by `keys`, returning one row of arrays per non-empty bucket."""
    bucket_ids = (mix64(keys.view(np.uint64)) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    sorted_ids = bucket_ids[order].astype(np.int32)
    starts = np.flatnonzero(np.diff(sorted_ids, prepend=-1))
    bounds = np.append(starts, len(order))
    return {
        "bucket": sorted_ids[starts],
        **{
            name: to_list_array(values[order], bounds)
            for name, values in columns.items()
        },
    }


def map_buckets(
    bucketed_df: DataFrame, func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Distribute buckets evenly across partitions and call `func` once per bucket with its flattened columns."""
    column_names = bucketed_df.drop("bucket").columns

    def process_bucket(bucket: pa.Table) -> Columns:
        return func(
            **{name: pc.list_flatten(bucket[name]).to_numpy() for name in column_names}
        )

    return map_groups(
        bucketed_df.repartitionById(
            get_shuffle_partitions(bucketed_df.sparkSession), "bucket"
        ),
        "bucket",
        process_bucket,
        schema,
    )
