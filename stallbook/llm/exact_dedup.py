"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

The fingerprint of bytes b is sum(b[i] * x^i) modulo a prime. A chunk at offset n contributes its own
fingerprint times x^n, so the chunks of a large document can be hashed by different tasks and then summed.
"""

from collections.abc import Iterator, Sequence
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    sort_array,
    struct,
    substring,
)

from stallbook.llm.batches import Columns, map_partitions
from stallbook.llm.corpus import join_by_group, join_by_id, store, select_document_texts
from stallbook.operators.joins import adaptive_lookup

# Pairs of a base and a prime below 2^31.
POLYNOMIALS = ((1_103_515_245, 2_147_483_647), (1_664_525_017, 2_147_483_629))
MAX_CHUNK_BYTES = 1 << 24


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(
        lambda acc, character: replace(acc, lit(character)), " \t\n\x0b\x0c\r", text
    )


def exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = 1 << 16,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Group identical texts, ignoring ASCII whitespace, and return `doc_id, keep_id, group_size, kept`.

    Each group keeps the document with the most code points, breaking ties by smallest id. Null, empty and blank
    texts form one group. Texts of any length are shuffled in chunks of `chunk_bytes`, and only those sharing a
    fingerprint are compared. Weak `polynomials` increase runtime but never merge different texts. Null and
    duplicate ids, extra columns and empty tables follow the conventions in `corpus`.
    """
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be between 1 and {MAX_CHUNK_BYTES}")
    texts = select_document_texts(docs)
    fingerprints = store(compute_fingerprints(texts, chunk_bytes, polynomials))
    duplicate_keys = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(col("count") > 1)
        .select("fingerprint")
    )
    candidates = store(
        join_by_group(
            fingerprints.select("doc_id", "fingerprint"),
            duplicate_keys,
            "fingerprint",
            "left_semi",
        )
    )

    variants = _resolve_hash_collisions(
        _split_into_chunks(join_by_id(texts, candidates, "inner"), chunk_bytes)
    )
    if variants is not None:
        resolved_key = concat_ws("/", "fingerprint", "variant")
        fingerprints = store(
            fingerprints.join(variants, "doc_id", "left").withColumn(
                "fingerprint", resolved_key
            )
        )

    groups = fingerprints.groupBy("fingerprint").agg(
        F.min(struct(-col("code_points"), "doc_id"))["doc_id"].alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    return join_by_group(fingerprints, groups, "fingerprint").select(
        "doc_id", "keep_id", "group_size", is_kept
    )


def compute_fingerprints(
    texts: DataFrame, chunk_bytes: int, polynomials: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return `doc_id, code_points, fingerprint`. The fingerprint (length and hashes) is independent of chunk size."""
    with_length = texts.withColumn("code_points", length("text"))
    is_large = octet_length("text") > chunk_bytes
    large_doc_chunks = _split_into_chunks(
        with_length.filter(is_large), chunk_bytes
    ).repartition("doc_id", "offset")
    chunks = _split_into_chunks(with_length.filter(~is_large), chunk_bytes).unionByName(
        large_doc_chunks
    )

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            contents = [
                np.frombuffer(chunk.as_buffer(), np.uint8) for chunk in batch["chunk"]
            ]
            terms = [
                [
                    _hash_chunk_at_offset(content, offset, base, prime, chunk_bytes)
                    for base, prime in polynomials
                ]
                for content, offset in zip(contents, batch["offset"].to_pylist())
            ]
            sizes = [len(content) for content in contents]
            yield {
                "doc_id": batch["doc_id"],
                "code_points": batch["code_points"],
                "size": sizes,
                "terms": terms,
            }

    chunk_hashes = map_partitions(
        chunks,
        hash_chunks,
        "doc_id long, code_points int, size long, terms array<long>",
    )
    hashes = [
        F.sum(col("terms")[index]) % prime
        for index, (_, prime) in enumerate(polynomials)
    ]
    fingerprint = concat_ws(":", *map(F.hex, [F.sum("size"), *hashes]))
    return chunk_hashes.groupBy("doc_id", "code_points").agg(
        fingerprint.alias("fingerprint")
    )


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Replace `text` with `offset, chunk` rows of its normalized bytes. An empty text produces one empty chunk."""
    normalized = texts.withColumn("text", remove_whitespace(col("text")).cast("binary"))
    offsets = sequence(lit(0), greatest(length("text") - 1, lit(0)), lit(chunk_bytes))
    chunk = substring("text", col("offset") + 1, chunk_bytes)
    return (
        normalized.withColumn("offset", explode(offsets))
        .withColumn("chunk", chunk)
        .drop("text")
    )


def _hash_chunk_at_offset(
    content: np.ndarray, offset: int, base: int, prime: int, chunk_bytes: int
) -> int:
    return (
        int(content @ _modular_powers(base, prime, chunk_bytes)[: len(content)])
        * pow(base, offset, prime)
        % prime
    )


@cache
def _modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers


def _resolve_hash_collisions(chunks: DataFrame) -> DataFrame | None:
    """Return `doc_id, variant` to distinguish different texts sharing a fingerprint, or None if there are none.

    Chunks with the same fingerprint and offset are compared byte for byte in an aggregation, where map-side
    partial aggregation removes each task's duplicates first. For every offset with conflicting chunks, a variant
    lists the smallest `doc_id` that has the same chunk.
    """
    key_cols = ["fingerprint", "offset"]
    distinct_chunks = chunks.groupBy(*key_cols, "chunk").agg(
        F.min("doc_id").alias("holder")
    )
    collisions = store(
        distinct_chunks.groupBy(*key_cols)
        .count()
        .filter(col("count") > 1)
        .select(*key_cols)
    )
    if collisions.isEmpty():
        return None
    labeled_chunks = adaptive_lookup(
        chunks,
        distinct_chunks.join(collisions, key_cols),
        [*key_cols, "chunk"],
        "inner",
    )
    min_doc_ids = sort_array(collect_list(struct("offset", "holder")))["holder"]
    return labeled_chunks.groupBy("doc_id").agg(
        array_join(min_doc_ids.cast("array<string>"), ",").alias("variant")
    )
