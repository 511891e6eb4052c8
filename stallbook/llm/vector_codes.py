"""Vector compression by product quantization (Jégou, Douze and Schmid, 2011) in exact integer arithmetic.

Training never shuffles the vectors. Each iteration broadcasts the codebooks and aggregates one partial sum per task
and codebook component, so the data shuffled and collected scales with the codebooks rather than the table.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    floor,
    forall,
    size,
    transform,
)

from stallbook.llm.batches import Columns, map_partitions
from stallbook.llm.corpus import store, deduplicate_documents
from stallbook.llm.text_arrays import sizes_to_bounds, run_indices, positions_in_run
from stallbook.llm.walsh import nearest_entries

MAX_CODEBOOK_ENTRIES = 256


class CompressedVectors(NamedTuple):
    """Product-quantized vectors and their codebooks.

    `codes` has columns `vec_id, code, error`, with one code byte per subvector. `codebooks` is indexed by
    subspace, centroid and dimension.
    """

    codes: DataFrame
    codebooks: np.ndarray

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the scaled vector that a code represents."""
        return self.codebooks[np.arange(len(code)), list(code)].ravel()


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    num_centroids: int = MAX_CODEBOOK_ENTRIES,
    num_iterations: int = 4,
    scale: int = 1024,
) -> CompressedVectors:
    """Split vectors (`vec_id, embedding`) into `parts` subspaces, train a codebook for each, and encode all vectors.

    Each component x is quantized to floor(`scale` * x). Codebooks are initialized from the `num_centroids` vectors
    with the smallest ids, or from all vectors if there are fewer. Each k-means iteration assigns every subvector to
    its nearest centroid, breaking ties by lowest index, and updates each non-empty cluster's centroid to its mean,
    rounded down. `error` is the squared reconstruction error.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    as in the `corpus` module, and no other column is read. Short and empty vectors are zero-padded to the maximum
    length, rounded up to a multiple of `parts`. An empty table produces no codes and empty codebooks.
    Raises if a component or a reconstruction error overflows 64 bits.
    """
    if not (
        parts > 0 and 0 < num_centroids <= MAX_CODEBOOK_ENTRIES and num_iterations >= 0
    ):
        raise ValueError(
            f"Expected parts > 0, 0 < entries <= {MAX_CODEBOOK_ENTRIES} and rounds >= 0"
        )
    scaled = transform("embedding", lambda component: floor(component * scale))
    scaled_df = store(
        filter_valid_vectors(vectors).select("vec_id", scaled.alias("vector"))
    )
    max_length, max_value, min_value = scaled_df.agg(
        F.max(size("vector")), F.max(array_max("vector")), F.min(array_min("vector"))
    ).first()
    if max(max_value or 0, -(min_value or 0)) >= np.iinfo(np.int64).max:
        raise ValueError(f"A component times {scale} does not fit 64 bits")

    seed_vectors = (
        scaled_df.orderBy("vec_id")
        .limit(num_centroids)
        .toArrow()["vector"]
        .combine_chunks()
    )
    codebooks = _split_into_subvectors(
        seed_vectors, parts, width=-(-(max_length or 1) // parts)
    )
    for _ in range(num_iterations):
        codebooks = _update_centroids(scaled_df, codebooks)
    return CompressedVectors(_encode(scaled_df, codebooks), codebooks)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows with a non-null id and a finite embedding, deduplicated by id and with all columns kept."""
    typed_df = vectors.withColumns(
        {
            "vec_id": col("vec_id").cast("long"),
            "embedding": col("embedding").cast("array<double>"),
        }
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null, so both are filtered out.
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    return deduplicate_documents(typed_df.filter(is_finite), "vec_id", "embedding")


def _split_into_subvectors(vectors: pa.ListArray, parts: int, width: int) -> np.ndarray:
    """Zero-pad and split the vectors into an array of shape `(parts, len(vectors), width)`."""
    bounds = sizes_to_bounds(vectors.value_lengths().to_numpy())
    padded = np.zeros((len(vectors), parts * width), np.int64)
    padded[run_indices(bounds), positions_in_run(bounds)] = vectors.flatten().to_numpy()
    return padded.reshape(len(vectors), parts, width).swapaxes(0, 1)


def _update_centroids(scaled_df: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    parts, _, width = codebooks.shape
    codebooks_broadcast = scaled_df.sparkSession.sparkContext.broadcast(codebooks)

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Sum the high and low 32 bits separately so that a task's partial sums cannot overflow.
        high_sums, low_sums, counts = np.zeros(
            (3, *codebooks_broadcast.value.shape), np.int64
        )
        for batch in batches:
            for subspace, subvectors in enumerate(
                _split_into_subvectors(batch["vector"], parts, width)
            ):
                assignments, _ = nearest_entries(
                    subvectors, codebooks_broadcast.value[subspace]
                )
                flat_indices = (assignments[:, None] * width + np.arange(width)).ravel()
                for sums, values in (
                    (high_sums, subvectors.ravel() >> 32),
                    (low_sums, subvectors.ravel() & 0xFFFFFFFF),
                    (counts, 1),
                ):
                    np.add.at(sums[subspace].ravel(), flat_indices, values)
        used_indices = np.flatnonzero(counts)
        yield {
            "cell": used_indices,
            "high": high_sums.take(used_indices),
            "low": low_sums.take(used_indices),
            "members": counts.take(used_indices),
        }

    partial_sums_df = map_partitions(
        scaled_df.select("vector"),
        compute_partial_sums,
        "cell long, high long, low long, members long",
    )
    total = F.sum(col("high").cast("decimal(20,0)") * (1 << 32) + col("low"))
    updated_codebooks = codebooks.copy()
    for flat_index, component_sum, count in (
        partial_sums_df.groupBy("cell").agg(total, F.sum("members")).collect()
    ):
        updated_codebooks.flat[flat_index] = int(component_sum) // count
    codebooks_broadcast.destroy()
    return updated_codebooks


def _encode(scaled_df: DataFrame, codebooks: np.ndarray) -> DataFrame:
    parts, _, width = codebooks.shape
    codebooks_broadcast = scaled_df.sparkSession.sparkContext.broadcast(codebooks)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            assignments, distances = zip(
                *map(
                    nearest_entries,
                    _split_into_subvectors(batch["vector"], parts, width),
                    codebooks_broadcast.value,
                )
            )
            yield {
                "vec_id": batch["vec_id"],
                "code": [
                    code.tobytes()
                    for code in np.column_stack(assignments).astype(np.uint8)
                ],
                "error": sum(distance.astype(object) for distance in distances),
            }

    return map_partitions(
        scaled_df, encode_partition, "vec_id long, code binary, error long"
    )
