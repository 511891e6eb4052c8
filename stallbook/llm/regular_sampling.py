"""Exact ranking using parallel sorting by regular sampling (Shi and Schaeffer, 1992).

Each task sorts its rows into runs and samples them at a fixed stride. Evenly spaced samples become the splitters
that range-partition every run into segments. Each segment is shuffled to one task, which merges its slices and
assigns ranks offset by the row count of all earlier segments.

Because keys are distinct and sampling is regular, no segment exceeds about twice its target size, regardless of
score skew or ties. Only the splitters and one count per segment are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from stallbook.llm.batches import Columns, map_groups, map_partitions
from stallbook.llm.corpus import get_shuffle_partitions
from stallbook.llm.text_arrays import sizes_to_bounds
from stallbook.operators.ordered import add_row_numbers
from stallbook.session import checkpoint

RUN_ROWS = 1 << 19
SEGMENT_ROWS = 1 << 21

# A sort key packs a score and an id into 16 bytes whose lexicographic order matches rank order.
_SORT_KEY_DTYPE = np.dtype("S16")
_SIGN_BIT = np.uint64(1 << 63)


def rank_by_score(scores: DataFrame, limit: int | None = None) -> DataFrame:
    """Return `doc_id, rank` for all rows or the top `limit`, by descending `score` and then ascending `doc_id`.

    Ranks start at 1. Both input columns must be non-null integers, and ids must be unique.
    """
    runs = checkpoint(
        map_partitions(
            scores.select("score", "doc_id"),
            _build_sorted_runs,
            "size long, keys binary",
        )
    )
    run_count, row_count = runs.agg(count("*"), coalesce(F.sum("size"), lit(0))).first()
    rows_per_segment = min(
        SEGMENT_ROWS, row_count // get_shuffle_partitions(scores.sparkSession) + 1
    )
    splitters = _select_splitters(
        runs, max(1, rows_per_segment // max(1, run_count)), rows_per_segment
    )
    run_slices = _cut_runs(runs, splitters)

    segment_sizes = np.zeros(len(splitters) + 1, np.int64)
    for segment, size in run_slices.groupBy("segment").sum("size").collect():
        segment_sizes[segment] = size
    segment_offsets = sizes_to_bounds(segment_sizes)
    limit = row_count if limit is None else limit

    def rank_segment(segment: pa.Table) -> Columns:
        keys = _merge_sorted_runs(
            [
                np.frombuffer(run_slice, _SORT_KEY_DTYPE)
                for run_slice in segment["keys"].to_pylist()
            ]
        )
        return {
            "doc_id": _ids_of(keys),
            "rank": segment_offsets[segment["segment"][0].as_py()]
            + 1
            + np.arange(len(keys)),
        }

    slices_within_limit = run_slices.filter(
        col("segment") < int(np.searchsorted(segment_offsets, limit))
    )
    return map_groups(
        slices_within_limit, "segment", rank_segment, "doc_id long, rank long"
    ).filter(col("rank") <= limit)


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def build_run(key_arrays: list[np.ndarray]) -> Columns:
        keys = np.sort(np.concatenate(key_arrays))
        return {"size": [len(keys)], "keys": [keys.tobytes()]}

    buffered_keys = []
    for batch in batches:
        buffered_keys.append(
            _encode_sort_keys(batch["score"].to_numpy(), batch["doc_id"].to_numpy())
        )
        if sum(map(len, buffered_keys)) >= RUN_ROWS:
            yield build_run(buffered_keys)
            buffered_keys = []
    if buffered_keys:
        yield build_run(buffered_keys)


def _select_splitters(runs: DataFrame, stride: int, share: int) -> np.ndarray:
    """Select splitters about `share` rows apart, sampling each run every `stride` rows.

    There are runs * segments samples, so they are also sorted in parallel.
    """

    def sample_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keys in _decode_runs(batches):
            yield {
                "key": keys[stride - 1 :: stride]
                .view(f"V{_SORT_KEY_DTYPE.itemsize}")
                .tolist()
            }

    samples = add_row_numbers(
        checkpoint(map_partitions(runs, sample_runs, "key binary")), ["key"]
    )
    splitter_rows = samples.filter(col("row_no") % (share // stride) == 0).collect()
    return np.sort(np.array([row.key for row in splitter_rows], _SORT_KEY_DTYPE))


def _cut_runs(runs: DataFrame, splitters: np.ndarray) -> DataFrame:
    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keys in _decode_runs(batches):
            bounds = np.concatenate(
                [[0], np.searchsorted(keys, splitters, side="right"), [len(keys)]]
            )
            segments = np.flatnonzero(np.diff(bounds))
            run_slices = [
                keys[bounds[segment] : bounds[segment + 1]].tobytes()
                for segment in segments
            ]
            yield {
                "segment": segments,
                "size": np.diff(bounds)[segments],
                "keys": run_slices,
            }

    return map_partitions(runs, split_runs, "segment long, size long, keys binary")


def _merge_sorted_runs(runs: list[np.ndarray]) -> np.ndarray:
    if len(runs) == 1:
        return runs[0]
    left = _merge_sorted_runs(runs[::2])
    right = _merge_sorted_runs(runs[1::2])
    return np.insert(left, np.searchsorted(left, right), right)


def _decode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(run.as_buffer(), _SORT_KEY_DTYPE)
        for batch in batches
        for run in batch["keys"]
    )


def _encode_sort_keys(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    signed = np.column_stack([~scores, ids]).astype(np.int64)
    return (
        (signed.view(np.uint64) ^ _SIGN_BIT).astype(">u8").view(_SORT_KEY_DTYPE).ravel()
    )


def _ids_of(keys: np.ndarray) -> np.ndarray:
    return (keys.view(">u8")[1::2] ^ _SIGN_BIT).view(np.int64)
