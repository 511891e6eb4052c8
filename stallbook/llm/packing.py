"""Sequence packing using shortest-pack-first histogram packing (Krell et al., 2021).

The plan is computed from the histogram of piece lengths alone, so the size of both depends on the sequence length
rather than the corpus size. Each piece is then assigned a slot by its rank among pieces of the same length.

Some histograms have no efficient packing, such as when every document has 1,100 tokens. Underfilled packs are
concatenated and cut into full sequences, which splits at most one piece per sequence.
"""

import heapq
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from stallbook.llm.batches import HALF_BATCH_BYTES, Columns, map_sub_batches
from stallbook.llm.corpus import store, select_document_texts
from stallbook.llm.text_arrays import sizes_to_bounds, run_indices, positions_in_run
from stallbook.llm.tokenizer import Vocabulary, get_encoder
from stallbook.operators.ordered import running_total

ID_TYPE = np.dtype("<u4")

# Rank pieces of the same length in slices to avoid skew, since one length may dominate the corpus.
MIN_SLICES = 256
PIECES_PER_SLICE = 10_000

MIN_FILL = 0.98

# `first_place` is a global token offset into the concatenation of all sequences, including padding.
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_place",
    "pack_tokens",
]


class PackingPattern(NamedTuple):
    """A layout shared by `sequences` sequences, each holding pieces of the given `lengths` that total `used` tokens."""

    used: int
    lengths: tuple[int, ...]
    sequences: int


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize, split and pack documents. Return the `cut_documents` columns plus `sequence_id` and `offset`."""
    placed = place_pieces(
        cut_documents(docs, tokenizer_path, end_id, capacity), capacity
    )
    return placed.withColumn("ids", slice_piece_ids()).drop("skipped", "is_split")


def slice_piece_ids() -> Column:
    """Slice a piece's `ids` to the range that `place_pieces` assigned to the row."""
    sliced_ids = substring(
        "ids", col("skipped") * ID_TYPE.itemsize + 1, col("length") * ID_TYPE.itemsize
    )
    return when(col("is_split"), sliced_ids).otherwise(col("ids"))


def cut_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document, append `end_id` and split it into pieces: `doc_id, start, length, doc_tokens, ids`.

    `ids` holds little-endian uint32 token ids. A document that fits in a sequence yields one piece; a longer one
    is split every `capacity` tokens. A null or empty text yields only `end_id`. See `corpus` for the handling of
    null and duplicate ids, extra columns and empty tables.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.load(tokenizer_path)
    )

    def tokenize_and_split(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, bounds = get_encoder(broadcast_vocab.value).encode(batch["text"])
        ids, doc_tokens = (
            np.insert(ids, bounds[1:], end_id).astype(ID_TYPE, copy=False),
            np.diff(bounds) + 1,
        )
        piece_bounds = sizes_to_bounds(-(-doc_tokens // capacity))
        doc_indices = run_indices(piece_bounds)
        starts = positions_in_run(piece_bounds) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": [
                piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])
            ],
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_sub_batches(
        select_document_texts(docs), tokenize_and_split, schema, HALF_BATCH_BYTES
    )


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces, which must have a unique `doc_id, start` key and a `length`.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are ranked by a hash of
    their key, so the result does not depend on partitioning and adjacent documents are spread out.

    A piece that spans two sequences yields two rows flagged `is_split`, each with its own `start` and `length`.
    `skipped` is the row's token offset within the original piece.
    """
    pieces = store(pieces)
    histogram = dict(
        pieces.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    plan = np.array(
        list(_iter_slots(plan_packs(histogram, capacity), capacity)), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=_SLOT_COLUMNS)
    )

    num_slices = max(MIN_SLICES, max(histogram.values(), default=0) // PIECES_PER_SLICE)
    slice_id = pmod(xxhash64("doc_id", "start"), lit(num_slices))
    # Emit long pieces first in each task, because the Parquet writer sizes its pages from the rows seen so far.
    longest_first = pieces.withColumn("_room", capacity - col("length"))
    ranked = running_total(
        longest_first, lit(1), ["doc_id", "start"], ["_room"], slice_id
    )
    rank = col("running_total") - 1
    with_slots = ranked.join(broadcast(slots), "length").filter(
        rank.between(col("first_rank"), col("end_rank") - 1)
    )
    slot_rank = rank - col("first_rank")
    pack_idx = call_function("div", slot_rank, col("repeats"))
    repeat_idx = slot_rank % col("repeats")
    length = col("length")
    placed = with_slots.withColumn(
        "_place",
        col("first_place") + pack_idx * col("pack_tokens") + repeat_idx * length,
    )

    free_space = capacity - col("_place") % capacity
    skipped = col("skipped")
    parts = placed.withColumn(
        "skipped",
        explode(array_compact(array(lit(0), when(length > free_space, free_space)))),
    )
    part_length = when(skipped == 0, least(length, free_space)).otherwise(
        length - free_space
    )
    overrides = {"start": col("start") + skipped, "length": part_length}
    return parts.select(
        *(
            overrides[name].alias(name) if name in overrides else name
            for name in pieces.columns
        ),
        expr(f"(_place + skipped) div {capacity:d} AS sequence_id"),
        expr(f"(_place + skipped) % {capacity:d} AS offset"),
        "skipped",
        (length > free_space).alias("is_split"),
    )


def assemble_sequences(
    placed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Build one training row per sequence: `sequence_id`, its pieces' `doc_ids` and `lengths`, and the padded `ids`.

    A sequence whose length is a power of two is not padded, since it can be batched as is.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        ids, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return (
        placed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            when(bit_count(F.length(ids)) == 1, ids).otherwise(padded).alias("ids"),
        )
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign piece lengths, in descending order, to the shortest packs with enough free space.

    Each length splits at most one pattern and starts at most two, so there are at most 3 * `capacity` patterns.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens")
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.sequences)
            heapq.heappush(
                patterns,
                PackingPattern(
                    shortest.used + length, (*shortest.lengths, length), num_assigned
                ),
            )
            if num_assigned < shortest.sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - num_assigned),
                )
            remaining -= num_assigned
        # No existing pack has space, so fill each new pack with as many pieces of this length as fit.
        while remaining:
            repeats = min(remaining, capacity // length)
            heapq.heappush(
                patterns,
                PackingPattern(
                    repeats * length, (length,) * repeats, remaining // repeats
                ),
            )
            remaining %= repeats
    return sorted(patterns, reverse=True)


def _iter_slots(
    patterns: list[PackingPattern], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and distinct length. A pattern has fewer than sqrt(2 * capacity) distinct lengths.

    `patterns` must be sorted fullest first. Padding is dropped from those below MIN_FILL if that saves a sequence.
    """
    removable_padding = sum(
        (capacity - p.used) * p.sequences
        for p in patterns
        if p.used < MIN_FILL * capacity
    )
    next_rank: dict[int, int] = {}
    pattern_offset = 0
    for pattern in patterns:
        pack_tokens = (
            pattern.used
            if pattern.used < MIN_FILL * capacity and removable_padding >= capacity
            else capacity
        )
        slot_offset = pattern_offset
        for length, run in groupby(pattern.lengths):
            repeats = len(list(run))
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + repeats * pattern.sequences
            yield length, first_rank, next_rank[
                length
            ], repeats, slot_offset, pack_tokens
            slot_offset += repeats * length
        pattern_offset += pattern.sequences * pack_tokens
