"""Best-fit packing that tries to minimize the sequence count without splitting documents that fit in one sequence.

Chunks are hash-partitioned by key into groups of bounded size to avoid skew by length, source or document, and
each group is packed by bin completion. Full sequences are final. Partially filled sequences are redistributed
intact into fewer groups, where the unused capacity from earlier groups can be combined to save more sequences.
Packing uses only keys and lengths; token ids are joined to the placements at the end.
"""

from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from stallbook.llm.batches import Columns, map_groups
from stallbook.llm.bin_completion import complete_bins
from stallbook.llm.corpus import get_shuffle_partitions, store
from stallbook.llm.packing import cut_documents

PIECES_PER_GROUP = 1 << 15
GROUPS_PER_TASK = 32

# Search budget in candidate bin completions per chunk, with at least MIN_STEPS per search. Unlike a timeout,
# a step limit is deterministic across task retries.
STEPS_PER_PIECE = 2
MIN_STEPS = 20_000

_PIECE_KEY = ["doc_id", "start"]
_PLACEMENT_SCHEMA = "doc_id long, start long, length long, sequence_id long, offset long, is_full boolean"

# Number of low bits in a sequence id that hold its index within the group. The high bits hold the group id.
_NUMBER_BITS = 32


def pack_best_fit(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into sequences.

    Returns the columns of `cut_documents` plus `piece, sequence_id, offset`. Only documents longer than `capacity`
    are split, into full-length chunks and a remainder. Null or empty text produces only the end id.
    Null and duplicate ids, extra columns and empty tables are handled as described in `corpus`.
    Use `assemble_sequences` to convert the result to training rows.
    """
    return fit_pieces(cut_documents(docs, tokenizer_path, end_id, capacity), capacity)


def fit_pieces(
    chunks: DataFrame, capacity: int = 2048, group_pieces: int = PIECES_PER_GROUP
) -> DataFrame:
    """Add `piece, sequence_id, offset` to chunks that have a unique `doc_id, start` key and a `length`.

    Sequences are filled without gaps, and their ids are unique but not consecutive. Chunks of equal length are
    assigned in key order, so the result does not depend on partitioning. A group that exhausts its search
    budget uses the best packing found, which is never worse than best-fit decreasing.
    """
    chunks = store(chunks)
    pending = chunks.select(
        *_PIECE_KEY, "length", lit(None).cast("long").alias("sequence_id")
    )
    hash_columns = _PIECE_KEY
    num_groups = chunks.count() // group_pieces + 1
    first_group_id = 0
    finalized = []
    while True:
        grouped = pending.withColumn(
            "group", first_group_id + pmod(xxhash64(*hash_columns), lit(num_groups))
        )
        # Set the partition count explicitly: AQE would size tasks by their small input rather than their compute cost.
        num_partitions = max(
            get_shuffle_partitions(chunks.sparkSession), num_groups // GROUPS_PER_TASK
        )
        packed = store(
            map_groups(
                grouped.repartition(num_partitions, "group"),
                "group",
                partial(_pack_group, capacity),
                _PLACEMENT_SCHEMA,
            )
        )
        pending = packed.filter(~col("is_full"))
        next_num_groups = pending.count() // group_pieces + 1
        if 2 * next_num_groups > num_groups:
            break
        finalized.append(packed.filter("is_full"))
        hash_columns, num_groups, first_group_id = (
            ["sequence_id"],
            next_num_groups,
            first_group_id + num_groups,
        )

    placements = reduce(DataFrame.union, finalized, packed).select(
        *_PIECE_KEY,
        expr(f"cast(start div {capacity:d} AS int) AS piece"),
        "sequence_id",
        "offset",
    )
    return chunks.drop("piece", "sequence_id", "offset").join(placements, _PIECE_KEY)


def _pack_group(capacity: int, group: pa.Table) -> Columns:
    """Pack one group, keeping any existing assignment only if it uses fewer sequences than the new packing."""
    group = group.sort_by([(name, "ascending") for name in ("length", *_PIECE_KEY)])
    lengths = group["length"].to_numpy()
    if not 0 < lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens")
    bins = complete_bins(
        lengths.tolist(), capacity, max(MIN_STEPS, STEPS_PER_PIECE * len(lengths))
    )
    length_order = np.argsort(np.fromiter(chain(*bins), np.int64), kind="stable")
    bin_indices = np.repeat(np.arange(len(bins)), list(map(len, bins)))[length_order]
    if not group["sequence_id"].null_count:
        previous_ids, previous_bin_indices = np.unique(
            group["sequence_id"].to_numpy(), return_inverse=True
        )
        bin_indices = (
            previous_bin_indices if len(previous_ids) < len(bins) else bin_indices
        )

    order = np.lexsort((-lengths, bin_indices))
    lengths = lengths[order]
    bin_indices = bin_indices[order]
    token_offsets = np.cumsum(lengths) - lengths
    bin_starts = np.flatnonzero(np.diff(bin_indices, prepend=-1))
    return {
        **{name: group[name].to_numpy()[order] for name in _PIECE_KEY},
        "length": lengths,
        "sequence_id": group["group"][0].as_py() << _NUMBER_BITS | bin_indices,
        "offset": token_offsets - token_offsets[bin_starts][bin_indices],
        "is_full": (np.add.reduceat(lengths, bin_starts) == capacity)[bin_indices],
    }
