"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over bytes.

Each byte is decomposed into eight binary decisions. Each of the 255 possible decisions has its own context tree
over the preceding bytes. A node mixes its Krichevsky-Trofimov (KT) estimate with its children's probabilities,
Pw = 0.5 * Pe + 0.5 * prod(Pw(child)), which combines the models of all depths. Pe depends only on counts, so the
whole tree is determined by n-gram counts. An n-gram is a byte and its context, packed into an integer with the
most recent byte in the most significant position.

The trees are partitioned SPLIT_DEPTH bytes below the root. Each subtree is evaluated by one task and holds at most
256^(depth + 1 - SPLIT_DEPTH) n-grams. The top levels have at most 255 * 257 nodes and are broadcast.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from stallbook.llm.batches import Columns, map_groups
from stallbook.llm.text_arrays import Ragged, sliding_uint64_view

SPLIT_DEPTH = 2
MAX_DEPTH = 6

# UTF-8 never uses this byte. It marks the end of a text and pads the context before its start.
BOUNDARY_BYTE = b"\xff"

_LOG_GAMMA_OF_HALVES = np.array(
    [math.inf, *(math.lgamma(halves / 2) for halves in range(1, 1 << 13))]
)


class Nodes(NamedTuple):
    """One level of the trees, in ascending key order. A key packs the decision, then the context, latest byte first."""

    keys: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def weigh(
        cls, keys: np.ndarray, counts: np.ndarray, log_children: np.ndarray | None
    ) -> "Nodes":
        """Build a level from rows of zero and one `counts`. `own_share` is the posterior weight of the KT estimate."""
        zeros, ones = counts
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            return cls(keys, counts, log_kt, np.ones(len(keys)))
        log_total = np.logaddexp(log_kt, log_children)
        return cls(keys, counts, log_total - math.log(2), np.exp(log_kt - log_total))

    def parents(self) -> tuple["Nodes", np.ndarray]:
        """Return the parent level and the index of each node's parent within it."""
        is_first = np.diff(self.keys >> 8, prepend=-1) != 0
        starts = np.flatnonzero(is_first)
        counts = np.add.reduceat(self.counts, starts, axis=1)
        log_children = np.add.reduceat(self.log_weighted, starts)
        return (
            Nodes.weigh(self.keys[starts] >> 8, counts, log_children),
            np.cumsum(is_first) - 1,
        )

    def mix(
        self, node: np.ndarray, bit: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of each `bit` at its `node`, mixing the node's KT estimate with `child_prob`."""
        estimates = (self.counts + 0.5) / (self.counts.sum(axis=0) + 1)
        return child_prob + self.own_share[node] * (estimates[bit, node] - child_prob)


def extract_ngrams(data: np.ndarray, bounds: np.ndarray, depth: int) -> Ragged:
    """Extract n-grams from texts padded with `depth` leading boundary bytes and one trailing boundary byte."""
    cross_text_indices = (bounds[1:, None] - np.arange(1, depth + 1)).ravel()
    ngrams = np.delete(
        sliding_uint64_view(np.append(data, np.zeros(7, np.uint8))), cross_text_indices
    )
    ngrams &= (1 << 8 * (depth + 1)) - 1
    return ngrams, bounds - depth * np.arange(len(bounds))


def compute_code_lengths(ngrams: DataFrame, depth: int) -> DataFrame:
    """Fit the tree to n-gram rows `key, occurrences, count` and return the code length in `bits` of each last byte."""
    subtree = shiftright("key", 8 * (depth - SPLIT_DEPTH)).bitwiseAND(
        (1 << 8 * SPLIT_DEPTH) - 1
    )
    ngrams = ngrams.withColumn("subtree", subtree)

    def compute_root_stats(group: pa.Table) -> Columns:
        levels = [_evaluate_subtree(group, depth, bit_pos)[0] for bit_pos in range(8)]
        keys, counts, log_weighted, _ = (
            np.concatenate(field, axis=-1) for field in zip(*levels)
        )
        return {
            "parent": keys >> 8,
            "zeros": counts[0],
            "ones": counts[1],
            "log_weighted": log_weighted,
        }

    root_stats = map_groups(
        ngrams,
        "subtree",
        compute_root_stats,
        "parent long, zeros double, ones double, log_weighted double",
    )
    table = (
        root_stats.groupBy("parent")
        .sum("zeros", "ones", "log_weighted")
        .toArrow()
        .sort_by("parent")
    )
    keys, zeros, ones, log_children = (column.to_numpy() for column in table.columns)
    first_level = Nodes.weigh(keys, np.array([zeros, ones]), log_children)
    broadcast_coefficients = ngrams.sparkSession.sparkContext.broadcast(
        _as_linear_map(first_level)
    )

    def score_subtree(group: pa.Table) -> Columns:
        offsets, slopes = broadcast_coefficients.value
        bits = np.zeros(group.num_rows)
        for bit_pos in range(8):
            level, node, bit, probability = _evaluate_subtree(group, depth, bit_pos)
            parent = level.keys[node] >> 8
            bits -= np.log2(offsets[bit, parent] + slopes[bit, parent] * probability)
        return {
            "key": group["key"].to_numpy(),
            "occurrences": group["occurrences"].to_numpy(),
            "bits": bits,
        }

    return map_groups(
        ngrams, "subtree", score_subtree, "key long, occurrences long, bits double"
    )


def _evaluate_subtree(
    subtree: pa.Table, depth: int, bit_pos: int
) -> tuple[Nodes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the subtree's roots for one bit position, plus each n-gram's root index, bit and probability."""
    ngrams = subtree["key"].to_numpy()
    byte = ngrams >> 8 * depth
    context = ngrams & (1 << 8 * depth) - 1
    decision = (256 | byte) >> 8 - bit_pos
    bit = byte >> 7 - bit_pos & 1
    keys, node = np.unique(decision << 8 * depth | context, return_inverse=True)
    counts = np.bincount(
        bit * len(keys) + node, subtree["count"].to_numpy(), 2 * len(keys)
    ).reshape(2, -1)
    level = Nodes.weigh(keys, counts, None)
    probability = level.mix(node, bit, 0.0)
    for _ in range(depth - SPLIT_DEPTH):
        level, parent = level.parents()
        node = parent[node]
        probability = level.mix(node, bit, probability)
    return level, node, bit, probability


def _as_linear_map(first_level: Nodes) -> tuple[np.ndarray, np.ndarray]:
    """Express the top levels as `offset + slope * p` for subtree probability p, indexed by bit and first-level key."""
    root_level, parent = first_level.parents()
    node = np.arange(len(parent))
    at_zero, at_one = np.zeros((2, 2, 1 << 8 * SPLIT_DEPTH))
    for bit in (0, 1):
        for values, child_prob in ((at_zero, 0.0), (at_one, 1.0)):
            values[bit, first_level.keys] = root_level.mix(
                parent, bit, first_level.mix(node, bit, child_prob)
            )
    return at_zero, at_one - at_zero


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive multiples of 0.5. Most inputs are small enough to use the lookup table."""
    table_indices = (2 * values).astype(np.int64)
    results = _LOG_GAMMA_OF_HALVES.take(table_indices, mode="clip")
    out_of_range = np.flatnonzero(table_indices >= len(_LOG_GAMMA_OF_HALVES))
    results[out_of_range] = list(map(math.lgamma, values[out_of_range]))
    return results
