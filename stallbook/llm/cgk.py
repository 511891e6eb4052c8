"""An index for approximate matching of short items in long texts.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a string. Each step emits the
current character, and a random bit keyed by the step and that character decides whether to advance. Two walks
misaligned by an edit quickly resynchronize, so a small edit distance becomes a small Hamming distance,
and sampling a few positions of the embedding is a locality-sensitive hash.

The random bits repeat every PERIOD steps. A single walk over a text therefore contains the embedding of the
window starting at every PERIOD-th step. An item is embedded from each offset at which such a window may start.

A short item has so few windows that one edit can affect them all. An item with an edit budget of k is therefore
split into k + 1 pieces, and each piece is indexed with the largest window that fits for every possible entry step.
These windows start more than once per period, and at least one of them is always unedited.
"""

import random
from collections.abc import Iterator, Sequence

import numpy as np

from stallbook.llm.text_arrays import (
    Ragged,
    sizes_to_bounds,
    run_indices,
    positions_in_run,
)

PERIOD = 32

# Each item uses the largest window that leaves a margin of SLACK characters for the first window's start.
WINDOWS = (32, 64, 128, 256)
SLACK = 24
SHORT_ITEM_CHARS = WINDOWS[0] + SLACK - 1

# Maps each piece window's size to its stride, both in steps.
PIECE_WINDOWS = {24: 8, 16: 4, 12: 4, 8: 2, 4: 1, 2: 1, 1: 1}

# A walk averages two steps per character; using slightly fewer keeps it inside its window.
STEPS_PER_CHARACTER = 1.75
HASHES_PER_WALK = 4
SAMPLES_PER_HASH = 10
MAX_WALKS = 64

# Approximate limits on the number and total length of the edited item copies used to measure recall.
CALIBRATION_COPIES = 1000
CALIBRATION_CHARS = 2_000_000

# Texts are split into segments (lanes), which are embedded in vectorized batches.
LANE_CHARS = 2048
LANES_AT_ONCE = 1024

_END = 0
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def to_symbols(code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Map each code point to one byte, replacing each text's trailing space with a sentinel that stops the walk."""
    symbols = np.maximum((code_points ^ code_points >> 8).astype(np.uint8), _END + 1)
    symbols[bounds[1:] - 1] = _END
    return symbols


def cut_into_pieces(item: str, budget: int) -> list[str]:
    """Split an item into `budget + 1` pieces, so any match within the edit budget contains one verbatim."""
    bounds = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [item[start:end] for start, end in zip(bounds, bounds[1:])]


class ItemGroups:
    """Assigns ids to groups of items that share a hash, so a passage common to many items produces a single hit."""

    def __init__(self, num_items: int):
        self.members = list(np.arange(num_items)[:, None])
        self._numbers: dict[bytes, int] = {}

    def number_of(self, item_indices: np.ndarray) -> int:
        """Get or create the group id for multiple item indices in ascending order. Singletons use their item index."""
        group_id = self._numbers.setdefault(item_indices.tobytes(), len(self.members))
        if group_id == len(self.members):
            self.members.append(item_indices.copy())
        return group_id


class Walk:
    """One random CGK embedding and its item hash tables."""

    def __init__(self, groups: ItemGroups, rng: np.random.Generator):
        self.families, self.generator = groups, rng
        self.coins = rng.integers(0, 2, (PERIOD, 256))
        self.coins[:, _END] = 0
        self.tables: list[_HashTable] = []

    def add_items(self, texts: Sequence[str], item_indices: np.ndarray) -> None:
        """Index items longer than SHORT_ITEM_CHARS by hashing the window at every offset."""
        symbols, bounds = _strings_to_symbols(texts)
        lengths = np.diff(bounds) - 1
        window_sizes = np.array(WINDOWS)[
            np.searchsorted(WINDOWS, lengths - SLACK, side="right") - 1
        ]
        for window in np.unique(window_sizes):
            offsets = sizes_to_bounds(
                np.where(window_sizes == window, lengths - window // 2, 0)
            )
            items, steps = run_indices(offsets), int(window * STEPS_PER_CHARACTER)
            samples = np.array([self._sample(steps) for _ in range(HASHES_PER_WALK)])
            lanes = np.array_split(
                bounds[items] + positions_in_run(offsets),
                len(items) // LANES_AT_ONCE + 1,
            )
            embedded = np.concatenate(
                [self._embed(symbols, starts, steps)[samples] for starts in lanes],
                axis=2,
            )
            for sampled, rows in zip(samples, embedded):
                in_bounds = rows[-1] != _END
                self._add_table(
                    sampled,
                    PERIOD,
                    _compute_hash_keys(rows)[in_bounds],
                    item_indices[items[in_bounds]],
                )

    def add_pieces(self, pieces: Sequence[str], item_indices: np.ndarray) -> None:
        """Hash one window per piece for every entry step in the period, mapping it to the piece's item index."""
        symbols, bounds = _strings_to_symbols(pieces)
        max_steps = max(map(sum, PIECE_WINDOWS.items()))
        embedded = np.array(
            [
                self._embed(symbols, bounds[:-1].copy(), max_steps, phase)
                for phase in range(PERIOD)
            ]
        )
        valid_steps = np.count_nonzero(embedded != _END, axis=1)
        for steps, stride in PIECE_WINDOWS.items():
            offsets, sampled = -np.arange(PERIOD) % stride, self._sample(steps)
            phases, piece_indices = np.nonzero(offsets[:, None] + steps <= valid_steps)
            valid_steps[phases, piece_indices] = 0
            keys = _compute_hash_keys(
                [
                    embedded[phases, offsets[phases] + step, piece_indices]
                    for step in sampled
                ]
            )
            self._add_table(sampled, stride, keys, item_indices[piece_indices])

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield `(group_id, position)` rows for the periods in these lanes where a window's hash matches an item."""
        pointers = starts.copy()
        period_starts = []
        periods = []
        while (pointers < ends).any():
            period_starts.append(pointers.copy())
            periods.append(self._embed(symbols, pointers, PERIOD))
        tail = self._embed(
            symbols, pointers, max(table.sampled[-1] for table in self.tables)
        )
        embedded = np.concatenate([*periods, tail])
        period_starts = np.array(period_starts)
        in_lane = (period_starts < ends).ravel()
        for table in self.tables:
            for first_step in range(0, PERIOD, table.stride):
                keys = _compute_hash_keys(
                    [
                        embedded[first_step + step :: PERIOD][: len(periods)]
                        for step in table.sampled
                    ]
                )
                windows, group_ids = table.find(keys.ravel())
                yield np.column_stack([group_ids, period_starts.ravel()[windows]])[
                    in_lane[windows]
                ]

    def _sample(self, steps: int) -> np.ndarray:
        return np.sort(self.generator.permutation(steps)[:SAMPLES_PER_HASH])

    def _add_table(
        self, sampled: np.ndarray, stride: int, keys: np.ndarray, items: np.ndarray
    ) -> None:
        if len(keys):
            self.tables.append(_HashTable(sampled, stride, keys, items, self.families))

    def _embed(
        self, symbols: np.ndarray, pointers: np.ndarray, steps: int, first_step: int = 0
    ) -> np.ndarray:
        """Advance all `pointers` in place and return the emitted symbols, one row per step."""
        embedded = np.empty((steps, len(pointers)), np.uint8)
        for step, emitted in enumerate(embedded, first_step):
            symbols.take(pointers, out=emitted, mode="clip")
            pointers += self.coins[step % PERIOD].take(emitted, mode="clip")
        return embedded


class WalkIndex:
    """An LSH index with enough walks to reach `target_recall` on copies that use their item's full edit budget.

    `recall` is measured on copies of the indexed items with edits at random positions. This is the hard case:
    copies with fewer edits, or clustered edits such as a replaced word, are found more often. Short items are
    always found by the first walk, so they are used for calibration only if there are no long items.
    """

    def __init__(
        self,
        items: Sequence[str],
        budgets: Sequence[int],
        target_recall: float,
        seed: int,
    ):
        edit_rng = random.Random(seed)
        rng = np.random.default_rng(seed)
        lengths = np.array(list(map(len, items)))
        short_idx = np.flatnonzero(lengths <= SHORT_ITEM_CHARS)
        long_idx = np.flatnonzero(lengths > SHORT_ITEM_CHARS)
        sample = rng.permutation(long_idx if len(long_idx) else short_idx)[
            :CALIBRATION_COPIES
        ]
        repeats = np.maximum(
            np.minimum(CALIBRATION_CHARS // lengths[sample], CALIBRATION_COPIES)
            // len(sample),
            1,
        )
        originals = np.repeat(sample, repeats)
        weights = np.repeat(1 / repeats, repeats)
        edited_copies = _strings_to_symbols(
            [_apply_random_edits(items[i], budgets[i], edit_rng) for i in originals]
        )

        self.families = ItemGroups(len(items))
        self.walks = []
        self.recall = 0.0
        found = np.zeros(len(originals), bool)
        while self.recall < target_recall:
            if len(self.walks) == MAX_WALKS:
                raise ValueError(
                    f"{MAX_WALKS} walks reach a recall of {self.recall:.2f} only; allow fewer edits"
                )
            walk = Walk(self.families, rng)
            walk.add_items([items[i] for i in long_idx], long_idx)
            if not self.walks:
                pieces = [
                    piece
                    for i in short_idx
                    for piece in cut_into_pieces(items[i], budgets[i])
                ]
                walk.add_pieces(
                    pieces, np.repeat(short_idx, np.array(budgets)[short_idx] + 1)
                )
            self.walks.append(walk)
            for copy_idx, group_id, _ in _find_candidates([walk], *edited_copies):
                found[copy_idx] |= (
                    originals[copy_idx] in self.families.members[group_id]
                )
            self.recall = float(np.average(found, weights=weights))

    def candidates(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return `(text_idx, group_id, position)` rows sorted by text. A match may overlap the next PERIOD characters."""
        return _find_candidates(self.walks, symbols, bounds)


class _HashTable:
    """Maps hashes of the symbols at a window's `sampled` steps to item groups. A bitmap filters out most misses."""

    def __init__(
        self,
        sampled: np.ndarray,
        stride: int,
        keys: np.ndarray,
        items: np.ndarray,
        groups: ItemGroups,
    ):
        order = np.lexsort((items, keys))
        keys, items = keys[order], items[order]
        is_new = (np.diff(items, prepend=-1) != 0) | (keys != np.roll(keys, 1))
        self.keys, starts, sizes = np.unique(
            keys[is_new], return_index=True, return_counts=True
        )
        items = items[is_new]
        self.sampled = sampled
        self.stride = stride
        self.families = items[starts].astype(np.int32)
        for bucket in np.flatnonzero(sizes > 1):
            self.families[bucket] = groups.number_of(
                items[starts[bucket] : starts[bucket] + sizes[bucket]]
            )
        self.shift = 64 - max(16, len(self.keys).bit_length() + 4)
        self.occupied = np.zeros(1 << 64 - self.shift, bool)
        self.occupied[self.keys >> self.shift] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `keys` present in the table and their group ids."""
        candidates = np.flatnonzero(
            self.occupied.take((keys >> self.shift).view(np.int64), mode="clip")
        )
        positions = np.searchsorted(self.keys, keys[candidates])
        is_match = self.keys.take(positions, mode="clip") == keys[candidates]
        return candidates[is_match], self.families[positions[is_match]]


def _compute_hash_keys(samples: Sequence[np.ndarray]) -> np.ndarray:
    """Hash the samples into 64-bit keys, combining three at a time with 5-bit shifts in uint16 for speed."""
    keys = np.zeros(samples[0].shape, np.uint64)
    for start in range(0, len(samples), 3):
        part = samples[start].astype(np.uint16)
        for sample in samples[start + 1 : start + 3]:
            part <<= 5
            part ^= sample
        keys <<= 16
        keys |= part
    keys *= _HASH_MULTIPLIER
    return keys


def _find_candidates(
    walks: Sequence[Walk], symbols: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Find candidate matches. Lanes depend only on their own text, so results are independent of partitioning."""
    lane_bounds = sizes_to_bounds(-(-(np.diff(bounds) - 1) // LANE_CHARS))
    lane_to_text = run_indices(lane_bounds)
    starts = bounds[lane_to_text] + positions_in_run(lane_bounds) * LANE_CHARS
    # Overlap lanes so that a lane entering a piece also reaches the start of that piece's window.
    ends = np.minimum(
        starts + LANE_CHARS + max(PIECE_WINDOWS.values()), bounds[lane_to_text + 1] - 1
    )
    hits = [np.empty((0, 2), np.int64)]
    length_order = np.argsort(starts - ends, kind="stable")
    for batch_start in range(0, len(length_order), LANES_AT_ONCE):
        lanes = np.sort(length_order[batch_start : batch_start + LANES_AT_ONCE])
        for walk in walks:
            hits.extend(walk.collisions(symbols, starts[lanes], ends[lanes]))
    group_ids, positions = np.concatenate(hits).T
    text_indices = np.searchsorted(bounds, positions, side="right") - 1
    return np.column_stack([text_indices, group_ids, positions - bounds[text_indices]])[
        np.argsort(text_indices)
    ]


def _strings_to_symbols(texts: Sequence[str]) -> Ragged:
    bounds = sizes_to_bounds([len(text) + 1 for text in texts])
    return (
        to_symbols(
            np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4"), bounds
        ),
        bounds,
    )


def _apply_random_edits(item: str, num_edits: int, rng: random.Random) -> str:
    """Apply random insertions, substitutions and deletions, then pad both ends with random characters."""
    chars = list(item)
    for _ in range(num_edits):
        position, (removed, added) = rng.randrange(len(chars)), rng.choice(
            [(0, 1), (1, 1), (1, 0)]
        )
        chars[position : position + removed] = rng.choices(item, k=added)
    return "".join(
        [
            *rng.choices(item, k=rng.randrange(2 * PERIOD)),
            *chars,
            *rng.choices(item, k=PERIOD),
        ]
    )
