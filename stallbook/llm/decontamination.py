"""Benchmark decontamination: find documents that contain a benchmark item, verbatim or lightly edited."""

from collections.abc import Iterator, Sequence
from functools import cache, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, pmod, xxhash64

from stallbook.llm.batches import (
    SUB_BATCH_BYTES,
    UNSPLIT_BATCH_BYTES,
    Columns,
    map_sub_batches,
)
from stallbook.llm.cgk import PERIOD, WalkIndex, cut_into_pieces, to_symbols
from stallbook.llm.corpus import store, sanitize_text, select_document_texts
from stallbook.llm.text_arrays import Ragged, sizes_to_bounds, normalize_code_points

LEAKS_SCHEMA = "doc_id long, item_id long, edit_distance int, item_chars int"

# Unicode categories for letters, marks and numbers.
_WORD_CATEGORIES = "LMN"

_NGRAM_CHARS = 4
_NGRAM_HASH_BITS = 16


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    max_edit_rate: float = 0.05,
    target_recall: float = 0.95,
    block_chars: int = 400_000,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id, item_id, edit_distance, item_chars` for each document and item (`item_id, text`) it contains.

    Both sides are lowercased, and each run of non-alphanumeric characters is collapsed to one space. An item
    matches if some substring of the document is within floor(`max_edit_rate` * `item_chars`) edits of it.
    Every match is verified, and `target_recall` applies to matches exactly at that limit (see `WalkIndex`).

    Every item with a letter or digit is searched, however short; use `item_chars` to filter out short items that
    may match by chance. Items with identical text or a null id are each reported, but duplicate item rows are
    reported once. Null and empty documents never match, and long ones are not truncated. Null and duplicate
    document ids, extra columns and empty tables follow the conventions in `corpus`.

    The items are indexed and broadcast in blocks of about `block_chars` characters. Each block takes one pass
    over the documents, which are never shuffled.
    """
    if not (0 <= max_edit_rate < 0.5 and 0 < target_recall <= 1):
        raise ValueError("Expected 0 <= max_edit_rate < 0.5 and 0 < target_recall <= 1")
    texts = select_document_texts(docs)
    items = items.select(col("item_id").cast("long"), sanitize_text().alias("text"))
    num_blocks = ceil((items.agg(F.sum(length("text"))).first()[0] or 1) / block_chars)
    leaks = []
    for block_idx in range(num_blocks):
        in_block = (col("text") != "") & (
            pmod(xxhash64("item_id", "text"), num_blocks) == block_idx
        )
        block = (
            items.filter(in_block)
            .distinct()
            .toArrow()
            .sort_by([("text", "ascending"), ("item_id", "ascending")])
        )
        leaks.append(
            _find_block_leaks(
                texts, _Matcher(block, max_edit_rate, target_recall, seed)
            )
        )
    return reduce(DataFrame.union, leaks)


def distances_within(items: Sequence[str], text: str) -> np.ndarray:
    """Return each item's minimum edit distance to any substring of `text`, using bit vectors (Myers, 1999).

    All items are packed into one integer and processed in parallel. Each ends on the lowest bit of a byte, whose
    remaining bits stop carries from propagating into the next item.
    """
    distances = np.array([0 if item in text else len(item) for item in items], np.int64)
    inexact_indices = np.flatnonzero(distances)
    if not len(inexact_indices):
        return distances
    padded_items = [
        "\0" * ((1 - len(items[i])) % 8) + items[i] + "\0" * 7 for i in inexact_indices
    ]
    code_points = _to_code_points("".join(padded_items))
    last_bytes = np.cumsum(list(map(len, padded_items))) // 8 - 1

    def to_bitmask(flags: np.ndarray) -> int:
        return int.from_bytes(np.packbits(flags, bitorder="little"), "little")

    item_mask = to_bitmask(code_points != 0)
    get_match_mask = cache(
        lambda character: to_bitmask(code_points == ord(character)) & item_mask
    )
    end_mask = item_mask & ~(item_mask >> 1)
    v_pos = item_mask
    v_neg = 0
    scores = distances[inexact_indices]
    min_scores = distances[inexact_indices]
    for character in text:
        match_mask = get_match_mask(character)
        diagonal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = (v_neg | ~(diagonal | v_pos)) & item_mask
        h_neg = v_pos & diagonal
        deltas = (end_mask + (h_pos & end_mask) - (h_neg & end_mask)).to_bytes(
            len(code_points) // 8, "little"
        )
        scores = scores + np.frombuffer(deltas, np.uint8).take(last_bytes) - 1
        np.minimum(min_scores, scores, out=min_scores)
        v_pos = (h_neg << 1 | ~(diagonal | h_pos << 1)) & item_mask
        v_neg = h_pos << 1 & diagonal & item_mask
    distances[inexact_indices] = min_scores
    return distances


class _Matcher:
    """Indexes one block of benchmark items and matches texts against it.

    Two filters with no false negatives reject most false positives before computing edit distance. First, a match
    must contain one of the item's pieces verbatim. Second, each non-overlapping item n-gram missing from the text
    costs at least one edit. The n-gram filter is vectorized over all candidates in a window and rejects items
    that share only a preamble with it.
    """

    def __init__(
        self, block: pa.Table, max_edit_rate: float, target_recall: float, seed: int
    ):
        normalized = [
            text.strip()
            for text in _iter_normalized_texts(block["text"].combine_chunks())
        ]
        self.items = list(filter(None, normalized))
        self.item_ids = [
            item_id
            for item_id, text in zip(block["item_id"].to_pylist(), normalized)
            if text
        ]
        lengths = np.array(list(map(len, self.items)), np.int64)
        self.budgets = (lengths * max_edit_rate + 1e-9).astype(np.int64)
        self.pieces = list(map(cut_into_pieces, self.items, self.budgets))
        self.grams = list(map(_hash_ngrams, self.items))
        self.index = (
            WalkIndex(self.items, self.budgets, target_recall, seed)
            if self.items
            else None
        )
        max_match_lengths = lengths + self.budgets
        groups = self.index.families.members if self.index else ()
        self.reaches = [
            int(max_match_lengths[members].max()) + PERIOD for members in groups
        ]

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, item id, edit distance and item length of each match."""
        if not self.index:
            return
        symbols, sizes = zip(
            *(
                (to_symbols(*chunk), np.diff(chunk[1]))
                for chunk in _iter_normalized_chunks(texts)
            )
        )
        hits = self.index.candidates(
            np.concatenate(symbols), sizes_to_bounds(np.concatenate(sizes))
        )
        rows, starts = np.unique(hits[:, 0], return_index=True)
        for row, text, row_hits in zip(
            rows.tolist(),
            _iter_normalized_texts(texts.take(rows)),
            np.split(hits[:, 1:], starts[1:]),
        ):
            for item_idx, distance in self._verified(text, row_hits.tolist()).items():
                yield row, self.item_ids[item_idx], distance, len(self.items[item_idx])

    def _verified(self, text: str, hits: list[list[int]]) -> dict[int, int]:
        matches: dict[int, int] = {}
        for start, end, group_ids in _merge_hit_windows(hits, self.reaches):
            candidates = {
                idx
                for group_id in group_ids
                for idx in self.index.families.members[group_id].tolist()
            }
            window, item_indices = text[max(0, start) : end], [
                idx for idx in candidates if matches.get(idx) != 0
            ]
            if not any(
                piece in window for idx in item_indices for piece in self.pieces[idx]
            ):
                continue
            filtered = self._with_enough_grams(item_indices, window)
            for idx, distance in zip(
                filtered, distances_within([self.items[i] for i in filtered], window)
            ):
                if distance <= matches.get(idx, self.budgets[idx]):
                    matches[idx] = int(distance)
        return matches

    def _with_enough_grams(self, item_indices: list[int], window: str) -> list[int]:
        is_absent = np.ones(1 << _NGRAM_HASH_BITS, bool)
        is_absent[_hash_ngrams(window)] = False
        ngrams = [self.grams[idx] for idx in item_indices]
        bounds = sizes_to_bounds(list(map(len, ngrams)))
        edits_left = self.budgets[item_indices]
        missing = np.append(
            np.flatnonzero(is_absent.take(np.concatenate(ngrams))), bounds[-1]
        )
        positions = bounds[:-1]
        for _ in range(edits_left.max() + 1):
            next_missing = missing.take(missing.searchsorted(positions), mode="clip")
            edits_left = edits_left - (next_missing < bounds[1:])
            positions = next_missing + _NGRAM_CHARS
        return np.compress(edits_left >= 0, item_indices).tolist()


def _find_block_leaks(texts: DataFrame, matcher: _Matcher) -> DataFrame:
    broadcast_matcher = texts.sparkSession.sparkContext.broadcast(matcher)

    def search_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        if matches := list(broadcast_matcher.value.leaks(batch["text"])):
            rows, item_ids, distances, lengths = map(list, zip(*matches))
            doc_ids = batch["doc_id"].take(rows)
            yield {
                "doc_id": doc_ids,
                "item_id": item_ids,
                "edit_distance": distances,
                "item_chars": lengths,
            }

    # Use large batches: the embedding needs one byte per character and is more efficient with many equal-length lanes.
    leaks = store(
        map_sub_batches(texts, search_batch, LEAKS_SCHEMA, UNSPLIT_BATCH_BYTES)
    )
    broadcast_matcher.destroy()
    return leaks


def _iter_normalized_chunks(texts: pa.Array) -> Iterator[Ragged]:
    step = max(1, len(texts) * SUB_BATCH_BYTES // max(texts.nbytes, SUB_BATCH_BYTES))
    for start in range(0, len(texts), step):
        yield normalize_code_points(texts.slice(start, step), _WORD_CATEGORIES)


def _iter_normalized_texts(texts: pa.Array) -> Iterator[str]:
    for code_points, bounds in _iter_normalized_chunks(texts):
        joined = str(code_points, "utf-32-le")
        yield from (joined[start:end] for start, end in zip(bounds[:-1], bounds[1:]))


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_ngrams(text: str) -> np.ndarray:
    code_points = _to_code_points(text)
    hashes = np.zeros(max(0, len(text) - _NGRAM_CHARS + 1), np.uint32)
    for offset in range(_NGRAM_CHARS):
        hashes = (hashes + code_points[offset : offset + len(hashes)]) * 0x9E3779B1
    return (hashes >> 32 - _NGRAM_HASH_BITS).astype(np.uint16)


def _merge_hit_windows(hits: list[list[int]], radii: Sequence[int]) -> list[list]:
    """Merge spans around hits into `start, end, group_ids` windows, short enough to keep the n-gram filter selective."""
    spans = sorted(
        (position - radii[group_id], position + radii[group_id], group_id)
        for group_id, position in hits
    )
    windows: list[list] = []
    for start, end, group_id in spans:
        if not windows or start > min(windows[-1][1], windows[-1][0] + end - start):
            windows.append([start, end, set()])
        windows[-1][1] = max(windows[-1][1], end)
        windows[-1][2].add(group_id)
    return windows
