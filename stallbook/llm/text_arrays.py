"""Vectorized operations on batches of texts stored as ragged arrays.

A ragged array is a `(values, bounds)` pair, where text `i` maps to the run `values[bounds[i]:bounds[i + 1]]`.
"""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

Ragged = tuple[np.ndarray, np.ndarray]

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to boundary offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_run(bounds: np.ndarray) -> np.ndarray:
    """Return each value's position within its run."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def run_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(len(bounds) - 1, dtype)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def to_padded_bytes(texts: pa.Array, prefix: bytes, suffix: bytes) -> Ragged:
    """Return the UTF-8 bytes of each text, padded with `prefix` and `suffix`."""
    padded = pc.binary_join_element_wise(prefix, texts.cast(pa.binary()), suffix, b"")
    bounds = sizes_to_bounds(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2], np.uint8, bounds[-1]), bounds


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element `i` is `data[i:i + 8]` read as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def word_hashes(texts: pa.Array) -> Ragged:
    """Return a 64-bit hash of each word, after lowercasing A-Z and splitting on ASCII whitespace."""
    data, bounds = to_padded_bytes(pc.ascii_lower(texts), b"", b" " * 8)
    in_word = (data != SPACE) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    lengths = ends - starts

    block_bounds = sizes_to_bounds((lengths + 7) >> 3)
    word_indices = run_indices(block_bounds)
    byte_offsets = 8 * positions_in_run(block_bounds)
    remaining_bytes = lengths[word_indices] - byte_offsets
    blocks = (
        sliding_uint64_view(data)[starts[word_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes = run_sums(
        mix64(mix64(blocks) + remaining_bytes.view(np.uint64)), block_bounds, np.uint64
    )
    return hashes, np.searchsorted(starts, bounds)


def normalize_code_points(texts: pa.Array, categories: str) -> Ragged:
    """Return the lowercase code points of each text, normalized to the form ` word word `.

    `categories` lists the initials of the Unicode categories to keep. Runs of other characters collapse to one space.
    """
    lowercased = pc.utf8_lower(texts)
    data, _ = to_padded_bytes(lowercased, b" ", b" ")
    bounds = sizes_to_bounds(pc.utf8_length(lowercased).to_numpy() + 2)
    code_points = _build_normalization_table(categories).take(
        np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    )
    keep_mask = code_points != SPACE
    keep_mask[1:] |= code_points[:-1] != SPACE
    keep_mask[bounds[:-1]] = True
    return code_points[keep_mask], bounds - np.searchsorted(
        np.flatnonzero(~keep_mask), bounds
    )


@cache
def _build_normalization_table(categories: str) -> np.ndarray:
    code_points = range(sys.maxunicode + 1)
    return np.fromiter(
        (
            c if unicodedata.category(chr(c))[0] in categories else SPACE
            for c in code_points
        ),
        "<u4",
    )
