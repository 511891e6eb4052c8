"""Compute CRC-32 hashes of word n-grams without materialising the n-gram strings.

CRC-32 is linear: the state after a word is the word's CRC from a zero state, XORed with the previous state
advanced by the same number of zero bytes. Each word is therefore read once, and extending an n-gram by that word
takes a few table lookups.
"""

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallbook.llm.text_arrays import SPACE, sizes_to_bounds, to_padded_bytes

# Maximum word length in bytes covered by the lookup tables. Longer words justify the overhead of a zlib call.
TABLE_BYTES = 64
WORDS_AT_ONCE = 1 << 15

_UINT32_MASK = 0xFFFFFFFF


class Words:
    """A batch of texts tokenised into words: runs of digits, a-z and non-ASCII bytes, after ASCII lowercasing.

    The words of text `i` have indices from `bounds[i]` up to, but excluding, `bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array):
        data, byte_bounds = to_padded_bytes(pc.ascii_lower(texts), b"", b" ")
        is_word_byte = (data - ord("0") < 10) | (data - ord("a") < 26) | (data >= 0x80)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
        )
        self.bounds = np.searchsorted(starts, byte_bounds)
        self._letters = data[is_word_byte]
        self._letter_bounds = sizes_to_bounds(ends - starts)

    def buckets(self, max_ngram_size: int, num_buckets: int) -> Iterator[np.ndarray]:
        """Yield blocks of hash bucket indices with one column per word.

        Row n holds the bucket of the space-joined (n + 1)-gram ending at that word, or the sentinel `num_buckets`
        if the text has too few preceding words.
        """
        for block_start in range(0, self.bounds[-1], WORDS_AT_ONCE):
            start = max(0, block_start - max_ngram_size + 1)
            end = min(block_start + WORDS_AT_ONCE, self.bounds[-1])
            block = self._checksums(start, end, max_ngram_size) % np.uint32(num_buckets)
            text_starts = (
                self.bounds[slice(*np.searchsorted(self.bounds, [start, end]))] - start
            )
            for offset in range(max_ngram_size - 1):
                block[
                    offset + 1 :,
                    text_starts[text_starts + offset < end - start] + offset,
                ] = num_buckets
            yield block[:, block_start - start :]

    def _checksums(self, start: int, end: int, max_ngram_size: int) -> np.ndarray:
        bounds = self._letter_bounds[start : end + 1]
        word_bytes = self._letters[bounds[0] : bounds[-1]]
        lengths = np.diff(bounds)
        bounds = bounds - bounds[0]
        tables = _build_crc_shift_table()
        bytes_left = np.repeat(bounds[1:], lengths) - np.arange(len(word_bytes))
        word_crcs = np.bitwise_xor.reduceat(
            tables[0].take(bytes_left << 8 | word_bytes, mode="clip"), bounds[:-1]
        )

        checksums = np.empty((max_ngram_size, len(lengths)), np.uint32)
        prev_state = np.full(len(lengths), _UINT32_MASK, np.uint32)
        table_offsets = lengths << 8
        for row in checksums:
            state = word_crcs.copy()
            for byte_index, table in enumerate(tables):
                state ^= table.take(
                    table_offsets | (prev_state >> 8 * byte_index & 0xFF), mode="clip"
                )
            for i in np.flatnonzero(lengths > TABLE_BYTES):
                state[i] = (
                    zlib.crc32(
                        word_bytes[bounds[i] : bounds[i + 1]],
                        int(prev_state[i]) ^ _UINT32_MASK,
                    )
                    ^ _UINT32_MASK
                )
            row[:] = ~state
            prev_state = np.roll(
                tables[0, 256:].take((state ^ SPACE) & 0xFF) ^ state >> 8, 1
            )
        return checksums


@cache
def _build_crc_shift_table() -> np.ndarray:
    """Build a table where `[k, 256 * n + b]` is the CRC state `b << 8 * k` advanced by n zero bytes."""
    byte_table = np.array(
        [zlib.crc32(bytes([byte]), _UINT32_MASK) ^ _UINT32_MASK for byte in range(256)],
        np.uint32,
    )
    states = [
        np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    ]
    for _ in range(TABLE_BYTES):
        states.append(byte_table[states[-1] & 0xFF] ^ states[-1] >> 8)
    return np.hstack(states)
