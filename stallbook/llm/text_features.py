"""Language-agnostic document features for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from stallbook.llm.text_arrays import (
    to_padded_bytes,
    positions_in_run,
    run_sums,
    mix64,
    word_hashes,
)

# Byte classes whose relative frequencies are used as features.
BYTE_KINDS = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "stops": b".,;:?",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
FEATURES = ("length", *BYTE_KINDS, "stutter", "repeated_words", "repeated_pairs")

# Repetition is counted per passage and the length feature saturates, so a long document scores like its sections.
PASSAGE_WORDS = 256


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of FEATURES per text. Each is a ratio, square-root transformed to stabilize its variance."""
    data, byte_bounds = to_padded_bytes(texts, b"", b" ")
    raw_bytes = data.tobytes()
    ratios = []
    for byte_class in BYTE_KINDS.values():
        in_class = np.frombuffer(
            raw_bytes.translate(bytes(byte in byte_class for byte in range(256))),
            np.uint8,
        )
        ratios.append(run_sums(in_class, byte_bounds) / np.diff(byte_bounds))

    words, word_bounds = word_hashes(texts)
    word_counts = np.diff(word_bounds)
    previous_words = np.roll(words, 1)
    previous_words[word_bounds[:-1][word_counts > 0]] = 0
    ratios.append(
        run_sums(words == previous_words, word_bounds) / np.maximum(word_counts, 1)
    )
    passage_ids = np.cumsum(
        positions_in_run(word_bounds) % PASSAGE_WORDS == 0, dtype=np.uint64
    )
    for hashes in (words, mix64(previous_words) + words):
        sorted_keys = np.sort(passage_ids << 32 | hashes >> 32)
        ratios.append(
            run_sums(np.diff(sorted_keys, prepend=~sorted_keys[:1]) == 0, word_bounds)
            / np.maximum(word_counts, 1)
        )
    return np.sqrt(
        np.column_stack([word_counts / (word_counts + PASSAGE_WORDS), *ratios])
    )
