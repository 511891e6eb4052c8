import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm.text_arrays import normalize_code_points, word_hashes
from stallbook.llm.text_features import FEATURES, extract_text_features
from stallbook.llm.trigrams import hash_letter_trigrams

TEXTS = st.lists(
    st.text(alphabet="abAÉé\x00\x0b\n .😀", max_size=40), min_size=1, max_size=6
)


@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = word_hashes(pa.array(["skipped", *texts])[1:])
    words = [re.findall(rb"\S+", text.encode().lower()) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, words))
    all_words = sum(words, [])
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS)
def test_normalization_delimits_words_with_single_spaces(texts):
    code_points, offsets = normalize_code_points(pa.array(texts), "L")
    normalized = [
        "".join(map(chr, doc_code_points))
        for doc_code_points in np.split(code_points, offsets[1:-1])
    ]
    assert normalized == [re.sub(r"\W+", " ", f" {text.lower()} ") for text in texts]
    trigrams, trigram_offsets = hash_letter_trigrams(pa.array(texts))
    assert (
        len(trigrams)
        == trigram_offsets[-1]
        == sum(max(len(text) - 2, 0) for text in normalized)
    )


@settings(deadline=None)
@given(TEXTS)
def test_features_do_not_depend_on_other_texts_in_batch(texts):
    unbatched_features = np.vstack(
        [extract_text_features(pa.array([text])) for text in texts]
    )
    assert np.array_equal(extract_text_features(pa.array(texts)), unbatched_features)


def test_repetition_features():
    ratios = dict(zip(FEATURES, extract_text_features(pa.array(["a A b a a"]))[0] ** 2))
    assert np.allclose(
        [ratios["stutter"], ratios["repeated_words"], ratios["repeated_pairs"]],
        [2 / 5, 3 / 5, 1 / 5],
    )
