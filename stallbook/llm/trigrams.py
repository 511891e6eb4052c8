"""Naive Bayes language identification using hashed letter trigrams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, nullif, regexp_substr, trim

from stallbook.llm.batches import Columns, map_sub_batches
from stallbook.llm.corpus import sanitize_text
from stallbook.llm.text_arrays import (
    Ragged,
    sizes_to_bounds,
    normalize_code_points,
    run_sums,
)

UNDETERMINED = "und"
BUCKET_BITS = 16

# Minimum probability mass each language reserves for unseen trigrams, such as those in names and quotations.
MIN_UNSEEN_SHARE = 0.05


def parse_language_code(tag: Column) -> Column:
    """Return the lowercase primary subtag of a language tag (`de` for `de-AT`), or null if missing or undetermined."""
    return nullif(
        regexp_substr(lower(trim(tag)), lit("^[a-z]{2,8}(?![a-z])")), lit(UNDETERMINED)
    )


def hash_letter_trigrams(texts: pa.Array) -> Ragged:
    """Return each trigram's hash bucket, after normalizing texts to ` word word ` (Unicode letters and marks)."""
    code_points, bounds = normalize_code_points(texts, "LM")
    padded = np.append(code_points, np.zeros(2, np.uint32))
    buckets = (
        padded[:-2] * 0x9E3779B1 + padded[1:-1] * 0x85EBCA77 + padded[2:] * 0xC2B2AE3D
    ) >> 32 - BUCKET_BITS
    cross_text_indices = np.maximum(bounds[1:, None] - [1, 2], 0).ravel()
    return np.delete(buckets, cross_text_indices).astype(np.intp), sizes_to_bounds(
        np.maximum(np.diff(bounds) - 2, 0)
    )


@dataclass(frozen=True)
class TrigramModel:
    """Trigram log probabilities, one row per language. The last row, UNDETERMINED, is a uniform distribution."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, labeled_df: DataFrame, max_languages: int = 1000) -> "TrigramModel":
        """Fit the model on the full `text` of every row with a `lang` label.

        The model is broadcast and takes 256 KiB per language, so exceeding `max_languages` raises ValueError.
        """
        labeled_df = labeled_df.select(
            parse_language_code(col("lang")).alias("lang"),
            sanitize_text().alias("text"),
        )
        languages = sorted(
            row.lang
            for row in labeled_df.select("lang")
            .dropna()
            .distinct()
            .take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(
                f"The texts are in more than max_languages = {max_languages} languages"
            )

        def count_trigrams(batch: pa.RecordBatch) -> Iterator[Columns]:
            lang_ids = (
                pc.index_in(batch["lang"], pa.array(languages, batch["lang"].type))
                .fill_null(-1)
                .to_numpy()
            )
            for lang_id in np.unique(lang_ids[lang_ids >= 0]):
                counts = np.bincount(
                    hash_letter_trigrams(batch["text"].filter(lang_ids == lang_id))[0]
                )
                yield {
                    "cell": np.flatnonzero(counts) + (lang_id << BUCKET_BITS),
                    "count": counts[counts > 0],
                }

        sparse_counts = (
            map_sub_batches(labeled_df, count_trigrams, "cell long, count long")
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
        counts = np.zeros((len(languages) + 1, 1 << BUCKET_BITS))
        counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
        totals = counts.sum(axis=1, keepdims=True)
        num_distinct = (counts > 0).sum(axis=1, keepdims=True) + 1
        unseen_mass = np.maximum(
            num_distinct / (totals + num_distinct), MIN_UNSEEN_SHARE
        )
        probabilities = (1 - unseen_mass) * counts / np.maximum(
            totals, 1
        ) + unseen_mass / counts.shape[1]
        return cls((*languages, UNDETERMINED), np.log(probabilities).astype(np.float32))

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihoods relative to its most likely language, and its trigram count.

        Each character appears in three trigrams, so the scores are divided by three.
        """
        buckets, bounds = hash_letter_trigrams(texts)
        scores = np.column_stack(
            [
                run_sums(row.take(buckets), bounds, np.float64)
                for row in self.log_probabilities
            ]
        )
        return (scores - scores.max(axis=1, keepdims=True)) / 3, np.diff(bounds)
