"""Select documents that resemble a target dataset using importance resampling (Xie et al., 2023).

The target and corpus are each modelled as a bag of hashed word n-grams. A document's log importance weight is its
log-likelihood ratio under the two models. Adding Gumbel noise and taking the top-k scores samples without
replacement, in proportion to the weights. The texts are read twice and never shuffled.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, conv, lit, ln, sha2, substring

from stallbook.llm.batches import Columns, map_sub_batches
from stallbook.llm.corpus import store, sanitize_text, select_document_texts
from stallbook.llm.regular_sampling import rank_by_score
from stallbook.llm.text_arrays import run_sums
from stallbook.llm.word_grams import Words

# Store logarithms as fixed-point integers (thousandths) so that totals do not depend on summation order.
LOG_SCALE = 1000


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.05,
    min_words: int = 20,
    longest_run: int = 3,
    buckets: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """Return `doc_id, n_features, weight, score, rank, n_words` per document; `rank` is null unless sampled.

    Features are all n-grams of up to `longest_run` words (see `Words`). Among documents with at least `min_words`
    words, the top `share` by score is selected, rounding the count down and breaking ties by smaller id. The noise
    depends only on `seed` and the id, so the sample is independent of partitioning.

    The `text` of every `target` row is counted, including duplicates; an empty target gives a uniform distribution
    over buckets. Null and empty texts have no features and a weight of 0. Long texts are not truncated. See `corpus`
    for the handling of null and duplicate document ids, extra columns and empty tables.
    """
    if not (0 <= share <= 1 and longest_run > 0 and buckets > 0):
        raise ValueError("Expected 0 <= share <= 1, longest_run > 0 and buckets > 0")
    texts = select_document_texts(docs)
    log_ratios = compute_bucket_log_ratios(
        count_features(target, longest_run, buckets),
        count_features(texts, longest_run, buckets),
    )
    scored = store(
        _compute_importance_weights(texts, log_ratios, longest_run).withColumn(
            "score", col("weight") + _gumbel_noise(seed)
        )
    )

    eligible = scored.filter(col("n_words") >= min_words)
    sampled = rank_by_score(
        eligible, limit=floor(Fraction(str(share)) * eligible.count())
    )
    return scored.join(sampled, "doc_id", "left").select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def count_features(
    texts: DataFrame, max_ngram_size: int, num_buckets: int
) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts."""

    def count_batch_features(batch: pa.RecordBatch) -> Iterator[Columns]:
        counts = np.zeros(num_buckets + 1, np.int64)
        for block in Words(batch["text"]).buckets(max_ngram_size, num_buckets):
            counts += np.bincount(block.ravel(), minlength=len(counts))
        nonempty_buckets = np.flatnonzero(counts[:num_buckets])
        yield {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}

    partial_counts = map_sub_batches(
        texts.select(sanitize_text().alias("text")),
        count_batch_features,
        "bucket long, count long",
    )
    totals = partial_counts.groupBy("bucket").sum("count").toArrow()
    counts = np.zeros(num_buckets, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def compute_bucket_log_ratios(
    target_counts: np.ndarray, corpus_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to corpus probability, with add-one smoothing."""
    smoothed_target = target_counts + 1
    smoothed_corpus = corpus_counts + 1
    ratios = (
        smoothed_target
        * float(smoothed_corpus.sum())
        / (smoothed_corpus * float(smoothed_target.sum()))
    )
    return np.array([floor(LOG_SCALE * log(ratio)) for ratio in ratios], np.int64)


def _compute_importance_weights(
    texts: DataFrame, log_ratios: np.ndarray, max_ngram_size: int
) -> DataFrame:
    padded_log_ratios = np.append(log_ratios, 0)

    def compute_batch_weights(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = Words(batch["text"])
        word_weights = [
            padded_log_ratios.take(block).sum(axis=0)
            for block in words.buckets(max_ngram_size, len(log_ratios))
        ]
        n_words = np.diff(words.bounds)
        yield {
            "doc_id": batch["doc_id"],
            "n_words": n_words,
            "n_features": sum(
                np.maximum(n_words - offset, 0) for offset in range(max_ngram_size)
            ),
            "weight": run_sums(
                np.concatenate([np.empty(0, np.int64), *word_weights]), words.bounds
            ),
        }

    return map_sub_batches(
        texts,
        compute_batch_weights,
        "doc_id long, n_words long, n_features long, weight long",
    )


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-LOG_SCALE * ln(-ln(uniform)))
