"""Document quality classifier trained with positive-unlabelled (PU) learning, using trusted documents as positives.

The corpus is a mixture of high-quality text, with class prior pi, and low-quality text. An unbiased estimate of the
negative-class risk is therefore the corpus risk minus pi times the risk on trusted documents. It is clamped at zero
to prevent overfitting (Kiryo et al., 2017). The class prior comes from best-bin estimation (Garg et al., 2021).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, tanh, when, xxhash64

from stallbook.llm.batches import Columns, to_list_array, map_sub_batches
from stallbook.llm.corpus import store, select_document_texts
from stallbook.llm.text_features import FEATURES, extract_text_features

# A better classifier improves the class prior estimate, so training alternates between the two.
ALTERNATIONS = 2
STEPS = 300
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-3
SCORE_BINS = 1000


@dataclass(frozen=True)
class FeatureBasis:
    """Basis expansion: an intercept, standardised features and their absolute deviations from the trusted median."""

    centre: np.ndarray
    scale: np.ndarray

    def expand(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix from raw features."""
        standardised = (features - self.centre) / self.scale
        return np.column_stack(
            [np.ones(len(features)), standardised, np.abs(standardised)]
        )

    def probability(self, weights: np.ndarray) -> Column:
        """Return the predicted probability as an expression over the `features` column."""
        margin = lit(float(weights[0]))
        for index, (linear_weight, abs_weight) in enumerate(
            weights[1:].reshape(2, -1).T.tolist()
        ):
            standardised = (col("features")[index] - float(self.centre[index])) / float(
                self.scale[index]
            )
            margin += linear_weight * standardised + abs_weight * F.abs(standardised)
        return (1 + tanh(margin / 2)) / 2


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    class_prior: float | None = None,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Return `doc_id, score, class_prior` for every document, using the ids in `trusted` as positive examples.

    `score` ranges from 0 to 1 and depends only on the full text. The classifier is trained on at most
    `max_training_rows` trusted rows and as many unlabelled rows. Unless given, the class prior is estimated over all
    documents. Null texts and texts without words score 0. If no trusted document contains words, training is
    skipped and all other texts score 0.5. Null, duplicate and unknown trusted ids are ignored. See `corpus` for the
    handling of null and duplicate document ids, extra columns and empty tables.
    """
    trusted_flags = (
        trusted.select(col("doc_id").cast("long"))
        .distinct()
        .withColumn("trusted", lit(True))
    )
    doc_features = store(_extract_features(docs).join(trusted_flags, "doc_id", "left"))
    has_words = col("features")[FEATURES.index("length")] > 0
    corpus = doc_features.filter(has_words)
    positives, unlabelled = (
        _sample(subset, max_training_rows)
        for subset in (corpus.filter("trusted"), corpus)
    )

    score, prior = lit(0.5), class_prior
    if len(positives):
        basis = FeatureBasis(
            np.median(positives, axis=0), np.maximum(unlabelled.std(axis=0), 0.01)
        )
        positives = basis.expand(positives)
        unlabelled = basis.expand(unlabelled)
        weights = _minimize_with_adam(
            partial(_contrast_gradient, positives, unlabelled),
            np.zeros(positives.shape[1]),
        )
        for _ in range(ALTERNATIONS):
            prior = class_prior or estimate_class_prior(
                corpus, basis.probability(weights)
            )
            weights = _minimize_with_adam(
                partial(_risk_gradient, positives, unlabelled, prior), weights
            )
        score = basis.probability(weights)
    return doc_features.select(
        "doc_id",
        when(has_words, score).otherwise(0.0).alias("score"),
        lit(prior).cast("double").alias("class_prior"),
    )


def estimate_class_prior(corpus: DataFrame, score: Column) -> float:
    """Estimate the fraction of positive rows from a 0-1 score of each row's similarity to the `trusted` rows.

    Above a threshold that excludes all negatives, the fraction of corpus rows divided by the fraction of trusted
    rows equals the class prior. The threshold with the lowest upper confidence bound on that ratio is used.
    """
    bins = (
        corpus.groupBy(floor(score * SCORE_BINS))
        .agg(count("*"), count("trusted"))
        .collect()
    )
    tail_counts = np.cumsum(sorted(bins, reverse=True), axis=0)[:, 1:]
    corpus_fraction, trusted_fraction = (tail_counts / tail_counts[-1])[
        tail_counts[:, 1] > 0
    ].T
    uncertainty = np.sqrt(np.log(40) / (2 * tail_counts[-1])).sum()
    best_bin = np.argmin((corpus_fraction + uncertainty) / trusted_fraction)
    return float(corpus_fraction[best_bin] / trusted_fraction[best_bin])


def non_negative_risk(
    weights: np.ndarray,
    positives: np.ndarray,
    unlabelled: np.ndarray,
    class_prior: float,
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss, and its gradient.

    With class prior pi, the risk is pi * R+(positives) + max(0, R-(unlabelled) - pi * R-(positives)).
    """
    mean_scores, mean_gradients = [], []
    for features in (positives, unlabelled):
        scores = _sigmoid(features @ weights)
        mean_scores.append(scores.mean())
        mean_gradients.append(scores * (1 - scores) @ features / len(features))
    risk = class_prior * (1 - mean_scores[0])
    gradient = -class_prior * mean_gradients[0]
    if (negative_class_risk := mean_scores[1] - class_prior * mean_scores[0]) > 0:
        return (
            risk + negative_class_risk,
            gradient + mean_gradients[1] - class_prior * mean_gradients[0],
        )
    return risk, gradient


def _risk_gradient(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, weights: np.ndarray
) -> np.ndarray:
    return non_negative_risk(weights, positives, unlabelled, prior)[1]


def _contrast_gradient(
    positives: np.ndarray, unlabelled: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the logistic loss gradient of a trusted-vs-unlabelled classifier, which ranks low-quality text last."""
    positive_term = (1 - _sigmoid(positives @ weights)) @ positives / len(positives)
    return _sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled) - positive_term


def _minimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run full-batch Adam with an L2 penalty and linear learning rate decay."""
    first_moment, second_moment = np.zeros((2, len(weights)))
    for step in range(1, STEPS + 1):
        gradient = gradient_fn(weights) + WEIGHT_DECAY * np.append(0, weights[1:])
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - LEARNING_RATE * (1 - step / STEPS) * direction
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _extract_features(docs: DataFrame) -> DataFrame:
    def extract_batch_features(batch: pa.RecordBatch) -> Iterator[Columns]:
        features = extract_text_features(batch["text"]).astype(np.float32).ravel()
        yield {
            "doc_id": batch["doc_id"],
            "features": to_list_array(
                features, np.arange(batch.num_rows + 1) * len(FEATURES)
            ),
        }

    return map_sub_batches(
        select_document_texts(docs),
        extract_batch_features,
        "doc_id long, features array<float>",
    )


def _sample(df: DataFrame, sample_size: int) -> np.ndarray:
    """Collect the features of the `sample_size` rows with the lowest id hashes.

    A prefilter limits the sort to about twice that many rows, regardless of corpus size.
    """
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = df.filter(uniform_hash * df.count() <= 2 * sample_size + 100)
    sampled = (
        candidates.orderBy(uniform_hash, "doc_id")
        .limit(sample_size)
        .select("features")
        .toArrow()
    )
    return (
        pc.list_flatten(sampled["features"])
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, len(FEATURES))
    )
