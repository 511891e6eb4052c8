import math
import random
from statistics import fmean

import numpy as np
import pytest

from stallbook.llm.quality import (
    SCORE_BINS,
    FeatureBasis,
    non_negative_risk,
    score_quality,
)
from stallbook.llm.text_features import BYTE_KINDS, PASSAGE_WORDS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
)


def generate_corrupted_text(rng):
    """Generate deliberately corrupted prose to use as a low-quality example."""
    words = generate_prose(rng, rng.randrange(40, 200)).split()
    corrupt_word = rng.choice(
        [str.upper, "{} |".format, "{0} {0} {0}".format, lambda word: str(rng.random())]
    )
    return " ".join(map(corrupt_word, words))


@pytest.mark.parametrize("good_share", [0.4, 0.85])
def test_held_out_accuracy_and_class_prior_without_negative_labels(spark, good_share):
    rng = random.Random(9)
    n_good = int(1500 * good_share)
    texts = [
        (
            generate_prose(rng, rng.randrange(40, 200))
            if doc_id < n_good
            else generate_corrupted_text(rng)
        )
        for doc_id in range(1500)
    ]
    texts.append(generate_prose(rng, 100_000))
    trusted_df = spark.range(0, n_good, 3).toDF("doc_id")
    rows = collect_by_id(
        score_quality(make_documents(spark, texts), trusted_df, max_training_rows=1000)
    )
    held_out_ids = [doc_id for doc_id in range(1500) if doc_id % 3]
    assert (
        np.mean(
            [
                (rows[doc_id].score >= 0.5) == (doc_id < n_good)
                for doc_id in held_out_ids
            ]
        )
        > 0.97
    )
    assert rows[0].class_prior == pytest.approx(good_share, abs=0.04)
    assert rows[1500].score >= 0.5


def reference_features(text):
    content = text.encode() + b" "
    words = content.lower().split()
    bigrams = list(zip([None, *words], words))

    def compute_repetition_ratio(items):
        return 1 - len(
            {(i // PASSAGE_WORDS, item) for i, item in enumerate(items)}
        ) / len(items)

    ratios = [len(words) / (len(words) + PASSAGE_WORDS)]
    ratios += [
        fmean(byte in byte_class for byte in content)
        for byte_class in BYTE_KINDS.values()
    ]
    ratios += [
        fmean(prev_word == word for prev_word, word in bigrams),
        compute_repetition_ratio(words),
        compute_repetition_ratio(bigrams),
    ]
    return list(map(math.sqrt, ratios))


def reference_score(features, basis, weights):
    standardized = [
        (value - centre) / scale
        for value, centre, scale in zip(features, basis.centre, basis.scale)
    ]
    terms = zip([1, *standardized, *map(abs, standardized)], weights, strict=True)
    return 1 / (1 + math.exp(-sum(value * weight for value, weight in terms)))


def reference_prior(scores, trusted_ids):
    bins = {doc_id: math.floor(score * SCORE_BINS) for doc_id, score in scores.items()}
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * len(group))) for group in (bins, trusted_ids)
    )
    tail_rates = [
        [
            fmean(bins[doc_id] >= threshold for doc_id in group)
            for group in (bins, trusted_ids)
        ]
        for threshold in set(bins.values())
    ]
    return min(
        ((overall_rate + error_bound) / trusted_rate, overall_rate / trusted_rate)
        for overall_rate, trusted_rate in tail_rates
        if trusted_rate
    )[1]


def reference_risk(scores, trusted_ids, prior):
    mean_trusted_score = fmean(scores[doc_id] for doc_id in trusted_ids)
    return prior * (1 - mean_trusted_score) + max(
        0, fmean(scores.values()) - prior * mean_trusted_score
    )


def test_scores_and_class_prior_match_reference_and_training_reduces_risk(
    spark, monkeypatch
):
    rng = random.Random(10)
    trusted_ids = range(0, 200, 3)
    models = []
    original_probability = FeatureBasis.probability
    texts = [
        (
            generate_prose(rng, rng.randrange(40, 600))
            if doc_id < 200
            else generate_corrupted_text(rng)
        )
        for doc_id in range(300)
    ]
    texts += EDGE_CASE_TEXTS
    monkeypatch.setattr(
        FeatureBasis,
        "probability",
        lambda *model: models.append(model) or original_probability(*model),
    )
    rows = collect_by_id(
        score_quality(
            make_documents(spark, texts), spark.range(0, 200, 3).toDF("doc_id")
        )
    )

    features = {
        doc_id: reference_features(text)
        for doc_id, text in enumerate(texts)
        if (text or "").encode().split()
    }
    initial_scores, *_, penultimate_scores, final_scores = (
        {n: reference_score(row, *model) for n, row in features.items()}
        for model in models
    )
    expected = dict.fromkeys(range(len(texts)), 0.0) | final_scores
    prior = reference_prior(penultimate_scores, trusted_ids)
    assert {doc_id: row.score for doc_id, row in rows.items()} == pytest.approx(
        expected, abs=1e-5
    )
    assert rows[0].class_prior == pytest.approx(prior)
    assert (
        reference_risk(final_scores, trusted_ids, prior)
        < reference_risk(initial_scores, trusted_ids, prior) / 2
    )


def test_returns_default_scores_without_usable_training_data(spark):
    trusted_df = spark.createDataFrame([(None,), (0,), (99,)], "doc_id long")
    scores_df = score_quality(
        make_documents(spark, [None, " ", "some words"]), trusted_df
    )
    assert sorted(scores_df.collect()) == [
        (0, 0.0, None),
        (1, 0.0, None),
        (2, 0.5, None),
    ]


@pytest.mark.parametrize("unlabelled, junk_risk", [(2.0, 0.4404), (-9.0, 0.0)])
def test_negative_class_risk_is_clamped_at_zero(unlabelled, junk_risk):
    def compute_risk(weight):
        return non_negative_risk(
            np.array([weight]), np.array([[2.0]]), np.array([[unlabelled]]), 0.5
        )

    assert compute_risk(1.0)[0] == pytest.approx(0.0596 + junk_risk, abs=1e-4)
    assert compute_risk(1.0)[1] == pytest.approx(
        (compute_risk(1.0001)[0] - compute_risk(0.9999)[0]) / 0.0002, abs=1e-6
    )
