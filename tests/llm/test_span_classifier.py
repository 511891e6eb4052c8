"""Tests for the personal data span classifier. All people, products and sentences are fictional."""

import math
import random
import zlib

import numpy as np
import pytest
import regex

from stallbook.llm import span_classifier
from stallbook.llm.corpus import store
from stallbook.llm.personal_data import find_candidates, find_personal_data
from stallbook.llm.personal_data_rules import GIVEN_NAMES
from stallbook.llm.span_classifier import BUCKETS, PRIOR_LOG_ODDS, SpanClassifier
from stallbook.llm.weak_supervision import L2_PENALTY, Example, LabelModel, fit_logistic
from tests.llm.corpora import make_documents, generate_prose

UNLISTED_NAMES = "Aiko Amara Chidi Dmitri Farid Ingrid Kwame Mei Noor Ravi Sanjay Tariq Yuki Ольга".split()
NON_PERSON_WORDS = "Blue Cloud Copper Data Garden Harbour Lake Market Motor Park River Solar Station Steel Tower Valley".split()
ORGANIZATION_SUFFIXES = "Bank City Company Group Service Team".split()
PERSON_CUE_TEMPLATES = [
    "Dear {}, thank you.",
    "Please contact {} about it.",
    "It was signed by {} today.",
]
PERSON_TEMPLATES = [
    "We spoke with {} last week.",
    "It is late, said {}, who left.",
    "My colleague {} agrees.",
]
NON_PERSON_TEMPLATES = [
    "We drove through {} at night.",
    "They bought the {} for cash.",
    "It runs on {} since May.",
]
AMBIGUOUS_TEMPLATES = ["Nobody has heard of {} here."]


def generate_labeled_mentions(seed, count):
    """Return single-candidate texts and their is-person labels. About 25% of given names come from GIVEN_NAMES."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        is_person = rng.random() < 0.4
        random_word = generate_prose(rng, 1, rng.choice(["en", "es"])).strip(",.")
        if is_person:
            given_name = rng.choice(
                GIVEN_NAMES if rng.random() < 0.25 else UNLISTED_NAMES
            )
            mention = f"{given_name} b{random_word}".title()
            templates = PERSON_CUE_TEMPLATES + 3 * PERSON_TEMPLATES
        elif rng.random() < 0.25:
            mention = (
                f"{rng.choice(NON_PERSON_WORDS)} {rng.choice(ORGANIZATION_SUFFIXES)}"
            )
            templates = PERSON_CUE_TEMPLATES + 3 * NON_PERSON_TEMPLATES
        else:
            mention = f"{rng.choice(NON_PERSON_WORDS)} b{random_word}".title()
            templates = 4 * NON_PERSON_TEMPLATES
        rows.append(
            (
                f"{generate_prose(rng, 5)}. {rng.choice(templates + AMBIGUOUS_TEMPLATES).format(mention)}",
                is_person,
            )
        )
    return zip(*rows)


@pytest.fixture(scope="module")
def training(spark):
    texts, _ = generate_labeled_mentions(seed=1, count=3000)
    return store(find_candidates(make_documents(spark, texts)))


@pytest.fixture(scope="module")
def classifier(training):
    return SpanClassifier.fit(training, max_training_rows=1000)


def test_detects_held_out_names_without_votes_and_outperforms_majority_vote(
    spark, classifier, record_property
):
    texts, labels = generate_labeled_mentions(seed=2, count=1000)
    docs_df = make_documents(spark, texts)
    positive_ids = set(np.flatnonzero(labels))
    votes = {
        row.doc_id: row.spelling_votes + row.context_votes
        for row in find_candidates(docs_df).collect()
    }
    majority_vote_ids = {
        doc_id for doc_id, doc_votes in votes.items() if sum(doc_votes) > 0
    }
    no_vote_ids = {doc_id for doc_id in positive_ids if not any(votes[doc_id])}
    detected_ids = {
        row.doc_id
        for row in find_personal_data(docs_df, classifier=classifier).collect()
    }

    def compute_precision_recall(predicted_ids):
        return len(predicted_ids & positive_ids) / len(predicted_ids), len(
            predicted_ids & positive_ids
        ) / len(positive_ids)

    record_property("classifier", compute_precision_recall(detected_ids))
    record_property("vote", compute_precision_recall(majority_vote_ids))
    record_property(
        "without_a_vote", (len(detected_ids & no_vote_ids), len(no_vote_ids))
    )
    assert min(compute_precision_recall(detected_ids)) > 0.95
    assert len(detected_ids & no_vote_ids) > 0.9 * len(no_vote_ids) > 100
    assert len(detected_ids ^ positive_ids) < len(majority_vote_ids ^ positive_ids) / 5


def test_detects_unseen_names_from_context_and_ignores_roles(spark, classifier):
    names = [
        "John Smith",
        "Priya Raman",
        "Wei Zhang",
        "Иван Петров",
        "Siobhan O'Brien",
        "Jean-Luc Exampleton",
    ]
    texts = [
        *map("We spoke with {} last week.".format, names),
        "Dear John McDonald, welcome.",
    ]
    texts += [
        "Please contact Customer Support today.",
        "Dear Valued Customer, hello.",
        "We drove through Pine Creek.",
    ]
    actual = sorted(
        find_personal_data(
            make_documents(spark, texts), classifier=classifier
        ).collect()
    )
    assert [texts[row.doc_id][row.start : row.end] for row in actual] == [
        *names,
        "John McDonald",
    ]


def reference_probability(row, weights):
    value, before, after = (
        regex.sub("[0-9]", "0", row[name]) for name in ("value", "before", "after")
    )
    padded = f" {value.lower()} "
    features = ["shape " + regex.sub(r"\p{Lu}", "A", regex.sub(r"\p{Ll}+", "a", value))]
    features += [f"word {word}" for word in padded.split()]
    features += [f"run {padded[start : start + 3]}" for start in range(len(padded) - 2)]
    for side, text, step in (("before", before, -1), ("after", after, 1)):
        near_token, far_token, *_ = (
            *regex.findall(r"[\p{L}0]+|[^ ]", text.lower())[::step],
            "",
            "",
        )
        features += [
            f"{side} 1 {near_token}",
            f"{side} 2 {far_token}",
            f"{side} {near_token} {far_token}",
        ]
    features += [
        f"vote {index} {vote}"
        for index, vote in enumerate(row.spelling_votes + row.context_votes)
        if vote
    ]
    margin = sum(
        weights[zlib.crc32(f"{row.kind} {feature}".encode()) % BUCKETS]
        for feature in features
    )
    return 1 / (1 + math.exp(-PRIOR_LOG_ODDS - margin))


def test_classifier_spans_and_probabilities_match_reference(spark):
    texts = [
        *next(generate_labeled_mentions(seed=3, count=300)),
        None,
        "",
        "Ana Bee",
        "😀 born on 14.03.1985\n",
        "call (415) 555-0134",
    ]
    docs_df = make_documents(spark, texts)
    candidates_df = store(find_candidates(docs_df))
    weights = SpanClassifier.fit(candidates_df, max_training_rows=100).weights
    expected = {}
    for row in candidates_df.collect():
        assert texts[row.doc_id][row.start : row.end] == row.value
        if (probability := reference_probability(row, weights)) >= 0.5:
            expected[row[:4]] = probability
    actual = {
        row[:4]: row.probability
        for row in find_personal_data(docs_df.repartition(5), 0.5, 100).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-5)
    assert {kind for _, kind, *_ in actual} == {"name", "birth_date", "local_phone"}


def test_fit_respects_max_training_rows(training, monkeypatch):
    sampled_rows = []
    monkeypatch.setattr(
        span_classifier,
        "_examples",
        lambda sample, *_: sampled_rows.extend(sample) or [],
    )
    SpanClassifier.fit(training, max_training_rows=20)
    assert len(sampled_rows) == 3 * 20


def test_candidates_without_votes_do_not_change_reliabilities():
    votes = np.array([[1, 1], [1, -1], [0, 1], [-1, 0], [0, 0]])
    baseline, with_abstains = (
        LabelModel.fit(votes, np.array([30, 10, 50, 80, n_abstains]))
        for n_abstains in (0, 10**9)
    )
    assert baseline.share == with_abstains.share and np.array_equal(
        baseline.reliabilities, with_abstains.reliabilities
    )


def test_sparse_logistic_regression_minimizes_dense_loss():
    rng = np.random.default_rng(4)
    buckets, (targets, sample_weights) = rng.integers(0, 12, (200, 3)), rng.random(
        (2, 200)
    )
    values = rng.integers(1, 3, 200)
    weights = fit_logistic(
        list(map(Example, buckets, targets, sample_weights, values)),
        width=12,
        intercept=-1,
    )
    dense = (buckets[:, :, None] == np.arange(12)).sum(axis=1) * values[:, None]
    gradient = (
        sample_weights * (1 / (1 + np.exp(1 - dense @ weights)) - targets) @ dense
        + L2_PENALTY * weights
    )
    assert np.abs(gradient).max() < 1e-6
