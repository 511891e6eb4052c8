"""Tests for personal data (PII) detection. All names, addresses and numbers are fictitious."""

import hashlib
import random
import re

import numpy as np
import pytest

from stallbook.llm.personal_data import find_personal_data
from stallbook.llm.personal_data_rules import LOOSE_PATTERNS, PREFILTER_PATTERNS, RULES
from stallbook.llm.queries import personal_data_report
from stallbook.llm.spans import find_matches
from stallbook.llm.weak_supervision import Example, LabelModel, fit_logistic
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit * (i % 2 + 1), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def test_rules_match_reference_regexes(spark, tmp_path):
    rng = random.Random(11)
    fragments = [
        *"a@.-+ _%(é😀\n",
        "b.c",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0007",
        "4111 1111-1111 1111",
        "+49 (30) 123456",
        "9",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.2.3.00000000000000000004",
        "1.2.3.99999999999999999999",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_id(personal_data_report(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        spans = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        serialized_spans = ",".join(sum(spans, []))
        assert rows[doc_id][1:6] == (
            *map(len, spans),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ), text
        assert rows[doc_id].spans.startswith(serialized_spans)


def test_prefilter_preserves_all_matches(spark):
    rng = random.Random(14)
    patterns = RULES | LOOSE_PATTERNS
    common_fragments = [
        *"a@. ([])\n",
        "at",
        "AT",
        " at ",
        " At ",
        "[at]",
        "(aT)",
        " [AT) ",
        "b dot c",
        "b.c",
        "Ann Lee",
    ]
    rare_fragments = [
        " 1.2.3.4 ",
        " +49 30 123456 ",
        " 123-45-6789 ",
        " DE89 3704 0044 0532 ",
        " 1/2/1990 ",
        " 5 Elm Road ",
    ]
    weights = [10] * len(common_fragments) + [1] * len(rare_fragments)
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *(
                "".join(rng.choices(common_fragments + rare_fragments, weights, k=6))
                for _ in range(3000)
            ),
        ],
    )
    expected = sorted(find_matches(docs, patterns).collect())
    assert {row.kind for row in expected} == set(patterns)
    assert (
        sorted(find_matches(docs, patterns, PREFILTER_PATTERNS).collect()) == expected
    )


def test_classifier_adds_spans_without_false_positives(spark):
    positives = {
        "Please call {} today.": ("local_phone", "(415) 555-0134"),
        "Her SSN is {}, she said.": ("national_id", "123-45-6789"),
        "Pay to IBAN {} now.": ("iban", "DE89 3704 0044 0532 0130 00"),
        "He was born on {} in town.": ("birth_date", "14.03.1985"),
        "Write to {} please.": ("spelled_email", "jo.doe [at] example [dot] org"),
        "She lives at {} with a cat.": ("address", "221 Baker Street"),
        "Dear {}, thank you.": ("name", "Maria Exampleton"),
        "Or ring {} instead.": ("phone", "+1 (415) 555-0134"),
    }
    hard_negatives = [
        "Version 10.2.2024 is out.",
        "Order 123456789 has shipped.",
        "The Apache License applies.",
    ]
    hard_negatives += [
        "Spam Spam Spam Spam",
        "See New York.",
        "It is 999.1.1.1 or 4111111111111112.",
    ]
    rng = random.Random(12)
    texts = [
        template.format(value) for template, (_, value) in positives.items()
    ] + hard_negatives
    texts += [generate_prose(rng, 100).title() for _ in range(20)]
    rows = find_personal_data(make_documents(spark, texts)).collect()
    assert sorted(
        (row.doc_id, row.kind, texts[row.doc_id][row.start : row.end]) for row in rows
    ) == [(doc_id, *span) for doc_id, span in enumerate(positives.values())]


def test_long_repetitive_text_is_scanned_in_linear_time_without_stack_overflow(spark):
    texts = [
        "a" * 400_000,
        "1" * 400_000,
        "1 " * 200_000,
        "a@b" + ".c" * 200_000,
        "1.1.1.1 x " * 20_000,
    ]
    counts = (
        find_personal_data(make_documents(spark, texts))
        .groupBy("doc_id", "kind")
        .count()
    )
    assert sorted(counts.collect()) == [(3, "email", 1), (4, "ip", 20_000)]


def test_label_model_recovers_accuracies_without_labels_and_outperforms_majority_vote():
    rng = np.random.default_rng(13)
    accuracies = np.array([0.97, 0.9, 0.6, 0.6, 0.55])
    true_labels = np.where(rng.random(40_000) < 0.4, 1, -1)
    is_correct, has_vote = rng.random((2, 40_000, 5)) < [
        [accuracies],
        [np.full(5, 0.9)],
    ]
    votes = np.where(is_correct, 1, -1) * true_labels[:, None] * has_vote
    unique_votes, inverse_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )

    model = LabelModel.fit(unique_votes, counts)
    assert model.share == pytest.approx(0.4, abs=0.02)
    assert model.reliabilities[:, 1, 2] / 0.9 == pytest.approx(accuracies, abs=0.03)
    buckets = 3 * np.arange(5) + unique_votes + 1
    weights = fit_logistic(
        list(map(Example, buckets, model.posterior(unique_votes), counts)),
        width=15,
        intercept=0,
    )
    predictions = np.sign(weights[buckets].sum(axis=1))[inverse_indices]
    assert (
        np.mean(predictions == true_labels)
        > np.mean(np.sign(votes.sum(axis=1) - 0.5) == true_labels) + 0.05
    )
