"""Tests for secret detection. All passwords, tokens and keys are synthetic."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stallbook.llm.queries import secret_report
from stallbook.llm.secret_samples import build_training_strings
from stallbook.llm.secret_scan import RandomnessModel, find_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(14)
    return RandomnessModel.fit(
        build_training_strings(
            make_documents(spark, [generate_prose(rng, 30) for _ in range(2000)]), 5000
        )
    )


def test_rules_match_reference_regexes(spark, tmp_path):
    rng = random.Random(15)
    fragments = [*"=: \"'é😀\nK", "Token=", "API_key: ", "paſſwd=", "secret"]
    fragments += ["AKIA", "Z9Z9Z9", "0123456789abcdef" * 2, "abc"]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=a token=12345678",
        "f" * 31,
        "f" * 300_000,
        "token" + " " * 300_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_id(secret_report(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        labels = [label for _, _, label in spans]
        counts = [
            sum(rule_index == target_index for _, rule_index, _ in spans)
            for target_index in range(3)
        ]
        assert rows[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(labels).encode()).hexdigest(),
        ), text
        assert [
            span
            for span in rows[doc_id].spans.split(",")
            if span[:6] not in ("", "random")
        ] == labels


def test_detects_held_out_keys_and_ignores_identifiers(spark, model):
    rng = random.Random(16)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        string.ascii_letters,
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(24, 44)))
        for _ in range(200)
    ]
    identifiers = """
        calculateMonthlyInterestRate AbstractSingletonProxyFactoryBean MAXIMUM_RETRY_ATTEMPTS internationalization
        usr/local/share/documentation quarterly-revenue-forecast-2024 test_merging_keeps_newer_rows
    """.split()
    non_secrets = identifiers + [
        re.sub(r"\W+", "_", generate_prose(rng, 5)) for _ in range(200)
    ]
    texts = [f"😀 {token} here" for token in keys + non_secrets]
    actual = find_secrets(make_documents(spark, texts), model).collect()
    assert {texts[row.doc_id][row.start : row.end] for row in actual} <= set(
        keys
    ) and len(actual) >= 196


def test_log_ratio_sums_over_transitions_and_reflects_training_data(spark):
    samples = [
        ("abababab", False),
        ("aaaa é bbbb", True),
        (None, True),
        ("ab", None),
        ("", False),
    ]
    model = RandomnessModel.fit(
        spark.createDataFrame(samples, "text string, is_random boolean")
    )
    tokens = "abab", "aabb", "a" * 3000
    alternating_bits, repeating_bits, long_bits = (
        spark.range(1).select(*(model.bits(lit(token)) for token in tokens)).first()
    )
    assert long_bits == pytest.approx(
        2999 * model.log_ratios[ord("a"), ord("a")], rel=2e-4
    )
    assert alternating_bits < 0 < repeating_bits
    assert repeating_bits == pytest.approx(
        np.sum(model.log_ratios[list(b"aab"), list(b"abb")]), abs=0.01
    )


def test_model_detected_spans_match_reference_scan(spark, model):
    rng = random.Random(29)
    fragments = [
        *" é_",
        "Token=",
        "manager",
        "Service",
        "0123456789abcdef" * 2,
        "x7Qp9ZkT",
        "B2vW8rJ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(300)]
    actual = find_secrets(make_documents(spark, texts), model).collect()
    expected = []
    for doc_id, text in enumerate(texts):
        rule_matches = [row for row in actual if row.doc_id == doc_id and row.by_rule]
        for token in re.finditer("[A-Za-z0-9+/_-]{16,}", text):
            codes = list(token[0].encode())
            is_covered = any(
                row.start <= token.start() and token.end() <= row.end
                for row in rule_matches
            )
            if model.log_ratios[codes[:-1], codes[1:]].sum() >= 16 and not is_covered:
                expected.append((doc_id, "random", *token.span()))
    assert (
        len(expected) > 20
        and sorted(row[:4] for row in actual if not row.by_rule) == expected
    )


def test_identifiers_are_sampled_from_full_texts_up_to_max_training_rows(spark):
    docs_df = make_documents(spark, ["aa " * 3000 + "zz " * 3000])
    first_chars = [
        row.text[0].lower()
        for row in build_training_strings(
            docs_df.union(docs_df), 0, max_training_rows=100
        ).collect()
    ]
    assert len(first_chars) == 100 and 30 < first_chars.count("z") < 70
    assert build_training_strings(docs_df.union(docs_df), generated=0).count() == 2000
