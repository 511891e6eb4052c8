"""Detect secrets with regex rules and a token randomness model, using built-in Spark functions."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    right,
    split,
    transform,
)

from stallbook.llm.corpus import select_document_texts
from stallbook.llm.spans import case_by_kind, find_matches, prioritize_rule_spans

_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""

# Matches are treated as secrets; assignments also require a value of at least MIN_ASSIGNED_CHARS characters.
RULES = {
    "assign": _ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{12,}+",
    "hex": "[0-9a-f]{32,}+",
}
MIN_ASSIGNED_CHARS = 8

# Characters allowed in a token, grouped by class.
CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")

# Each character's transitions are smoothed towards those of its class, weighted by this fraction of its own count.
CHAR_CLASS_SHARE = 0.1

_ALPHABET = "".join(CHAR_CLASSES)
_ASCII_SIZE = 128

# A token may be megabytes long, so it is scored in chunks that overlap by one character.
_OVERLAPPING_CHUNKS_PATTERN = "(?=(.{2,1025})).{1,1024}"


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 ratios of character transition probabilities under Markov chains for random strings and identifiers."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit on transition counts from `text, is_random` samples, skipping nulls and out-of-alphabet characters."""
        counts = np.zeros((2, _ASCII_SIZE * _ASCII_SIZE))
        tokens = regexp_extract_all("text", lit(f"[{_ALPHABET}]{{2,}}"), lit(0))
        transitions = (
            samples.filter(col("is_random").isNotNull())
            .select(col("is_random").cast("int"), explode(tokens).alias("token"))
            .select("is_random", explode(_encode_transitions(col("token"))))
        )
        for is_random, transition, count in (
            transitions.groupBy(*transitions.columns).count().collect()
        ):
            counts[is_random, transition] = count

        alphabet_indices = np.ix_(*[list(_ALPHABET.encode())] * 2)
        identifier_probs, random_probs = (
            _build_transition_matrix(
                label_counts.reshape(_ASCII_SIZE, _ASCII_SIZE)[alphabet_indices]
            )
            for label_counts in counts
        )
        log_ratios = np.zeros((_ASCII_SIZE, _ASCII_SIZE))
        log_ratios[alphabet_indices] = np.log2(random_probs / identifier_probs)
        return cls(log_ratios)

    def bits(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a token of two or more characters; positive means more likely random."""
        log_ratios = split(
            lit(" ".join(f"{ratio:.4g}" for ratio in self.log_ratios.flat)), " "
        ).cast("array<double>")

        def add_chunk_score(total: Column, chunk: Column) -> Column:
            return aggregate(
                _encode_transitions(chunk),
                total,
                lambda acc, transition: acc + log_ratios[transition],
            )

        return aggregate(
            regexp_extract_all(token, lit(_OVERLAPPING_CHUNKS_PATTERN), lit(1)),
            lit(0.0),
            add_chunk_score,
        )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_chars: int = 16, min_bits: float = 16.0
) -> DataFrame:
    """Scan each document's full text for secrets and return spans as `doc_id, kind, start, end, by_rule, bits`.

    Password, token and key assignments, access key ids and long hexadecimal strings are flagged `by_rule`
    and always reported. Any other token of at least `min_chars` characters is reported as kind `random` if its
    log-likelihood ratio, `bits`, is at least `min_bits` and it is not contained in a rule-based span.

    Null and empty texts produce no spans, and runtime is linear in text length. Spans of different kinds may
    overlap. See `corpus` for the handling of null and duplicate ids, extra columns and empty tables.
    """
    if min_chars < 2:
        raise ValueError("min_chars must be at least 2")
    matches = find_matches(
        select_document_texts(docs),
        RULES | {"random": f"[A-Za-z0-9+/_-]{{{min_chars},}}+"},
    )
    assigned_value = regexp_extract("value", _ASSIGNMENT_PATTERN, 1)
    spans = matches.filter(
        (col("kind") != "assign") | (length(assigned_value) >= MIN_ASSIGNED_CHARS)
    ).select(
        *["doc_id", "kind", "start", "end"],
        col("kind").isin(*RULES).alias("by_rule"),
        case_by_kind({"random": model.bits(col("value"))}).alias("bits"),
    )
    return prioritize_rule_spans(
        spans.filter(col("by_rule") | (col("bits") >= min_bits))
    )


def _encode_transitions(token: Column) -> Column:
    """Encode each pair of adjacent ASCII characters as a single integer."""
    pairs = regexp_extract_all(token, lit("(?=(..))"), lit(1))
    return transform(
        pairs, lambda pair: F.ascii(pair) * _ASCII_SIZE + F.ascii(right(pair, lit(1)))
    )


def _build_transition_matrix(counts: np.ndarray) -> np.ndarray:
    """Return smoothed transition probabilities between the characters of the alphabet."""
    class_membership = np.repeat(
        np.eye(len(CHAR_CLASSES)), list(map(len, CHAR_CLASSES)), axis=0
    )
    class_transitions = class_membership.T @ counts @ class_membership + 1
    class_transitions /= class_transitions.sum(axis=1, keepdims=True)
    prior_probs = (
        class_membership
        @ class_transitions
        @ (class_membership / class_membership.sum(axis=0)).T
    )
    smoothed = (
        counts
        + (CHAR_CLASS_SHARE * counts.sum(axis=1, keepdims=True) + 1) * prior_probs
    )
    return smoothed / smoothed.sum(axis=1, keepdims=True)
