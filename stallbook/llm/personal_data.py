"""Detect personal data (PII) with fixed rules and weak supervision, using built-in Spark functions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, when

from stallbook.llm.corpus import store, select_document_texts
from stallbook.llm.personal_data_rules import (
    LOOSE_PATTERNS,
    PREFILTER_PATTERNS,
    RULES,
    context_labelers,
    is_valid,
    spelling_labelers,
)
from stallbook.llm.span_classifier import SpanClassifier
from stallbook.llm.spans import find_matches, prioritize_rule_spans


def find_personal_data(
    docs: DataFrame,
    min_probability: float = 0.5,
    max_training_rows: int = 5_000,
    classifier: SpanClassifier | None = None,
) -> DataFrame:
    """Scan each text in full and return personal data spans: `doc_id, kind, start, end, by_rule, probability`.

    Valid email addresses, IPv4 addresses, card numbers and international phone numbers are detected `by_rule`
    and always reported. Candidates from the loose patterns are voted on by pattern, gazetteer and context labelers.
    Expectation-maximization over all of these candidates estimates each labeler's reliability per kind. Its
    posteriors train the final classifier, which also scores candidates with no votes. A span contained in a
    rule-based span is not reported separately.

    If no `classifier` is given, one is fitted on up to `max_training_rows` each of positive, negative and
    unlabeled candidates per kind.

    Null and empty texts have no spans, and runtime is linear in text length. Spans of different kinds may
    overlap. See `corpus` for the handling of null and duplicate ids, extra columns and empty tables.
    """
    candidates = store(find_candidates(docs))
    classifier = classifier or SpanClassifier.fit(
        candidates.filter("NOT by_rule"), max_training_rows
    )
    probability = when(col("by_rule"), 1.0).otherwise(classifier.probability())
    scored = candidates.select(
        "doc_id", "kind", "start", "end", "by_rule", probability.alias("probability")
    )
    return prioritize_rule_spans(scored.filter(col("probability") >= min_probability))


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return the `find_matches` columns and `by_rule`, plus `spelling_votes` and `context_votes` for loose matches."""
    by_rule = col("kind").isin(*RULES)
    matches = find_matches(
        select_document_texts(docs), RULES | LOOSE_PATTERNS, PREFILTER_PATTERNS
    ).filter(~by_rule | is_valid())
    return matches.withColumns(
        {
            "by_rule": by_rule,
            "spelling_votes": when(~by_rule, array(*spelling_labelers().values())),
            "context_votes": when(~by_rule, array(*context_labelers().values())),
        }
    )
