"""Tests for the edge-case handling shared by all operators."""

import pytest
from pyspark.sql.functions import col, concat, lit, when

from stallbook.llm import corpus
from stallbook.llm.best_fit import pack_best_fit
from stallbook.llm.corpus import (
    join_by_id,
    select_document_texts,
    deduplicate_documents,
)
from stallbook.llm.decontamination import find_leaks
from stallbook.llm.exact_dedup import exact_duplicates
from stallbook.llm.jaccard import jaccard_groups
from stallbook.llm.language import identify_languages
from stallbook.llm.lm_scoring import score_with_context_tree, score_with_unigrams
from stallbook.llm.packing import pack_documents
from stallbook.llm.personal_data import find_personal_data
from stallbook.llm.quality import score_quality
from stallbook.llm.queries import resolve_tokenizer_path
from stallbook.llm.resampling import resample
from stallbook.llm.secret_samples import build_training_strings
from stallbook.llm.secret_scan import RandomnessModel, find_secrets
from stallbook.llm.token_counts import count_tokens
from stallbook.llm.trigrams import TrigramModel
from stallbook.session import scratch_folder
from tests.llm.corpora import make_edge_case_documents, collect_by_id, make_documents

ALL_DOC_IDS = list(range(12))


def leaks(docs):
    return find_leaks(
        docs, docs.filter("doc_id <= 9").withColumn("item_id", col("doc_id"))
    ).filter("item_chars > 3")


def with_spans(docs):
    """Append a fake email address and password to documents 9 and 11. Document 9 has a duplicate row."""
    suffix = lit(" Write to jo@example.org with password=notarealone")
    return docs.withColumn(
        "text",
        when(docs.doc_id.isin(9, 11), concat("text", suffix)).otherwise(docs.text),
    )


def languages(docs):
    return identify_languages(
        docs.withColumns({"declared": docs.lang, "host": docs.source}),
        TrigramModel.fit(docs),
    )


def secrets(docs):
    """Find secrets and drop `bits`, which is null for rule-based matches because they are not scored."""
    model = RandomnessModel.fit(build_training_strings(docs, generated=2000))
    return find_secrets(with_spans(docs), model, min_bits=40).drop("bits")


OPERATORS = {
    "leaks": (leaks, [5, 6, 8, 9, 10]),
    "jaccard": (jaccard_groups, ALL_DOC_IDS),
    "languages": (languages, ALL_DOC_IDS),
    "quality": (
        lambda docs: score_quality(docs, docs.filter("doc_id IS NULL OR doc_id > 8")),
        ALL_DOC_IDS,
    ),
    "context_tree": (
        lambda docs: score_with_context_tree(docs, docs.lang == "en"),
        ALL_DOC_IDS,
    ),
    "unigram": (lambda docs: score_with_unigrams(docs, docs.lang == "en"), ALL_DOC_IDS),
    "personal_data": (lambda docs: find_personal_data(with_spans(docs)), [9, 11]),
    "tokens": (
        lambda docs: count_tokens(
            docs, resolve_tokenizer_path(), scratch_folder(docs.sparkSession)
        ),
        ALL_DOC_IDS,
    ),
    "packing": (
        lambda docs: pack_documents(docs, resolve_tokenizer_path(), 1).filter(
            "start = 0"
        ),
        ALL_DOC_IDS,
    ),
    "secrets": (secrets, [9, 11]),
    "exact": (exact_duplicates, ALL_DOC_IDS),
    "resampling": (
        lambda docs: resample(docs, docs, share=1, min_words=0),
        ALL_DOC_IDS,
    ),
    "best_fit": (
        lambda docs: pack_best_fit(docs, resolve_tokenizer_path(), 0).filter(
            "piece = 0"
        ),
        ALL_DOC_IDS,
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_cases_yield_one_row_per_document_without_nulls_or_nans(spark, name):
    operator, expected_ids = OPERATORS[name]
    rows = collect_by_id(operator(make_edge_case_documents(spark)))
    assert sorted(rows) == expected_ids
    assert all(
        value is not None and value == value for row in rows.values() for value in row
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert (
        OPERATORS[name][0](
            make_edge_case_documents(spark).filter("doc_id < 0")
        ).collect()
        == []
    )


def test_deduplication_keeps_longest_row_per_id_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = deduplicate_documents(docs)
    rows = collect_by_id(deduplicated_df)
    assert deduplicated_df.columns == docs.columns and sorted(rows) == ALL_DOC_IDS
    assert rows[10].text == rows[9].text and rows[10]["row"] == {"row": 1}


def test_text_deduplication_ignores_extra_columns(spark):
    rows = [
        (1, "x", "a much longer extra column than the text"),
        (1, "the long real text", ""),
    ]
    assert select_document_texts(
        spark.createDataFrame(rows, ["doc_id", "text", "note"])
    ).collect() == [rows[1][:2]]


def test_invalid_utf8_bytes_are_replaced(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.createDataFrame([(1, b"a\xffb")], "doc_id int, text binary")
    assert select_document_texts(docs).collect() == [(1, "a�b")]


def test_join_by_id_does_not_broadcast_above_id_limit(
    spark, spread_out, monkeypatch, capsys
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 1)
    unmatched_df = join_by_id(
        make_documents(spark, ["a", "b", "c"]),
        spark.range(2).toDF("doc_id"),
        "left_anti",
    )
    unmatched_df.explain()
    assert "Broadcast" not in capsys.readouterr().out and unmatched_df.collect() == [
        (2, "c")
    ]
