"""Tests for the LLM jobs, run against the sample corpus."""

import re
import zlib
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct
from tokenizers import Tokenizer

from stallbook.llm import queries
from tests.llm.corpora import collect_by_id


def column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.mark.parametrize("job", [queries.exact_copies, queries.jaccard_join])
def test_job_matches_reference_sql(spark, sample_dir, job):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(
        files("stallbook.llm").joinpath(f"{job.__name__}.sql").read_text()
    )
    actual_df = job(spark, sample_dir)
    assert actual_df.columns == expected.columns and sorted(
        actual_df.collect()
    ) == sorted(expected.fetchall())


def test_benchmark_leaks_finds_documents_containing_benchmark_items(spark, sample_dir):
    docs, items = (
        {
            key: re.sub(r"\W+", " ", text.lower()).strip()
            for key, text in column(sample_dir, table, "text").items()
        }
        for table in ("documents", "benchmark")
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs.items()
        for item_id, quote in items.items()
        if quote in text
    }
    assert (
        expected
        and {row[:2] for row in queries.benchmark_leaks(spark, sample_dir).collect()}
        == expected
    )


def test_page_languages_match_url_language_code(spark, sample_dir):
    actual = collect_by_id(queries.page_languages(spark, sample_dir))
    urls = column(sample_dir, "pages", "url")
    assert (
        np.mean(
            [f"/{actual[page_id].language}/" in url for page_id, url in urls.items()]
        )
        > 0.97
    )


def test_quality_scores_are_accurate_on_held_out_fold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    actual = collect_by_id(queries.quality_scores(spark, sample_dir))
    labels = column(sample_dir, "labels", "quality")
    assert all(
        row.held_out == (assign_fold(doc_id) == 0) for doc_id, row in actual.items()
    )
    assert (
        np.mean(
            [
                actual[doc_id].predicted == label
                for doc_id, label in labels.items()
                if assign_fold(doc_id) == 0
            ]
        )
        > 0.95
    )

    flipped_labels = [
        (doc_id, 1 - label if assign_fold(doc_id) == 0 else label)
        for doc_id, label in labels.items()
    ]
    spark.createDataFrame(flipped_labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.read.parquet(f"{sample_dir}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_by_id(queries.quality_scores(spark, str(tmp_path))) == actual


def test_language_models_train_on_four_folds(spark, sample_dir):
    token_counts = {
        doc_id: len(text.encode().split()) + 1
        for doc_id, text in column(sample_dir, "documents", "text").items()
    }
    train_tokens = sum(
        count for doc_id, count in token_counts.items() if assign_fold(doc_id) != 1
    )
    actual = collect_by_id(queries.language_model_scores(spark, sample_dir))
    assert {
        doc_id: (row.held_out, row.n_tokens, row.train_tokens)
        for doc_id, row in actual.items()
    } == {
        doc_id: (assign_fold(doc_id) == 1, count, train_tokens)
        for doc_id, count in token_counts.items()
    }
    assert (
        np.median([row.bits_per_byte for row in actual.values() if row.held_out]) < 2.5
    )


def test_token_counts_and_packing_manifest_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    texts = column(sample_dir, "documents", "text")
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    counts_df = queries.token_counts(spark, sample_dir).drop("n_bytes")
    assert sorted(counts_df.collect()) == sorted(
        (doc_id, len(ids) - 1, len(ids) > 2049) for doc_id, ids in token_ids.items()
    )

    manifest_df = queries.packing_manifest(spark, sample_dir)
    for chunk in manifest_df.collect():
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
    n_tokens, n_sequences = manifest_df.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert n_tokens == sum(map(len, token_ids.values())) > 0.99 * 2048 * n_sequences
