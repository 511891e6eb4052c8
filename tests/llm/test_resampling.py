import hashlib
import math
import random
import re
import zlib
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stallbook.llm import regular_sampling, word_grams
from stallbook.llm.queries import importance_draw
from stallbook.llm.regular_sampling import rank_by_score
from stallbook.llm.resampling import resample
from stallbook.llm.word_grams import Words
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_prose

TEXT_FRAGMENTS = [*" \n/09:@AZ[`az{\x00\x7f\x80É中😀", "x" * 63, "é" * 32, "y" * 300]


def reference_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_buckets(text):
    words = reference_words(text)
    ngrams = (
        words[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(words) - size + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % 10_000 for ngram in ngrams]


def reference_resample(texts, targets, percent=5):
    features = {doc_id: reference_buckets(text) for doc_id, text in texts.items()}
    corpus_counts = Counter(
        bucket for doc_buckets in features.values() for bucket in doc_buckets
    )
    target_counts = Counter(
        bucket for text in targets for bucket in reference_buckets(text)
    )
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * corpus_total
                / ((count + 1) * target_total)
            )
        )
        for bucket, count in corpus_counts.items()
    }
    weights = {
        doc_id: sum(map(log_ratios.get, doc_buckets))
        for doc_id, doc_buckets in features.items()
    }
    hashes = {
        doc_id: int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        for doc_id in texts
    }
    scores = {
        doc_id: weights[doc_id]
        + math.floor(-1000 * math.log(-math.log((hashes[doc_id] + 0.5) / 2**32)))
        for doc_id in texts
    }
    eligible = sorted(
        (-scores[doc_id], doc_id)
        for doc_id, text in texts.items()
        if len(reference_words(text)) >= 20
    )
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(
            eligible[: percent * len(eligible) // 100], 1
        )
    }
    return sorted(
        (
            doc_id,
            len(features[doc_id]),
            weights[doc_id],
            scores[doc_id],
            ranks.get(doc_id),
        )
        for doc_id in texts
    )


@given(
    st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1),
    st.sampled_from([1, 2, 5, 1000]),
)
def test_incremental_checksums_match_full_ngram_checksums(texts, batch_size):
    words = Words(pa.array(["skipped", *texts])[1:])
    with patch.object(word_grams, "WORDS_AT_ONCE", batch_size):
        buckets = np.hstack([np.empty((3, 0), int), *words.buckets(3, 10_000)])
    actual = [
        sorted(doc_buckets[doc_buckets < 10_000])
        for doc_buckets in np.hsplit(buckets, words.bounds[1:-1])
    ]
    assert actual == [sorted(reference_buckets(text)) for text in texts]


def test_resampling_matches_reference_on_sample_corpus(spark, sample_dir):
    docs, targets = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    expected = reference_resample(
        dict(zip(docs["doc_id"], docs["text"])), targets["text"]
    )
    assert (
        sorted(importance_draw(spark, sample_dir).drop("n_words").collect()) == expected
    )


@pytest.mark.parametrize("has_target", [True, False])
def test_resampling_matches_reference_on_edge_cases_and_favours_target(
    spark, has_target
):
    rng = random.Random(23)
    texts = [generate_prose(rng, 40, language) for language in ["es", "de"] * 50] + [
        *EDGE_CASE_TEXTS,
        "a " * 19,
    ]
    targets = [None, "", *[generate_prose(rng, 3000, "es")] * 2] if has_target else []
    actual = sorted(
        resample(
            make_documents(spark, texts), make_documents(spark, targets), share=0.29
        )
        .drop("n_words")
        .collect()
    )
    assert actual == reference_resample(dict(enumerate(texts)), targets, percent=29)
    sampled_ids = [row.doc_id for row in actual if row.rank]
    assert len(sampled_ids) == 29 and (
        not has_target or all(doc_id % 2 == 0 for doc_id in sampled_ids)
    )


@pytest.mark.parametrize(
    "score",
    ["0", "-id", "if(id % 3 = 0, 256, xxhash64(id))", "shiftleft(id % 4, 62) - id % 2"],
)
def test_ranks_are_exact_and_segments_balanced_for_any_score_distribution(
    spark, configure, monkeypatch, score
):
    configure({"spark.sql.ansi.enabled": "false"})
    scores_df = spark.range(-3000, 3000, numPartitions=5).selectExpr(
        "id AS doc_id", f"cast({score} AS long) AS score"
    )
    segment_sizes = []
    original_cut_runs = regular_sampling._cut_runs

    def cut_runs_spy(runs, splitters):
        segment_sizes.extend(
            size
            for _, size in original_cut_runs(runs, splitters)
            .groupBy("segment")
            .sum("size")
            .collect()
        )
        return original_cut_runs(runs, splitters)

    monkeypatch.setattr(regular_sampling, "_cut_runs", cut_runs_spy)
    sorted_rows = sorted(scores_df.collect(), key=lambda row: (-row.score, row.doc_id))
    assert dict(rank_by_score(scores_df).collect()) == {
        row.doc_id: rank for rank, row in enumerate(sorted_rows, 1)
    }
    assert max(segment_sizes) <= 2 * 6000 / 8


@pytest.mark.parametrize("rows, limit", [(1, 1), (3, 0), (3, 9), (100, 13), (100, 14)])
def test_limit_returns_only_top_ranks(spark, rows, limit):
    ranked_df = rank_by_score(
        spark.range(rows).toDF("doc_id").withColumn("score", lit(7)), limit
    )
    assert sorted(ranked_df.collect()) == [
        (doc_id, doc_id + 1) for doc_id in range(min(rows, limit))
    ]
