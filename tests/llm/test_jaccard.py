import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit, size, spark_partition_id, xxhash64

from stallbook.llm import jaccard
from stallbook.llm.corpus import store
from stallbook.llm.jaccard import _generate_candidates, jaccard_groups
from stallbook.llm.shingles import map_buckets, bucket_schema, build_shingle_sets
from tests.helpers import plan_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    mutate_text,
    generate_prose,
)


def brute_force_jaccard_groups(texts, width, threshold):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in tokenized
    ]
    labels, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and len(shingle_sets[a] & shingle_sets[b]) >= Fraction(
            str(threshold)
        ) * len(shingle_sets[a] | shingle_sets[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if (low := min(labels[a], labels[b])) != (
                high := max(labels[a], labels[b])
            ):
                labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], degrees[doc_id])
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize(
    "width, threshold, tuning",
    [
        (4, 0.85, {}),
        (5, 0.8, {"block_sets": 7, "hot_holders": 5}),
        (1, 0.5, {"block_sets": 1, "orders": 1}),
    ],
)
def test_matches_brute_force(spark, width, threshold, tuning):
    rng = random.Random(3)
    base = generate_prose(rng, 120)
    shared_prefix = generate_prose(rng, 30)
    chain = [generate_prose(rng, 100)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *[base] * 20,
        base.upper(),
        "a a a a a a",
        "a a a a a a a",
        "É",
        "ONE  two\nthree",
    ]
    texts += [mutate_text(rng, base, rng.randrange(1, 5)) for _ in range(90)]
    texts += [
        f"{shared_prefix} {generate_prose(rng, rng.randrange(12))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    groups_df = jaccard_groups(make_documents(spark, texts), width, threshold, **tuning)
    assert sorted(groups_df.collect()) == brute_force_jaccard_groups(
        texts, width, threshold
    )


def test_threshold_is_inclusive_and_exact(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    texts = [
        make_text("a", 20),
        make_text("a", 17),
        make_text("b", 1000),
        make_text("b", 849),
    ]
    groups_df = jaccard_groups(make_documents(spark, texts), width=1, threshold=0.85)
    assert sorted(groups_df.collect()) == [
        (0, 20, 0, 1),
        (1, 17, 0, 1),
        (2, 1000, 2, 0),
        (3, 849, 3, 0),
    ]


def test_template_variants_below_threshold_are_grouped_transitively(spark):
    def make_variants(template, n_unique_words, n_variants):
        words = [f"{template}{i}" for i in range(20)]
        return [
            " ".join(
                words
                + [
                    f"{template}-{n_unique_words}-{variant}-{n}"
                    for n in range(n_unique_words)
                ]
            )
            for variant in range(n_variants)
        ]

    texts = (
        make_variants("a", 1, 4) * 2
        + make_variants("b", 4, 3)
        + make_variants("c", 4, 3)
        + make_variants("c", 0, 2)
        + make_variants("c", 2, 2)
    )
    assert sorted(
        jaccard_groups(make_documents(spark, texts), 1, 0.8).collect()
    ) == brute_force_jaccard_groups(texts, 1, 0.8)


def test_single_template_corpus_forms_one_component(spark):
    template = generate_prose(random.Random(4), 40)
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat('{template} ', id) AS text"
    )
    assert jaccard_groups(docs).groupBy(
        "component_id", "n_links"
    ).count().collect() == [(0, 29_999, 30_000)]


def test_large_group_candidate_pairs_are_distributed_across_partitions(
    spark, spread_out
):
    shingles = lit(list(range(20))).cast("array<long>")
    blocks = spark.range(60).select(
        xxhash64("id").alias("block"), array("id").alias("members")
    )
    size_cols = dict.fromkeys(["smallest", "largest", "weight"], lit(1))
    prefix_cols = ["first", "second"]
    blocks = store(blocks.withColumns(size_cols | dict.fromkeys(prefix_cols, shingles)))
    partition_counts = (
        _generate_candidates(blocks, Fraction(4, 5), prefix_cols)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(n_pairs for _, n_pairs in partition_counts)
        == 60 * 59 // 2
        > 5 * max(n_pairs for _, n_pairs in partition_counts)
    )


def test_distant_variants_are_verified_against_large_block_in_one_batch(
    spark, monkeypatch
):
    base = " ".join(f"w{i}" for i in range(40))
    texts = []
    batch_sizes = []
    original_verify = jaccard._verify
    for i in range(60):
        distant_variant = " ".join(
            [base, f"edit{i}", *(f"extra{i}-{j}" for j in range(10))]
        )
        texts += [f"{base} edit{i}", distant_variant, f"{distant_variant} private{i}"]

    def spy_on_verify(candidates, *args):
        batch_sizes.extend(
            candidates.filter("right IS NOT NULL")
            .select(size("left"), size("right"))
            .collect()
        )
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verify", spy_on_verify)
    assert sorted(
        jaccard_groups(make_documents(spark, texts), 1, 0.8).collect()
    ) == brute_force_jaccard_groups(texts, 1, 0.8)
    assert batch_sizes == [(120, 60)]


def test_shingles_are_independent_of_batching():
    rng = random.Random(5)
    texts = [
        "",
        *(
            generate_prose(rng, n_words)
            for n_words in (3, 60_000, 0, 20_000, 20_000, 50)
        ),
        "",
    ]
    shingles, offsets = build_shingle_sets(pa.array(texts), 4)
    batched_shingles = [
        shingles[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ]
    assert batched_shingles == [
        build_shingle_sets(pa.array([text]), 4)[0].tolist() for text in texts
    ]


def test_map_buckets_shuffles_once_with_more_buckets_than_tasks(spark):
    input_df = spark.createDataFrame(
        [(i % 20, [i]) for i in range(40)], bucket_schema("value")
    )
    totals_df = map_buckets(
        input_df, lambda value: {"total": [value.sum()]}, "total long"
    )
    assert plan_of(totals_df).count("Exchange") == 1
    assert sorted(row.total for row in totals_df.collect()) == list(range(20, 60, 2))
