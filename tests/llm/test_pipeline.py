import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, keep_known_languages, run
from tests.llm.corpora import make_edge_case_documents, mutate_text, generate_prose

BENCHMARK_ITEM = "Which of the following rivers does not flow into the Mediterranean Sea, and where does it end?"


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def ids(docs):
    return sorted(row.doc_id for row in docs.select("doc_id").collect())


def test_pipeline_resumes_after_failure_and_each_stage_drops_only_expected_documents(
    spark, folder, monkeypatch
):
    rng = random.Random(20)
    texts = [
        (generate_prose(rng, 200, language), language)
        for language in ["en", "de", "es"] * 10
    ]
    first_text = texts[0][0]
    texts += [
        (text, "en")
        for text in (
            "12 34 !!",
            first_text,
            mutate_text(rng, first_text, 2),
            f"{generate_prose(rng, 90)} {BENCHMARK_ITEM}",
        )
    ]
    rows = [
        (doc_id, text, language, "site", len(text))
        for doc_id, (text, language) in enumerate(texts)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    docs.write.parquet(f"{folder}/documents.parquet")

    def failing_stage(spark, docs, sf_dir):
        return docs.filter("assert_true(doc_id < 0, 'power cut') IS NULL")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*STAGES[:2], (STAGES[2][0], failing_stage)]
    )
    with pytest.raises(Exception, match="power cut"):
        run(spark, folder, f"{folder}/out")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in STAGES[:2]), *STAGES[2:]],
    )
    assert ids(run(spark, folder, f"{folder}/out").filter("start = 0")) == list(
        range(30)
    )
    assert ids(keep_known_languages(spark, docs, folder, languages=["de"])) == list(
        range(1, 30, 3)
    )
    for stage_index, (name, _) in enumerate(STAGES[:-1]):
        assert (
            sorted(spark.read.parquet(f"{folder}/out/{name}").collect())
            == rows[:30] + rows[31 + stage_index :]
        )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [0, 1, 2, 3, 4, 5, 6, 7, 8]),
        ("exact_dedup", [0, 1, 10]),
        ("jaccard_join", [10]),
        ("decontamination", []),
        ("packing", []),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, dropped):
    stage = dict(STAGES)[name]
    docs = make_edge_case_documents(spark)
    output_df = stage(spark, docs, folder)
    if name == "packing":
        output_df = output_df.filter("start = 0")
    else:
        assert output_df.dtypes == docs.dtypes
    assert ids(output_df) == [doc_id for doc_id in range(12) if doc_id not in dropped]
    assert stage(spark, docs.limit(0), folder).count() == 0
