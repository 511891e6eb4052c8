"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [LANGUAGE ...]

Each stage consumes the output of the previous stage. All but the last preserve the input columns, including extra
ones. Rows with a null `doc_id` are dropped, the rest are deduplicated by `doc_id`, and empty input produces empty
output. See the individual operators for how null, empty and very long texts are handled.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallbook.llm.corpus import join_by_id, read_corpus, store, deduplicate_documents
from stallbook.llm.decontamination import find_leaks
from stallbook.llm.exact_dedup import exact_duplicates
from stallbook.llm.jaccard import jaccard_groups
from stallbook.llm.language import identify_languages
from stallbook.llm.packing import pack_documents
from stallbook.llm.queries import END_ID, SEQUENCE_TOKENS, resolve_tokenizer_path
from stallbook.llm.trigrams import TrigramModel
from stallbook.session import build_session, temporary_tables, touch
from stallbook.sinks.warehouse import Warehouse

_FINISHED = "_FINISHED"


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Drop documents that have no letters or are not in `languages`, which defaults to the corpus languages.

    `lang` is the declared language and `source` is the host.
    """
    docs = deduplicate_documents(docs)
    features = docs.select(
        "doc_id", "text", col("lang").alias("declared"), col("source").alias("host")
    )
    return _exclude_documents(
        docs,
        identify_languages(features, TrigramModel.fit(docs), languages).filter(
            ~col("accepted")
        ),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    docs = deduplicate_documents(docs)
    return _exclude_documents(docs, exact_duplicates(docs).filter(~col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    docs = deduplicate_documents(docs)
    return _exclude_documents(
        docs,
        jaccard_groups(docs, width=5, threshold=0.8).filter("doc_id != component_id"),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str, min_item_chars: int = 0
) -> DataFrame:
    """Drop documents containing an item from the `benchmark` table, ignoring items shorter than `min_item_chars`."""
    docs = deduplicate_documents(docs)
    leaks = find_leaks(docs, read_corpus(spark, sf_dir, "benchmark")).filter(
        col("item_chars") >= min_item_chars
    )
    return _exclude_documents(docs, leaks.select("doc_id").distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its token ids as chunks assigned to training sequences."""
    return pack_documents(docs, resolve_tokenizer_path(), END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    languages: Sequence[str] | None = None,
    min_item_chars: int = 0,
) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to `output_dir/<name>`.

    A stage's directory is published only once complete, and a rerun with the same `output_dir` resumes after the
    last completed stage. Use a new directory when the input or options change.
    """
    warehouse, docs = Warehouse(spark, output_dir), read_corpus(
        spark, sf_dir, "documents"
    )
    stage_args = {
        keep_known_languages: (languages,),
        drop_benchmark_leaks: (min_item_chars,),
    }
    for name, stage in STAGES:

        def write_stage(staging_path: str) -> None:
            with temporary_tables(spark):
                stage(spark, docs, sf_dir, *stage_args.get(stage, ())).write.parquet(
                    staging_path
                )
            touch(spark, f"{staging_path}/{_FINISHED}")

        stage_dir = warehouse.staged(name)
        if not stage_dir.marks(_FINISHED):
            stage_dir.publish(write_stage)
        docs = spark.read.parquet(stage_dir.path)
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return join_by_id(docs, store(excluded_docs.select("doc_id")), "left_anti").select(
        docs["*"]
    )


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:3], languages=sys.argv[3:] or None)
