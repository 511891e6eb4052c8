"""Jobs that run each operator on a directory of corpus tables with production parameters."""

import hashlib
import os
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    lit,
    lower,
    sha2,
    sort_array,
    struct,
)

from stallbook.llm import personal_data_rules, secret_scan
from stallbook.llm.best_fit import fit_pieces
from stallbook.llm.corpus import (
    join_by_group,
    join_by_id,
    read_corpus,
    store,
    select_document_texts,
    deduplicate_documents,
)
from stallbook.llm.decontamination import find_leaks
from stallbook.llm.exact_dedup import exact_duplicates, remove_whitespace
from stallbook.llm.jaccard import jaccard_groups
from stallbook.llm.language import identify_languages, extract_web_documents
from stallbook.llm.lm_scoring import score_with_context_tree, score_with_unigrams
from stallbook.llm.packing import cut_documents, slice_piece_ids, place_pieces
from stallbook.llm.personal_data import find_personal_data
from stallbook.llm.quality import score_quality
from stallbook.llm.resampling import resample
from stallbook.llm.secret_samples import build_training_strings
from stallbook.llm.token_counts import count_tokens
from stallbook.llm.trigrams import TrigramModel
from stallbook.llm.vector_codes import compress_vectors, filter_valid_vectors
from stallbook.session import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048
FOLDS = 5


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path under `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items leaked into each document, with the edit distance of each match."""
    return find_leaks(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.85 over four-word shingles."""
    return jaccard_groups(
        read_corpus(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language, training the text model on all documents and their `lang` labels."""
    model = TrigramModel.fit(
        deduplicate_documents(read_corpus(spark, data_dir, "documents"))
    )
    pages = extract_web_documents(read_corpus(spark, data_dir, "pages"))
    return identify_languages(pages, model).withColumnRenamed("doc_id", "page_id")


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Score document quality, using documents labelled good outside the held-out fold as positives."""
    trusted = read_corpus(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~_in_fold(0)
    )
    return score_quality(read_corpus(spark, data_dir, "documents"), trusted).select(
        "doc_id",
        _in_fold(0).alias("held_out"),
        "score",
        (col("score") >= min_score).cast("int").alias("predicted"),
        "class_prior",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-tree weighting and unigram models, holding out a fold."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = _in_fold(1)
    baseline = score_with_unigrams(docs, ~held_out).withColumnRenamed(
        "score", "base_score"
    )
    return baseline.join(score_with_context_tree(docs, ~held_out), "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        *[
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        ],
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, ordered by kind and then start offset."""
    docs = read_corpus(spark, data_dir, "documents")
    rule_kinds = list(personal_data_rules.RULES)
    model_kinds = list(personal_data_rules.LOOSE_PATTERNS)
    return _build_span_report(
        docs, find_personal_data(docs), rule_kinds, model_kinds, order=["rank", "start"]
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, ordered by start offset and then kind."""
    docs = read_corpus(spark, data_dir, "documents")
    spans = secret_scan.find_secrets(
        docs, secret_scan.RandomnessModel.fit(build_training_strings(docs))
    )
    return _build_span_report(
        docs, spans, list(secret_scan.RULES), ["random"], order=["start", "rank"]
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens. Without `cache_dir`, the run uses a new, empty cache."""
    docs = read_corpus(spark, data_dir, "documents")
    counts = count_tokens(
        docs, resolve_tokenizer_path(tokenizer_dir), cache_dir or scratch_folder(spark)
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum instead of its token ids."""
    docs = read_corpus(spark, data_dir, "documents")
    tokenize_and_split = partial(
        cut_documents,
        tokenizer_path=resolve_tokenizer_path(tokenizer_dir),
        end_id=END_ID,
        capacity=SEQUENCE_TOKENS,
    )
    checksummed = tokenize_and_split(docs).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    placements = store(place_pieces(checksummed, SEQUENCE_TOKENS))

    # Re-tokenizing the documents with split pieces is cheaper than carrying all token ids through packing.
    split_pieces = placements.filter("is_split")
    retokenized = tokenize_and_split(
        join_by_id(docs, store(split_pieces.select("doc_id").distinct()), "left_semi")
    )
    source_pieces = retokenized.select(
        "doc_id", col("start").alias("source_start"), "ids"
    )
    with_ids = split_pieces.withColumn(
        "source_start", col("start") - col("skipped")
    ).join(source_pieces, source_pieces.columns[:2])
    with_new_checksums = with_ids.withColumn(
        "ids_crc32", crc32(slice_piece_ids())
    ).select(placements.columns)
    return (
        placements.filter("NOT is_split")
        .union(with_new_checksums)
        .drop("skipped", "is_split")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 of its text with whitespace removed."""
    docs = read_corpus(spark, data_dir, "documents")
    digests = select_document_texts(docs).select(
        "doc_id", sha2(remove_whitespace(col("text")), 256).alias("text_sha256")
    )
    return exact_duplicates(docs).join(digests, "doc_id")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's four-byte code and error, its label's total error, and a codebook digest."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    codes, codebooks = compress_vectors(embeddings)
    # Wrap the label in a struct to make the join key null-safe.
    labelled = store(
        codes.join(
            filter_valid_vectors(embeddings).select(
                "vec_id", struct("label").alias("key")
            ),
            "vec_id",
        )
    )
    label_errors = labelled.groupBy("key").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.flat)).encode()).hexdigest()
    return join_by_group(labelled, label_errors, "key").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight with `benchmark` as the target, and its rank if in the 5% sample."""
    return resample(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def best_fit_manifest(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Return each piece's best-fit position and token id checksum, splitting only documents over the length limit."""
    docs = read_corpus(spark, data_dir, "documents")
    pieces = cut_documents(
        docs, resolve_tokenizer_path(tokenizer_dir), end_id, SEQUENCE_TOKENS
    )
    placements = fit_pieces(
        pieces.select("doc_id", "start", "length", crc32("ids").alias("ids_crc32")),
        SEQUENCE_TOKENS,
    )
    return placements.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def _in_fold(fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % FOLDS == fold


def _build_span_report(
    docs: DataFrame,
    spans: DataFrame,
    rule_kinds: Sequence[str],
    model_kinds: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Aggregate spans per document into counts by rule, a digest of the rule-based spans and a string of all spans."""
    ranked = spans.withColumn(
        "rank", array_position(lit([*rule_kinds, *model_kinds]), col("kind"))
    )
    span_struct = struct(
        *order, "by_rule", concat_ws(":", "kind", "start", "end").alias("label")
    )
    spans_by_doc = ranked.groupBy("doc_id").agg(
        sort_array(collect_list(span_struct)).alias("spans"),
        *(count_if(col("kind") == kind).alias(f"n_{kind}") for kind in rule_kinds),
    )
    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return (
        select_document_texts(docs)
        .join(spans_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *(coalesce(f"n_{kind}", lit(0)).alias(f"n_{kind}") for kind in rule_kinds),
            sha2(concat_ws(",", rule_spans["label"]), 256).alias("base_sha256"),
            concat_ws(",", "spans.label").alias("spans"),
        )
    )
