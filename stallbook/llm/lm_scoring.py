"""Score document likelihood under language models fitted to the corpus.

Both models train on the rows where `train_filter` is true (not false or null), then score every text in full
with the counts frozen. Their tables hold every context or word in the corpus and stay distributed;
`max_broadcast` only limits the part that is looked up without a join. A null or empty text consists of just the
end marker. Duplicate texts are counted each time. See `corpus` for the handling of null and duplicate ids, extra
columns and empty tables.
"""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from stallbook.llm.context_tree import (
    BOUNDARY_BYTE,
    MAX_DEPTH,
    SPLIT_DEPTH,
    compute_code_lengths,
    extract_ngrams,
)
from stallbook.llm.corpus import store, select_document_texts
from stallbook.llm.key_counts import MAX_BROADCAST_KEYS, count_keys, sum_over_keys
from stallbook.llm.text_arrays import Ragged, to_padded_bytes, word_hashes


def score_with_context_tree(
    docs: DataFrame,
    train_filter: Column,
    depth: int = 4,
    words_only: bool = True,
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return `doc_id, n_symbols, bits_per_byte, score` using context-tree weighting with `depth` bytes of context.

    The symbols are a text's UTF-8 bytes plus an end marker, and `score` is their log10 probability. With
    `words_only`, the text is first normalized to its words, with A-Z lowercased and single spaces between them.
    A model with no training data uses eight bits per symbol.
    """
    if not SPLIT_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between {SPLIT_DEPTH} and {MAX_DEPTH}")
    texts = _flag_training_texts(docs, train_filter)

    def extract_keys(texts: pa.Array) -> Ragged:
        if words_only:
            words = pc.ascii_split_whitespace(
                pc.ascii_trim_whitespace(pc.ascii_lower(texts))
            )
            texts = pc.binary_join(words, pa.scalar(" ", texts.type))
        return extract_ngrams(
            *to_padded_bytes(texts, BOUNDARY_BYTE * depth, BOUNDARY_BYTE), depth
        )

    code_lengths = store(compute_code_lengths(count_keys(texts, extract_keys), depth))
    return sum_over_keys(
        texts, extract_keys, code_lengths, ["bits"], max_broadcast
    ).select(
        "doc_id",
        col("n_keys").alias("n_symbols"),
        (col("bits") / col("n_keys")).alias("bits_per_byte"),
        (col("bits") * -math.log10(2)).alias("score"),
    )


def score_with_unigrams(
    docs: DataFrame, train_filter: Column, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return `doc_id, n_tokens, n_known, train_tokens, score` using a unigram baseline with add-0.5 smoothing.

    The tokens are a text's words, with A-Z lowercased, plus an end marker. All out-of-vocabulary words share one
    extra vocabulary entry, and `score` is the log10 probability of the tokens.
    """
    texts = _flag_training_texts(docs, train_filter)
    counts = count_keys(texts, word_hashes)
    num_end_markers = texts.filter("learn").count()
    num_words, num_distinct_words = counts.agg(
        F.sum("count"), count_if(col("count") > 0)
    ).first()
    train_tokens = (num_words or 0) + num_end_markers
    vocab_size = num_distinct_words + (num_end_markers > 0)
    log_total = math.log10(train_tokens + 0.5 * (vocab_size + 1))

    value_cols = {
        "log_count": log10(col("count") + 0.5),
        "known": (col("count") > 0).cast("double"),
    }
    sums = sum_over_keys(
        texts,
        word_hashes,
        counts.withColumns(value_cols),
        list(value_cols),
        max_broadcast,
    )
    n_tokens = col("n_keys") + 1
    return sums.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("known").cast("long") + int(num_end_markers > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("log_count") + math.log10(num_end_markers + 0.5) - n_tokens * log_total
        ).alias("score"),
    )


def _flag_training_texts(docs: DataFrame, train_filter: Column) -> DataFrame:
    return select_document_texts(
        docs, coalesce(train_filter, lit(False)).alias("learn")
    )
