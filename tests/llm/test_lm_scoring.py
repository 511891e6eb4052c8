import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from stallbook.llm.lm_scoring import score_with_context_tree, score_with_unigrams
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
)


class SequentialContextTree:
    """Reference implementation of the published context-tree weighting (CTW) algorithm, updated bit by bit."""

    def __init__(self, depth):
        self.depth = depth
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0, 0.0))

    def log_probability(self, content, learn):
        padded = b"\xff" * self.depth + content + b"\xff"
        return sum(
            self._step(
                padded[end - self.depth : end],
                f"{padded[end]:08b}"[: bit_index + 1],
                learn,
            )
            for end in range(self.depth, len(padded))
            for bit_index in range(8)
        )

    def _step(self, context, bits, learn):
        bit, delta = int(bits[-1]), 0.0
        for start in range(self.depth + 1):
            counts, log_kt, log_children, prev_log_weighted = self.nodes[
                bits[:-1], context[start:]
            ]
            log_kt = log_kt + math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            log_children = log_children + delta
            log_weighted = max(log_kt, log_children) + math.log(
                (1 + math.exp(-abs(log_kt - log_children))) / 2
            )
            delta = (log_weighted if start else log_kt) - prev_log_weighted
            if learn:
                counts = counts[0] + 1 - bit, counts[1] + bit
                self.nodes[bits[:-1], context[start:]] = (
                    counts,
                    log_kt,
                    log_children,
                    prev_log_weighted + delta,
                )
        return delta


def make_corpus():
    rng = random.Random(10)
    return [
        *EDGE_CASE_TEXTS,
        " The  THE\nthe ",
        "a" * 9000,
        *(generate_prose(rng, 25, "de") for _ in range(25)),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    "depth, words_only, max_broadcast", [(4, True, 50), (2, False, 10**6), (6, True, 0)]
)
def test_context_tree_matches_sequential_reference(
    spark, depth, words_only, max_broadcast
):
    contents = [(text or "").encode() for text in make_corpus()]
    if words_only:
        contents = [b" ".join(content.lower().split()) for content in contents]
    tree = SequentialContextTree(depth)
    for doc_id, content in enumerate(contents):
        tree.log_probability(content, learn=doc_id % 4 != 1)

    is_training = col("doc_id") % 4 != 1
    rows = collect_by_id(
        score_with_context_tree(
            make_documents(spark, make_corpus()),
            is_training,
            depth,
            words_only,
            max_broadcast,
        )
    )
    for doc_id, content in enumerate(contents):
        nats = -tree.log_probability(content, learn=False)
        n_symbols = len(content) + 1
        assert rows[doc_id][1:] == pytest.approx(
            (n_symbols, nats / math.log(2) / n_symbols, -nats / math.log(10)), 1e-5
        )


def test_untrained_tree_scores_eight_bits_per_byte(spark):
    scores_df = score_with_context_tree(
        make_documents(spark, ["abc", None]), lit(None).cast("boolean")
    )
    assert [row.bits_per_byte for row in scores_df.collect()] == pytest.approx([8, 8])


@pytest.mark.parametrize("training", [range(0, 45, 2), []])
def test_unigram_scores_match_brute_force(spark, training):
    tokens = [[*(text or "").encode().lower().split(), "end"] for text in make_corpus()]
    counts = Counter(token for doc_id in training for token in tokens[doc_id])
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    rows = collect_by_id(
        score_with_unigrams(
            make_documents(spark, make_corpus()),
            col("doc_id").isin(*training),
            max_broadcast=20,
        )
    )
    for doc_id, doc_tokens in enumerate(tokens):
        score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens
        )
        n_in_vocab = sum(token in counts for token in doc_tokens)
        assert rows[doc_id][1:] == pytest.approx(
            (len(doc_tokens), n_in_vocab, counts.total(), score)
        )
