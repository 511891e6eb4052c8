import os
import random
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stallbook.llm import tokenizer
from stallbook.llm.packing import assemble_sequences, pack_documents, plan_packs
from stallbook.llm.queries import (
    TOKENIZER_FILE,
    packing_manifest,
    resolve_tokenizer_path,
)
from stallbook.llm.token_counts import count_tokens
from stallbook.llm.tokenizer import Encoder, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
)

TEXT_FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x1c\x85\u00a0~'sAΣİ\u0301é1.😀\x00",
    "<|endoftext|>",
    "'ll",
    "the",
    "\u1100",
    "\u1161",
]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def library(name=TOKENIZER_FILE):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


@cache
def shared_encoder():
    return Encoder(Vocabulary.load(resolve_tokenizer_path()))


def encode(texts):
    token_ids, offsets = shared_encoder().encode(pa.array(["skipped", *texts])[1:])
    return [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_with_word_cache_matches_reference_tokenizer(texts):
    assert shared_encoder().ignores_spacing and encode(texts) == list(
        map(library(), texts)
    )


def test_multiword_token_disables_whitespace_splitting(tmp_path):
    extended_tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    text = "deep machine learning rocks"
    extended_tokenizer.add_tokens(["machine learning"])
    extended_tokenizer.save(str(tmp_path / "extended.json"))
    token_ids, _ = Encoder(Vocabulary.load(str(tmp_path / "extended.json"))).encode(
        pa.array([text])
    )
    assert (
        token_ids.tolist()
        == extended_tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED_BYTES", 2000)
    rng = random.Random(17)
    for text in (generate_prose(rng, 300) for _ in range(5)):
        assert encode([text]) == [library()(text)]


@pytest.mark.parametrize(
    "name", [TOKENIZER_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a  b\n",
        "ab",
        "x<|endoftext|>y <s>",
        generate_prose(random.Random(18), 5000, "es"),
    ]
    expected = [
        (n, len((text or "").encode()), len(library(name)(text or "")))
        for n, text in enumerate(texts)
    ]
    assert (
        sorted(
            count_tokens(
                make_documents(spark, texts), get_tokenizer_path(name), str(tmp_path)
            ).collect()
        )
        == expected
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def count_with_cache(texts, cache_dir, name=TOKENIZER_FILE):
        counts = collect_by_id(
            count_tokens(
                make_documents(spark, texts),
                get_tokenizer_path(name),
                str(tmp_path / cache_dir),
            )
        )
        return [counts[n].n_tokens for n in range(len(texts))], spark.read.parquet(
            str(tmp_path / cache_dir)
        ).count()

    assert count_with_cache(["a b", " a\tb", "c"], "first") == ([2, 2, 1], 2)
    # Deliberately corrupt the cached counts to verify that cache hits bypass the tokenizer.
    corrupted_df = spark.read.parquet(str(tmp_path / "first")).withColumn(
        "n_tokens", col("n_tokens") + 100
    )
    corrupted_df.write.partitionBy("tokenizer_digest").parquet(str(tmp_path / "second"))
    assert count_with_cache(["a b", "d", "d"], "second") == ([102, 1, 1], 3)
    assert count_with_cache(["a b"], "second", "byte_bpe_50k.json") == ([2], 4)


@given(st.dictionaries(st.integers(1, 16), st.integers(1, 40)))
def test_packing_plan_matches_worst_fit_decreasing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= 16:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    patterns = plan_packs(histogram, 16)
    assert sorted(
        sum(pattern.lengths) for pattern in patterns for _ in range(pattern.sequences)
    ) == sorted(pack_sizes)
    assert (
        Counter(
            length
            for pattern in patterns
            for length in pattern.lengths * pattern.sequences
        )
        == histogram
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_packs({length: 10**9 // length for length in range(1, 2049)}, 2048))
        <= 3 * 2048
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(19)
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, *["same"] * 300]
    texts += [generate_prose(rng, rng.randrange(60)) for _ in range(300)]
    packed_df = pack_documents(
        make_documents(spark, texts), resolve_tokenizer_path(), end_id=1, capacity=64
    )
    chunks = sorted(packed_df.collect())
    sequences = collect_by_id(assemble_sequences(packed_df, pad_id=7, capacity=64))

    restored = [[] for _ in texts]
    for chunk in chunks:
        assert chunk.start == len(restored[chunk.doc_id])
        sequence = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        restored[chunk.doc_id] += sequence[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert restored == [[*library()(text or ""), 1] for text in texts]
    assert all(chunk.doc_tokens == len(restored[chunk.doc_id]) for chunk in chunks)

    assert sorted(sequences) == list(range(len(sequences))) and sum(
        map(len, restored)
    ) > 0.98 * 64 * len(sequences)
    for row in sequences.values():
        n_tokens = sum(row.lengths)
        assert np.frombuffer(row.ids, "<u4")[n_tokens:].tolist() == [7] * (
            0 if n_tokens.bit_count() == 1 else 64 - n_tokens
        )
    assert (
        sorted(
            pack_documents(
                make_documents(spark, texts).repartition(5),
                resolve_tokenizer_path(),
                1,
                64,
            ).collect()
        )
        == chunks
    )


def test_documents_just_over_half_capacity_are_split_instead_of_padded(spark, tmp_path):
    texts = [
        " ".join(random.Random(seed).choices("abcdefg", k=1099)) for seed in range(100)
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    manifest = sorted(
        packing_manifest(spark, str(tmp_path)).collect(), key=lambda chunk: chunk[-2:]
    )
    chunks = sorted(
        pack_documents(
            make_documents(spark, texts), resolve_tokenizer_path(), 1
        ).collect(),
        key=lambda chunk: chunk[-2:],
    )
    assert [
        (*chunk[:3], zlib.crc32(chunk.ids), 1100, *chunk[-2:]) for chunk in chunks
    ] == manifest

    restored, global_offset = [[] for _ in texts], 0
    for chunk in chunks:
        assert (chunk.sequence_id, chunk.offset) == divmod(
            global_offset, 2048
        ) and chunk.offset + chunk.length <= 2048
        assert chunk.start == len(restored[chunk.doc_id])
        restored[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
        global_offset += chunk.length
    assert restored == [[*library()(text), 1] for text in texts]


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    rows = [(length, 0, 0, length, bytes(4 * length)) for length in (1, 3, 32, 33, 64)]
    packed_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, doc_id long, length long, ids binary"
    )
    assert [
        len(row.ids) // 4
        for row in sorted(assemble_sequences(packed_df, 7, 64).collect())
    ] == [1, 64, 32, 64, 64]
