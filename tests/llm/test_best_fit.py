import random
import zlib
from collections import defaultdict
from itertools import accumulate, chain, combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stallbook.llm.best_fit import fit_pieces, pack_best_fit
from stallbook.llm.bin_completion import (
    RemainingPieces,
    best_fit_decreasing,
    complete_bins,
    lower_bound,
)
from stallbook.llm.packing import assemble_sequences
from stallbook.llm.queries import best_fit_manifest, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
)

PIECES_SCHEMA = "doc_id long, start long, length long"


def optimal_bin_count(lengths, capacity):
    """Return the minimum number of bins, using bitmask dynamic programming over all packing orders."""
    best = [(0, capacity)]
    for mask in range(1, 1 << len(lengths)):
        candidates = [
            (*best[mask ^ 1 << last], length)
            for last, length in enumerate(lengths)
            if mask >> last & 1
        ]
        best.append(
            min(
                (bins, used + size) if used + size <= capacity else (bins + 1, size)
                for bins, used, size in candidates
            )
        )
    return best[-1][0]


def subsets(pieces):
    return chain.from_iterable(
        combinations(pieces, size) for size in range(len(pieces) + 1)
    )


def validate_and_count_sequences(pieces, capacity):
    """Assert that every sequence is within capacity and has no gaps, then return the sequence count."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng = random.Random(24)
    n_improved = 0
    n_above_lower_bound = 0
    for _ in range(1500):
        min_length, max_length = rng.choice([(1, 30), (5, 16), (7, 13), (3, 20)])
        lengths = [
            rng.randint(min_length, max_length) for _ in range(rng.randrange(11))
        ]
        bins, optimum = complete_bins(
            lengths, 30, max_steps=10**6
        ), optimal_bin_count(lengths, 30)
        assert sorted(chain(*bins)) == sorted(lengths) and all(
            sum(bin_lengths) <= 30 for bin_lengths in bins
        )
        assert lower_bound(lengths, 30) <= optimum == len(bins)
        n_improved += optimum < len(best_fit_decreasing(lengths, 30))
        n_above_lower_bound += optimum > lower_bound(lengths, 30)
    assert n_improved > 20 and n_above_lower_bound > 20


@settings(max_examples=300)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=9), st.integers(20, 45))
def test_completions_are_ordered_fullest_first_and_dominance_matches_brute_force(
    lengths, capacity
):
    remaining, (longest, *others) = RemainingPieces(lengths), sorted(
        lengths, reverse=True
    )
    feasible = {
        (longest, *subset)
        for subset in subsets(others)
        if longest + sum(subset) <= capacity
    }
    generated = list(remaining.fillings(capacity))
    assert generated == sorted(
        feasible.intersection(generated), key=lambda x: (sum(x), x[::-1]), reverse=True
    )
    for completion in feasible:
        remaining.take(completion)
        slack, swaps = capacity - sum(completion), [
            (subset, other)
            for subset in subsets(completion[1:])
            for other in remaining.lengths
        ]
        dominated = any(
            sum(subset) <= other <= sum(subset) + slack and subset != (other,)
            for subset, other in swaps
        )
        assert remaining.can_improve(completion[1:], slack) == dominated and (
            dominated or completion in generated
        )
        remaining.put_back(completion)


def test_bin_completion_falls_back_to_best_fit_at_step_limit():
    lengths = [5, 4, 4, 3, 2, 2]
    assert (
        complete_bins(lengths, 10, max_steps=1)
        == best_fit_decreasing(lengths, 10)
        == [(5, 4), (4, 3, 2), (2,)]
    )
    assert complete_bins(lengths, 10, max_steps=2) == [(5, 3, 2), (4, 4, 2)]


def test_leftover_pieces_are_repacked_across_groups_regardless_of_partitioning(spark):
    rng = random.Random(25)
    lengths = [min(128, 1 + int(rng.lognormvariate(3.4, 0.5))) for _ in range(6000)]
    pieces = spark.createDataFrame(
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)], PIECES_SCHEMA
    )
    placements = sorted(fit_pieces(pieces, capacity=128, group_pieces=300).collect())
    assert [piece.length for piece in placements] == lengths
    assert (
        validate_and_count_sequences(placements, 128)
        <= lower_bound(lengths, 128) + 3
        < len(best_fit_decreasing(lengths, 128))
    )
    assert (
        sorted(
            fit_pieces(pieces.repartition(3), capacity=128, group_pieces=300).collect()
        )
        == placements
    )


def test_packing_outperforms_best_fit_on_skewed_lengths(spark):
    rng = random.Random(25)
    lengths = [
        rng.choice([37, rng.randint(1, 60), rng.randint(10, 70)]) for _ in range(6000)
    ]
    pieces = spark.createDataFrame(
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)], PIECES_SCHEMA
    )
    assert validate_and_count_sequences(
        fit_pieces(pieces, capacity=128).collect(), 128
    ) < len(best_fit_decreasing(lengths, 128))


def test_packing_terminates_without_full_sequences_and_rejects_oversized_pieces(spark):
    pieces = spark.createDataFrame(
        [(doc_id, 0, 70) for doc_id in range(1000)], PIECES_SCHEMA
    )
    assert (
        validate_and_count_sequences(
            fit_pieces(pieces, capacity=128, group_pieces=100).collect(), 128
        )
        == 1000
    )
    with pytest.raises(Exception, match="between 1 and 64"):
        fit_pieces(pieces, capacity=64)


def test_packing_round_trips_and_splits_only_long_documents(spark):
    rng = random.Random(26)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, *["same"] * 100]
    texts += [generate_prose(rng, rng.randrange(60)) for _ in range(200)]
    packed_df = pack_best_fit(
        make_documents(spark, texts), resolve_tokenizer_path(), end_id=0, capacity=64
    )
    pieces = sorted(packed_df.collect())
    sequences = collect_by_id(assemble_sequences(packed_df, pad_id=7, capacity=64))

    restored = [[] for _ in texts]
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id]) == 64 * piece.piece
        sequence = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        restored[piece.doc_id] += sequence[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert validate_and_count_sequences(pieces, 64) == lower_bound(
        [piece.length for piece in pieces], 64
    )


def test_sample_manifest_matches_tokenizer_and_is_no_worse_than_best_fit(
    spark, sample_dir
):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    expected = []
    for doc_id, encoded in zip(
        docs["doc_id"], tokenizer.encode_batch(docs["text"], add_special_tokens=False)
    ):
        token_ids = np.array([*encoded.ids, 0], "<u4")
        for piece_index, piece in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected.append(
                (doc_id, piece_index, 2048 * piece_index, len(piece), zlib.crc32(piece))
            )
    pieces = best_fit_manifest(spark, sample_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert validate_and_count_sequences(pieces, 2048) <= len(
        best_fit_decreasing([piece.length for piece in pieces], 2048)
    )
