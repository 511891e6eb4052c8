import random
import re

import pytest

from stallbook.llm.exact_dedup import (
    POLYNOMIALS,
    exact_duplicates,
    compute_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
)


def brute_force_dedup(texts):
    contents = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for text in texts]
    for doc_id, content in enumerate(contents):
        group = [
            other_id
            for other_id, other_content in enumerate(contents)
            if other_content == content
        ]
        keep_id = min(
            group, key=lambda other_id: (-len(texts[other_id] or ""), other_id)
        )
        yield doc_id, keep_id, len(group), keep_id == doc_id


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    texts = ["ab", "a b", "a\tb", "a\u00a0b", "AB", None, "", " ", "é é", "éé  "]
    rows = collect_by_id(exact_duplicates(make_documents(spark, texts)))
    assert [rows[doc_id].keep_id for doc_id in range(10)] == [
        1,
        1,
        1,
        3,
        4,
        7,
        7,
        7,
        9,
        9,
    ]


def test_fingerprint_is_independent_of_chunk_size(spark):
    text = generate_prose(random.Random(1), 200, "de").replace(" ", "")
    content = text.encode()
    hashes = [
        sum(b * pow(base, i, prime) for i, b in enumerate(content)) % prime
        for base, prime in POLYNOMIALS
    ]
    expected = ":".join(f"{value:X}" for value in [len(content), *hashes])
    for chunk_bytes in (7, 1 << 16):
        assert (
            compute_fingerprints(
                make_documents(spark, [text]), chunk_bytes, POLYNOMIALS
            )
            .first()
            .fingerprint
            == expected
        )


@pytest.mark.parametrize("polynomials", [POLYNOMIALS, [(1, 2)]])
def test_matches_brute_force_despite_fingerprint_collisions(
    spark, spread_out, polynomials
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("ac é", k=rng.randrange(9))) for _ in range(300)),
    ]
    duplicates_df = exact_duplicates(
        make_documents(spark, texts), chunk_bytes=3, polynomials=polynomials
    )
    assert sorted(duplicates_df.collect()) == list(brute_force_dedup(texts))
