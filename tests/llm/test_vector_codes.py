import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from stallbook.llm.queries import vector_codes
from stallbook.llm.vector_codes import compress_vectors
from stallbook.llm.walsh import nearest_entries, walsh_transform
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, collect_by_id

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def pairwise_squared_distances(subvectors, centroids):
    return ((subvectors[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_report(rows):
    """Compute the expected job output using a brute-force nearest-centroid search for each subvector."""
    valid_rows = sorted(
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    )
    quantized = np.array(
        [[math.floor(1024 * x) for x in vector] for _, vector, _ in valid_rows]
    )
    codes, errors, components = [], 0, []
    for subvectors in np.hsplit(quantized, 4):
        centroids = subvectors[:256].copy()
        for _ in range(4):
            assignments = pairwise_squared_distances(subvectors, centroids).argmin(
                axis=1
            )
            for cluster in set(assignments):
                centroids[cluster] = (
                    subvectors[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        distances = pairwise_squared_distances(subvectors, centroids)
        codes.append(distances.argmin(axis=1).tolist())
        errors += distances.min(axis=1)
        components += centroids.ravel().tolist()
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    return [
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(valid_rows, zip(*codes), errors)
    ]


@pytest.mark.parametrize("length", [1, 2, 4, 32])
def test_walsh_basis_is_orthogonal_and_sequency_ordered(length):
    basis = walsh_transform(np.eye(length, dtype=int))
    assert (basis @ basis.T == length * np.eye(length)).all()
    assert np.count_nonzero(np.diff(basis), axis=1).tolist() == list(range(length))


@given(
    st.data(),
    st.integers(1, 20),
    st.sampled_from([1, 1023, 1024, 10**5, 10**8, 2**63 - 1]),
)
def test_nearest_entries_matches_brute_force_at_any_magnitude(data, n_dims, max_abs):
    shape = st.tuples(st.integers(1, 40), st.just(n_dims))
    subvectors, centroids = (
        data.draw(arrays(np.int64, shape, elements=st.integers(-max_abs, max_abs)))
        for _ in range(2)
    )
    distances = pairwise_squared_distances(
        subvectors.astype(object), centroids.astype(object)
    )
    indices, min_distances = nearest_entries(subvectors, centroids)
    assert (indices.tolist(), min_distances.tolist()) == (
        distances.argmin(axis=1).tolist(),
        distances.min(axis=1).tolist(),
    )


def test_nearest_entries_matches_brute_force_on_smooth_vectors():
    walks = np.random.default_rng(21).integers(-9, 10, (3000, 24)).cumsum(axis=1)
    assert (
        nearest_entries(walks, walks[:256])[0]
        == pairwise_squared_distances(walks, walks[:256]).argmin(axis=1)
    ).all()


def test_vector_codes_match_reference_on_sample_embeddings(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    ]
    assert sorted(vector_codes(spark, sample_dir).collect()) == reference_report(rows)


def test_handles_invalid_vectors_ties_and_null_label_skew(spark, tmp_path):
    rng = random.Random(22)
    rows = [
        (-n, [rng.randint(-5, 5) / 2048 for _ in range(12)], rng.choice([None, 1, 2]))
        for n in range(2000)
    ]
    rows += [(n, [0.25] * 12, None) for n in range(1, 1000)]
    rows += [
        (-3000 - n, [invalid] + [0.0] * 11, 1)
        for n, invalid in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    rows += [(-4000, None, 2)]
    spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert sorted(vector_codes(spark, str(tmp_path)).collect()) == reference_report(
        rows
    )


def test_small_input_with_ragged_duplicate_and_large_magnitude_vectors_round_trips(
    spark,
):
    rows = [
        (1, [1.0, -2.5, 3.0], 0),
        (2, [], None),
        (3, [2.0**60] * 5, 0),
        (1, [1.0, -2.5, 3.0], 0),
        (None, [9.0], 0),
    ]
    vectors_df = spark.createDataFrame([*rows, (3, None, 0)], EMBEDDINGS_SCHEMA)
    compressed = compress_vectors(
        vectors_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x"))),
        parts=2,
        scale=1,
    )
    decoded = {
        key: (compressed.decode(row.code).tolist(), row.error)
        for key, row in collect_by_id(compressed.codes).items()
    }
    assert decoded == {
        1: ([1, -3, 3, 0, 0, 0], 0),
        2: ([0] * 6, 0),
        3: ([2**60] * 5 + [0], 0),
    }
    with pytest.raises(ValueError, match="64 bits"):
        compress_vectors(vectors_df)


def test_table_without_valid_vectors_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([(1, None, 1)], EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert vector_codes(spark, str(tmp_path)).collect() == []
    assert (
        compress_vectors(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).codebooks.size
        == 0
    )
