"""Exact nearest-neighbor codebook search in the Walsh-Hadamard domain, using only integer arithmetic.

The unnormalized transform of length L scales every squared distance by exactly L and concentrates the energy
of smooth vectors in the low-sequency coefficients. Accumulating squared differences in sequency order therefore
allows entries to be pruned early (partial distance search).
"""

import numpy as np

# Coefficients are processed in this many chunks, with a pruning check after each.
STEPS = 8

# A partial distance matrix with this many (subvector, entry) pairs fits in the CPU cache.
PAIRS_PER_BATCH = 1 << 16

# Approximate cost of updating a pair in the sparse candidate list, relative to a cell of the dense matrix.
LISTING_COST = 6


def walsh_transform(vectors: np.ndarray) -> np.ndarray:
    """Compute the Walsh-Hadamard transform of each row, zero-padded to a power-of-two length.

    The result has one column per input row, with coefficients in ascending sequency order.
    """
    padded_length = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    blocks = np.zeros((padded_length, 1, len(vectors)), vectors.dtype)
    blocks[: vectors.shape[1], 0] = vectors.T
    while len(blocks) > 1:
        # Concatenating a Walsh function of sequency k with itself or its negation gives sequency 2k or 2k + 1.
        sums = blocks[::2] + blocks[1::2]
        differences = blocks[::2] - blocks[1::2]
        blocks = np.empty((len(sums), 2 * sums.shape[1], len(vectors)), vectors.dtype)
        blocks[:, 0::4], blocks[:, 1::4] = sums[:, 0::2], differences[:, 0::2]
        blocks[:, 2::4], blocks[:, 3::4] = differences[:, 1::2], sums[:, 1::2]
    return blocks[0]


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and squared distance of the nearest codebook entry for each subvector in `parts`.

    `parts` must not be empty. Ties are broken by lowest index.
    """
    dtype = _smallest_safe_int_type(parts, entries)
    parts, entries = walsh_transform(parts.astype(dtype)), walsh_transform(
        entries.astype(dtype)
    )
    batch_size = max(1, PAIRS_PER_BATCH // entries.shape[1])
    results = [
        _find_nearest_entries(parts[:, start : start + batch_size], entries)
        for start in range(0, parts.shape[1], batch_size)
    ]
    indices, scaled_distances = map(np.concatenate, zip(*results))
    return indices, scaled_distances // len(entries)


def _smallest_safe_int_type(parts: np.ndarray, entries: np.ndarray) -> type:
    """Return the narrowest integer dtype that holds every coefficient and scaled distance without overflow."""
    max_magnitude = max(
        max(int(values.max()), -int(values.min())) for values in (parts, entries)
    )
    max_distance = 2 * (2 * max_magnitude * parts.shape[1]) ** 2
    return next(
        (
            dtype
            for dtype in (np.int32, np.int64)
            if max_distance <= np.iinfo(dtype).max
        ),
        object,
    )


def _find_nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the nearest entries, pruning any whose partial distance exceeds the best full distance so far."""
    chunks = iter(np.array_split(np.arange(len(entries)), min(STEPS, len(entries))))
    distances = np.zeros((parts.shape[1], entries.shape[1]), parts.dtype)
    upper_bounds = None
    for chunk in chunks:
        for sequency in chunk:
            differences = parts[sequency, :, None] - entries[sequency]
            distances += np.multiply(differences, differences, out=differences)
        full_distances = ((parts - entries[:, distances.argmin(axis=1)]) ** 2).sum(
            axis=0, dtype=parts.dtype
        )
        upper_bounds = (
            full_distances
            if upper_bounds is None
            else np.minimum(upper_bounds, full_distances)
        )
        candidates = distances <= upper_bounds[:, None]
        if np.count_nonzero(candidates) * LISTING_COST <= candidates.size:
            break

    pair_indices = np.flatnonzero(candidates)
    (part_indices, entry_indices), distances = np.divmod(
        pair_indices, entries.shape[1]
    ), distances.take(pair_indices)
    for chunk in chunks:
        for sequency in chunk:
            distances += (
                parts[sequency].take(part_indices)
                - entries[sequency].take(entry_indices)
            ) ** 2
        candidates = np.flatnonzero(distances <= upper_bounds.take(part_indices))
        part_indices = part_indices.take(candidates)
        entry_indices = entry_indices.take(candidates)
        distances = distances.take(candidates)

    all_part_indices = np.arange(parts.shape[1])
    min_distances = np.minimum.reduceat(
        distances, np.searchsorted(part_indices, all_part_indices)
    )
    is_nearest = distances == min_distances[part_indices]
    return (
        entry_indices[is_nearest][
            np.searchsorted(part_indices[is_nearest], all_part_indices)
        ],
        min_distances,
    )
