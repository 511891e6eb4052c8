"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings (Rong et al., 2013).

If two sets have similarity at least t, their prefixes (the first n - ceil(t * n) + 1 shingles) overlap under any
global shingle ordering. The first ordering, by ascending frequency, generates candidates, which must pass the prefix
filter for every other ordering before verification. All orderings start with the private shingles (those unique
to one set), which cannot match and so are only counted.

Identical sets are deduplicated before the join, as are *equivalent* sets: sets of the same size that differ only in
private shingles, such as templated pages. The remaining sets are grouped into bounded-size blocks, and the join runs
on blocks rather than documents. Each block pair emits one row per linked document, so the document pairs within a
group are never materialized as rows. A large group also matches many small blocks of less similar variants, which
are batched for comparison with each of its blocks.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    bit_xor,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stallbook.llm.batches import Columns, map_partitions
from stallbook.llm.corpus import (
    join_by_group,
    join_by_id,
    get_shuffle_partitions,
    store,
    select_document_texts,
)
from stallbook.llm.shingles import (
    map_buckets,
    describe_sets,
    bucket_schema,
    pack_into_buckets,
    find_shared_shingles,
)
from stallbook.llm.text_arrays import sizes_to_bounds, mix64
from stallbook.operators.components import connected_components
from stallbook.operators.joins import broadcast_if_small

SHINGLES_PER_BUCKET = 1_000_000
SHINGLES_PER_BLOCK = 1 << 17

# Tile the block join, with about this many blocks per side, so no single task generates all pairs of a large group.
TILE_BLOCKS = 8


def jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    block_sets: int = 512,
    hot_holders: int = 10_000,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id, n_shingles, component_id, n_links` for every document.

    Each document is represented by its distinct shingles of `width` words, with A-Z lowercased; a shorter text
    yields one shingle. Two documents are linked if their exact Jaccard similarity is at least `threshold`.
    `n_links` counts a document's matches, including exact duplicates, and `component_id` is the minimum id in its
    connected component. A text that is null or has no words has no shingles or links; long texts are not truncated.
    See `corpus` for the handling of null and duplicate ids, extra columns and empty tables.

    The other parameters affect only performance: `orders` is the number of global orderings, `block_sets` the number
    of sets per block, and `hot_holders` the document frequency at which a shingle is spread across all buckets.
    """
    if width < 1 or orders < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width and orders must be positive, and threshold above 0 and at most 1"
        )
    similarity = Fraction(threshold).limit_denominator(10**6)
    prefixes = [f"prefix_{order}" for order in range(orders)]
    texts = select_document_texts(docs)

    sets, hot_shingles = describe_sets(texts, width, hot_holders)
    distinct = store(
        sets.dropna()
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    excluded_ids = store(sets.select("doc_id").join(distinct, "doc_id", "left_anti"))
    shingle_count = distinct.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        ceil(shingle_count / SHINGLES_PER_BUCKET),
    )

    shared_shingles = find_shared_shingles(
        join_by_id(texts, excluded_ids, "left_anti"), width, hot_shingles, num_buckets
    )
    prefix_sets = store(
        _build_prefix_sets(distinct, shared_shingles, num_buckets, similarity, prefixes)
    )
    equivalent_sets = store(_group_equivalent_sets(prefix_sets, similarity))
    blocks = store(
        _assign_blocks(
            _select_representatives(prefix_sets, equivalent_sets),
            block_sets,
            similarity,
            prefixes,
        )
    )
    links = store(
        _verify(
            _generate_candidates(blocks, similarity, prefixes, block_sets),
            similarity,
            prefixes,
        )
    )
    return _label(
        sets,
        distinct,
        links.union(store(_expand_equivalent_links(equivalent_sets, links))),
    )


def _build_prefix_sets(
    distinct: DataFrame,
    shared_shingles: DataFrame,
    num_buckets: int,
    similarity: Fraction,
    prefixes: list[str],
) -> DataFrame:
    """Return the sets with enough shared shingles to match, along with those shingles and one prefix per ordering.

    `anchor` is the blocking key: the rarest shingle in the first prefix that is at least half as frequent as the
    last. Near-duplicates tend to have the same anchor even if a few of them share rarer shingles by chance.
    `outline` is a fingerprint that is identical for equivalent sets.
    """

    def bucket_set_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            owner, size, copies = (column.to_numpy() for column in batch.columns)
            yield pack_into_buckets(
                owner, num_buckets, owner=owner, size=size, copies=copies
            )

    def compute_prefixes(doc_id, shingle, holders, owner, size, copies) -> Columns:
        set_indices = pd.Index(owner).get_indexer(doc_id)
        rows_by_set = np.argsort(set_indices)
        bounds = sizes_to_bounds(np.bincount(set_indices, minlength=len(owner)))
        min_overlap = -(-size * similarity.numerator // similarity.denominator)
        prefix_sizes = np.diff(bounds) - min_overlap + 1
        eligible = np.flatnonzero(prefix_sizes > 0)
        columns = {name: [] for name in ["outline", "anchor", "shared", *prefixes]}
        for set_idx in eligible:
            set_rows = rows_by_set[bounds[set_idx] : bounds[set_idx + 1]]
            shingles = shingle[set_rows]
            doc_freqs = holders[set_rows]
            rarest = np.lexsort((shingles, doc_freqs))[: prefix_sizes[set_idx]]
            columns["shared"].append(shingles)
            columns["outline"].append(
                xxhash.xxh3_128_digest(np.append(np.sort(shingles), size[set_idx]))
            )
            columns["anchor"].append(
                shingles[
                    rarest[np.argmax(2 * doc_freqs[rarest] >= doc_freqs[rarest[-1]])]
                ]
            )
            columns[prefixes[0]].append(shingles[rarest])
            for seed, name in enumerate(prefixes[1:], 1):
                columns[name].append(
                    shingles[
                        np.argsort(mix64(shingles.view(np.uint64) + seed))[
                            : len(rarest)
                        ]
                    ]
                )
        counts = {"size": size, "private": size - np.diff(bounds), "copies": copies}
        return {
            "doc_id": owner[eligible],
            **{name: count[eligible] for name, count in counts.items()},
            **columns,
        }

    sizes = map_partitions(
        distinct.select("doc_id", "size", "copies"),
        bucket_set_sizes,
        bucket_schema("owner", "size", "copies"),
    )
    array_fields = ", ".join(f"{name} array<long>" for name in ["shared", *prefixes])
    schema = f"doc_id long, size long, private long, copies long, outline binary, anchor long, {array_fields}"
    return map_buckets(
        shared_shingles.unionByName(sizes, allowMissingColumns=True),
        compute_prefixes,
        schema,
    )


def _group_equivalent_sets(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each set that has an equivalent, with its group's `first` id, total `documents` and its in-group links."""
    groups = sets.groupBy("outline").agg(
        F.min("doc_id").alias("first"), F.sum("copies").alias("documents")
    )
    intersection = col("size") - col("private")
    union = col("size") + col("private")
    num_other_docs = col("documents") - col("copies")
    group_links = when(
        intersection * similarity.denominator >= union * similarity.numerator,
        num_other_docs,
    ).otherwise(0)
    members = join_by_group(sets, groups, "outline").where(num_other_docs > 0)
    return members.select(
        "doc_id", "first", "documents", group_links.alias("twin_links")
    )


def _select_representatives(sets: DataFrame, equivalent_sets: DataFrame) -> DataFrame:
    """Keep only the first of each group of equivalent sets, since they all overlap any other set equally."""
    joined = join_by_id(sets, equivalent_sets.drop("twin_links"), "left")
    return joined.where("first IS NULL OR first = doc_id").withColumn(
        "copies", coalesce("documents", "copies")
    )


def _expand_equivalent_links(equivalent_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the links among equivalent sets, plus those they inherit from their representative."""
    degrees = links.groupBy(col("doc_id").alias("first")).agg(
        F.sum("links").alias("degree")
    )
    inherited = coalesce(when(col("doc_id") != col("first"), col("degree")), lit(0))
    expanded = join_by_group(equivalent_sets, degrees, "first").select(
        "doc_id", "first", col("twin_links") + inherited
    )
    return expanded.toDF(*links.columns).where(col("links") > 0)


def _assign_blocks(
    sets: DataFrame, block_sets: int, similarity: Fraction, prefixes: list[str]
) -> DataFrame:
    """Hash-partition each anchor's sets into blocks of up to roughly `block_sets` sets or SHINGLES_PER_BLOCK shingles.

    A set of n shingles, p of them private, can match a set of m shingles only if n - p * (1 + t) >= t * m. `largest`
    is therefore the maximum size after that deduction, while `smallest` is the minimum unadjusted size.
    """
    deduction = expr(
        f"private + private * {similarity.numerator} div {similarity.denominator}"
    )
    num_parts = F.ceil(
        greatest(F.count("*") / block_sets, F.sum("size") / SHINGLES_PER_BLOCK)
    )
    hot_anchors = (
        sets.groupBy("anchor").agg(num_parts.alias("parts")).where(col("parts") > 1)
    )
    block_id = xxhash64("anchor", pmod(xxhash64("doc_id"), coalesce("parts", lit(1))))
    blocks = (
        sets.join(broadcast_if_small(hot_anchors), "anchor", "left")
        .groupBy(block_id.alias("block"))
        .agg(
            F.min("size").alias("smallest"),
            F.max(col("size") - deduction).alias("largest"),
            F.sum("size").alias("weight"),
            collect_list(struct("doc_id", "size", "copies", "shared", *prefixes)).alias(
                "members"
            ),
        )
    )
    return blocks.withColumns(
        {name: array_distinct(flatten(f"members.{name}")) for name in prefixes}
    )


def _generate_candidates(
    blocks: DataFrame, similarity: Fraction, prefixes: list[str], block_sets: int = 1
) -> DataFrame:
    """Return the `left` and `right` members of block pairs that pass every filter. `right` is null for self-pairs.

    Blocks well below `block_sets` sets and SHINGLES_PER_BLOCK shingles are batched into one `left` of about that
    size, so that a heavy block is shuffled and deserialized once per batch rather than once per pair.
    """

    def join_block_payload(pairs: DataFrame, side: str, payload: Column) -> DataFrame:
        tile_col = f"{side}_tile"
        payloads = blocks.select(col("block").alias(side), payload).join(
            tile_counts[side], side, "left"
        )
        return pairs.join(
            payloads.withColumn(tile_col, _explode_tiles("tiles")).drop("tiles"),
            [side, tile_col],
        )

    fill_ratio = greatest(
        F.size("members") / block_sets, col("weight") / SHINGLES_PER_BLOCK
    )
    pairs = store(
        _find_block_pairs(
            blocks.withColumn("fill", fill_ratio), similarity, prefixes[0]
        )
    )
    # To limit skew, replicate a block that appears in many pairs to one task per tile.
    max_share = lit(1 / TILE_BLOCKS)
    tile_counts = {
        "light": _count_tiles(pairs, "light", max_share),
        "heavy": _count_tiles(pairs, "heavy", least("fill", max_share)),
    }
    for side, other_side in (("light", "heavy"), ("heavy", "light")):
        pairs = pairs.join(tile_counts[side], side, "left").withColumn(
            f"{side}_tile", _assign_tile(other_side, "tiles")
        )
        pairs = pairs.drop("tiles")

    # Join the lighter block first, because its payload is shuffled again for every pair it appears in.
    other_prefixes = struct(*prefixes[1:])
    filtered = join_block_payload(
        join_block_payload(pairs, "light", other_prefixes.alias("left")),
        "heavy",
        other_prefixes.alias("right"),
    )
    for name in prefixes[1:]:
        filtered = filtered.where(arrays_overlap(f"left.{name}", f"right.{name}"))
    members = col("members")
    unbatched_key = when(col("fill") >= max_share, col("light"))
    light_blocks = join_block_payload(
        filtered.drop("left", "right"), "light", members.alias("left")
    ).repartition("heavy", "heavy_tile")
    batched = light_blocks.groupBy("heavy", "heavy_tile", unbatched_key).agg(
        flatten(collect_list("left")).alias("left")
    )
    cross_pairs = join_block_payload(batched, "heavy", members.alias("right")).select(
        "left", "right"
    )
    self_pairs = blocks.where(F.size(members) > 1).select(members.alias("left"))
    return cross_pairs.unionByName(self_pairs, allowMissingColumns=True)


def _count_tiles(pairs: DataFrame, side: str, share: Column) -> DataFrame:
    """Count the `tiles` for each block on `side` that needs more than one. Each pair occupies `share` of a tile."""
    return broadcast_if_small(
        store(
            pairs.groupBy(side)
            .agg(F.ceil(F.sum(share)).alias("tiles"))
            .where("tiles > 1")
        )
    )


def _find_block_pairs(
    blocks: DataFrame, similarity: Fraction, prefix: str
) -> DataFrame:
    """Return the `light, heavy` block pairs that share a shingle in `prefix` and pass the size filter.

    `fill` is the fill ratio of the light block.
    """
    index = blocks.select(
        "block",
        "smallest",
        "largest",
        "weight",
        "fill",
        explode(prefix).alias("shingle"),
    )
    shingle_stats = index.groupBy("shingle").agg(
        F.count("*").alias("holders"), bit_xor("block").alias("digest")
    )
    # Shingles that occur in exactly the same blocks produce the same pairs, so keep only one as a join key.
    join_keys = (
        shingle_stats.where("holders > 1")
        .groupBy("holders", "digest")
        .agg(F.min("shingle").alias("shingle"))
    )
    tiled = index.join(join_keys, "shingle").withColumn(
        "tiles", F.ceil(col("holders") / TILE_BLOCKS)
    )
    rows = tiled.withColumns(
        {"row": _assign_tile("block", "tiles"), "column": _explode_tiles("tiles")}
    )
    columns = tiled.withColumns(
        {"column": _assign_tile("block", "tiles"), "row": _explode_tiles("tiles")}
    )
    is_candidate = (
        (struct("a.weight", "a.block") < struct("b.weight", "b.block"))
        & (
            col("a.largest") * similarity.denominator
            >= col("b.smallest") * similarity.numerator
        )
        & (
            col("b.largest") * similarity.denominator
            >= col("a.smallest") * similarity.numerator
        )
    )
    pairs = (
        rows.alias("a")
        .join(columns.alias("b"), ["shingle", "row", "column"])
        .where(is_candidate)
    )
    return pairs.select(
        col("a.block").alias("light"), col("b.block").alias("heavy"), "a.fill"
    ).distinct()


def _assign_tile(block_col: str, tile_count_col: str) -> Column:
    return pmod(block_col, coalesce(tile_count_col, lit(1)))


def _explode_tiles(tile_count_col: str) -> Column:
    return explode(sequence(lit(0), coalesce(tile_count_col, lit(1)) - 1))


def _verify(
    candidates: DataFrame, similarity: Fraction, prefixes: list[str]
) -> DataFrame:
    """Verify each block pair, emitting `doc_id`, `root` (minimum id reachable in the pair) and `links` per linked set."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            results = []
            for left, right in zip(batch["left"], batch["right"]):
                sides = left.values, right.values if right.is_valid else left.values
                adjacency = _find_similar_pairs(*sides, similarity, prefixes)
                ids, copies = (
                    [side.field(name).to_numpy() for side in sides]
                    for name in ("doc_id", "copies")
                )
                roots = _propagate_min_ids(adjacency, *ids)
                if right.is_valid:
                    results.append([ids[1], roots[1], copies[0] @ adjacency])
                else:
                    np.fill_diagonal(adjacency, False)
                results.append([ids[0], roots[0], adjacency @ copies[1]])
            rows = np.concatenate(results, axis=1)
            yield dict(zip(["doc_id", "root", "links"], rows[:, rows[2] > 0]))

    return map_partitions(
        candidates, verify_partition, "doc_id long, root long, links long"
    )


def _find_similar_pairs(
    left: pa.StructArray,
    right: pa.StructArray,
    similarity: Fraction,
    prefixes: list[str],
) -> np.ndarray:
    """Return a boolean match matrix for the sets of two blocks, comparing only pairs that pass every prefix filter."""
    matches = np.ones((len(left), len(right)), bool)
    for name in prefixes:
        left_matrix, right_matrix = _build_incidence_matrices(
            left.field(name), right.field(name)
        )
        matches &= (
            left_matrix.astype(np.float32) @ right_matrix.T.astype(np.float32) > 0
        )
        if not matches.any():
            return matches
    left_matrix, right_matrix = map(
        _pack_bit_rows,
        _build_incidence_matrices(left.field("shared"), right.field("shared")),
    )
    left_sizes = left.field("size").to_numpy()
    right_sizes = right.field("size").to_numpy()
    for row in np.flatnonzero(matches.any(axis=1)):
        columns = np.flatnonzero(matches[row])
        intersection = np.bitwise_count(right_matrix[columns] & left_matrix[row]).sum(
            axis=1, dtype=np.int64
        )
        union = left_sizes[row] + right_sizes[columns] - intersection
        matches[row, columns] = (
            intersection * similarity.denominator >= union * similarity.numerator
        )
    return matches


def _build_incidence_matrices(*sides: pa.ListArray) -> list[np.ndarray]:
    """Build a list-by-shingle incidence matrix for each side, restricted to shingles that occur on both sides."""
    values = [side.flatten().to_numpy() for side in sides]
    codes, distinct = pd.factorize(np.concatenate(values))
    codes = np.split(codes, [len(values[0])])
    is_shared = np.logical_and(
        *(np.bincount(side_codes, minlength=len(distinct)) for side_codes in codes)
    )
    code_to_column = np.cumsum(is_shared) - 1
    matrices = []
    for side, side_codes in zip(sides, codes):
        rows = np.repeat(np.arange(len(side)), np.diff(side.offsets.to_numpy()))
        mask = is_shared[side_codes]
        matrices.append(np.zeros((len(side), code_to_column[-1] + 1), bool))
        matrices[-1][rows[mask], code_to_column[side_codes[mask]]] = True
    return matrices


def _pack_bit_rows(matrix: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean matrix into 64-bit words."""
    words = np.zeros((len(matrix), ceil(matrix.shape[1] / 64)), np.uint64)
    words.view(np.uint8)[:, : ceil(matrix.shape[1] / 8)] = np.packbits(matrix, axis=1)
    return words


def _propagate_min_ids(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum id along the links between two blocks until convergence."""
    rows, columns = np.nonzero(adjacency)
    left, right = left.copy(), right.copy()
    while (left[rows] != right[columns]).any():
        np.minimum.at(left, rows, right[columns])
        np.minimum.at(right, columns, left[rows])
    return left, right


def _label(sets: DataFrame, distinct: DataFrame, links: DataFrame) -> DataFrame:
    components = store(
        connected_components(
            links.select(col("doc_id").alias("a"), col("root").alias("b"))
        )
    )
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    labels = join_by_group(components, component_ids, "component").select(
        col("node").alias("doc_id"), "component_id"
    )
    degrees = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    labeled_sets = (
        distinct.join(labels, "doc_id", "left")
        .join(degrees, "doc_id", "left")
        .select(
            "digest",
            coalesce("component_id", "doc_id").alias("component_id"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
    )
    return join_by_group(sets, labeled_sets, "digest").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
