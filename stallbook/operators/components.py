"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from stallbook.operators.joins import MIN_HOT_ROWS, lookup
from stallbook.session import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list `(a, b)` with a `component` id, which is one of that component's nodes.

    Each iteration merges every node into its lowest-hash neighbour, counting the node itself. The graph shrinks
    by a constant factor per iteration regardless of topology, so a chain of n nodes takes about log n iterations.
    Nodes with only self-loops are excluded.
    """
    contractions = []
    for seed in count():
        canonical_edges = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.filter(col("a") != col("b")).distinct())
        edge_count = edges.count()
        if not edge_count:
            break
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative = F.min(struct(xxhash64("neighbour", lit(seed)), "neighbour"))[
            "neighbour"
        ]
        mapping = _truncate_lineage_if_large(
            neighbours.groupBy("node").agg(representative.alias("component")),
            2 * edge_count,
        )
        contractions.append((mapping, 2 * edge_count))
        for endpoint in ("a", "b"):
            edges = _relabel(edges, endpoint, mapping, edge_count)

    # Later mappings are smaller, so compose them in reverse order to join each large mapping only once.
    labels = contractions.pop()[0] if contractions else edges.toDF("node", "component")
    for mapping, max_nodes in reversed(contractions):
        labels = _truncate_lineage_if_large(
            _relabel(mapping, "component", labels, max_nodes), max_nodes
        )
    return labels


def _relabel(df: DataFrame, column: str, labels: DataFrame, max_rows: int) -> DataFrame:
    joined = lookup(df, labels.toDF(column, "_label"), [column], max_facts=max_rows)
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _truncate_lineage_if_large(labels: DataFrame, max_nodes: int) -> DataFrame:
    """Checkpoint label tables that are large enough to have hot keys.

    A lookup with hot keys scans its table twice, which would otherwise compound across iterations.
    """
    return checkpoint(labels) if max_nodes >= MIN_HOT_ROWS else labels
