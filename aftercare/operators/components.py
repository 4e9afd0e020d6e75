"""Connected components by iterative graph contraction.

Each iteration partitions the edges into blocks of bounded size, merges the nodes that are connected
within a block, and relabels the edges accordingly. A community that fits in one block converges in
one iteration. A larger one is split across several blocks; merged nodes take the id of a random
representative, which shrinks the community by a constant factor per iteration until it fits.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.operators.skew import shuffle_partitions
from aftercare.sources.workspace import materialize

BLOCK_EDGES = 500_000


def connected_components(
    edges: DataFrame, community_col: str, edges_per_block: int = BLOCK_EDGES
) -> DataFrame:
    """Return each ``node`` with an edge to another node, and its ``component`` (a representative node id).

    Args:
        edges: Undirected edges between the long ids ``a`` and ``b``.
        community_col: A column with the same value on all edges of a component. Used to co-locate
            potentially connected edges in the same block.
        edges_per_block: Approximate maximum number of edges that a task holds in memory.
    """
    edges = materialize(
        edges.filter("a != b").select(
            F.xxhash64(community_col).alias("community"), "a", "b"
        )
    )
    mappings = []
    for iteration in count():
        edge_count = edges.count()
        if edge_count == 0:
            break
        mapping = materialize(
            _merge_in_blocks(
                _deal(edges, edge_count, edges_per_block, iteration), iteration
            )
        )
        mappings.append(mapping)
        edges = materialize(_relabel_edges(edges, mapping))

    if not mappings:
        return edges.selectExpr("a AS node", "a AS component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        joined = mapping.join(final_labels, "component", "left")
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _deal(
    edges: DataFrame, edge_count: int, edges_per_block: int, iteration: int
) -> DataFrame:
    """Assign each edge a ``bucket`` by community, and a ``piece`` that splits oversized buckets."""
    num_buckets = max(
        math.ceil(2 * edge_count / edges_per_block), shuffle_partitions(edges)
    )
    bucketed = edges.withColumn("bucket", F.pmod("community", F.lit(num_buckets)))
    # The map stays small: one entry per oversized bucket, so at most one per full block of edges.
    oversized = (
        bucketed.groupBy("bucket")
        .agg(F.ceil(F.count("*") / edges_per_block).alias("pieces"))
        .filter("pieces > 1")
    )
    split_counts = oversized.selectExpr(
        "map_from_entries(collect_list(struct(bucket, pieces)))"
    ).scalar()
    split_id = F.pmod(
        F.xxhash64("a", "b", F.lit(iteration)), F.try_element_at(split_counts, "bucket")
    )
    return bucketed.withColumn("piece", F.coalesce(split_id, F.lit(0)))


def _merge_in_blocks(edges: DataFrame, iteration: int) -> DataFrame:
    # Nested so that it is serialized with the task and executors don't need this package installed.
    def merge_block(block: pa.Table) -> pa.Table:
        endpoints = np.concatenate([block["a"], block["b"]])
        priorities = np.concatenate([block["a_lot"], block["b_lot"]])
        nodes, first_index, inverse = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        by_priority = np.argsort(priorities[first_index], kind="stable")
        nodes = nodes[by_priority]
        priorities = priorities[first_index][by_priority]
        left, right = np.argsort(by_priority)[inverse].reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.table(
            {"node": nodes, "component": nodes[root], "lot": priorities[root]}
        )

    priority_cols = [
        F.xxhash64(endpoint, F.lit(iteration)).alias(f"{endpoint}_lot")
        for endpoint in "ab"
    ]
    return (
        edges.select("bucket", "piece", "a", "b", *priority_cols)
        .groupBy("bucket", "piece")
        .applyInArrow(merge_block, "node long, component long, lot long")
        .groupBy("node")
        .agg(F.min_by("component", "lot").alias("component"))
    )


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = edges.join(
            mapping.selectExpr(f"node AS {endpoint}", f"component AS new_{endpoint}"),
            endpoint,
        )
    return (
        edges.filter("new_a != new_b")
        .selectExpr(
            "community", "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        .distinct()
    )
