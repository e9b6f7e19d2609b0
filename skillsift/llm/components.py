"""Connected components of the near-duplicate graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from skillsift.llm.arrays import hash_uint64
from skillsift.llm.runtime import checkpoint_and_cleanup, ship_package


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``.

    ``edges`` should be materialised, with columns ``a`` and ``b``. Each iteration hash-partitions
    by edge rather than by node, giving balanced groups of about ``edges_per_task``. Every node is
    then contracted into the node with the lowest random priority that it connects to in any group.
    This shrinks any graph by a constant factor, and an iteration with one group removes all edges.
    """
    ship_package(edges.sparkSession)
    contractions = []
    while True:
        n_groups = max(1, -(-edges.count() // edges_per_task))
        candidates = _contract_partitions(edges, n_groups, seed=len(contractions))
        if n_groups == 1:
            break
        representative = min_by("component", "priority").alias("component")
        mapping = checkpoint_and_cleanup(candidates.groupBy("node").agg(representative))
        contractions.append(mapping)
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        canonical = relabelled.select(
            least("new_a", "new_b"), greatest("new_a", "new_b")
        )
        edges = checkpoint_and_cleanup(
            canonical.toDF("a", "b").filter(col("a") != col("b")).distinct()
        )

    labels = checkpoint_and_cleanup(candidates.drop("priority"))
    for contraction in reversed(contractions):
        joined = contraction.join(
            labels.toDF("component", "final"), "component", "left"
        )
        component = coalesce("final", "component").alias("component")
        labels = checkpoint_and_cleanup(joined.select("node", component))
    return labels


def find_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a graph to at most one edge per node, preserving connectivity. Runs within a task."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[
        find_component_roots(len(nodes), endpoints[: len(src)], endpoints[len(src) :])
    ]
    return nodes[nodes != roots], roots[nodes != roots]


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each zero-based node index to the lowest index in its component. Runs within a task."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _contract_partitions(edges: DataFrame, n_groups: int, seed: int) -> DataFrame:
    def contract(group: pa.Table) -> pa.Table:
        nodes = np.concatenate([group["a"].to_numpy(), group["b"].to_numpy()])
        priorities = hash_uint64(
            hash_uint64(nodes.view(np.uint64)) + np.uint64(seed)
        ).view(np.int64)
        priorities, first_indices, endpoints = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        roots = find_component_roots(len(first_indices), *np.split(endpoints, 2))
        nodes = nodes[first_indices]
        return pa.table(
            {"node": nodes, "component": nodes[roots], "priority": priorities[roots]}
        )

    group_key = pmod(xxhash64("a", "b", lit(seed)), lit(n_groups)).alias("group")
    grouped_edges = edges.select("a", "b", group_key).groupBy("group")
    return grouped_edges.applyInArrow(
        contract, "node long, component long, priority long"
    )
