"""Connected components by iterative local contraction.

Each task merges the nodes connected by its local edges. Conflicting root assignments across tasks form a smaller
graph, which is contracted in turn until no edges remain. Choosing roots in a pseudo-random order makes the number of
iterations logarithmic even for long chains (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local
Contractions", 2018).
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from climaloom.plans.lineage import write_scratch_table
from climaloom.plans.shaping import join_summary

# Maximum Arrow batches contracted at a time. Bounds task memory regardless of partition size.
_MAX_BUFFERED_BATCHES = 200


def find_connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return (`node`, `component`) rows for undirected (`node`, `other`) edges. A component's ID is any one member.

    Each task gets about `edges_per_task` edges, since larger tasks produce fewer conflicting root assignments.
    """
    level_labels = []
    for seed in itertools.count():
        edges = write_scratch_table(edges.select("node", "other"))
        n_tasks = math.ceil(edges.count() / edges_per_task)
        if level_labels and not n_tasks:
            break
        # A node gets one candidate root per contraction, not per edge, so even high-degree nodes have few.
        grouped = _contract_edges(edges, max(n_tasks, 1), seed).groupBy("node")
        roots = write_scratch_table(
            grouped.agg(
                F.min("root").alias("component"), collect_set("root").alias("roots")
            )
        )
        level_labels.append(roots.drop("roots"))
        edges = (
            roots.selectExpr("explode(roots) AS node", "component AS other")
            .where("node != other")
            .distinct()
        )

    labels = level_labels.pop()
    for fine_labels in reversed(level_labels):
        coarse_labels = labels.selectExpr("node AS component", "component AS merged")
        merged = join_summary(fine_labels, coarse_labels, ["component"], "left")
        labels = merged.selectExpr("node", "coalesce(merged, component) AS component")
    return labels


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node ID in each node's component, for an in-memory graph with nodes 0..n-1."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root


def _contract_edges(edges: DataFrame, n_tasks: int, seed: int) -> DataFrame:
    """Contract edges within each task and return a (`node`, `root`) row for every local root assignment."""

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(itertools.islice(batches, _MAX_BUFFERED_BATCHES)):
            local_edges = pd.concat(chunk)
            codes, nodes = pd.factorize(
                np.concatenate([local_edges["node"], local_edges["other"]])
            )
            order = np.argsort(
                pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
            )
            src, dst = np.argsort(order)[codes].reshape(2, -1)
            nodes = nodes[order]
            yield pd.DataFrame(
                {
                    "node": nodes,
                    "root": nodes[find_component_roots(len(nodes), src, dst)],
                }
            )

    symmetric_edges = edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    node_type = edges.schema["node"].dataType.simpleString()
    # Unlike a repartition, a rebalance can split a high-degree node's edges across tasks.
    rebalanced = symmetric_edges.hint("rebalance", "node").coalesce(n_tasks)
    return rebalanced.mapInPandas(
        contract_partition, f"node {node_type}, root {node_type}"
    )
