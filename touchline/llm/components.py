"""Connected components for graphs with 64-bit node IDs that consist mostly of small, dense clusters."""

import math
import random
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.graph import relabel_nodes, build_undirected_edges

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame,
    stage: Callable,
    edges_per_task: int = EDGES_PER_TASK,
    depth: int = 0,
) -> DataFrame:
    """Assign each `node` in the edge list (`a`, `b`) a `label`: a representative node of its component.

    Each task finds the components within a bounded partition of the edges and labels each by its node with the
    lowest random rank. Every node then takes its lowest-ranked label, and the contracted graph of labels is
    solved recursively. Each contraction is expected to remove at least a quarter of the nodes, and usually
    removes nearly all. `stage` writes each intermediate result to the shared directory.
    """
    edges = stage(edges)
    num_partitions = math.ceil(edges.count() / edges_per_task)
    if not num_partitions:
        return edges.toDF("node", "label").limit(0)
    multiplier = random.Random(depth).getrandbits(63) | 1

    def label_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if edge_arrays := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
            endpoints = np.hstack(edge_arrays)
            ranks, first_idx, inverse_idx = np.unique(
                endpoints * multiplier, return_index=True, return_inverse=True
            )
            nodes = endpoints.ravel()[first_idx]
            roots = _min_reachable_nodes(*inverse_idx.reshape(2, -1), len(ranks))
            yield pa.record_batch(
                {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
            )

    partitioned_edges = edges.repartitionByRange(num_partitions, "a", "b")
    local_roots = stage(
        partitioned_edges.mapInArrow(
            label_local_components, "node bigint, root bigint, rank bigint"
        )
    )
    labels = stage(
        local_roots.groupBy("node").agg(F.min_by("root", "rank").alias("label"))
    )
    contracted = relabel_nodes(
        relabel_nodes(local_roots, labels, "node"), labels, "root"
    ).where("node != root")
    merged_labels = connected_components(
        build_undirected_edges(contracted, "node", "root"),
        stage,
        edges_per_task,
        depth + 1,
    )
    return relabel_nodes(labels, merged_labels).select("node", "label")


def _min_reachable_nodes(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """For nodes 0 to `num_nodes` - 1, return the smallest node reachable over the undirected edges (`src`, `dst`)."""
    parent = np.arange(num_nodes)
    while (is_unmerged := parent[src] != parent[dst]).any():
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent
