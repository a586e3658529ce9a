"""Distributed connected components for graphs that need not fit on a single machine."""

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import mix64
from shelfwright.operators.joins import lookup_join
from shelfwright.sinks.scratch import Scratch

EDGES_PER_TASK = 500_000


class UnionFind:
    """Union-find over nodes 0 to `size` - 1. `roots` maps each node to the smallest node in its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of nodes."""
        while len(left):
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(
    edges: DataFrame, scratch: Scratch, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its `component`, identified by a member node.

    In each iteration, every task contracts its partition of the edges to a few roots, and roots that
    share a node form the next iteration's edges. Roots are chosen by a reseeded hash, so even a long path
    shrinks by a constant factor per iteration. Range partitioning splits high-degree nodes across tasks.
    """
    edges = scratch.save(edges.select("a", "b"), "links")
    n_edges, levels = edges.count(), []
    for seed in count():
        n_partitions = max(1, ceil(n_edges / edges_per_task))
        partitioned = edges.repartitionByRange(n_partitions, "a", "b")
        roots = scratch.save(
            partitioned.mapInArrow(
                partial(_contract_edges, seed), "node bigint, root bigint"
            ),
            "roots",
        )
        if n_partitions == 1:
            levels.append(roots.toDF("node", "parent"))
            break
        parents = roots.groupBy("node").agg(F.min("root").alias("parent"))
        levels.append(parents)
        root_edges = lookup_join(roots, parents, "node", spread_by="root").where(
            "root != parent"
        )
        edges = scratch.save(
            root_edges.select("root", "parent").toDF("a", "b").distinct(), "links"
        )
        if not (n_edges := edges.count()):
            break
    labels = levels.pop()
    for parents in reversed(levels):
        propagated = lookup_join(
            parents, labels.toDF("parent", "top"), "parent", spread_by="node"
        )
        labels = scratch.save(
            propagated.select("node", F.coalesce("top", "parent").alias("parent")),
            "tops",
        )
    return labels.toDF("node", "component")


def _contract_edges(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints).ravel()
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed))
    _, first_idx, local_ids = np.unique(hashes, return_index=True, return_inverse=True)
    nodes = endpoints[first_idx]
    union_find = UnionFind(len(first_idx))
    union_find.link(local_ids[0::2], local_ids[1::2])
    yield pa.record_batch({"node": nodes, "root": nodes[union_find.roots]})
