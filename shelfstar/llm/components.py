"""Connected components of a graph with 64-bit node ids, by iteratively contracting bounded subgraphs.

Each task runs union-find on its own edges. A node seen by several tasks connects their local
roots, and those edges form the next, much smaller graph. Co-located edges mostly belong to the same
component, so a few iterations suffice. Nodes are re-ranked by hash in every iteration, so even a
chain scattered across partitions converges in a logarithmic number of iterations.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.operators.joins import join_lookup
from shelfstar.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Disjoint sets over ``range(size)``; ``roots[i]`` is the smallest member of i's set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of ``left[i]`` and ``right[i]`` for every i."""
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def label_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the (``source``, ``target``) edges to a representative ``component`` node."""
    mappings = []
    remaining = materialize(edges)
    while num_edges := remaining.count():
        ranks = (
            F.xxhash64(F.lit(len(mappings)), name).alias(f"{name}_rank")
            for name in edges.columns
        )
        ranked_edges = remaining.coalesce(math.ceil(num_edges / links_per_task)).select(
            "*", *ranks
        )
        contract = partial(_contract_subgraph, limit=links_per_task)
        local_roots = materialize(
            ranked_edges.mapInArrow(contract, "node long, root long")
        )
        mappings.append(
            materialize(
                local_roots.groupBy("node").agg(F.min("root").alias("component"))
            )
        )
        root_edges = join_lookup(
            local_roots, mappings[-1], ["node"], spread_by=["root"]
        )
        root_edges = (
            root_edges.where("root != component").select("root", "component").distinct()
        )
        remaining = materialize(
            root_edges.toDF("source", "target").sortWithinPartitions("source")
        )

    labels = mappings.pop() if mappings else remaining.toDF("node", "component")
    for mapping in reversed(mappings):
        next_mapping = labels.toDF("component", "merged_into")
        joined = join_lookup(mapping, next_mapping, ["component"], spread_by=["node"])
        component = F.coalesce("merged_into", "component").alias("component")
        labels = materialize(joined.select("node", component))
    return labels


def _contract_subgraph(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable within its chunk of ``limit`` edges."""
    for chunk in _rebatch(batches, limit):
        source, target, source_rank, target_rank = (
            column.to_numpy() for column in chunk.columns
        )
        nodes, first_indices, inverse = np.unique(
            np.append(source, target), return_index=True, return_inverse=True
        )
        order = np.argsort(
            np.append(source_rank, target_rank)[first_indices], kind="stable"
        )
        union_find = UnionFind(len(nodes))
        union_find.join(*np.argsort(order)[inverse].reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes[order], "root": nodes[order][union_find.roots]}
        )


def _rebatch(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``limit`` rows; the last table may be smaller."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while len(buffer) >= limit:
            yield buffer[:limit]
            buffer = buffer[limit:]
    if buffer:
        yield buffer
