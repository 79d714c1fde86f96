"""Multi-source shortest paths, in hops, over a directed graph partitioned into blocks.

Breadth-first search costs one Spark job per hop, which is too slow on long paths. Instead, each
task searches a whole block to any depth, and only the distances that cross into other blocks are
shuffled. Iterations repeat until convergence, so the partitioning affects performance but never
the result: keep the number of edges per block bounded, with as many paths as possible inside a
single block. Each iteration shuffles and writes only the blocks that have pending updates.
"""

import heapq
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.operators.constraints import union_all
from shelfstar.operators.joins import join_lookup
from shelfstar.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LABELS_SCHEMA = "block long, id long, depth int, pending boolean"
_COMPACTION_INTERVAL = 16


def compute_hop_distances(nodes: DataFrame) -> DataFrame:
    """Return the ``depth`` of every reachable ``node``, in hops from the nearest start node.

    ``nodes`` has one row per ``node`` with its integer ``block``, an ``is_start`` flag and the
    array of ``targets`` it links to. Targets that are not in ``nodes`` are ignored.
    """
    block = F.col("block").cast("long")
    node_id = F.monotonically_increasing_id().alias("id")
    indexed_nodes = materialize(
        nodes.select("node", "targets", "is_start", block, node_id)
    )
    links = indexed_nodes.select("block", "id", F.explode("targets").alias("node"))
    target_lookup = indexed_nodes.select("node", "block", "id").toDF(
        "node", "target_block", "target"
    )
    resolved_links = join_lookup(
        links, target_lookup, ["node"], spread_by=["id"], how="inner"
    )
    edges = materialize(resolved_links.drop("node"))

    start_labels = indexed_nodes.where("is_start").select(
        "block", "id", F.lit(0), F.lit(True)
    )
    label_dfs = [start_labels.toDF("block", "id", "depth", "pending")]
    while not (frontier := label_dfs[-1].where("pending")).isEmpty():
        expanded = union_all(label_dfs).where("NOT pending")
        # A node stays pending only if its new depth is strictly less than any it has propagated.
        labels = materialize(
            _keep_min_depth(_filter_to_blocks(frontier, expanded).union(frontier))
        )
        active_edges = _filter_to_blocks(labels.where("pending"), edges)
        cogrouped = labels.groupBy("block").cogroup(active_edges.groupBy("block"))
        if len(label_dfs) > _COMPACTION_INTERVAL:
            label_dfs = [materialize(_keep_min_depth(expanded))]
        label_dfs.append(
            materialize(cogrouped.applyInArrow(_search_block, _LABELS_SCHEMA))
        )
    depths = union_all(label_dfs).groupBy("id").agg(F.min("depth").alias("depth"))
    return indexed_nodes.join(depths, "id").select("node", "depth")


def _keep_min_depth(labels: DataFrame) -> DataFrame:
    min_labels = labels.groupBy("block", "id").agg(
        F.min(F.struct("depth", "pending")).alias("best")
    )
    return min_labels.select("block", "id", "best.*")


def _filter_to_blocks(frontier: DataFrame, df: DataFrame) -> DataFrame:
    blocks = materialize(frontier.select("block").distinct())
    return join_lookup(df, blocks, ["block"], spread_by=["id"], how="left_semi")


def _search_block(labels: pa.Table, edges: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm from pending nodes. Nodes reached in other blocks become pending."""
    current_block, edges = labels["block"][0].as_py(), edges.sort_by("id")
    sources, target_blocks, targets = (
        edges[name].to_numpy() for name in ("id", "target_block", "target")
    )
    depths = dict(
        zip(labels["id"].to_pylist(), labels["depth"].to_pylist(), strict=True)
    )
    pending = labels["id"].filter(labels["pending"]).to_pylist()
    queue = sorted((depths[node], node) for node in pending)
    updated_nodes = {node: current_block for _, node in queue}
    while queue:
        depth, node = heapq.heappop(queue)
        if depth > depths[node]:
            continue
        out_edges = slice(*sources.searchsorted([node, node + 1]))
        for block, target in zip(
            target_blocks[out_edges].tolist(), targets[out_edges].tolist(), strict=True
        ):
            if depth + 1 < depths.get(target, sys.maxsize):
                depths[target], updated_nodes[target] = depth + 1, block
                if block == current_block:
                    heapq.heappush(queue, (depth + 1, target))
    node_blocks = np.fromiter(updated_nodes.values(), np.int64)
    return pa.table(
        {
            "block": node_blocks,
            "id": np.fromiter(updated_nodes, np.int64),
            "depth": np.fromiter(map(depths.get, updated_nodes), np.int32),
            "pending": node_blocks != current_block,
        }
    )
