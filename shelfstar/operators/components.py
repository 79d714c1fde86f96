"""Connected components of an edge list, computed by randomized contraction.

Each iteration ranks the nodes by a newly seeded hash and merges every node into the minimum-rank
node among itself and its neighbours. The graph shrinks by a constant factor per iteration on
average, so even a path graph takes a logarithmic number of iterations (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). The neighbours of a high-degree node are only
aggregated, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.operators.joins import join_lookup
from shelfstar.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` with an edge (``source``, ``target``) to another.

    A component is labelled by one of its nodes.
    """
    mappings = []
    remaining_edges = _deduplicate_edges(edges)
    while not remaining_edges.isEmpty():
        mappings.append(
            materialize(_merge_into_neighbours(remaining_edges, seed=len(mappings)))
        )
        for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
            remaining_edges = _relabel(
                remaining_edges, endpoint, mappings[-1], spread_by=other_endpoint
            )
        remaining_edges = _deduplicate_edges(remaining_edges)

    labels = mappings.pop() if mappings else remaining_edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = materialize(_relabel(mapping, "component", labels, spread_by="node"))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, ignoring direction."""
    low = F.least("source", "target")
    high = F.greatest("source", "target")
    canonical_edges = edges.where(low < high).select(
        low.alias("source"), high.alias("target")
    )
    return materialize(canonical_edges.distinct())


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("source", "target")
    ]
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.least(*ranked_endpoints).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    lookup_df = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined_df = join_lookup(df, lookup_df, [column], spread_by=[spread_by])
    return joined_df.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )
