"""Connected components by randomised contraction.

The method follows Boegeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). The graph shrinks by a constant factor per iteration regardless of its topology, so
even a long chain needs only a logarithmic number of iterations.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from airshed.operators.relational import join_lookup
from airshed.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of `edges` (`one`, `other`; any orderable type) with their `component`.

    The label is an arbitrary member of the component. A `node` with no edge to another is omitted.
    """
    merge_maps = []
    edges = _deduplicate_edges(edges)
    for seed in count():
        merge_maps.append(_assign_merge_targets(edges, seed))
        for endpoint in ("one", "other"):
            relabelled = join_lookup(
                edges.withColumnRenamed(endpoint, "node"), merge_maps[-1], ["node"]
            )
            edges = relabelled.drop("node").withColumnRenamed("component", endpoint)
        edges = _deduplicate_edges(edges)
        if edges.isEmpty():
            break

    # Propagate labels in reverse, so each join is only as large as the graph in that iteration.
    labels = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        labels = join_lookup(merge_map, final_labels, ["component"], "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate undirected edges, and materialize the result."""
    endpoints = [
        least("one", "other").alias("one"),
        greatest("one", "other").alias("other"),
    ]
    return materialize(
        edges.filter("one != other").select(*endpoints).distinct(), "edges"
    )


def _assign_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Materialize a mapping from `node` to `component`; nodes with the same target are merged.

    Nodes are ranked randomly. Each node's target is the lower-ranked of its minimum-rank neighbour
    and that neighbour's own minimum-rank neighbour. The two-hop lookahead contracts a star of any
    size in one iteration.
    """

    def rank_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("id")
        )

    symmetric_edges = edges.toDF("node", "neighbour").union(
        edges.select("other", "one")
    )
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.min(rank_key("neighbour"))["id"].alias("pick")
    )
    merge_target = least(rank_key("pick"), rank_key("second_pick"))["id"].alias(
        "component"
    )
    two_hops = join_lookup(
        min_neighbours, min_neighbours.toDF("pick", "second_pick"), ["pick"]
    )
    return materialize(two_hops.select("node", merge_target), "merges")
