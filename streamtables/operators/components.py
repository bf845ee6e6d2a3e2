"""Connected components by randomized contraction.

In each iteration, every node picks the lowest-ranked of itself and its neighbors as its leader,
and edges are remapped to the leaders. Random ranks eliminate a constant fraction of the nodes on
average for any graph, so even a long chain needs only O(log n) progressively smaller iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from streamtables.session import materialize

# Two iterations with the same ranks collapse any star graph; re-ranking would only halve it.
_PASSES_PER_RANKING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges `(a, b)` with its `component`, the smallest reachable node.

    All joins are between materialized tables, so Spark can split a hot node's edges across tasks.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    leader_maps = []
    for i in itertools.count():
        leader_maps.append(
            materialize(_find_leaders(edges, i // _PASSES_PER_RANKING), "leaders")
        )
        edges = materialize(_contract_edges(edges, leader_maps[-1]), "edges")
        if edges.isEmpty():
            break

    labels = leader_maps[-1].toDF("node", "component")
    for leaders in reversed(leader_maps[:-1]):
        joined = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    labels = materialize(labels, "components")
    min_nodes = (
        labels.groupBy("component").agg(F.min("node").alias("least")).hint("rebalance")
    )
    result = labels.join(min_nodes, "component").select(
        "node", col("least").alias("component")
    )
    return materialize(result, "components")


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's leader: the lowest-ranked of the node and its neighbors.

    Seed 0 ranks by node ID, since most input graphs link each group to its first node.
    """

    def rank_node(endpoint: str) -> Column:
        rank = xxhash64(lit(seed), endpoint) if seed else lit(0)
        return struct(rank.alias("rank"), col(endpoint).alias("leader"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_node("a"), rank_node("b")).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["leader"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges.join(leaders.toDF("a", "leader_a"), "a").join(
        leaders.toDF("b", "leader_b"), "b"
    )
    cols = "leader_a", "leader_b"
    cross_edges = joined.filter(col("leader_a") != col("leader_b"))
    return cross_edges.select(
        least(*cols).alias("a"), greatest(*cols).alias("b")
    ).distinct()
