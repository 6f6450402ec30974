"""Graph algorithms implemented as iterative joins and aggregations.

Neighbours are aggregated rather than collected into lists, and the edges of a high-degree node are
joined across many tasks. Intermediate results are checkpointed to scratch tables for recovery from
executor loss. These tables are dropped once the result is materialized.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.shuffles import skew_join
from footfall.storage.scratch import (
    distilled,
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# Iterations between checkpoints. They run as one query and reuse one shuffle of the edges.
CHECKPOINT_INTERVAL = 5


def _outgoing_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the outgoing edges of ``nodes``, joined with the columns of their source node."""
    return skew_join(edges, nodes.withColumnRenamed("node", "src"), ["src"], "inner")


@distilled
def propagate(
    edges: DataFrame, start: DataFrame, inflow: DataFrame, iterations: int
) -> DataFrame:
    """Iterate ``value(dst) = inflow(dst) + sum(value(src) * weight)``, starting from ``start``.

    ``edges`` has ``src``, ``dst`` and ``weight``. The other inputs and the result have ``node`` and
    ``value``; a missing node has the value 0.
    """
    values = start
    message_cols = [
        F.col("dst").alias("node"),
        (F.col("value") * F.col("weight")).alias("value"),
    ]
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            values = materialize(values)
        messages = _outgoing_edges(edges, values).select(*message_cols)
        values = (
            messages.unionByName(inflow)
            .groupBy("node")
            .agg(F.sum("value").alias("value"))
        )
    return materialize(values)


@distilled
def shortest_depths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the minimum ``depth`` of each ``node`` reachable from an ``is_source`` node.

    The graph shrinks between passes: edges into finalized nodes are pruned, and path compression
    halves linear chains. A million-page chain, such as a crawler's, takes about twenty passes.
    """
    self_loops = nodes.selectExpr("node as src", "node as dst", "0 as hops")
    edges = edges.selectExpr("src", "dst", "1 as hops")
    depths = nodes.filter("is_source").selectExpr("node", "0 as depth")
    min_depth = F.min(F.col("depth") + F.col("hops"))
    prev_depth = F.min(F.when(F.col("hops") == 0, F.col("depth")))
    for num_passes in count(1):
        edges_with_loops = edges.union(self_loops)
        for _ in range(CHECKPOINT_INTERVAL):
            depths = (
                _outgoing_edges(edges_with_loops, depths)
                .groupBy(F.col("dst").alias("node"))
                .agg(
                    min_depth.alias("depth"),
                    (~min_depth.eqNullSafe(prev_depth)).alias("improved"),
                )
            )
        depths, improved_count = materialize_with_metric(depths, F.count_if("improved"))
        if not improved_count:
            return materialize(depths.drop("improved"))
        finalized = depths.filter(F.col("depth") <= num_passes * CHECKPOINT_INTERVAL)
        active_edges = edges.join(
            finalized.selectExpr("node as dst"), "dst", "left_anti"
        )
        edges = materialize(_compress_chains(active_edges))


def _compress_chains(edges: DataFrame) -> DataFrame:
    """Rewire the outgoing edges of each node with in-degree 1 to start at its predecessor."""
    single_predecessors = (
        edges.groupBy("dst")
        .agg(
            F.count("*").alias("ways"),
            F.min("src").alias("origin"),
            F.min("hops").alias("lead"),
        )
        .filter(F.col("ways") == 1)
        .withColumnRenamed("dst", "src")
    )
    return (
        skew_join(edges, single_predecessors, ["src"])
        .groupBy(F.coalesce("origin", "src").alias("src"), "dst")
        .agg(F.min(F.col("hops") + F.coalesce("lead", F.lit(0))).alias("hops"))
        .filter(F.col("src") != F.col("dst"))
    )


@distilled
def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` that has an edge (``src``, ``dst``) to another node.

    A component is identified by one of its node ids. Each pass contracts every node into the
    minimum of its neighbourhood, removing a constant fraction of the nodes, so chains of any length
    take a logarithmic number of progressively cheaper passes (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). The first passes order nodes by id, which
    collapses star graphs immediately. Later passes each use a new hash seed, which avoids the worst
    case regardless of how a chain is numbered.
    """
    leader_maps = []
    edges, edge_count = materialize_with_count(_to_undirected(edges))
    while edge_count:
        leaders = materialize(
            _select_leaders(
                edges, seed=len(leader_maps) if len(leader_maps) > 1 else None
            )
        )
        leader_maps.append(leaders)
        contracted_edges = (
            edges.join(leaders.selectExpr("node as src", "leader as src_leader"), "src")
            .join(leaders.selectExpr("node as dst", "leader as dst_leader"), "dst")
            .selectExpr("src_leader as src", "dst_leader as dst")
        )
        edges, edge_count = materialize_with_count(_to_undirected(contracted_edges))

    components = edges.selectExpr("src as node", "dst as component").limit(0)
    for leaders in reversed(leader_maps):
        leader_components = components.withColumnRenamed("node", "leader")
        components = leaders.join(leader_components, "leader", "left").select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return materialize(components)


def _to_undirected(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("src") != F.col("dst"))
    return non_loops.selectExpr(
        "least(src, dst) as src", "greatest(src, dst) as dst"
    ).distinct()


def _select_leaders(edges: DataFrame, seed: int | None) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        rank = F.lit(0) if seed is None else F.xxhash64(F.lit(seed), endpoint)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("id"))

    min_endpoint = F.least(sort_key("src"), sort_key("dst")).alias("first_end")
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("node"), min_endpoint)
        .groupBy("node")
        .agg(F.min("first_end")["id"].alias("leader"))
    )
