"""Cluster near duplicates into connected components without materializing the full edge list.

Each task immediately reduces the links it finds to a count and a single edge per linked node. Exact
duplicates are collapsed beforehand into one node, weighted by its number of copies.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.tasks import Columns, saved
from footfall.operators.graphs import connected_components
from footfall.operators.shuffles import skew_join


class UnionFind:
    """A vectorized union-find over ``range(size)``; ``roots`` maps each element to its root."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


class LinkAccumulator:
    """Task-local link counts and components for ``nodes``, weighted by their ``copies``."""

    SCHEMA = "node bigint, links bigint, root bigint"

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._links = np.zeros(len(nodes), np.int64)
        self.groups = UnionFind(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the nodes at these indices. Add each link only once across tasks."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        self.groups.join(left, right)

    def columns(self) -> Columns:
        """Return the output columns, with one row per linked node."""
        linked = np.flatnonzero(self._links)
        roots = self._nodes[self.groups.roots[linked]]
        return {
            "node": self._nodes[linked],
            "links": self._links[linked],
            "root": roots,
        }


def with_connected_components(nodes: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id``, the smallest node id in the connected component.

    ``nodes`` must have ``node`` and ``copies`` columns. A node's other copies count as links.
    """
    link_counts = saved(link_counts)
    components = connected_components(
        link_counts.selectExpr("node as src", "root as dst")
    )
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    node_stats = (
        skew_join(components, min_nodes, ["component"], "inner")
        .unionByName(link_counts, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("links").alias("links"), F.min("smallest").alias("smallest"))
    )
    return nodes.join(node_stats, "node", "left").select(
        *nodes.columns,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("smallest", "node").alias("component_id"),
    )
