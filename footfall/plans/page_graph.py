"""Graph queries with pages as nodes and observed page transitions as edges."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import sum_or_zero
from footfall.functions.urls import url_path
from footfall.operators.graphs import propagate, shortest_depths
from footfall.operators.shuffles import skew_join
from footfall.operators.trails import count_transitions
from footfall.plans.navigation import read_steps
from footfall.site import HOME_PATH, PURCHASE_PATH
from footfall.storage.scratch import materialize, materialize_with_count

# ID of a synthetic node that does not correspond to any page.
_DANGLING_SINK_NODE = -1


class PageGraph(NamedTuple):
    """Pages with numeric node IDs and the transitions between them.

    ``pages`` has ``node``, ``url``, ``visits`` and ``leaving`` (the outgoing transition count).
    ``moves`` has ``src``, ``dst`` and ``moves``, plus the source page's ``url``, ``visits`` and
    ``leaving``.
    """

    pages: DataFrame
    moves: DataFrame
    page_count: int


def build_page_graph(steps: DataFrame) -> PageGraph:
    """Build the page graph from session steps. Numeric IDs avoid shuffling URLs when iterating."""
    transition_counts = materialize(count_transitions(steps))
    has_next_page = F.col("next_url").isNotNull()
    pages, page_count = materialize_with_count(
        transition_counts.groupBy("url")
        .agg(
            F.sum("moves").alias("visits"),
            sum_or_zero(F.when(has_next_page, F.col("moves"))).alias("leaving"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    dst_nodes = pages.selectExpr("url as next_url", "node as dst")
    with_dst = skew_join(transition_counts, dst_nodes, ["next_url"], "inner").drop(
        "next_url"
    )
    edges = skew_join(
        with_dst, pages.withColumnRenamed("node", "src"), ["url"], "inner"
    )
    return PageGraph(pages, edges, page_count)


def rank_pages(
    graph: PageGraph, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute PageRank weighted by transition count.

    Dangling pages (those with no outgoing edges) distribute their score uniformly over all pages. A
    synthetic sink node tracks their total score: it receives the same contributions they do and
    redistributes them evenly. This avoids a global aggregation in each iteration.
    """
    pages, edges, page_count = graph
    uniform_score = 1 / max(page_count, 1)
    sink_node = F.lit(_DANGLING_SINK_NODE)
    dangling_nodes = pages.filter("leaving = 0").selectExpr("node as dst")
    weight = damping * F.col("moves") / F.col("leaving")
    page_edges = materialize(
        edges.select("src", "dst", weight.alias("weight")).union(
            pages.select(sink_node, "node", F.lit(damping * uniform_score))
        )
    )
    sink_edges = (
        page_edges.join(dangling_nodes, "dst", "left_semi")
        .groupBy("src")
        .agg(sink_node, F.sum("weight"))
    )
    initial_scores = materialize(
        pages.select("node", F.lit(uniform_score).alias("value")).union(
            dangling_nodes.agg(sink_node, F.count("*") * uniform_score)
        )
    )
    teleport_scores = initial_scores.withColumn("value", F.col("value") * (1 - damping))
    scores = propagate(
        page_edges.union(materialize(sink_edges)),
        initial_scores,
        teleport_scores,
        iterations,
    )
    return pages.join(scores, "node").selectExpr("url", "value as score")


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's PageRank score in the navigation graph."""
    return rank_pages(build_page_graph(read_steps(spark, data_dir)))


def compute_conversion_probabilities(
    graph: PageGraph, goal: str = PURCHASE_PATH, max_moves: int = 15
) -> DataFrame:
    """Compute each page's probability of reaching the ``goal`` path within ``max_moves`` steps.

    The Markov chain uses observed transition and exit rates, with the goal as an absorbing state.
    """
    is_goal = url_path("url") == goal
    goal_nodes = materialize(
        graph.pages.filter(is_goal).selectExpr("node", "1d as value")
    )
    reversed_edges = graph.moves.filter(~is_goal).selectExpr(
        "dst as src", "src as dst", "moves / visits as weight"
    )
    probabilities = propagate(
        materialize(reversed_edges), goal_nodes, goal_nodes, max_moves
    )
    return graph.pages.join(probabilities, "node", "left").selectExpr(
        "url", "visits", "coalesce(value, 0) as chance"
    )


def page_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that a visitor on each page goes on to complete a purchase."""
    return compute_conversion_probabilities(
        build_page_graph(read_steps(spark, data_dir))
    )


def compute_click_depths(graph: PageGraph, home_path: str = HOME_PATH) -> DataFrame:
    """Compute the shortest distance from any ``home_path`` page to each page; null if unreachable."""
    nodes = graph.pages.withColumn("is_source", url_path("url") == home_path)
    depths = shortest_depths(nodes, materialize(graph.moves.select("src", "dst")))
    return nodes.join(depths, "node", "left").select("url", "depth")


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's click depth from the home page, to identify hard-to-find pages."""
    return compute_click_depths(build_page_graph(read_steps(spark, data_dir)))
