"""Tests for graph algorithms on worst-case topologies: long chains, hubs and cycles."""

import random
from itertools import pairwise

import numpy as np
import pytest

from footfall.operators.graphs import connected_components, propagate, shortest_depths
from footfall.operators.visitors import stitch_cookies


def compute_expected_depths(edges, sources):
    depths, frontier = dict.fromkeys(sources, 0), set(sources)
    while frontier:
        reached = {dst: depths[src] + 1 for src, dst in edges if src in frontier}
        frontier = reached.keys() - depths.keys()
        depths = reached | depths
    return depths


def test_connected_components_on_chain_star_and_cycle(frame):
    chain = range(300)
    star = range(1000, 1100)
    cycle = [-3, -1, -2]
    edges = [
        *pairwise(chain),
        *[(star[-1], leaf) for leaf in star],
        *pairwise(cycle * 2),
    ]
    members = {}
    for node, component in connected_components(
        frame("src long, dst long", edges)
    ).collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        sorted(cycle),
        list(chain),
        list(star),
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_shortest_depths_on_long_chain_with_shortcuts(frame):
    rng = random.Random(4)
    edges = [*pairwise(range(200)), (250, 251), (251, 250), (250, 100)]
    edges += [
        (src, src + rng.choice([-30, 9])) for src in rng.sample(range(30, 190), 8)
    ]
    nodes_df = frame(
        "node int, is_source boolean", [(node, node in (0, 3)) for node in range(260)]
    )
    result_df = shortest_depths(nodes_df, frame("src int, dst int", edges))
    assert dict(result_df.collect()) == compute_expected_depths(edges, [0, 3])


def test_propagate_matches_repeated_matrix_multiplication(frame):
    weights = np.random.default_rng(0).random((5, 5)) / 4
    edges = [(src, dst, weights[src, dst]) for src in range(5) for dst in range(5)]
    expected = np.eye(5)[0]
    for _ in range(7):
        expected = expected @ weights + np.eye(5)[1] / 2
    result_df = propagate(
        frame("src int, dst int, weight double", edges),
        start=frame("node int, value double", [(0, 1.0)]),
        inflow=frame("node int, value double", [(1, 0.5)]),
        iterations=7,
    )
    assert dict(result_df.collect()) == pytest.approx(dict(enumerate(expected)))


def test_stitch_cookies_links_by_account_without_id_collisions(frame):
    links = [
        (5, 1),
        (4, 1),
        (4, 2),
        (3, 2),
        (3, 2),
        (1, None),
        (2, None),
        (2, 5),
        (None, 5),
    ]
    stitched_df = stitch_cookies(frame("cookie_id bigint, account_id bigint", links))
    linked_rows = [(cookie, 3, 3, 2) for cookie in (3, 4, 5)]
    assert sorted(stitched_df.collect()) == [(1, 1, 1, 0), (2, 2, 1, 1), *linked_rows]
