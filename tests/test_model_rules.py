"""Tests that models avoid data leakage and handle sparse or imbalanced data."""

import datetime
import math

import numpy as np
import pytest

from footfall.functions.times import DAY
from footfall.models.recommendations import recommend_products
from footfall.models.segments import ENGAGEMENT_METRICS, segment_clients
from footfall.models.session_gap import (
    BinStats,
    GaussianMixture,
    find_gap_threshold,
    fit_mixture,
    fit_gap_model,
)
from footfall.models.url_templates import infer_path_templates
from footfall.sources.hits import read_access_hits
from footfall.sources.tables import read_table
from tests.made_up import HIT_SCHEMA, moment


@pytest.fixture
def hits(spark, medium_data):
    return read_access_hits(spark, medium_data)


def test_recommendations_prefer_same_category_and_are_not_padded(frame):
    visits = {
        1: ["/c/rugs", "/p/rug-1"],
        2: ["/c/rugs", "/p/rug-1", "/p/rug-2", "/c/lamps", "/p/lamp-1", "/p/lamp-2"],
        3: ["/c/rugs", "/p/rug-2", "/c/lamps", "/p/lamp-1?x", "/p/lamp-1/reviews"],
        4: ["/c/lamps", "/p/"],
    }
    rows = [
        (cookie, moment(n), path)
        for cookie, paths in visits.items()
        for n, path in enumerate(paths)
    ]
    rows.append((1, moment(DAY), "/p/after-the-cutoff"))
    beacons_df = frame("cookie_id bigint, received_at timestamp, page_url string", rows)
    assert sorted(
        recommend_products(beacons_df, datetime.date(1970, 1, 2)).collect()
    ) == [
        *[(1, 1, "/p/rug-2"), (1, 2, "/p/lamp-1"), (1, 3, "/p/lamp-2")],
        *[(3, 1, "/p/rug-1"), (3, 2, "/p/lamp-2")],
    ]


@pytest.mark.parametrize("sizes", [[3, 3, 3], [9, 1, 1, 9]])
def test_clients_with_identical_metrics_share_segment(frame, sizes):
    clients_df = frame(
        ", ".join(f"{name} bigint" for name in ENGAGEMENT_METRICS),
        [(1, n, 0, n) for n in sizes],
    )
    segments = {
        (row.hits, row.segment) for row in segment_clients(clients_df).collect()
    }
    assert segments == {(size, rank) for rank, size in enumerate(sorted(set(sizes)))}


def test_fit_mixture_recovers_known_parameters():
    rng = np.random.default_rng(0)
    values = np.concatenate([rng.normal(9, 1, 400), rng.normal(2, 0.1, 1600)])
    mixture = fit_mixture(BinStats(np.ones(2000), values, np.zeros(2000)))
    assert np.concatenate(mixture) == pytest.approx([0.8, 0.2, 2, 9, 0.5, 1], abs=0.1)


def test_gap_threshold_is_first_second_where_long_gap_component_dominates():
    means, stddevs = np.array([2.0, 10.0]), np.ones(2)
    assert find_gap_threshold(
        GaussianMixture(np.full(2, 0.5), means, stddevs)
    ) == math.ceil(math.exp(6))
    assert (
        find_gap_threshold(
            GaussianMixture(np.array([0.999, 0.001]), means, stddevs * 9)
        )
        is None
    )


def test_gap_model_returns_nulls_when_all_gaps_are_equal(frame):
    evenly_spaced_df = frame(
        HIT_SCHEMA, [("a", second * 10**6, second, "/") for second in (0, 0, 5, 10)]
    )
    assert fit_gap_model(evenly_spaced_df).collect() == [(2, *[None] * 6)]


def test_rare_urls_do_not_collapse_section_into_template(frame):
    urls = ["/cart"] * 200 + [f"/typo-{letter}" for letter in "abcdefghijklmnop"]
    urls += [f"http://h/order/{n}/" for n in range(3)] + [
        "/api/v2/x",
        "/a.b.js",
        "",
        None,
    ]
    result_df = infer_path_templates(frame("url string", [(url,) for url in urls]))
    templates = {
        row.path: row.template
        for row in result_df.collect()
        if row.path != row.template
    }
    assert templates == {
        "/a.b.js": "/*.js",
        **{f"/order/{n}/": "/order/{id}/" for n in range(3)},
    }
