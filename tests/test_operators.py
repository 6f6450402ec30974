"""Tests that compare the generic operators against brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter

import pytest

from footfall.functions.columns import bucket
from footfall.operators.lookups import (
    lookup_url_sections,
    with_user_agent_families,
    with_network,
)
from footfall.operators.quantiles import exact_percentiles
from footfall.operators.rates import open_sessions, throttle_events, with_trailing_rate
from footfall.operators.sequences import mine_frequent_sequences
from footfall.operators.similarity import find_similar_sets
from footfall.operators.windows import with_running_max, with_running_total
from footfall.sources.tables import SCHEMAS
from tests.compare import collect_rows


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.mark.parametrize(
    ("operator", "fold"), [(with_running_total, sum), (with_running_max, max)]
)
def test_running_aggregates_carry_across_blocks(frame, draw, operator, fold):
    rows = [
        (draw.choice("ab"), draw.randint(-40, 40), draw.randint(-9, 99))
        for _ in range(200)
    ]
    input_df = frame("key string, place int, value bigint", rows)
    block = bucket("place", 7)
    result_df = operator(
        input_df, "so_far", "value", keys=["key"], order=["place"], block=block
    )
    assert collect_rows(result_df) == Counter(
        (
            *row,
            fold(
                v for key, position, v in rows if key == row[0] and position <= row[1]
            ),
        )
        for row in rows
    )


def test_trailing_rate_window_spans_block_boundaries(frame, draw):
    hits_by_second = {
        draw.randrange(3500, 3700) * sign: draw.randrange(1, 5) for sign in [1, -1] * 60
    }
    rates_df = with_trailing_rate(
        frame("epoch_ts bigint, hits bigint", hits_by_second.items()), []
    )
    assert collect_rows(rates_df, "epoch_ts", "rate") == Counter(
        (second, sum(hits_by_second.get(second - lag, 0) for lag in range(60)))
        for second in hits_by_second
    )


def test_percentiles_are_exact(frame, draw):
    values = {
        "spread": [draw.lognormvariate(0, 5) for _ in range(500)],
        "close": [1 + draw.random() / 1000 for _ in range(101)],
        "zeros": [0.0] * 90 + [2.0] * 10,
        "single": [7.0],
    }
    counts = [
        (key, *pair) for key in values for pair in Counter(values[key] + [None]).items()
    ]
    histogram_df = frame("key string, value double, count bigint", counts)
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p91": 91, "p100": 100}
    assert collect_rows(
        exact_percentiles(histogram_df, ["key"], "value", percentiles)
    ) == Counter(
        (
            key,
            *[
                sorted(samples)[math.ceil(len(samples) * p / 100) - 1]
                for p in percentiles.values()
            ],
        )
        for key, samples in values.items()
    )


def test_open_sessions_match_per_second_concurrency(frame, draw):
    begin_times = draw.choices(range(-60, 60), k=40)
    spans = [(beg, beg + draw.choice([0, 1, 9, 10, 35])) for beg in begin_times]
    expected = Counter()
    for start in range(-60, 100, 10):
        period = range(start, start + 10)
        concurrency = [
            sum(beg <= second <= end for beg, end in spans) for second in period
        ]
        overlapping = sum(beg <= period[-1] and end >= start for beg, end in spans)
        started, ended = (
            sum(span[bound] in period for span in spans) for bound in (0, 1)
        )
        if overlapping:
            peak = max(concurrency)
            expected[
                start,
                overlapping,
                started,
                ended,
                peak,
                start + concurrency.index(peak),
            ] += 1
    spans_df = frame("beg_time bigint, end_time bigint", spans)
    assert collect_rows(open_sessions(spans_df, [], 10)) == expected


def select_greedy_by_spacing(seconds, spacing):
    selected = []
    for second in sorted(seconds):
        if not selected or second >= selected[-1] + spacing:
            selected.append(second)
    return selected


@pytest.mark.parametrize(
    ("spacing", "reach"), [*((s, 3000) for s in (1, 7, 60, 61, 900)), (10**5, 10**7)]
)
def test_throttle_events_matches_greedy_selection(frame, draw, spacing, reach):
    seconds = {
        count: draw.choices(range(-reach, reach), k=count) for count in (1, 200, 700)
    }
    events_df = frame(
        "key int, epoch_ts bigint", [(key, s) for key in seconds for s in seconds[key]]
    )
    expected = Counter(
        (key, second)
        for key in seconds
        for second in select_greedy_by_spacing(seconds[key], spacing)
    )
    assert collect_rows(throttle_events(events_df, ["key"], spacing)) == expected


def test_throttle_events_is_exact_over_two_years_of_polling(spark):
    seconds = range(0, 730 * 86_400, 61)
    events_df = spark.range(seconds.start, seconds.stop, seconds.step).selectExpr(
        "1 as key", "id as epoch_ts"
    )
    selected = (
        throttle_events(events_df, ["key"], 1800).toArrow()["epoch_ts"].to_pylist()
    )
    assert sorted(selected) == select_greedy_by_spacing(seconds, 1800)


def test_frequent_sequences_allow_gaps_and_repeats(frame, draw):
    trails = [draw.choices("aabcdefg", k=draw.randrange(1, 10)) for _ in range(30)]
    support = Counter(
        sequence
        for trail in trails
        for length in range(1, 5)
        for sequence in set(itertools.combinations(trail, length))
    )
    steps = [
        (n, *step)
        for n, trail in enumerate(trails)
        for step in enumerate(trail, start=1)
    ]
    result_df = mine_frequent_sequences(
        frame("trail int, step_no int, url string", steps), ["trail"], 3, 4
    )
    assert collect_rows(result_df) == Counter(
        (" ".join(s), len(s), n) for s, n in support.items() if n >= 3
    )


@pytest.mark.parametrize(
    ("threshold", "min_size"), [(0.3, 1), (0.6, 1), (0.6, 20), (1.0, 2)]
)
def test_similar_sets_match_brute_force_jaccard(frame, draw, threshold, min_size):
    sets = [set(range(48)), set(range(80)), set(range(100, 120)), set(range(105, 125))]
    for size in [1, 2, 3, 10, 15, 16, 20, 31, 33, 64, 150]:
        base_items = draw.sample(range(400), size)
        for _ in range(8):
            sampled_items = draw.sample(
                base_items, size - draw.randrange(size // 3 + 1)
            )
            sets.append(
                {
                    *sampled_items,
                    *draw.sample(range(400), draw.randrange(size // 4 + 1)),
                }
            )
    members_df = frame(
        "owner int, item int",
        [(n, i) for n, items in enumerate(sets) for i in items] * 2,
    )
    assert collect_rows(find_similar_sets(members_df, threshold, min_size)) == Counter(
        (m, n, len(a & b), len(a & b) / len(a | b))
        for (m, a), (n, b) in itertools.combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= min_size and len(a & b) / len(a | b) >= threshold
    )


def test_items_common_to_all_sets_do_not_generate_pairs(spark):
    # An all-pairs comparison of these sets would produce billions of rows.
    members_df = spark.range(20_000 * 20).selectExpr(
        "id div 20 as owner", "if(id % 20 < 14, -1 - id % 20, id) as item"
    )
    assert find_similar_sets(members_df, 0.6).isEmpty()


@pytest.mark.parametrize("unused_rules", [0, 2000])
def test_user_agent_rules_match_literally_regardless_of_rule_count(frame, unused_rules):
    rules = [
        (2, "browser", 1, "FOX", "Fox"),
        (1, "browser", 1, "owl (", "Owl"),
        (3, "browser", 9, "", "Any"),
        (4, "robot", 1, "b.t", "Dotted"),
        (5, "robot", 2, "%", "Percent"),
        (6, "browser", 0, "nameless", None),
        *[(10 + i, "robot", 0, f"unused-{i}", "No") for i in range(unused_rules)],
    ]
    expected = {
        ("Fox OWL (1)", "Owl", None, None),
        ("firefox bot", "Fox", None, None),
        ("100% B.T", "Any", None, "Dotted"),
        ("9%", "Any", None, "Percent"),
        ("", "Any", None, None),
        ("Nameless Fox", None, None, None),
    }
    user_agents_df = frame("ua string", [row[:1] for row in expected])
    result_df = with_user_agent_families(
        user_agents_df, frame(SCHEMAS["ua_rules"], rules)
    )
    assert collect_rows(result_df) == Counter(expected)


def test_section_lookup_uses_longest_prefix_match(frame):
    routes_df = frame(
        SCHEMAS["url_routes"], [("/a", "short"), ("/a/é", "long"), ("/_", "plain")]
    )
    urls = ["http://h/a/éb", "/a/e", "/a", "/a", "/A", "/x", "/_1", None]
    actual = lookup_url_sections(
        frame("url string", [(url,) for url in urls]), routes_df
    ).collect()
    assert dict(actual) == {
        "http://h/a/éb": "long",
        "/a/e": "short",
        "/a": "short",
        "/_1": "plain",
    }


def test_network_lookup_uses_narrowest_ip_range(frame):
    tied_ranges = [
        (2, 65_535, 65_536, "b", "office"),
        (1, 65_535, 65_536, "a", "office"),
    ]
    ranges = [(3, 0, 2**24, "wide", "home"), *tied_ranges]
    expected = {
        "0.0.255.255": "a",
        "0.1.0.0": "a",
        "0.1.0.1": "wide",
        "1.0.0.1": None,
        "::1": None,
    }
    clients_df = frame("client_ip string", [(address,) for address in expected])
    result_df = with_network(clients_df, frame(SCHEMAS["ip_networks"], ranges))
    assert dict(result_df.select("client_ip", "provider").collect()) == expected
