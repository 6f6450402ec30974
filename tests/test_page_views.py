"""Tests that page views are independent of time slicing and salting, and shuffle hits only once."""

import random
from collections import Counter, defaultdict
from functools import partial

import pytest

from footfall.operators.sessions import HITS_PER_LANE, SESSION_GAP, with_sessions
from footfall.plans.page_views import page_views
from tests.compare import collect_rows
from tests.shuffled import collect_job_shuffles

HIT_SCHEMA = (
    "client_ip string, epoch_us bigint, url string, ua string, sent_bytes string"
)


def make_edge_case_hits():
    """Generate hits with bursts, gaps, timestamp ties, duplicates, nulls and unparseable sizes."""
    rng, hits, second = random.Random(1), [], -5000
    for _ in range(1500):
        second += rng.choices([0, 1, 40, 500, SESSION_GAP], [30, 20, 10, 3, 1])[0]
        client = rng.choice(["a", "a", "a", "b", None])
        url = rng.choice(["/x", "/y", "", None, "/a.js", "/a.js", "/b.css", "/c.png"])
        ua = rng.choice(["Fox", "Fox", "Owl", "", None])
        size = rng.choice(["7", "0", "-", None, "9" * 18])
        hits += [(client, second * 10**6, url, ua, size)] * rng.choice([1, 1, 2, 12])
    rng.shuffle(hits)
    return hits


def compute_expected_page_views(hits):
    def is_asset(url):
        return url is not None and "." in url

    session_ids = Counter()
    last_seen = {}
    latest_view = {}
    assets_by_view = defaultdict(list)
    sorted_hits = sorted(hits, key=lambda hit: (hit[1], is_asset(hit[2]), hit[2] or ""))
    for client, epoch_us, url, ua, size in sorted_hits:
        session_ids[client] += (
            client not in last_seen
            or epoch_us - last_seen[client] >= SESSION_GAP * 10**6
        )
        last_seen[client], browser_key = epoch_us, (client, session_ids[client], ua)
        if None in (client, url, ua):
            continue
        if not is_asset(url):
            latest_view[browser_key] = epoch_us, url
        view_assets = assets_by_view[
            browser_key, latest_view.setdefault(browser_key, (epoch_us, None))
        ]
        if is_asset(url):
            view_assets.append((epoch_us, int(size) if size and size.isdigit() else 0))
    return Counter(
        (
            *browser_key,
            start,
            url,
            len(assets),
            sum(n for _, n in assets),
            assets[-1][0] - start if assets else 0,
        )
        for (browser_key, (start, url)), assets in assets_by_view.items()
    )


@pytest.mark.parametrize("lane_size", [HITS_PER_LANE, 40])
def test_page_views_match_reference_on_edge_case_hits(frame, monkeypatch, lane_size):
    patched_with_sessions = partial(with_sessions, lane_size=lane_size)
    monkeypatch.setattr(
        "footfall.plans.page_views.with_sessions", patched_with_sessions
    )
    hits_df = frame(HIT_SCHEMA, make_edge_case_hits()).selectExpr(
        "*", "epoch_us div 1000000 as epoch_ts"
    )
    views_df = page_views(hits_df.repartition(5))
    columns = [
        name.replace("view_time", "unix_micros(view_time)") for name in views_df.columns
    ]
    assert collect_rows(views_df.selectExpr(*columns)) == compute_expected_page_views(
        make_edge_case_hits()
    )


def test_hits_are_shuffled_once_without_hot_key_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Synthetic skewed data: a third of the hits come from one client.
    hits_df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id div 200)) as client_ip",
        "id * 3 as epoch_ts",
        "epoch_ts * 1000000 as epoch_us",
        "if(id % 4 = 0, '/a.js', md5(string(id))) as url",
        "'Fox' as ua",
        "'512' as sent_bytes",
    )
    *other_shuffles, largest_shuffle = sorted(
        collect_job_shuffles(page_views, hits_df), key=sum
    )
    assert sum(map(sum, other_shuffles)) < sum(largest_shuffle) / 2
    assert max(largest_shuffle) < 2 * sum(largest_shuffle) / len(largest_shuffle)
