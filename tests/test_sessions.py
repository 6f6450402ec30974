"""Tests for sessionization rules and time-sliced operators against a sequential reference."""

from collections import Counter
from itertools import groupby, pairwise, zip_longest

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.operators.session_updates import SESSION_SCHEMA, compute_session_changes
from footfall.operators.sessions import (
    SESSION,
    Measure,
    activity_spans,
    sessions,
    with_sessions,
)
from footfall.operators.timeline import (
    pauses,
    assign_session_positions,
    with_previous_hit,
    with_run_numbers,
)
from footfall.operators.trails import trail_steps
from footfall.plans.reports import (
    aggregate_client_engagement,
    compute_mean_session_length,
    get_top_clients,
)
from footfall.plans.session_rules import cap_sessions
from footfall.plans.sessionized import sessionize_hits
from footfall.sources.hits import events_to_hits, requests_to_hits
from tests import by_hand
from tests.compare import collect_rows
from tests.made_up import HIT_SCHEMA, HIT_GAPS_SECONDS, make_random_hits

SESSION_GAPS_SECONDS = [1, 61, 900]

# (client_ip, time, expected user_session_id) for each hit.
BOUNDARY_CASES = [
    ("exact gap", "2024-03-01T10:00:00.000000Z", 1),
    ("exact gap", "2024-03-01T10:14:59.000000Z", 1),
    ("exact gap", "2024-03-01T10:29:59.000000Z", 2),
    ("exact gap", "2024-03-01T10:29:59.000000Z", 2),
    ("floored", "2024-03-01T10:00:00.900000Z", 1),
    ("floored", "2024-03-01T10:15:00.100000Z", 2),
    ("midnight", "2024-03-01T23:50:00Z", 1),
    ("midnight", "2024-03-02T00:00:00Z", 1),
    ("midnight", "2024-03-02T00:10:00Z", 1),
    ("year 1970", "1970-01-01T00:00:10Z", 1),
]


@pytest.fixture
def boundary_hits(frame):
    rows = [
        (client, time, "GET /a?b HTTP/1.1")
        for client, time, _ in reversed(BOUNDARY_CASES)
    ]
    rows.append(("no time", "junk", "-"))
    return requests_to_hits(
        frame("client_ip string, time string, request string", rows)
    )


def test_sessions_split_on_inactivity_gap_in_whole_seconds(boundary_hits):
    actual = collect_rows(
        sessionize_hits(boundary_hits), "client_ip", "time", "user_session_id"
    )
    assert actual == Counter(BOUNDARY_CASES)


def test_first_hit_has_no_previous_hit_and_starts_session(boundary_hits):
    first_hit = sessionize_hits(boundary_hits).filter("client_ip = 'year 1970'").first()
    assert first_hit[2:] == (None, 10, -1, 11, 1, "/a", 1)


def test_mean_session_length_includes_zero_length_sessions(boundary_hits):
    assert compute_mean_session_length(sessions(boundary_hits)).first()[
        0
    ] == pytest.approx((899 + 1200) / 6)


def test_top_clients_breaks_ties_by_client_ip(boundary_hits):
    top_clients = get_top_clients(
        aggregate_client_engagement(sessions(boundary_hits)), 3
    ).collect()
    assert [row.client_ip for row in top_clients] == [
        "midnight",
        "exact gap",
        "floored",
    ]


def test_timestamp_ntz_is_treated_as_utc_during_dst_transition(spark):
    timestamps_sql = "timestamp_ntz '2024-03-10 02:30:00.5', timestamp_ntz '1969-12-31 23:59:59.5', null"
    hits_df = events_to_hits(
        spark.sql(f"select explode(array({timestamps_sql})) as ts")
    )
    assert sorted(collect_rows(hits_df, "epoch_us", "epoch_ts")) == [
        (-500_000, -1),
        (1_710_037_800_500_000, 1_710_037_800),
    ]


def test_session_gap_must_be_positive(boundary_hits):
    with pytest.raises(ValueError, match="at least one second"):
        sessions(boundary_hits, gap=0)


def compute_expected_sessions(hits, gap=900):
    return Counter(
        (
            *key,
            session_hits[0][2],
            session_hits[-1][2],
            session_hits[-1][2] - session_hits[0][2],
            len(session_hits),
        )
        for key, session_hits in by_hand.sessions(hits, gap).items()
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    times=st.lists(st.tuples(st.sampled_from("ab"), st.integers(-30, 30)), max_size=30),
    gap=st.integers(1, 12),
)
def test_sessions_match_reference_implementation(frame, times, gap):
    hits = [(client, epoch_ts * 1_000_000, epoch_ts, "/") for client, epoch_ts in times]
    assert collect_rows(
        sessions(frame(HIT_SCHEMA, hits), gap=gap)
    ) == compute_expected_sessions(hits, gap)


@pytest.mark.parametrize("gap", SESSION_GAPS_SECONDS)
def test_with_sessions_adds_session_aggregates_to_each_hit(frame, gap):
    hits = make_random_hits(gap)
    max_epoch_us = Measure.greatest("epoch_us")
    result_df = with_sessions(
        frame(HIT_SCHEMA, hits), gap=gap, lane_size=3, last=max_epoch_us
    )
    assert collect_rows(
        result_df, *SESSION, "epoch_us", "beg_time", "hits", "last"
    ) == Counter(
        (*key, hit[1], session_hits[0][2], len(session_hits), session_hits[-1][1])
        for key, session_hits in by_hand.sessions(hits, gap).items()
        for hit in session_hits
    )


@pytest.mark.parametrize(
    ("gap", "bundle_size"), [(1, 1), (61, 2), (900, 2), (900, 1000)]
)
def test_with_previous_hit_matches_reference_implementation(frame, gap, bundle_size):
    hits = make_random_hits(gap + bundle_size)
    expected, previous_by_client = Counter(), {}
    for (client, session_id), session_hits in by_hand.sessions(hits, gap).items():
        for _, epoch_us, _, url in session_hits:
            expected[
                client, session_id, epoch_us, url, previous_by_client.get(client)
            ] += 1
            previous_by_client[client] = (epoch_us, url)
    result_df = with_previous_hit(
        frame(HIT_SCHEMA, hits), details=["url"], gap=gap, bundle_size=bundle_size
    )
    assert collect_rows(result_df, *SESSION, "epoch_us", "url", "previous") == expected


@pytest.mark.parametrize("gap", SESSION_GAPS_SECONDS)
def test_assigns_session_positions_to_distinct_hits(frame, gap):
    hits = make_random_hits(gap)
    expected = Counter()
    for key, session_hits in by_hand.sessions(hits, gap).items():
        timestamps = [hit[2] for hit in session_hits] + [None]
        for hit, copies in Counter(session_hits).items():
            hits_before = session_hits.index(hit)
            expected[
                (
                    *key,
                    timestamps[0],
                    hit[3],
                    copies,
                    hits_before,
                    timestamps[hits_before + copies],
                )
            ] += 1
    result_df = assign_session_positions(
        frame(HIT_SCHEMA, hits), details=["url"], gap=gap
    )
    columns = [*SESSION, "beg_time", "url", "copies", "hits_before", "next_ts"]
    assert collect_rows(result_df, *columns) == expected


@pytest.mark.parametrize(
    ("gap", "urls"),
    [
        (61, ["/a", "/b", "/x.js", None]),
        (900, ["/a", "/b", ""]),
        (5000, ["/a"] * 9 + ["/b", None]),
    ],
)
def test_trail_steps_are_merged_across_time_slices(frame, gap, urls):
    hits = make_random_hits(gap, urls=urls)
    expected = Counter()
    for key, session_hits in by_hand.sessions(hits, gap).items():
        steps = by_hand.trail(session_hits)
        transitions = zip_longest(steps, steps[1:], fillvalue=(None, None))
        for step_number, (step, next_step) in enumerate(transitions, start=1):
            expected[
                (
                    *key,
                    session_hits[0][2],
                    session_hits[-1][2] - session_hits[0][2],
                    step_number,
                    *step,
                    *next_step,
                )
            ] += 1
    assert collect_rows(trail_steps(frame(HIT_SCHEMA, hits), gap=gap)) == expected


def test_runs_of_equal_values_are_numbered_across_time_slices(frame):
    hits = sorted(set(make_random_hits(3, urls=["/a", "/a", "/a", "/b"])))
    expected = Counter(
        (*hit, run_number, position == 0)
        for _, client_hits in groupby(hits, key=lambda hit: hit[0])
        for run_number, (_, run) in enumerate(
            groupby(client_hits, key=lambda hit: hit[3]), start=1
        )
        for position, hit in enumerate(run)
    )
    result_df = with_run_numbers(
        frame(HIT_SCHEMA, hits[::-1]), ["client_ip"], ["epoch_us", "url"], "url"
    )
    assert collect_rows(result_df) == expected


def test_each_gap_between_hits_is_counted_once(frame):
    hits = make_random_hits(2)
    actual = Counter()
    for client, gap, occurrences in pauses(frame(HIT_SCHEMA, hits)).collect():
        actual[client, gap] += occurrences
    consecutive_hits = pairwise(sorted(hits, key=by_hand.hit_order))
    assert actual == Counter(
        (a[0], b[2] - a[2]) for a, b in consecutive_hits if a[0] == b[0]
    )
    assert {gap for _, gap in actual} == set(HIT_GAPS_SECONDS)


@pytest.mark.parametrize(("limit", "gap"), [(1800, 900), (45, 900), (1000, 61)])
def test_duration_cap_is_measured_from_each_session_start(frame, limit, gap):
    hits = make_random_hits(limit) + [
        ("poller", n * 13_000_000, n * 13, "/") for n in range(-99, 600)
    ]
    expected_sessions = []
    for (client, session_id), session_hits in by_hand.sessions(hits, gap).items():
        expected_sessions.append(
            (client, "first" if session_id == 1 else "pause", [session_hits[0][2]])
        )
        for _, _, epoch_ts, _ in session_hits[1:]:
            if epoch_ts - expected_sessions[-1][2][0] >= limit:
                expected_sessions.append((client, "limit", []))
            expected_sessions[-1][2].append(epoch_ts)
    capped_df = cap_sessions(frame(HIT_SCHEMA, hits), limit, gap)
    assert collect_rows(
        capped_df, "client_ip", "cause", "beg_time", "end_time", "hits"
    ) == Counter(
        (client, cause, timestamps[0], timestamps[-1], len(timestamps))
        for client, cause, timestamps in expected_sessions
    )


def test_incremental_session_changes_match_full_recompute(frame):
    midnights = range(0, 100 * 86_400, 86_400)
    hits = make_random_hits(5) + [
        ("c1", epoch_ts * 10**6, epoch_ts, "/") for epoch_ts in midnights
    ]
    stored_sessions = {}
    gained_seconds = 0
    gained_sessions = 0
    for batch in (hits[:100], hits[100:300], [], hits[300:]):
        sessions_df = frame(SESSION_SCHEMA, stored_sessions.values())
        changes = compute_session_changes(
            sessions_df, activity_spans(frame(HIT_SCHEMA, batch))
        ).collect()
        assert len({row[:2] for row in changes}) == len(changes)
        stored_sessions.update({row[:2]: row[:5] for row in changes})
        for row in changes:
            if row.deleted:
                del stored_sessions[row[:2]]
            else:
                gained_seconds += row.gained_seconds
                gained_sessions += row.gained_sessions
    assert (gained_sessions, gained_seconds) == (
        len(stored_sessions),
        sum(s[3] for s in stored_sessions.values()),
    )
    assert set(stored_sessions.values()) == {
        (row[0], *row[2:]) for row in compute_expected_sessions(hits)
    }
