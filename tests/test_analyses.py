"""Edge case tests for the analyses, using small synthetic inputs and hand-computed results."""

import datetime

import pytest

from footfall.functions.times import DAY
from footfall.operators.sessions import sessions
from footfall.operators.trails import trail_steps
from footfall.plans.audience import (
    aggregate_human_engagement,
    aggregate_load_by_robot,
    aggregate_tls_usage,
)
from footfall.plans.conversion import (
    attribute_purchases,
    compute_funnel,
    aggregate_visits_before_purchase,
)
from footfall.plans.engagement import (
    compute_cohort_retention,
    rank_daily_top_clients,
    summarize_days,
    with_time_rank,
)
from footfall.plans.identity import compare_identity_keys
from footfall.plans.navigation import companion_pages, find_client_error_transitions
from footfall.plans.page_graph import (
    compute_conversion_probabilities,
    build_page_graph,
    rank_pages,
)
from footfall.plans.page_views import page_views
from footfall.plans.quality import (
    audit_files,
    compute_daily_coverage,
    find_restated_sessions,
)
from footfall.plans.session_rules import sweep_gap_thresholds
from footfall.plans.traffic import (
    compute_exit_rates_by_outcome,
    flag_spikes,
    aggregate_hourly_backend_health,
)
from footfall.sources.hits import lines_to_hits, requests_to_hits
from footfall.sources.tables import SCHEMAS
from tests.compare import collect_rows
from tests.made_up import SHOP_BASE_URL, line, moment, request

FIRST_DAY = datetime.date(1970, 1, 1)
SECOND_DAY = datetime.date(1970, 1, 2)


@pytest.fixture
def hits(frame):
    return lambda *requests: requests_to_hits(frame(SCHEMAS["access_log"], requests))


def visit(client_ip, *paths, start=0):
    """Build one request per path, spaced one second apart."""
    return [request(start + n, client_ip, path) for n, path in enumerate(paths)]


def test_funnel_step_must_occur_strictly_after_previous_step(hits):
    hits_df = hits(
        *visit("detour", "/pay", "/cart", "/help", "/pay"),
        *[request(0, "same instant", path) for path in ("/cart", "/pay")],
        *[request(0, "next session", "/cart"), request(900, "next session", "/pay")],
    )
    assert compute_funnel(hits_df, ["/cart", "/pay", "/done", "/thanks"]).collect() == [
        (1, "/cart", 3, None, 0.0),
        (2, "/pay", 1, 1 / 3, 2.0),
        (3, "/done", 0, 0.0, None),
        (4, "/thanks", 0, None, None),
    ]


def test_purchase_is_attributed_to_last_touch_within_seven_days(frame):
    views = [
        *[
            (1, 0, "/?campaign=tied"),
            (1, 0, "/?campaign=won"),
            (1, 7 * DAY, "/checkout/done"),
        ],
        *[(1, 7 * DAY + 0.5, "/checkout/done"), (2, 5, "/checkout/done?campaign=own")],
    ]
    rows = [
        (hit_id, cookie_id, moment(ts), url)
        for hit_id, (cookie_id, ts, url) in enumerate(views)
    ]
    beacons_df = frame(
        "hit_id bigint, cookie_id bigint, ts timestamp, page_url string", rows
    )
    assert set(attribute_purchases(beacons_df).collect()) == {
        ("tied", 1, 0, None),
        ("won", 1, 1, 7.0 * DAY),
        ("own", 1, 1, 0.0),
        (None, 0, 1, None),
    }


def test_session_counts_on_start_date_and_duration_is_split_at_midnight(hits):
    daily_df = summarize_days(
        hits(request(DAY - 100), request(DAY + 30, path="/logo.png"))
    )
    assert sorted(daily_df.collect()) == [
        (FIRST_DAY, 1, 1, 1, 1, 130.0, 100),
        (SECOND_DAY, 1, 0, 0, 0, None, 30),
    ]


def test_daily_top_client_reports_previous_rank_outside_top_n(hits):
    first_day_requests = [*visit("a", "/", "/"), *visit("b", "/"), *visit("c", "/")]
    top_clients_df = rank_daily_top_clients(
        sessions(hits(*first_day_requests, *visit("c", "/", start=DAY))), n=1
    )
    assert sorted(top_clients_df.collect()) == [
        (FIRST_DAY, 1, "a", 1, None),
        (SECOND_DAY, 1, "c", 0, 3),
    ]


def test_tied_totals_get_same_rank(frame):
    totals_df = frame(
        "total_ses_len bigint", [(0,), (0,), (9_999,), (10_000,), (10_000,), (10**7,)]
    )
    assert [rank for _, rank in sorted(with_time_rank(totals_df).collect())] == [
        5,
        5,
        4,
        2,
        2,
        1,
    ]


def test_late_hits_create_merge_extend_or_fill_sessions(frame):
    on_time_hits = {
        "joined": [0, 1000],
        "extended": [0],
        "filled": [0, 800],
        "untouched": [0],
    }
    late_hits = dict.fromkeys(["new", "joined", "extended", "filled"], [500])
    rows = [
        (moment(ts + delay), line(request(ts, client_ip)))
        for delay, times_by_client in [(7199, on_time_hits), (7200, late_hits)]
        for client_ip in times_by_client
        for ts in times_by_client[client_ip]
    ]
    restated_df = find_restated_sessions(
        lines_to_hits(frame("delivered_at timestamp, value string", rows))
    )
    expected_added_seconds = {"new": 0, "joined": 1000, "extended": 500, "filled": 0}
    assert set(
        restated_df.select("client_ip", "effect", "added_seconds").collect()
    ) == {
        (effect, effect, seconds) for effect, seconds in expected_added_seconds.items()
    }


def test_duplicate_file_requires_same_lines_in_same_order(frame):
    files = {
        "z first": (1, "xy"),
        "again": (2, "xy"),
        "swapped": (2, "yx"),
        "longer": (2, "xyzz"),
    }
    rows = [
        (file_name, line_no * delivered_ts, moment(delivered_ts), value)
        for file_name, (delivered_ts, values) in files.items()
        for line_no, value in enumerate(values, start=1)
    ]
    duplicates_df = (
        audit_files(frame(SCHEMAS["elb_log"], rows))
        .select("file_name", "copy_of")
        .dropna()
    )
    assert duplicates_df.collect() == [("again", "z first")]


def test_coverage_counts_gaps_at_start_and_end_of_day(hits):
    coverage_df = compute_daily_coverage(
        hits(*[request(minute * 60) for minute in (15, 15, 30, 46, 1400)])
    )
    assert coverage_df.collect() == [("lb-1", FIRST_DAY, 5, 4, 1353, 4)]


def make_full_day_requests(day, missing_minutes=()):
    """Build one request for each minute of the day, skipping ``missing_minutes``."""
    return [
        request(day * DAY + minute * 60)
        for minute in range(1440)
        if minute not in missing_minutes
    ]


def test_coverage_fills_missing_day_but_adds_only_one_row_for_outlier_timestamp(hits):
    coverage_df = compute_daily_coverage(
        hits(
            request(0), *make_full_day_requests(19_000), *make_full_day_requests(19_002)
        )
    )
    assert [row[2:] for row in sorted(coverage_df.collect())] == [
        (1, 1, 1439, 1),
        (1440, 1440, 0, 0),
        (0, 0, 1440, 1),
        (1440, 1440, 0, 0),
    ]


def test_outage_across_midnight_counts_as_gap_on_both_dates(hits):
    coverage_df = compute_daily_coverage(
        hits(
            *make_full_day_requests(0, range(1426, 1440)),
            *make_full_day_requests(1, range(14)),
        )
    )
    assert [row[3:] for row in coverage_df.collect()] == [(1426, 28, 1)] * 2


def test_error_transitions_exclude_source_pages_with_error_or_missing_status(hits):
    source_requests = [
        request(0, status, elb_status_code=status) for status in ("503", "-", "302")
    ]
    not_found_requests = [
        request(1, client_ip, "/gone", elb_status_code="404")
        for client_ip in ("503", "-", "302")
    ]
    assert find_client_error_transitions(
        hits(*source_requests, *not_found_requests)
    ).collect() == [(f"{SHOP_BASE_URL}/", f"{SHOP_BASE_URL}/gone", 1, 1)]


def test_asset_request_keeps_session_open_for_error_transition(hits):
    not_found_requests = [
        request(1000, client_ip, "/gone", elb_status_code="404") for client_ip in "ab"
    ]
    transitions_df = find_client_error_transitions(
        hits(
            request(0, "a"),
            request(800, "a", "/a.js"),
            request(0, "b"),
            *not_found_requests,
        )
    )
    assert transitions_df.collect() == [
        (f"{SHOP_BASE_URL}/", f"{SHOP_BASE_URL}/gone", 1, 1)
    ]


def test_client_depends_on_tls_version_only_if_used_exclusively(hits):
    protocols_by_ua = {
        "Till": ["TLSv1", "-"],
        "Fox": ["TLSv1.2", "TLSv1.3"],
        "Owl": ["TLSv1.3"] * 2,
        "Ant": ["-"],
    }
    hits_df = hits(
        *[
            request(ua=ua, ssl_protocol=protocol)
            for ua in protocols_by_ua
            for protocol in protocols_by_ua[ua]
        ]
    )
    assert sorted(aggregate_tls_usage(hits_df).collect()) == [
        ("-", 2, 2, 1),
        ("TLSv1", 1, 1, 1),
        ("TLSv1.2", 1, 1, 0),
        ("TLSv1.3", 3, 2, 1),
    ]


@pytest.fixture
def robot_rules(frame):
    return frame(SCHEMAS["ua_rules"], [(1, "robot", 1, "antbot", "Ant")])


def test_robot_load_ignores_invalid_sizes_and_durations(hits, robot_rules):
    hits_df = hits(
        request(ua="AntBot/1", sent_bytes="3000000", backend_time="0.5"),
        request(ua="AntBot/2", sent_bytes="-", backend_time="-1"),
        request(sent_bytes="NaN", backend_time="-"),
    )
    load_rows = aggregate_load_by_robot(hits_df, robot_rules).collect()
    assert set(load_rows) == {("Ant", 1, 2, 3.0, 0.5), (None, 1, 1, 0.0, 0.0)}


def test_robot_hit_does_not_merge_human_sessions(frame, hits, robot_rules):
    labels = [
        (1, "cleared", True, moment(0)),
        (2, "cleared", False, moment(1)),
        (3, "bot", True, moment(0)),
    ]
    hits_df = hits(
        *[request(ts, "cleared") for ts in (0, 10, 1000)],
        *[
            request(500, "cleared", ua="AntBot"),
            request(20, "cleared", ua="Owl"),
            request(0, "bot"),
        ],
    )
    engagement_df = aggregate_human_engagement(
        hits_df, robot_rules, frame(SCHEMAS["client_labels"], labels)
    )
    assert engagement_df.select("client_ip", "total_ses_len", "sessions").collect() == [
        ("cleared", 20, 2)
    ]


def test_visits_after_first_purchase_are_excluded(frame):
    views = [
        (1, 0, "/"),
        (1, 1000, "/checkout/done?x"),
        (1, 5000, "/checkout/done"),
        (2, 0, "/"),
    ]
    rows = [
        (cookie_id, moment(ts), url)
        for cookie_id, ts, url in [*views, (None, 0, "/checkout/done")]
    ]
    result_df = aggregate_visits_before_purchase(
        frame("cookie_id bigint, ts timestamp, page_url string", rows)
    )
    assert sorted(result_df.collect()) == [(1, 2, 0, None), (2, 1, 1, 1000.0)]


def test_retention_counts_cookie_once_per_day_in_first_seen_cohort(frame):
    events = [(1, 0), (1, DAY), (1, DAY + 5), (2, DAY - 1), (3, DAY), (None, 0)]
    beacons_df = frame(
        "cookie_id bigint, received_at timestamp",
        [(cookie_id, moment(ts)) for cookie_id, ts in events],
    )
    assert sorted(compute_cohort_retention(beacons_df).collect()) == [
        (FIRST_DAY, 0, 2, 1.0),
        (FIRST_DAY, 1, 1, 0.5),
        (SECOND_DAY, 0, 1, 1.0),
    ]


def test_session_with_multiple_errors_counts_as_affected_once(hits):
    error_requests = [
        request(ts, elb_status_code="504", backend_time="-1") for ts in (0, 1, 2000)
    ]
    health_df = aggregate_hourly_backend_health(
        hits(*error_requests, *[request(9, backend_time=t) for t in "13"])
    )
    assert health_df.collect() == [("172.16.0.1", 0, 5, 3, 2, 2.0, 3.0)]


def test_spike_must_exceed_three_times_trailing_hour_average(frame):
    minute_counts_df = frame(
        "minute_start bigint, hits bigint",
        [(DAY - 60, 240), (DAY + 3540, 12), (DAY + 3600, 10), (2 * DAY, 9)],
    )
    actual = [row[2:] for row in sorted(flag_spikes(minute_counts_df).collect())]
    assert actual == [(0.0, True), (4.0, False), (0.2, True), (0.0, False)]


def test_exit_rate_ignores_asset_request_after_last_page(hits):
    slow_request = request(0, backend_time="1.0")
    failed_request = request(1, elb_status_code="500", backend_time="9")
    exit_rates_df = compute_exit_rates_by_outcome(
        hits(slow_request, failed_request, request(2, path="/a.png"))
    )
    assert set(exit_rates_df.collect()) == {
        ("slow", 1, 0, 0.0),
        ("server_error", 1, 1, 1.0),
    }


def test_companion_pages_must_cooccur_within_distance_in_enough_sessions(hits):
    requests = [
        *visit("a", "/x", "/y", "/x", "/z"),
        *visit("b", "/y", "/x"),
        *visit("c", "/x", "/q", "/y"),
    ]
    companions_df = companion_pages(trail_steps(hits(*requests)), distance=1)
    x_url = f"{SHOP_BASE_URL}/x"
    y_url = f"{SHOP_BASE_URL}/y"
    assert sorted(companions_df.collect()) == [
        (x_url, 1, y_url, 2, 2 / 3),
        (y_url, 1, x_url, 2, 2 / 3),
    ]


def test_gap_equal_to_threshold_starts_new_session(hits):
    sweep_df = sweep_gap_thresholds(
        hits(request(0), request(59), request(119)), [60, 61]
    )
    assert sweep_df.collect() == [(60, 2, 1, 29.5, 59), (61, 1, 0, 119.0, 119)]


def test_error_transition_requires_successful_source_page(hits):
    not_found_requests = [
        request(n, "a", f"/gone-{n}", elb_status_code="404") for n in (2, 3)
    ]
    transitions_df = find_client_error_transitions(
        hits(*visit("a", "/", "/logo.png"), *not_found_requests)
    )
    assert transitions_df.collect() == [
        (f"{SHOP_BASE_URL}/", f"{SHOP_BASE_URL}/gone-2", 1, 1)
    ]


def test_shared_ip_lowers_precision_and_port_change_lowers_recall(frame):
    schema = (
        "cookie_id bigint, client_port int, client_ip string, ua string, ts timestamp"
    )
    cookie_port_pairs = [(1, 1), (1, 1), (1, 2), (2, 3)]
    rows = [(*pair, "gateway", "Fox/1", moment(0)) for pair in cookie_port_pairs]
    metrics = {
        row.key_kind: row[-2:]
        for row in compare_identity_keys(frame(schema, rows)).collect()
    }
    assert (metrics["cookie"], metrics["ip"], metrics["ip_port"]) == (
        (1, 1),
        (3 / 6, 1),
        (1, 1 / 3),
    )


def test_conversion_probability_and_pagerank_handle_dangling_node(hits):
    graph = build_page_graph(
        trail_steps(hits(*visit("buyer", "/", "/done"), *visit("leaver", "/")))
    )
    probabilities_df = compute_conversion_probabilities(
        graph, goal="/done", max_moves=2
    ).select("url", "chance")
    assert dict(probabilities_df.collect()) == {
        f"{SHOP_BASE_URL}/": 0.5,
        f"{SHOP_BASE_URL}/done": 1,
    }
    scores = dict(rank_pages(graph, damping=0.5, iterations=2).collect())
    assert scores == pytest.approx(
        {f"{SHOP_BASE_URL}/": 13 / 32, f"{SHOP_BASE_URL}/done": 19 / 32}
    )


def test_assets_are_attributed_to_latest_page_view_with_same_user_agent_and_session(
    hits,
):
    timeline = [
        (0, "/a.js"),
        (5, "/b.css"),
        (10, "/x"),
        (10, "/y"),
        (10, "/y"),
        (10, "/c.png"),
    ]
    timeline += [(800, "/d.jpg"), (800, "/d.jpg"), (1700, "/e.js")]
    requests = [request(ts, path=path) for ts, path in timeline]
    requests.append(request(11, path="/f.js", ua="Owl", sent_bytes="-"))
    views_df = page_views(hits(*requests))
    assert collect_rows(
        views_df, "user_session_id", "url", "assets", "asset_bytes", "load_micros"
    ) == {
        (1, None, 2, 1024, 5_000_000): 1,
        (1, f"{SHOP_BASE_URL}/x", 0, 0, 0): 1,
        (1, f"{SHOP_BASE_URL}/y", 3, 1536, 790_000_000): 1,
        (1, None, 1, 0, 0): 1,
        (2, None, 1, 512, 0): 1,
    }
