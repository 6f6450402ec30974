"""Tests that compare approximate and sampling queries against exact results."""

import math

import pytest

from footfall.plans.shared_sql import (
    ACCESS_HITS_CTE,
    ACCESS_SESSIONS_CTE,
    RAW_SESSIONS_CTE,
    parse_duration,
    build_query,
)
from tests.compare import run_sql
from tests.queries import QUERIES, SQL_STATEMENTS


@pytest.fixture(params=["odd_data", "large_data"])
def data(request):
    return request.getfixturevalue(request.param)


def fetch_sql_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def is_within_tolerance(estimate, exact, rel_tol):
    return abs(estimate - exact) <= max(2, rel_tol * exact)


def test_approx_distinct_urls_per_session_are_within_tolerance(spark, data):
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(data, SQL_STATEMENTS["session_urls_exact"])
    }
    approx = {
        row[:2]: row[2] for row in QUERIES["session_urls_approx"](spark, data).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(
        is_within_tolerance(approx[key], count, 0.1) for key, count in exact.items()
    )
    assert all((approx[key] == 0) == (count == 0) for key, count in exact.items())


def test_report_job_matches_individual_reports(spark, data):
    report_rows = sorted(
        QUERIES["session_report_job"](spark, data).collect(), key=lambda row: row[:2]
    )

    def get_report(report_no):
        return [
            tuple(v for v in row[2:] if v is not None)
            for row in report_rows
            if row.report == report_no
        ]

    assert get_report(2) == fetch_sql_rows(data, SQL_STATEMENTS["session_preview"])
    assert get_report(3) == fetch_sql_rows(data, SQL_STATEMENTS["avg_session_length"])
    assert (
        get_report(4)
        == sorted(fetch_sql_rows(data, SQL_STATEMENTS["client_avg_session_length"]))[
            :20
        ]
    )
    assert get_report(5) == fetch_sql_rows(
        data, SQL_STATEMENTS["top_sessions_by_length"]
    )
    assert get_report(6) == fetch_sql_rows(data, SQL_STATEMENTS["top_clients_by_time"])

    counts_sql = "SELECT client_ip, user_session_id, count(DISTINCT url) FROM numbered GROUP BY ALL"
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(
            data, build_query(RAW_SESSIONS_CTE, select=counts_sql)
        )
    }
    for top_rows in (
        get_report(1),
        QUERIES["top_sessions_by_urls"](spark, data).collect(),
    ):
        top_counts = {row[:2]: row[2] for row in top_rows}
        assert len(top_counts) == 10
        assert all(
            is_within_tolerance(estimate, exact[key], 0.1)
            for key, estimate in top_counts.items()
        )
        assert max(exact[key] for key in exact.keys() - top_counts) <= 1.1 * min(
            top_counts.values()
        )


def test_distinct_count_rollup_is_within_tolerance(spark, data):
    sql = build_query(
        ACCESS_HITS_CTE,
        "days AS (SELECT DISTINCT floor(epoch_ts / 86400)::BIGINT * 86400 AS start FROM hits)",
        """periods(grain, start, client_ip, url) AS (
            SELECT 'hour', floor(epoch_ts / 3600)::BIGINT * 3600, client_ip, url FROM hits
            UNION ALL SELECT 'day', start, client_ip, url FROM hits JOIN days
                ON epoch_ts BETWEEN start AND start + 86399
            UNION ALL SELECT 'week', start - 6 * 86400, client_ip, url FROM hits JOIN days
                ON epoch_ts BETWEEN start - 6 * 86400 AND start + 86399
            UNION ALL SELECT 'all', NULL, client_ip, url FROM hits)""",
        select="""SELECT grain, start, count(*), count(DISTINCT client_ip), count(DISTINCT url)
            FROM periods GROUP BY ALL""",
    )
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(data, sql)}
    approx = {
        row[:2]: row for row in QUERIES["distinct_count_rollup"](spark, data).collect()
    }
    assert approx.keys() == exact.keys()
    for period, (hits, clients, urls) in exact.items():
        row = approx[period]
        assert row.hits == hits
        assert is_within_tolerance(row.clients, clients, 0.05) and is_within_tolerance(
            row.urls, urls, 0.05
        )


def test_approx_latency_percentiles_are_within_rank_error(spark, data):
    latency_expr = parse_duration("backend_time")
    select = f"""SELECT elb, moment::DATE, list({latency_expr} ORDER BY {latency_expr}) FROM hits
        WHERE {latency_expr} IS NOT NULL GROUP BY ALL"""
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(data, build_query(ACCESS_HITS_CTE, select=select))
    }
    approx = {
        row[:2]: row
        for row in QUERIES["latency_percentiles_approx"](spark, data).collect()
    }
    assert approx.keys() == exact.keys()
    for key, latencies in exact.items():
        n = len(latencies)
        assert approx[key].requests == n
        for quantile, estimate in zip((0.5, 0.95, 0.99), approx[key][3:], strict=True):
            min_rank = math.floor((quantile - 0.002) * n)
            max_rank = math.ceil((quantile + 0.002) * n)
            assert (
                latencies[max(min_rank, 1) - 1]
                <= estimate
                <= latencies[min(max_rank, n - 1)]
            )


def test_sample_contains_ten_percent_of_clients_with_all_their_sessions(
    spark, large_data
):
    all_sessions = fetch_sql_rows(
        large_data, build_query(ACCESS_SESSIONS_CTE, select="SELECT * FROM sessions")
    )
    sample = QUERIES["client_sample"](spark, large_data).collect()
    sampled_clients = {row[0] for row in sample}
    num_clients = len({row[0] for row in all_sessions})
    assert sorted(sample) == sorted(
        row for row in all_sessions if row[0] in sampled_clients
    )
    assert abs(len(sampled_clients) - num_clients / 10) <= 1.2 * math.sqrt(num_clients)
