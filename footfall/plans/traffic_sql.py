"""DuckDB SQL reference implementations of the exact traffic queries."""

from footfall.plans.shared_sql import (
    ACCESS_HITS_CTE,
    ACCESS_SESSIONS_CTE,
    IS_PAGE,
    parse_duration,
    floor_to_multiple,
    percentile,
    build_query,
    parse_integer,
)

_STATUS = parse_integer("elb_status_code")

CONCURRENT_SESSIONS = build_query(
    ACCESS_SESSIONS_CTE,
    "spread AS (SELECT *, unnest(generate_series(beg_time, end_time)) AS tick FROM sessions)",
    "crowds AS (SELECT *, count(*) OVER (PARTITION BY tick) AS crowd FROM spread)",
    select=f"""
    SELECT {floor_to_multiple("tick", 60)} AS minute_start,
        count(DISTINCT (client_ip, user_session_id)) AS open_sessions,
        count(*) FILTER (tick = beg_time) AS started, count(*) FILTER (tick = end_time) AS ended,
        max(crowd) AS peak_open
    FROM crowds GROUP BY 1""",
)

CLIENT_PEAK_RATES = build_query(
    ACCESS_HITS_CTE,
    """rates AS (
        SELECT client_ip, epoch_ts,
            count(*) OVER (PARTITION BY client_ip ORDER BY epoch_ts RANGE 59 PRECEDING) AS rate
        FROM hits)""",
    select="""
    SELECT client_ip, count(*) AS hits, max(rate) AS peak_hits,
        first(epoch_ts ORDER BY rate DESC, epoch_ts) AS peak_time
    FROM rates GROUP BY ALL""",
)

TRAFFIC_SPIKES = build_query(
    ACCESS_HITS_CTE,
    f"days AS (SELECT DISTINCT {floor_to_multiple('epoch_ts', 86400)} AS day_start FROM hits)",
    "grid AS (SELECT unnest(range(day_start, day_start + 86400, 60)) AS minute_start FROM days)",
    f"""loads AS (
        SELECT minute_start, count(epoch_ts) AS hits, count(DISTINCT client_ip) AS clients,
            coalesce(sum(count(epoch_ts)) OVER (
                ORDER BY minute_start RANGE BETWEEN 3600 PRECEDING AND 60 PRECEDING), 0) AS past
        FROM grid LEFT JOIN hits ON {floor_to_multiple("epoch_ts", 60)} = minute_start
        GROUP BY minute_start)""",
    select="""
    SELECT minute_start, hits, clients, past / 60 AS baseline,
        hits >= 10 AND hits * 20 > past AS is_spike
    FROM loads""",
)

BACKEND_HEALTH = build_query(
    ACCESS_SESSIONS_CTE,
    f"""answers AS (
        SELECT *, {_STATUS} BETWEEN 500 AND 599 AS failed, {parse_duration("backend_time")} AS took
        FROM numbered)""",
    select=f"""
    SELECT backend_ip, {floor_to_multiple("epoch_ts", 3600)} AS hour_start, count(*) AS hits,
        count(*) FILTER (failed) AS errors,
        count(DISTINCT (client_ip, user_session_id)) FILTER (failed) AS hurt_sessions,
        avg(took) AS avg_backend_time, {percentile("took", 95)} AS p95_backend_time
    FROM answers GROUP BY 1, 2""",
)

SESSION_EXIT_BY_RESPONSE = build_query(
    ACCESS_SESSIONS_CTE,
    f"""answers AS (
        SELECT CASE WHEN {_STATUS} BETWEEN 500 AND 599 THEN 'server_error'
                WHEN {_STATUS} BETWEEN 400 AND 499 THEN 'client_error'
                WHEN {parse_duration("backend_time")} >= 1 THEN 'slow' ELSE 'ok' END AS outcome,
            epoch_us = max(epoch_us) OVER (PARTITION BY client_ip, user_session_id) AS is_exit
        FROM numbered WHERE {IS_PAGE})""",
    select="""
    SELECT outcome, count(*) AS page_hits, count(*) FILTER (is_exit) AS exits,
        count(*) FILTER (is_exit) / count(*) AS exit_rate
    FROM answers GROUP BY outcome""",
)

HEAVY_HITTERS = build_query(
    ACCESS_HITS_CTE,
    """items AS (
        SELECT unnest(['client_ip', 'url', 'ua']) AS dimension, unnest([client_ip, url, ua]) AS item
        FROM hits)""",
    select="""
    SELECT dimension, item, count(*) AS hits FROM items WHERE item IS NOT NULL
    GROUP BY ALL HAVING count(*) * 200 >= (SELECT count(*) FROM hits)""",
)
