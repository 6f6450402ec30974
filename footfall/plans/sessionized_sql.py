"""DuckDB reference queries for the hit-level views."""

from footfall.plans.shared_sql import (
    ACCESS_HITS_CTE,
    ACCESS_SESSIONS_CTE,
    RAW_HITS_CTE,
    build_query,
)

_SESSIONIZED_CTE = """
    lagged AS (
        SELECT *, lag(time) OVER along AS previous_ts,
            lag(epoch_ts, 1, -1) OVER along AS epoch_prev_ts
        FROM hits
        WINDOW along AS (PARTITION BY client_ip ORDER BY epoch_us, url NULLS FIRST, time)),
    flagged AS (
        SELECT *, epoch_ts - epoch_prev_ts AS diff_ses,
            (previous_ts IS NULL OR epoch_ts - epoch_prev_ts >= 900)::INTEGER AS session
        FROM lagged),
    sessionized AS (
        SELECT time, client_ip, previous_ts, epoch_ts, epoch_prev_ts, diff_ses, session, url,
            sum(session) OVER (PARTITION BY client_ip ORDER BY epoch_us)::BIGINT AS user_session_id
        FROM flagged)"""


def _build_sessionized_query(columns: str) -> str:
    return build_query(
        ACCESS_HITS_CTE, _SESSIONIZED_CTE, select=f"SELECT {columns} FROM sessionized"
    )


SESSIONIZE_LOG = build_query(
    RAW_HITS_CTE, _SESSIONIZED_CTE, select="SELECT * FROM sessionized"
)

SESSIONIZE_REQUESTS = _build_sessionized_query("*")

PREVIOUS_HIT = _build_sessionized_query("client_ip, time, previous_ts")

HIT_GAPS = _build_sessionized_query("client_ip, epoch_ts, epoch_prev_ts, diff_ses")

SESSION_STARTS = _build_sessionized_query("client_ip, epoch_ts, session")

SESSION_IDS = build_query(
    ACCESS_SESSIONS_CTE,
    select="SELECT client_ip, time, request, user_session_id FROM numbered",
)

RETURN_VISIT_HITS = build_query(
    ACCESS_SESSIONS_CTE,
    select="""
    SELECT client_ip, time, epoch_ts, url, user_session_id FROM numbered
    WHERE user_session_id >= 2""",
)

HIT_SESSION_BOUNDS = build_query(
    ACCESS_SESSIONS_CTE,
    select="""
    SELECT client_ip, time, url, user_session_id,
        first_value(time) OVER visit AS beg_session, last_value(time) OVER visit AS end_session
    FROM numbered
    WINDOW visit AS (
        PARTITION BY client_ip, user_session_id ORDER BY epoch_us, time
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)""",
)
