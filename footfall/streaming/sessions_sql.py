"""DuckDB reference queries for the final output of the streaming session jobs."""

from footfall.plans.shared_sql import (
    RAW_SESSIONS_CTE,
    ON_TIME_HITS_CTE,
    build_sessions_cte,
    build_query,
)

STREAM_SESSIONS = build_query(
    ON_TIME_HITS_CTE,
    build_sessions_cte("timely"),
    select="SELECT * EXCLUDE (user_session_id) FROM sessions",
)

STREAM_TOP_CLIENTS = build_query(
    RAW_SESSIONS_CTE,
    select="""
    SELECT row_number() OVER (ORDER BY sum(ses_len) DESC, client_ip)::INTEGER AS board_rank,
        client_ip, sum(ses_len)::BIGINT AS total_ses_len, count(*) AS sessions
    FROM sessions GROUP BY client_ip ORDER BY board_rank LIMIT 10""",
)
