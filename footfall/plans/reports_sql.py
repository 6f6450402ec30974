"""DuckDB reference queries for the exact (non-approximate) reports."""

from footfall.plans.shared_sql import RAW_SESSIONS_CTE, build_query

SESSION_LENGTHS = build_query(
    RAW_SESSIONS_CTE,
    select="SELECT client_ip, user_session_id, end_time, beg_time, ses_len FROM sessions",
)

SESSION_PREVIEW = f"{SESSION_LENGTHS} ORDER BY client_ip, user_session_id LIMIT 100"

TOP_SESSIONS_BY_LENGTH = (
    f"{SESSION_LENGTHS} ORDER BY ses_len DESC, client_ip, user_session_id LIMIT 10"
)

AVG_SESSION_LENGTH = build_query(
    RAW_SESSIONS_CTE, select="SELECT avg(ses_len) AS avg_ses_len FROM sessions"
)

CLIENT_AVG_SESSION_LENGTH = build_query(
    RAW_SESSIONS_CTE,
    select="SELECT client_ip, avg(ses_len) AS avg_ses_len FROM sessions GROUP BY ALL",
)

TOP_CLIENTS_BY_TIME = build_query(
    RAW_SESSIONS_CTE,
    select="""
    SELECT client_ip, sum(ses_len)::BIGINT AS total_ses_len FROM sessions
    GROUP BY ALL ORDER BY total_ses_len DESC, client_ip LIMIT 10""",
)
