"""DuckDB reference SQL for the final state of the incremental tables, as a full recompute."""

from footfall.plans.shared_sql import (
    PARSED_CTE,
    RAW_HITS_CTE,
    build_hits_cte,
    build_sessions_cte,
    build_query,
)

_ALL_HITS_CTE = build_hits_cte(
    "(SELECT client_ip, time, request, ua FROM access_log"
    " UNION ALL SELECT client_ip, time, request, ua FROM parsed)"
)

INCREMENTAL_LOG_LOAD = build_query(
    RAW_HITS_CTE,
    select="""
    SELECT file_name, moment::DATE AS log_date, count(*) AS hits,
        count(DISTINCT client_ip) AS clients, min(epoch_ts) AS first_time,
        max(epoch_ts) AS last_time
    FROM hits GROUP BY ALL""",
)

SESSION_TABLE_UPSERT = build_query(
    PARSED_CTE,
    _ALL_HITS_CTE,
    build_sessions_cte(),
    select="SELECT * EXCLUDE (user_session_id) FROM sessions",
)

CLIENT_PROFILE_MERGE = build_query(
    PARSED_CTE,
    _ALL_HITS_CTE,
    select="""
    SELECT client_ip, min(epoch_ts) AS first_time, max(epoch_ts) AS last_time, count(*) AS hits,
        count(DISTINCT moment::DATE) AS active_days, last(ua ORDER BY epoch_us, ua) AS last_ua
    FROM hits GROUP BY ALL""",
)
