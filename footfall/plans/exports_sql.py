"""DuckDB reference SQL for the export queries."""

from footfall.plans.shared_sql import ACCESS_HITS_CTE, ACCESS_SESSIONS_CTE, build_query

CLIENT_TIMELINE = build_query(
    ACCESS_HITS_CTE,
    select="""
    SELECT row_number() OVER (ORDER BY client_ip, epoch_us, url NULLS FIRST, time) AS row_no,
        client_ip, time, url
    FROM hits""",
)

SESSION_JSON_EXPORT = build_query(
    ACCESS_SESSIONS_CTE,
    """placed AS (
        SELECT *, row_number() OVER (
            PARTITION BY client_ip, user_session_id ORDER BY epoch_us, url NULLS FIRST) AS place
        FROM numbered JOIN sessions USING (client_ip, user_session_id))""",
    select="""
    SELECT client_ip, user_session_id, (place - 1) // 1000 + 1 AS record_no, beg_time,
        list({'offset_s': epoch_ts - beg_time, 'url': url} ORDER BY place) AS hit_list
    FROM placed GROUP BY 1, 2, 3, 4""",
)
