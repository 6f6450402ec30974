"""DuckDB reference queries for the sessionization rule analyses."""

from footfall.plans.shared_sql import (
    ACCESS_HITS_CTE,
    ACCESS_SESSIONS_CTE,
    build_sessions_cte,
    build_query,
)

GAP_THRESHOLD_SWEEP = build_query(
    ACCESS_HITS_CTE,
    "limits AS (SELECT unnest([60, 300, 600, 900, 1800, 3600]) AS gap_seconds)",
    """tried AS (
        SELECT client_ip, epoch_us, epoch_ts,
            unnest((SELECT list(gap_seconds) FROM limits)) AS gap_seconds
        FROM hits)""",
    build_sessions_cte("tried", keys="gap_seconds, client_ip", gap="gap_seconds"),
    select="""
    SELECT gap_seconds, count(ses_len) AS sessions,
        count(*) FILTER (hits = 1) AS single_hit_sessions, avg(ses_len) AS avg_ses_len,
        max(ses_len) AS max_ses_len
    FROM limits LEFT JOIN sessions USING (gap_seconds) GROUP BY ALL""",
)

HIT_GAP_HISTOGRAM = build_query(
    ACCESS_HITS_CTE,
    """pauses AS (
        SELECT client_ip,
            epoch_ts - lag(epoch_ts) OVER (PARTITION BY client_ip ORDER BY epoch_ts) AS pause
        FROM hits)""",
    """bins AS (
        SELECT CASE WHEN pause = 0 THEN 0 ELSE pow(2, floor(log2(pause)))::BIGINT END AS gap_from,
            count(*) AS gaps, count(DISTINCT client_ip) AS clients
        FROM pauses WHERE pause IS NOT NULL GROUP BY ALL)""",
    select="""
    SELECT *, sum(gaps) OVER (ORDER BY gap_from) / sum(gaps) OVER () AS cumulative_share
    FROM bins""",
)

CAPPED_SESSIONS = build_query(
    ACCESS_SESSIONS_CTE,
    """starts AS (
        SELECT client_ip, user_session_id AS visit, beg_time,
            if(user_session_id = 1, 'first', 'pause') AS cause
        FROM sessions
        UNION ALL
        SELECT s.client_ip, visit, min(epoch_ts), 'limit'
        FROM starts s JOIN numbered n
            ON n.client_ip = s.client_ip AND user_session_id = visit AND epoch_ts >= beg_time + 1800
        GROUP BY 1, 2)""",
    select="""
    SELECT h.client_ip,
        row_number() OVER (PARTITION BY h.client_ip ORDER BY beg_time) AS user_session_id,
        beg_time, max(epoch_ts) AS end_time, max(epoch_ts) - beg_time AS ses_len,
        count(*) AS hits, cause
    FROM hits h ASOF JOIN starts s ON h.client_ip = s.client_ip AND epoch_ts >= beg_time
    GROUP BY h.client_ip, beg_time, cause""",
)
