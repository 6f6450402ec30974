"""DuckDB reference SQL for the exact engagement queries."""

from footfall.plans.shared_sql import (
    ACCESS_SESSIONS_CTE,
    BEACONS_CTE,
    IS_PAGE,
    epoch_to_date,
    floor_to_multiple,
    percentile,
    seconds,
    build_query,
)

SESSION_BOUNDS = build_query(
    ACCESS_SESSIONS_CTE,
    select="SELECT client_ip, user_session_id, end_time, beg_time FROM sessions",
)

SESSION_URLS_EXACT = build_query(
    ACCESS_SESSIONS_CTE,
    select="""
    SELECT client_ip, user_session_id, count(DISTINCT url) AS distinct_urls
    FROM numbered GROUP BY ALL""",
)

_PAGE_COUNTS_CTE = f"""page_counts AS (
    SELECT client_ip, user_session_id, count(DISTINCT url) FILTER ({IS_PAGE}) AS distinct_urls
    FROM numbered GROUP BY ALL)"""

SESSION_PAGE_URLS = build_query(
    ACCESS_SESSIONS_CTE, _PAGE_COUNTS_CTE, select="SELECT * FROM page_counts"
)

CLIENT_TOTAL_TIME = build_query(
    ACCESS_SESSIONS_CTE,
    select="""
    SELECT client_ip, count(*) AS sessions, sum(ses_len)::BIGINT AS total_ses_len,
        rank() OVER (ORDER BY sum(ses_len) DESC) AS time_rank
    FROM sessions GROUP BY client_ip""",
)

DAILY_SESSION_SUMMARY = build_query(
    ACCESS_SESSIONS_CTE,
    _PAGE_COUNTS_CTE,
    f"""days AS (
        SELECT moment::DATE AS log_date, {floor_to_multiple("epoch_ts", 86400)} AS day_start,
            count(DISTINCT client_ip) AS active_clients
        FROM hits GROUP BY ALL)""",
    select="""
    SELECT log_date, active_clients,
        count(*) FILTER (beg_time >= day_start) AS sessions,
        count(*) FILTER (beg_time >= day_start AND user_session_id = 1) AS first_sessions,
        count(*) FILTER (beg_time >= day_start AND distinct_urls = 1) AS bounces,
        avg(ses_len) FILTER (beg_time >= day_start) AS avg_ses_len,
        sum(least(end_time, day_start + 86400) - greatest(beg_time, day_start))::BIGINT
            AS seconds_spent
    FROM sessions JOIN page_counts USING (client_ip, user_session_id)
    JOIN days ON beg_time < day_start + 86400 AND end_time >= day_start
    GROUP BY 1, 2""",
)

SESSION_LENGTH_PERCENTILES = build_query(
    ACCESS_SESSIONS_CTE,
    """kinds AS (
        SELECT unnest([if(user_session_id = 1, 'first', 'return'), 'all']) AS visit_kind, ses_len
        FROM sessions)""",
    select=f"""
    SELECT visit_kind, count(*) AS sessions, {percentile("ses_len", 50)} AS p50,
        {percentile("ses_len", 90)} AS p90, {percentile("ses_len", 99)} AS p99,
        max(ses_len) AS max_ses_len
    FROM kinds GROUP BY visit_kind""",
)

RETENTION_COHORTS = build_query(
    BEACONS_CTE,
    f"""active AS (
        SELECT DISTINCT cookie_id, {epoch_to_date(seconds("received_at"))} AS active_date
        FROM beacons WHERE cookie_id IS NOT NULL)""",
    """cohorts AS (
        SELECT cohort_date, (active_date - cohort_date)::INTEGER AS day_offset, count(*) AS cookies
        FROM (SELECT *, min(active_date) OVER (PARTITION BY cookie_id) AS cohort_date FROM active)
        GROUP BY ALL)""",
    select="""
    SELECT *, cookies / first_value(cookies) OVER (PARTITION BY cohort_date ORDER BY day_offset)
        AS retention
    FROM cohorts""",
)

DAILY_TOP_CLIENTS = build_query(
    ACCESS_SESSIONS_CTE,
    f"""totals AS (
        SELECT {epoch_to_date("beg_time")} AS log_date, client_ip, sum(ses_len)::BIGINT AS total_ses_len
        FROM sessions GROUP BY ALL)""",
    """ranked AS (
        SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY total_ses_len DESC, client_ip)
            AS day_rank
        FROM totals)""",
    select="""
    SELECT t.log_date, t.day_rank, t.client_ip, t.total_ses_len, y.day_rank AS previous_rank
    FROM ranked t LEFT JOIN ranked y ON y.client_ip = t.client_ip AND y.log_date = t.log_date - 1
    WHERE t.day_rank <= 10""",
)
