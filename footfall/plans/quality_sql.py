"""DuckDB SQL reference implementations of the data quality checks on the raw log."""

from footfall.plans.shared_sql import (
    ARRIVAL_DELAY,
    PARSED_CTE,
    RAW_HITS_CTE,
    RAW_SESSIONS_CTE,
    epoch_to_date,
    floor_to_multiple,
    build_line_pattern,
    build_sessions_cte,
    build_query,
)

LOG_QUARANTINE = build_query(
    RAW_HITS_CTE,
    select=f"""
    SELECT file_name, line_no,
        CASE WHEN regexp_full_match(l.value, ' *') THEN 'blank'
            WHEN regexp_matches(l.value, '{build_line_pattern("-")}') THEN 'no_backend'
            WHEN p.value IS NULL THEN 'malformed'
            WHEN h.value IS NULL THEN 'bad_time'
            ELSE 'no_url' END AS reason,
        l.value
    FROM elb_log l
    LEFT JOIN parsed p USING (file_name, line_no)
    LEFT JOIN hits h USING (file_name, line_no)
    WHERE h.url IS NULL""",
)

LOG_FILE_AUDIT = build_query(
    RAW_HITS_CTE,
    f"delays AS (SELECT file_name, line_no, epoch_ts, {ARRIVAL_DELAY} AS delay FROM hits)",
    """files AS (
        SELECT file_name, count(*) AS line_count, count(*) - count(p.value) AS malformed,
            count(epoch_ts) AS hits, min(epoch_ts) AS first_time, max(epoch_ts) AS last_time,
            count(*) FILTER (delay >= 7200) AS late_hits, min(l.delivered_at) AS delivered_at,
            string_agg(l.value, chr(10) ORDER BY line_no) AS content
        FROM elb_log l
        LEFT JOIN parsed p USING (file_name, line_no)
        LEFT JOIN delays USING (file_name, line_no)
        GROUP BY file_name)""",
    select="""
    SELECT * EXCLUDE (delivered_at, content), nullif(
        first_value(file_name) OVER (PARTITION BY content ORDER BY delivered_at, file_name),
        file_name) AS copy_of
    FROM files""",
)

REPEATED_LINE_REMOVAL = build_query(
    PARSED_CTE,
    select="""
    SELECT file_name, line_no, value, count(*) OVER (PARTITION BY value) AS copies,
        count(DISTINCT file_name) OVER (PARTITION BY value) AS files
    FROM parsed
    QUALIFY row_number() OVER (PARTITION BY value ORDER BY delivered_at, file_name, line_no) = 1""",
)

LATE_HIT_RESTATEMENT = build_query(
    RAW_SESSIONS_CTE,
    build_sessions_cte(f"(FROM hits WHERE {ARRIVAL_DELAY} < 7200)", name="punctual_"),
    f"""late AS (
        SELECT client_ip, user_session_id, count(*) AS late_hits FROM numbered
        WHERE {ARRIVAL_DELAY} >= 7200 GROUP BY ALL)""",
    """restated AS (
        SELECT s.client_ip, s.beg_time, s.end_time, s.ses_len, late_hits,
            count(e.beg_time) AS early_sessions,
            s.ses_len - coalesce(sum(e.ses_len), 0)::BIGINT AS added_seconds
        FROM sessions s JOIN late USING (client_ip, user_session_id)
        LEFT JOIN punctual_sessions e
            ON e.client_ip = s.client_ip AND e.beg_time BETWEEN s.beg_time AND s.end_time
        GROUP BY 1, 2, 3, 4, 5)""",
    select="""
    SELECT *, CASE WHEN early_sessions = 0 THEN 'new' WHEN early_sessions > 1 THEN 'joined'
        WHEN added_seconds > 0 THEN 'extended' ELSE 'filled' END AS effect
    FROM restated""",
)

LOG_COVERAGE = build_query(
    RAW_HITS_CTE,
    f"""active AS (
        SELECT elb, {floor_to_multiple("epoch_ts", 60)} AS tick, count(*) AS hits FROM hits GROUP BY ALL)""",
    """service AS (
        SELECT *, sum(resumes) OVER (PARTITION BY elb ORDER BY tick) AS period FROM (
            SELECT *, coalesce(
                tick - lag(tick) OVER (PARTITION BY elb ORDER BY tick) > 90 * 86400, true
            )::INTEGER AS resumes FROM active))""",
    f"""ticks AS (
        SELECT elb, tick, hits, (period, count(hits) OVER (PARTITION BY elb ORDER BY tick)) AS run
        FROM (
            SELECT elb, period, unnest(range(
                {floor_to_multiple("min(tick)", 86400)}, {floor_to_multiple("max(tick)", 86400)} + 86400, 60)) AS tick
            FROM service GROUP BY elb, period)
        LEFT JOIN active USING (elb, tick))""",
    """measured AS (
        SELECT *, if(hits IS NULL, count_if(hits IS NULL) OVER (PARTITION BY elb, run), 0) AS span
        FROM ticks)""",
    select=f"""
    SELECT elb, {epoch_to_date("tick")} AS log_date, coalesce(sum(hits), 0)::BIGINT AS hits,
        count(hits) AS active_minutes, max(span)::BIGINT AS longest_silence,
        count(DISTINCT run) FILTER (span >= 15) AS holes
    FROM measured GROUP BY 1, 2""",
)
