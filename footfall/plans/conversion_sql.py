"""DuckDB SQL reference implementations of the conversion queries."""

from footfall.plans.shared_sql import (
    ACCESS_SESSIONS_CTE,
    BEACON_PATH,
    BEACONS_CTE,
    extract_url_path,
    build_sessions_cte,
    build_query,
)

CHECKOUT_FUNNEL = build_query(
    ACCESS_SESSIONS_CTE,
    """stages(step_no, path) AS (
        VALUES (1, '/cart'), (2, '/checkout/address'), (3, '/checkout/pay'),
            (4, '/checkout/done'))""",
    f"step_hits AS (SELECT * FROM numbered JOIN stages ON {extract_url_path('url')} = path)",
    """reached AS (
        SELECT client_ip, user_session_id, step_no, min(epoch_ts) AS entered,
            min(epoch_us) AS reached_us, min(epoch_ts) AS reached_ts
        FROM step_hits WHERE step_no = 1 GROUP BY ALL
        UNION ALL
        SELECT client_ip, user_session_id, h.step_no, entered, min(epoch_us), min(epoch_ts)
        FROM reached r JOIN step_hits h USING (client_ip, user_session_id)
        WHERE h.step_no = r.step_no + 1 AND epoch_us > reached_us GROUP BY ALL)""",
    select="""
    SELECT step_no, path, count(entered) AS sessions,
        count(entered) / nullif(lag(count(entered)) OVER (ORDER BY step_no), 0)
            AS share_of_previous,
        avg(reached_ts - entered) AS avg_seconds
    FROM stages LEFT JOIN reached USING (step_no) GROUP BY step_no, path""",
)

CAMPAIGN_ATTRIBUTION = build_query(
    BEACONS_CTE,
    f"""views AS (
        SELECT *, {BEACON_PATH} AS path, nullif(substr(list_filter(
            string_split(regexp_extract(page_url, '(?s)[?](.*)', 1), '&'),
            lambda piece: starts_with(piece, 'campaign='))[1], 10), '') AS campaign
        FROM beacons WHERE ts IS NOT NULL AND cookie_id IS NOT NULL)""",
    "touched AS (SELECT * FROM views WHERE campaign IS NOT NULL)",
    """credited AS (
        SELECT t.campaign, c.epoch_ts - t.epoch_ts AS delay
        FROM views c LEFT JOIN touched t
            ON t.cookie_id = c.cookie_id AND c.epoch_us - t.epoch_us BETWEEN 0 AND 604800000000
        WHERE c.path = '/checkout/done'
        QUALIFY row_number() OVER (PARTITION BY c.hit_id ORDER BY t.ts DESC, t.hit_id DESC) = 1)""",
    select="""
    SELECT campaign, count(*) FILTER (is_touch) AS touches,
        count(*) FILTER (NOT is_touch) AS conversions, avg(delay) AS avg_delay
    FROM (
        SELECT campaign, delay, false AS is_touch FROM credited
        UNION ALL SELECT campaign, NULL, true FROM touched)
    GROUP BY campaign""",
)

VISITS_TO_PURCHASE = build_query(
    BEACONS_CTE,
    build_sessions_cte(
        "(FROM beacons WHERE ts IS NOT NULL AND cookie_id IS NOT NULL)", "cookie_id"
    ),
    f"""histories AS (
        SELECT cookie_id, min(user_session_id) FILTER (buys) AS buying_visit,
            min(epoch_ts) FILTER (buys) - min(epoch_ts) AS wait
        FROM (SELECT *, {BEACON_PATH} = '/checkout/done' AS buys FROM numbered) GROUP BY ALL)""",
    select="""
    SELECT user_session_id AS visit_no, count(*) AS cookies,
        count(*) FILTER (user_session_id = buying_visit) AS buyers,
        avg(wait) FILTER (user_session_id = buying_visit) AS avg_wait
    FROM sessions JOIN histories USING (cookie_id)
    WHERE buying_visit IS NULL OR user_session_id <= buying_visit GROUP BY 1""",
)
