"""DuckDB reference SQL for the identity queries."""

from footfall.plans.shared_sql import (
    ACCESS_HITS_CTE,
    AGENT,
    BEACONS_CTE,
    seconds,
    build_sessions_cte,
    build_query,
)

_SELECT_ALL_SESSIONS = "SELECT * FROM sessions"

SESSIONS_BY_IP_PORT = build_query(
    ACCESS_HITS_CTE,
    build_sessions_cte(keys="client_ip, client_port"),
    select=_SELECT_ALL_SESSIONS,
)

SESSIONS_BY_DEVICE = build_query(
    ACCESS_HITS_CTE,
    build_sessions_cte(
        f"(SELECT *, {AGENT} AS agent FROM hits)", "client_ip, client_port, agent"
    ),
    select=_SELECT_ALL_SESSIONS,
)

SESSIONS_BY_USER_ID = build_query(
    f"""hits AS (
        SELECT user_id, epoch_us(ts) AS epoch_us, {seconds("ts")} AS epoch_ts FROM events
        WHERE user_id IS NOT NULL AND ts IS NOT NULL)""",
    build_sessions_cte(keys="user_id"),
    select=_SELECT_ALL_SESSIONS,
)


def _non_null_beacons_cte(*columns: str) -> str:
    predicate = " AND ".join(
        f"{column} IS NOT NULL" for column in ("ts", "cookie_id", *columns)
    )
    return f"{BEACONS_CTE}, hits AS (SELECT * FROM beacons WHERE {predicate})"


SESSIONS_BY_COOKIE = build_query(
    _non_null_beacons_cte(),
    build_sessions_cte(keys="cookie_id"),
    select="""
    SELECT s.*, count(DISTINCT client_ip) AS addresses
    FROM sessions s JOIN numbered USING (cookie_id, user_session_id) GROUP BY ALL""",
)

IDENTITY_KEY_COMPARISON = build_query(
    _non_null_beacons_cte("client_ip", "client_port", "ua"),
    build_sessions_cte(keys="cookie_id", name="cookie_"),
    "kinds AS (SELECT ['cookie', 'ip', 'ip_port', 'ip_agent', 'ip_port_agent'] AS names)",
    f"""keyed AS (
        SELECT epoch_us, epoch_ts, cookie_id, user_session_id AS cookie_session,
            unnest((SELECT names FROM kinds)) AS key_kind,
            unnest([[cookie_id::VARCHAR], [client_ip], [client_ip, client_port::VARCHAR],
                [client_ip, {AGENT}], [client_ip, client_port::VARCHAR, {AGENT}]]) AS who
        FROM cookie_numbered)""",
    build_sessions_cte("keyed", keys="key_kind, who"),
    """agreed AS (
        SELECT key_kind, sum(n * (n - 1) / 2) AS pairs
        FROM (SELECT key_kind, count(*) AS n FROM numbered
            GROUP BY key_kind, who, user_session_id, cookie_id, cookie_session)
        GROUP BY ALL)""",
    select="""
    SELECT key_kind, count(DISTINCT who) AS identities, count(ses_len) AS sessions,
        avg(ses_len) AS avg_ses_len,
        max(pairs) / nullif(sum(hits * (hits - 1) / 2), 0) AS pair_precision,
        max(pairs) / (SELECT nullif(sum(c.hits * (c.hits - 1) / 2), 0) FROM cookie_sessions c)
            AS pair_recall
    FROM (SELECT unnest(names) AS key_kind FROM kinds)
    LEFT JOIN sessions USING (key_kind) LEFT JOIN agreed USING (key_kind)
    GROUP BY key_kind""",
)

SHARED_ADDRESSES = build_query(
    _non_null_beacons_cte("client_ip"),
    build_sessions_cte(keys="client_ip, cookie_id"),
    """crowds AS (
        SELECT *, (
            SELECT count(*) FROM sessions o
            WHERE o.client_ip = s.client_ip AND s.beg_time BETWEEN o.beg_time AND o.end_time
        ) AS crowd
        FROM sessions s)""",
    select="""
    SELECT client_ip, count(DISTINCT cookie_id) AS cookies, count(*) AS sessions,
        max(crowd) AS peak_open, first(beg_time ORDER BY crowd DESC, beg_time) AS peak_time
    FROM crowds GROUP BY client_ip HAVING cookies >= 2""",
)

COOKIE_ADDRESS_SPANS = build_query(
    _non_null_beacons_cte("client_ip"),
    """runs AS (
        SELECT *, row_number() OVER (PARTITION BY cookie_id ORDER BY ts, hit_id)
            - row_number() OVER (PARTITION BY cookie_id, client_ip ORDER BY ts, hit_id) AS run,
            row_number() OVER (ORDER BY ts, hit_id) AS place
        FROM hits)""",
    """spans AS (
        SELECT cookie_id, client_ip, min(place) AS place, min(epoch_ts) AS first_time,
            max(epoch_ts) AS last_time, count(*) AS hits
        FROM runs GROUP BY cookie_id, client_ip, run)""",
    select="""
    SELECT cookie_id, row_number() OVER along AS span_no, client_ip, first_time, last_time, hits,
        lead(first_time) OVER along AS next_time,
        coalesce(lead(first_time) OVER along - last_time < 900, false) AS mid_session
    FROM spans WINDOW along AS (PARTITION BY cookie_id ORDER BY place)""",
)

_VISITORS_CTE = """
    links AS (SELECT DISTINCT cookie_id, account_id FROM beacons WHERE cookie_id IS NOT NULL),
    reach AS (
        SELECT cookie_id, cookie_id AS other FROM links
        UNION
        SELECT r.cookie_id, b.cookie_id
        FROM reach r JOIN links a ON a.cookie_id = r.other JOIN links b USING (account_id)),
    visitors AS (SELECT cookie_id, min(other) AS visitor_id FROM reach GROUP BY ALL)"""

VISITOR_STITCHING = build_query(
    BEACONS_CTE,
    _VISITORS_CTE,
    """sizes AS (
        SELECT visitor_id, count(DISTINCT cookie_id) AS cookies,
            count(DISTINCT account_id) AS accounts
        FROM visitors JOIN links USING (cookie_id) GROUP BY ALL)""",
    select="SELECT * FROM visitors JOIN sizes USING (visitor_id)",
)

STITCHED_VISITOR_ENGAGEMENT = build_query(
    _non_null_beacons_cte(),
    _VISITORS_CTE,
    build_sessions_cte(
        "(SELECT * FROM hits JOIN visitors USING (cookie_id))", keys="visitor_id"
    ),
    """mixed AS (
        SELECT visitor_id, user_session_id, count(DISTINCT cookie_id) AS cookies
        FROM numbered GROUP BY ALL)""",
    select="""
    SELECT visitor_id, count(*) AS sessions, count(*) FILTER (cookies > 1) AS multi_cookie_sessions,
        sum(hits)::BIGINT AS hits, sum(ses_len)::BIGINT AS total_ses_len
    FROM sessions JOIN mixed USING (visitor_id, user_session_id) GROUP BY ALL""",
)
