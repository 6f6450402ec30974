"""DuckDB SQL reference implementations of the audience queries."""

from footfall.plans.shared_sql import (
    ACCESS_HITS_CTE,
    ACCESS_SESSIONS_CTE,
    AGENT,
    IS_PAGE,
    parse_duration,
    build_sessions_cte,
    build_query,
    parse_integer,
)


def _ua_family_sql(facet: str) -> str:
    return f"""(
        SELECT family FROM ua_rules WHERE facet = '{facet}' AND contains(lower(ua), lower(token))
        ORDER BY priority, rule_id LIMIT 1)"""


STANDARD_USER_AGENTS = f"""
    SELECT ua, {AGENT} AS agent, {_ua_family_sql("browser")} AS browser, {_ua_family_sql("platform")} AS platform,
        {_ua_family_sql("robot")} AS robot, requests
    FROM (SELECT ua, count(*) AS requests FROM access_log GROUP BY ua)"""

ENGAGEMENT_BY_AGENT = build_query(
    ACCESS_SESSIONS_CTE,
    """visits AS (
        SELECT client_ip, max(epoch_ts) - min(epoch_ts) AS ses_len,
            first(ua ORDER BY epoch_us, ua) AS ua
        FROM numbered GROUP BY client_ip, user_session_id)""",
    f"""named AS (
        SELECT *, coalesce({_ua_family_sql("browser")}, 'other') AS browser,
            coalesce({_ua_family_sql("platform")}, 'other') AS platform
        FROM visits)""",
    select="""
    SELECT CASE WHEN browser IS NULL AND platform IS NULL THEN 'all'
            WHEN browser IS NULL THEN 'platform' WHEN platform IS NULL THEN 'browser'
            ELSE 'both' END AS grain,
        browser, platform, count(*) AS sessions, count(DISTINCT client_ip) AS clients,
        avg(ses_len) AS avg_ses_len
    FROM named GROUP BY CUBE (browser, platform) HAVING count(*) > 0""",
)

SESSIONS_BY_NETWORK = build_query(
    ACCESS_SESSIONS_CTE,
    r"""dotted AS (
        SELECT DISTINCT client_ip, try_cast(string_split(client_ip, '.') AS BIGINT[]) AS octets
        FROM sessions WHERE regexp_full_match(client_ip, '\d{1,3}(\.\d{1,3}){3}'))""",
    """placed AS (
        SELECT client_ip, provider, kind FROM dotted JOIN ip_networks
            ON ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4]
                BETWEEN first_ip AND last_ip
        WHERE list_max(octets) <= 255
        QUALIFY row_number() OVER (
            PARTITION BY client_ip ORDER BY last_ip - first_ip, network_id) = 1)""",
    select="""
    SELECT provider, coalesce(kind, 'unknown') AS kind, count(DISTINCT client_ip) AS clients,
        count(*) AS sessions, sum(hits)::BIGINT AS hits, avg(ses_len) AS avg_ses_len
    FROM sessions LEFT JOIN placed USING (client_ip) GROUP BY 1, 2""",
)

TOP_HUMAN_CLIENTS = build_query(
    ACCESS_HITS_CTE,
    """robots AS (
        SELECT client_ip FROM client_labels WHERE is_robot IS NOT NULL
        GROUP BY client_ip HAVING last(is_robot ORDER BY labeled_at, label_id))""",
    f"""human AS (
        SELECT * FROM hits
        WHERE {_ua_family_sql("robot")} IS NULL AND client_ip NOT IN (SELECT client_ip FROM robots))""",
    build_sessions_cte("human"),
    select="""
    SELECT client_ip, sum(ses_len)::BIGINT AS total_ses_len, count(*) AS sessions,
        sum(hits)::BIGINT AS hits
    FROM sessions GROUP BY ALL ORDER BY total_ses_len DESC, client_ip LIMIT 10""",
)

ROBOT_LOAD = build_query(
    ACCESS_HITS_CTE,
    f"agents AS (SELECT ua, {_ua_family_sql('robot')} AS robot FROM (SELECT DISTINCT ua FROM hits))",
    select=f"""
    SELECT robot, count(DISTINCT client_ip) AS clients, count(*) AS hits,
        coalesce(sum({parse_integer("sent_bytes", 18, "DOUBLE")}), 0) / 1e6 AS sent_mb,
        coalesce(sum({parse_duration("backend_time")}), 0) AS backend_seconds
    FROM hits JOIN agents USING (ua) GROUP BY robot""",
)

TLS_USAGE = build_query(
    ACCESS_HITS_CTE,
    "used AS (SELECT client_ip, ua, ssl_protocol, count(*) AS hits FROM hits GROUP BY ALL)",
    select="""
    SELECT ssl_protocol, sum(hits)::BIGINT AS hits, count(*) AS clients,
        count(*) FILTER (NOT EXISTS (
            FROM used other WHERE (other.client_ip, other.ua) = (used.client_ip, used.ua)
                AND other.ssl_protocol NOT IN ('-', used.ssl_protocol))) AS dependent_clients
    FROM used GROUP BY ssl_protocol""",
)

SIMILAR_CLIENTS = build_query(
    ACCESS_HITS_CTE,
    f"""seen AS (
        SELECT client_ip, url, count(*) OVER (PARTITION BY client_ip) AS size
        FROM (SELECT DISTINCT client_ip, url FROM hits WHERE {IS_PAGE}) QUALIFY size >= 20)""",
    select="""
    SELECT a.client_ip AS client_a, b.client_ip AS client_b, count(*) AS shared_pages,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM seen a JOIN seen b ON a.url = b.url AND a.client_ip < b.client_ip
    GROUP BY a.client_ip, b.client_ip, a.size, b.size HAVING jaccard >= 0.6""",
)
