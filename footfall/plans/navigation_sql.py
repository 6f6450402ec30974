"""DuckDB SQL reference implementations of the navigation queries."""

from footfall.plans.shared_sql import (
    ACCESS_SESSIONS_CTE,
    IS_PAGE,
    STEPS_CTE,
    extract_url_path,
    percentile,
    build_query,
    parse_integer,
)

ENTRY_EXIT_PAGES = build_query(
    STEPS_CTE,
    select="""
    SELECT url, count(DISTINCT trail) AS sessions, count(*) FILTER (step_no = 1) AS entries,
        count(*) FILTER (next_url IS NULL) AS exits,
        count(*) FILTER (step_no = 1 AND next_url IS NULL) AS bounces,
        avg(ses_len) FILTER (step_no = 1) AS avg_entry_ses_len
    FROM steps GROUP BY url""",
)

PAGE_DWELL_TIME = build_query(
    STEPS_CTE,
    select=f"""
    SELECT url, count(*) AS visits, count(dwell) AS timed_visits, avg(dwell) AS avg_dwell,
        {percentile("dwell", 50)} AS median_dwell
    FROM steps GROUP BY url""",
)

PAGE_TRANSITIONS = build_query(
    STEPS_CTE,
    select="""
    SELECT url AS from_url, next_url AS to_url, count(*) AS moves,
        count(DISTINCT trail) AS sessions, count(*) / sum(count(*)) OVER (PARTITION BY url) AS share
    FROM steps WHERE next_url IS NOT NULL GROUP BY url, next_url""",
)

TOP_SESSION_PATHS = build_query(
    STEPS_CTE,
    """openings AS (
        SELECT string_agg(url, ' ' ORDER BY step_no) AS opening, ses_len
        FROM steps WHERE step_no <= 4 GROUP BY trail, ses_len)""",
    select="""
    SELECT row_number() OVER (ORDER BY count(*) DESC, opening)::INTEGER AS path_rank, opening,
        count(*) AS sessions, avg(ses_len) AS avg_ses_len
    FROM openings GROUP BY opening ORDER BY path_rank LIMIT 100""",
)

PAGES_VISITED_TOGETHER = build_query(
    STEPS_CTE,
    """pairs AS (
        SELECT a.url, b.url AS other_url, count(DISTINCT trail) AS together
        FROM steps a JOIN steps b USING (trail)
        WHERE abs(a.step_no - b.step_no) <= 5 AND a.url <> b.url
        GROUP BY ALL HAVING together >= 2)""",
    "visiting AS (SELECT url, count(DISTINCT trail) AS trails FROM steps GROUP BY url)",
    select="""
    SELECT url,
        row_number() OVER (PARTITION BY url ORDER BY together DESC, other_url)::INTEGER
            AS pair_rank,
        other_url, together AS sessions, together / trails AS confidence
    FROM pairs JOIN visiting USING (url) QUALIFY pair_rank <= 5""",
)

_IS_FREQUENT = """count(*) OVER (PARTITION BY grown)
    >= (SELECT greatest(5, count(DISTINCT trail) / 50) FROM steps)"""

FREQUENT_PAGE_SEQUENCES = build_query(
    STEPS_CTE,
    f"""held(trail, page_sequence, page_count, end_step) AS (
        (SELECT trail, url AS grown, 1, min(step_no) FROM steps
        GROUP BY 1, 2 QUALIFY {_IS_FREQUENT})
        UNION ALL
        (SELECT trail, page_sequence || ' ' || url AS grown, page_count + 1, min(step_no)
        FROM held JOIN steps USING (trail) WHERE step_no > end_step AND page_count < 5
        GROUP BY 1, 2, 3 QUALIFY {_IS_FREQUENT}))""",
    select="""
    SELECT page_sequence, page_count, count(*) AS sessions FROM held WHERE page_count > 1
    GROUP BY ALL""",
)

SECTION_TRAFFIC = build_query(
    ACCESS_SESSIONS_CTE,
    f"""routed AS (
        SELECT url, arg_max(site_section, length(path_prefix)) AS site_section
        FROM (SELECT DISTINCT url, {extract_url_path("url")} AS path FROM hits)
        JOIN url_routes ON starts_with(path, path_prefix) GROUP BY url)""",
    """timed AS (
        SELECT *, coalesce(lead(epoch_ts) OVER (
            PARTITION BY client_ip, user_session_id ORDER BY epoch_us, url NULLS FIRST
        ) - epoch_ts, 0) AS spent
        FROM numbered)""",
    select="""
    SELECT coalesce(site_section, 'other') AS site_section, count(*) AS hits,
        count(DISTINCT (client_ip, user_session_id)) AS sessions,
        count(DISTINCT client_ip) AS clients, sum(spent)::BIGINT AS seconds_spent
    FROM timed LEFT JOIN routed USING (url) GROUP BY 1""",
)

BROKEN_LINKS = build_query(
    ACCESS_SESSIONS_CTE,
    f"""answers AS (
        SELECT client_ip, user_session_id, url, epoch_us,
            coalesce({parse_integer("elb_status_code")} BETWEEN 400 AND 499, false) AS refused,
            coalesce({parse_integer("elb_status_code")} BETWEEN 100 AND 399, false) AS worked
        FROM numbered WHERE {IS_PAGE})""",
    """moves AS (
        SELECT client_ip, lag(url) OVER along AS from_url, url AS to_url FROM answers
        WINDOW along AS (
            PARTITION BY client_ip, user_session_id ORDER BY epoch_us, url, refused, worked)
        QUALIFY refused AND lag(worked) OVER along AND from_url <> to_url)""",
    select="""
    SELECT from_url, to_url, count(*) AS moves, count(DISTINCT client_ip) AS clients
    FROM moves GROUP BY ALL""",
)
