"""DuckDB SQL reference implementations of the page graph queries."""

from footfall.plans.shared_sql import STEPS_CTE, extract_url_path, build_query

_GRAPH_CTE = f"""
    nodes AS (
        SELECT url, {extract_url_path("url")} AS path, count(*) AS visits, count(next_url) AS leaving,
            count(*) OVER () AS n
        FROM steps GROUP BY url),
    edges AS (
        SELECT url, next_url, count(*) AS moves FROM steps
        WHERE next_url IS NOT NULL GROUP BY ALL)"""

PAGE_RANK = build_query(
    STEPS_CTE,
    _GRAPH_CTE,
    """scores AS (
        SELECT 0 AS iteration, url, leaving, n, 1 / n AS score FROM nodes
        UNION ALL
        SELECT iteration + 1, url, leaving, n, 0.15 / n + 0.85 * (
            coalesce(received, 0) + sum(if(leaving = 0, score, 0)) OVER () / n)
        FROM scores LEFT JOIN (
            SELECT next_url, sum(score * moves / leaving) AS received
            FROM scores JOIN edges USING (url) GROUP BY next_url) ON next_url = url
        WHERE iteration < 20)""",
    select="SELECT url, score FROM scores WHERE iteration = 20",
)

PAGE_CONVERSION_CHANCE = build_query(
    STEPS_CTE,
    _GRAPH_CTE,
    """chances AS (
        SELECT 0 AS iteration, url, visits, path = '/checkout/done' AS is_goal,
            is_goal::DOUBLE AS chance
        FROM nodes
        UNION ALL
        SELECT iteration + 1, url, visits, is_goal, if(is_goal, 1, coalesce(onward, 0) / visits)
        FROM chances LEFT JOIN (
            SELECT e.url, sum(moves * chance) AS onward
            FROM edges e JOIN chances c ON c.url = next_url GROUP BY e.url) USING (url)
        WHERE iteration < 15)""",
    select="SELECT url, visits, chance FROM chances WHERE iteration = 15",
)

PAGE_CLICK_DEPTH = build_query(
    STEPS_CTE,
    _GRAPH_CTE,
    """depths(url, depth) USING KEY (url) AS (
        SELECT url, 0 FROM nodes WHERE path = '/'
        UNION ALL
        SELECT DISTINCT next_url, depth + 1 FROM depths JOIN edges USING (url)
        WHERE next_url NOT IN (SELECT url FROM recurring.depths))""",
    select="SELECT url, depth FROM nodes LEFT JOIN depths USING (url)",
)
