"""DuckDB SQL reference implementation of the page view query."""

from footfall.plans.shared_sql import (
    ACCESS_SESSIONS_CTE,
    IS_PAGE,
    build_query,
    parse_integer,
)

PAGE_VIEW_ASSEMBLY = build_query(
    ACCESS_SESSIONS_CTE,
    f"""kinds AS (
        SELECT *, {IS_PAGE} AS is_page, {parse_integer("sent_bytes", 18, "BIGINT")} AS size
        FROM numbered WHERE url IS NOT NULL)""",
    """attached AS (
        SELECT *, last_value(if(is_page, epoch_us, NULL) IGNORE NULLS) OVER so_far AS view_us,
            last_value(if(is_page, url, NULL) IGNORE NULLS) OVER so_far AS view_url
        FROM kinds
        WINDOW so_far AS (
            PARTITION BY client_ip, user_session_id, ua ORDER BY epoch_us, NOT is_page, url
            ROWS UNBOUNDED PRECEDING))""",
    select="""
    SELECT client_ip, user_session_id, ua, make_timestamp(min(epoch_us)) AS view_time,
        view_url AS url, count(*) FILTER (NOT is_page) AS assets,
        coalesce(sum(size) FILTER (NOT is_page), 0)::DECIMAL(38, 0) AS asset_bytes,
        max(epoch_us) - min(epoch_us) AS load_micros
    FROM attached GROUP BY client_ip, user_session_id, ua, view_us, view_url""",
)
