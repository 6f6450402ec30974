"""DuckDB reference query for the session summaries after old hits have expired."""

from footfall.functions.times import midnight
from footfall.plans.shared_sql import ACCESS_SESSIONS_CTE, build_query
from footfall.site import RETENTION_CUTOFFS

LOG_RETENTION_ARCHIVE = build_query(
    ACCESS_SESSIONS_CTE,
    select=f"""
    SELECT client_ip, user_session_id, min(epoch_ts) AS beg_time, max(epoch_ts) AS end_time,
        count(*) AS hits, count(DISTINCT url) AS distinct_urls,
        if(max(epoch_ts) < {midnight(max(RETENTION_CUTOFFS))}, 0, count(*)) AS stored_hits
    FROM numbered GROUP BY 1, 2""",
)
