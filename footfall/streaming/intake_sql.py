"""DuckDB SQL batch reference queries for the final output of the streaming ingestion jobs."""

from footfall.plans.shared_sql import BEACONS_CTE, RAW_HITS_CTE, seconds, build_query

STREAM_LOG_INGEST = build_query(
    RAW_HITS_CTE,
    select="""
    SELECT file_name, line_no, moment::DATE AS log_date, epoch_ts, client_ip, url, ua FROM hits""",
)

STREAM_COOKIE_DEDUP = build_query(
    BEACONS_CTE,
    select=f"""
    SELECT hit_id, {seconds("received_at")} AS received_time, epoch_ts, cookie_id, account_id,
        client_ip, page_url
    FROM beacons""",
)
