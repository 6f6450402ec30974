"""DuckDB reference queries for the final output of the streaming monitoring jobs."""

from footfall.plans.shared_sql import (
    BEACON_PATH,
    ON_TIME_HITS_CTE,
    seconds,
    build_query,
)

STREAM_BURST_ALERTS = build_query(
    ON_TIME_HITS_CTE,
    """bursts AS (
        SELECT DISTINCT client_ip, epoch_ts,
            count(*) OVER (PARTITION BY client_ip ORDER BY epoch_ts RANGE 59 PRECEDING) AS rate
        FROM timely QUALIFY rate >= 20)""",
    """alerts AS (
        SELECT client_ip, min(epoch_ts) AS alert_time, arg_min(rate, epoch_ts) AS hits
        FROM bursts GROUP BY client_ip
        UNION ALL
        SELECT client_ip, min(epoch_ts), arg_min(rate, epoch_ts)
        FROM alerts JOIN bursts USING (client_ip) WHERE epoch_ts >= alert_time + 900
        GROUP BY client_ip)""",
    select="SELECT * FROM alerts",
)

STREAM_ABANDONED_CARTS = build_query(
    f"""views AS (
        SELECT hit_id, cookie_id, epoch_us(ts) AS epoch_us, {seconds("ts")} AS epoch_ts,
            {BEACON_PATH} AS path
        FROM cookie_hits
        WHERE cookie_id IS NOT NULL
            AND {seconds("received_at")} - {seconds("ts")} BETWEEN 0 AND 7199)""",
    select="""
    SELECT DISTINCT hit_id, cookie_id, epoch_ts AS cart_time FROM views c
    WHERE path = '/cart' AND NOT EXISTS (
        SELECT 1 FROM views p WHERE p.path = '/checkout/done' AND p.cookie_id = c.cookie_id
            AND p.epoch_us - c.epoch_us BETWEEN 1 AND 899999999)""",
)
