"""Shared CTEs and SQL expression builders for the DuckDB reference queries.

The queries favour the simplest formulation, with one window per key, and share no expressions
with the Spark code. They are slow on large data but provide an independent check on small data.
"""

from footfall.sources.log_lines import FIELDS, LINE_FORMAT

_TOKEN = r"([^ \t\n\x0B\f\r]+)"
_HOST_PORT = f"{_TOKEN}:{_TOKEN}"


def build_line_pattern(backend: str = _HOST_PORT) -> str:
    """Build a regex that matches a log line, with one capture group per field."""
    pattern = LINE_FORMAT.format(
        token=_TOKEN, client=_HOST_PORT, backend=backend, quoted='"([^"]*)"'
    )
    return f"^{pattern}$"


def build_query(*ctes: str, select: str) -> str:
    """Build a query from CTEs and a final ``select`` statement."""
    return f"WITH RECURSIVE {', '.join(ctes)} {select}"


def seconds(timestamp: str) -> str:
    """Return SQL that converts a timestamp to epoch seconds, rounding down."""
    return f"(epoch_us(date_trunc('second', {timestamp})) // 1000000)"


def floor_to_multiple(epoch_seconds: str, width: int) -> str:
    """Return SQL that rounds epoch seconds down to a multiple of ``width``."""
    return f"(floor(({epoch_seconds}) / {width})::BIGINT * {width})"


def epoch_to_date(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return f"make_timestamp(({epoch_seconds}) * 1000000)::DATE"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses a log timestamp, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}')
        THEN try_cast(left(rtrim({text}, 'Z'), 26) AS TIMESTAMP) END"""


def parse_integer(text: str, max_digits: int = 9, data_type: str = "INTEGER") -> str:
    """Return SQL that parses a port, status code or byte count, yielding null if it is invalid."""
    return rf"CASE WHEN regexp_full_match({text}, '\d{{1,{max_digits}}}') THEN {text}::{data_type} END"


def parse_duration(text: str) -> str:
    """Return SQL that parses a duration, yielding null if it is invalid."""
    return rf"CASE WHEN regexp_full_match({text}, '\d{{1,9}}(\.\d+)?') THEN {text}::DOUBLE END"


def extract_url_path(url: str) -> str:
    """Return SQL that extracts the path from a URL."""
    return f"regexp_replace({url}, '^[A-Za-z]+://[^/]*', '')"


URL = """CASE WHEN contains(request, ' ') THEN regexp_extract(request, ' ([^ ?]*)', 1) END"""
IS_PAGE = r"NOT regexp_matches(url, '\.(jpg|css|js|png)$')"
AGENT = "regexp_replace(lower(ua), '/[0-9.]+', '', 'g')"
BEACON_PATH = extract_url_path("split_part(page_url, '?', 1)")
ARRIVAL_DELAY = f"({seconds('delivered_at')} - epoch_ts)"

PARSED_CTE = f"""parsed AS (
    SELECT *, unnest(regexp_extract(value, '{build_line_pattern()}', {list(FIELDS)}))
    FROM elb_log WHERE regexp_matches(value, '{build_line_pattern()}'))"""


def build_hits_cte(source_table: str, name: str = "hits") -> str:
    """Build a CTE of the requests in ``source_table`` that have a valid timestamp."""
    return f"""{name} AS (
        SELECT *, epoch_us(moment) AS epoch_us, {seconds("moment")} AS epoch_ts, {URL} AS url
        FROM (SELECT *, {parse_timestamp("time")} AS moment FROM {source_table}) WHERE moment IS NOT NULL)"""


def build_sessions_cte(
    hits_table: str = "hits", keys: str = "client_ip", gap: str = "900", name: str = ""
) -> str:
    """Build the ``numbered`` (hits with session IDs) and ``sessions`` CTEs, prefixed by ``name``."""
    return f"""{name}numbered AS (
        SELECT *, sum(opens) OVER (PARTITION BY {keys} ORDER BY epoch_us)::BIGINT AS user_session_id
        FROM (
            SELECT *, coalesce(
                epoch_ts - lag(epoch_ts) OVER (PARTITION BY {keys} ORDER BY epoch_us) >= {gap}, true
            )::INTEGER AS opens
            FROM {hits_table})),
    {name}sessions AS (
        SELECT {keys}, user_session_id, min(epoch_ts) AS beg_time, max(epoch_ts) AS end_time,
            max(epoch_ts) - min(epoch_ts) AS ses_len, count(*) AS hits
        FROM {name}numbered GROUP BY ALL)"""


ACCESS_HITS_CTE = build_hits_cte("access_log")
ACCESS_SESSIONS_CTE = f"{ACCESS_HITS_CTE}, {build_sessions_cte()}"
RAW_HITS_CTE = f"{PARSED_CTE}, {build_hits_cte('parsed')}"
RAW_SESSIONS_CTE = f"{RAW_HITS_CTE}, {build_sessions_cte()}"
ON_TIME_HITS_CTE = f"{RAW_HITS_CTE}, timely AS (SELECT * FROM hits WHERE {ARRIVAL_DELAY} BETWEEN 0 AND 7199)"

BEACONS_CTE = f"""beacons AS (
    SELECT *, epoch_us(ts) AS epoch_us, {seconds("ts")} AS epoch_ts FROM cookie_hits
    QUALIFY row_number() OVER (PARTITION BY hit_id ORDER BY received_at) = 1)"""

STEPS_CTE = f"""{ACCESS_SESSIONS_CTE},
    changes AS (
        SELECT client_ip, user_session_id, epoch_us, epoch_ts, url FROM numbered WHERE {IS_PAGE}
        QUALIFY url IS DISTINCT FROM
            lag(url) OVER (PARTITION BY client_ip, user_session_id ORDER BY epoch_us, url)),
    steps AS (
        SELECT *, dense_rank() OVER (ORDER BY client_ip, user_session_id) AS trail,
            row_number() OVER along AS step_no, lead(url) OVER along AS next_url,
            lead(epoch_ts) OVER along - epoch_ts AS dwell
        FROM changes JOIN sessions USING (client_ip, user_session_id)
        WINDOW along AS (PARTITION BY client_ip, user_session_id ORDER BY epoch_us, url))"""


def percentile(value: str, percent: int) -> str:
    """Return a SQL aggregate for the non-null value at rank ``ceil(n * percent / 100)``."""
    return f"list({value} ORDER BY {value} NULLS LAST)[(count({value}) * {percent} + 99) // 100]"
