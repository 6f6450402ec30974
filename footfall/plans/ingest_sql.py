"""DuckDB reference SQL for the ingestion queries."""

from footfall.plans.shared_sql import (
    PARSED_CTE,
    URL,
    parse_duration,
    parse_timestamp,
    seconds,
    build_query,
    parse_integer,
)
from footfall.sources.log_lines import FIELDS

_FIELDS = ", ".join(FIELDS)
_TYPED_FIELDS = f"""
    {parse_timestamp("time")} AS time, elb,
    client_ip, {parse_integer("client_port")} AS client_port,
    backend_ip, {parse_integer("backend_port")} AS backend_port,
    {parse_duration("req_time")} AS req_time,
    {parse_duration("backend_time")} AS backend_time,
    {parse_duration("response_time")} AS response_time,
    {parse_integer("elb_status_code")} AS elb_status_code,
    {parse_integer("backend_status_code")} AS backend_status_code,
    {parse_integer("recv_bytes", 18, "BIGINT")} AS recv_bytes,
    {parse_integer("sent_bytes", 18, "BIGINT")} AS sent_bytes,
    request, ua, ssl_cipher, ssl_protocol"""

LOG_SCAN = "SELECT value FROM elb_log"

LOG_VALID_LINES = build_query(
    PARSED_CTE, select="SELECT file_name, line_no, value FROM parsed"
)

LOG_PARSE = build_query(
    PARSED_CTE, select=f"SELECT file_name, line_no, {_FIELDS} FROM parsed"
)

LOAD_ACCESS_LOG = build_query(PARSED_CTE, select=f"SELECT {_FIELDS} FROM parsed")

LOG_TYPED = f"SELECT {_TYPED_FIELDS} FROM access_log"

HIT_EPOCH = f"SELECT client_ip, time, {seconds(parse_timestamp('time'))} AS epoch_ts FROM access_log"

HIT_URL = f"SELECT client_ip, time, request, {URL} AS url FROM access_log"

TYPED_LOG_TABLE = build_query(
    PARSED_CTE,
    select=f"SELECT *, time::DATE AS log_date FROM (SELECT {_TYPED_FIELDS} FROM parsed)",
)
