"""Validate load balancer log lines, parse them into fields and cast the fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import evaluate_once
from footfall.functions.fields import byte_count, duration, small_number
from footfall.functions.times import log_instant

# Field names, in the order they appear in a log line.
FIELDS = (
    "time",
    "elb",
    "client_ip",
    "client_port",
    "backend_ip",
    "backend_port",
    "req_time",
    "backend_time",
    "response_time",
    "elb_status_code",
    "backend_status_code",
    "recv_bytes",
    "sent_bytes",
    "request",
    "ua",
    "ssl_cipher",
    "ssl_protocol",
)

_FIELD_PARSERS = {
    "time": log_instant,
    "client_port": small_number,
    "backend_port": small_number,
    "req_time": duration,
    "backend_time": duration,
    "response_time": duration,
    "elb_status_code": small_number,
    "backend_status_code": small_number,
    "recv_bytes": byte_count,
    "sent_bytes": byte_count,
}

# A log line consists of 15 tokens separated by single spaces.
LINE_FORMAT = (
    "{token} {token} {client} {backend} {token} {token} {token} {token} {token} {token} {token} "
    "{quoted} {quoted} {token} {token}"
)

# Token patterns. Whitespace is listed explicitly because Java matches it twice as fast as \s.
# The endpoint pattern matches only at the first interior colon, so that a malicious line full of
# colons can't trigger excessive backtracking.
_TOKEN = r"[^ \t\n\x0B\f\r]+"
_ENDPOINT = r"[^ \t\n\x0B\f\r][^ \t\n\x0B\f\r:]*:[^ \t\n\x0B\f\r]+"
_QUOTED = r'"[^"]*"'


def _matches_line_format(backend: str) -> Column:
    pattern = LINE_FORMAT.format(
        token=_TOKEN, client=_ENDPOINT, backend=backend, quoted=_QUOTED
    )
    return F.col("value").rlike(rf"\A{pattern}\z")


def is_well_formed() -> Column:
    """Return whether ``value`` matches the 15-token log format. Field values are not validated."""
    return _matches_line_format(backend=_ENDPOINT)


def lacks_backend() -> Column:
    """Return whether ``value`` is well-formed except for a ``-`` backend (no server handled it)."""
    return _matches_line_format(backend="-")


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read files, directories or globs, compressed or not, as one ``value`` row per line."""
    return spark.read.text(paths, recursiveFileLookup=True)


def source_file_name() -> Column:
    """Return the decoded name of a line's source file, which Spark reports URI-encoded."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def _split_endpoint(endpoint: Column) -> list[Column]:
    """Split into IP and port at the last interior colon, keeping IPv6 addresses intact."""
    trimmed = F.left(endpoint, F.length(endpoint) - 1)
    colon_pos = F.length(trimmed) - F.length(F.substring_index(trimmed, ":", -1))
    return [F.left(endpoint, colon_pos - 1), F.substr(endpoint, colon_pos + 1)]


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add a ``well_formed`` flag and the string fields, which are null for malformed lines.

    Each field is a separate expression, so Spark can prune the ones a query doesn't use.
    """
    tokenized_df = lines.withColumn(
        "_items", evaluate_once(F.when(is_well_formed(), F.split("value", " ", 12)))
    )
    time, elb, client, backend, *numeric_fields, rest = (
        F.get("_items", i) for i in range(12)
    )
    quoted_parts = F.split(rest, '"', 5)
    tls_parts = F.split(F.get(quoted_parts, 4), " ")
    values = [
        time,
        elb,
        *_split_endpoint(client),
        *_split_endpoint(backend),
        *numeric_fields,
        F.get(quoted_parts, 1),
        F.get(quoted_parts, 3),
        F.get(tls_parts, 1),
        F.get(tls_parts, 2),
    ]
    columns = {
        "well_formed": F.col("_items").isNotNull(),
        **dict(zip(FIELDS, values, strict=True)),
    }
    return tokenized_df.withColumns(columns).drop("_items")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``value`` with the 17 string fields and drop malformed lines. Keep other columns."""
    return with_parsed_fields(lines).filter("well_formed").drop("value", "well_formed")


def cast_fields(requests: DataFrame) -> DataFrame:
    """Cast the timestamp and numeric fields, using null for values that can't be parsed."""
    return requests.withColumns(
        {name: parser(name) for name, parser in _FIELD_PARSERS.items()}
    )
