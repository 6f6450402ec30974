"""Parsers for numbers, IP addresses and user agents. Malformed values yield null, not an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, as_column

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"


def _number(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def small_number(text: ColumnOrName) -> Column:
    """Parse a port or status code of 1 to 9 digits."""
    return _number(text, r"\d{1,9}", "int")


def byte_count(text: ColumnOrName) -> Column:
    """Parse a byte count of 1 to 18 digits."""
    return _number(text, r"\d{1,18}", "bigint")


def duration(text: ColumnOrName) -> Column:
    """Parse a duration in seconds. The ``-1`` logged on timeout means unknown and maps to null."""
    return _number(text, r"\d{1,9}(?:\.\d+)?", "double")


def is_server_error(status: ColumnOrName) -> Column:
    """Check whether a raw status code is in the range 500-599."""
    return as_column(status).rlike(r"\A0{0,6}5\d\d\z")


def is_client_error(status: ColumnOrName) -> Column:
    """Check whether a raw status code is in the range 400-499."""
    return as_column(status).rlike(r"\A0{0,6}4\d\d\z")


def is_success(status: ColumnOrName) -> Column:
    """Check whether a raw status code is in the range 100-399."""
    return as_column(status).rlike(r"\A0{0,6}[123]\d\d\z")


def ipv4_number(address: ColumnOrName) -> Column:
    """Convert a dotted IPv4 address to an integer; null for anything else, including IPv6."""
    address = as_column(address)
    octets = F.split(address, r"\.")
    a, b, c, d = (F.get(octets, i).try_cast("bigint") for i in range(4))
    return F.when(address.rlike(_IPV4_PATTERN), ((a * 256 + b) * 256 + c) * 256 + d)


def standard_agent(ua: ColumnOrName) -> Column:
    """Lowercase a user agent and strip its ``/version`` parts so it is stable across updates."""
    return F.regexp_replace(F.lower(ua), "/[0-9.]+", "")
