"""Timestamp parsing and date arithmetic, always in UTC regardless of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, as_column, bucket

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

# An ISO 8601 UTC timestamp. A plain cast would also accept strings such as "2024".
_LOG_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?Z\z"


def log_instant(time: ColumnOrName) -> Column:
    """Parse a log timestamp, truncated to microseconds; null unless it is a valid UTC instant."""
    time = as_column(time)
    return F.when(time.rlike(_LOG_TIME_PATTERN), time.try_cast("timestamp"))


def assume_utc(timestamp_ntz: ColumnOrName) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    since_epoch = as_column(timestamp_ntz) - F.expr("timestamp_ntz '1970-01-01'")
    return F.timestamp_seconds(since_epoch.cast("decimal(19, 6)"))


def epoch_second(epoch_us: ColumnOrName) -> Column:
    """Convert epoch microseconds to epoch seconds, rounding down."""
    return F.unix_seconds(F.timestamp_micros(epoch_us))


def utc_date(epoch_ts: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(bucket(epoch_ts, DAY).cast("int"))


def midnight(date: datetime.date) -> int:
    """Return the start of a UTC date in epoch seconds."""
    return (date - datetime.date(1970, 1, 1)).days * DAY
