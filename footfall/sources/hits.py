"""Normalize timestamped requests and events into hits, the input format for all operators.

Each hit has ``epoch_us``, its event time in epoch microseconds, and ``epoch_ts``, the same time
floored to seconds. Ordering uses ``epoch_us``; gaps and durations are measured in whole seconds.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from footfall.functions.columns import ColumnOrName, evaluate_once
from footfall.functions.times import HOUR, assume_utc, epoch_second, log_instant
from footfall.functions.urls import request_url
from footfall.sources.log_lines import parse_lines, with_parsed_fields
from footfall.sources.tables import read_table

# A hit is late if it arrives at least this many seconds after its event time.
LATE_THRESHOLD_SECONDS = 2 * HOUR


def _with_epoch_columns(df: DataFrame, timestamp_col: ColumnOrName) -> DataFrame:
    epoch_df = df.withColumn("epoch_us", evaluate_once(F.unix_micros(timestamp_col)))
    return epoch_df.withColumn("epoch_ts", epoch_second("epoch_us"))


def _with_hit_columns(requests: DataFrame) -> DataFrame:
    return _with_epoch_columns(requests, log_instant("time")).withColumn(
        "url", request_url("request")
    )


def events_to_hits(events: DataFrame, timestamp_col: ColumnOrName = "ts") -> DataFrame:
    """Convert events to hits, dropping null timestamps and treating naive ones as UTC."""
    if isinstance(events.select(timestamp_col).schema[0].dataType, TimestampNTZType):
        timestamp_col = assume_utc(timestamp_col)
    return _with_epoch_columns(events, timestamp_col).filter("epoch_us is not null")


def requests_to_hits(requests: DataFrame) -> DataFrame:
    """Convert requests to hits with a ``url`` column, dropping rows with an invalid ``time``."""
    return _with_hit_columns(requests).filter("epoch_us is not null")


def lines_to_hits(lines: DataFrame) -> DataFrame:
    """Parse raw log lines into hits, dropping malformed lines and invalid timestamps."""
    return requests_to_hits(parse_lines(lines))


def parse_lines_permissive(lines: DataFrame) -> DataFrame:
    """Add the hit columns to every raw line, using null for values that can't be parsed."""
    return _with_hit_columns(with_parsed_fields(lines))


def arrival_delay(arrival_col: ColumnOrName = "delivered_at") -> Column:
    """Return the delay between event time and arrival time, in whole seconds."""
    return F.unix_seconds(arrival_col) - F.col("epoch_ts")


def is_late(arrival_col: ColumnOrName = "delivered_at") -> Column:
    """Return whether a hit's arrival delay is at least ``LATE_THRESHOLD_SECONDS``."""
    return arrival_delay(arrival_col) >= LATE_THRESHOLD_SECONDS


def is_on_time(arrival_col: ColumnOrName = "delivered_at") -> Column:
    """Return whether a hit's arrival delay is non-negative and below the late threshold."""
    return arrival_delay(arrival_col).between(0, LATE_THRESHOLD_SECONDS - 1)


def read_access_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read hits from ``access_log``, the table of requests already split into fields."""
    return requests_to_hits(read_table(spark, data_dir, "access_log"))


def read_raw_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read hits from the raw lines in ``elb_log``, keeping the file name and delivery time."""
    return lines_to_hits(read_table(spark, data_dir, "elb_log"))
