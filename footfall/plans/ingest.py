"""Ingest raw log files into request tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import log_instant, utc_date
from footfall.functions.urls import request_url
from footfall.sources.log_lines import (
    FIELDS,
    is_well_formed,
    parse_lines,
    read_lines,
    cast_fields,
)
from footfall.sources.replay import write_log_files
from footfall.sources.tables import read_table
from footfall.storage.scratch import make_scratch_path
from footfall.storage.tables import BatchTable


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived log to text files and read all of their lines."""
    return read_lines(spark, write_log_files(read_table(spark, data_dir, "elb_log")))


def log_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that match the log format, with their source file and line number."""
    lines = read_table(spark, data_dir, "elb_log")
    return lines.filter(is_well_formed()).select("file_name", "line_no", "value")


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed line into its 17 fields, keeping the source file and line number."""
    lines = read_table(spark, data_dir, "elb_log")
    return parse_lines(lines).select("file_name", "line_no", *FIELDS)


def load_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log files into 17 string columns, dropping malformed lines."""
    return parse_lines(log_scan(spark, data_dir))


def log_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the access log's timestamp and numeric fields; unparseable values become null."""
    return cast_fields(read_table(spark, data_dir, "access_log"))


def hit_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's logged time and epoch seconds (null if the time is invalid)."""
    return read_table(spark, data_dir, "access_log").select(
        "client_ip", "time", F.unix_seconds(log_instant("time")).alias("epoch_ts")
    )


def hit_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request and its normalized URL, without method, query string or protocol."""
    return read_table(spark, data_dir, "access_log").select(
        "client_ip", "time", "request", request_url("request").alias("url")
    )


def write_typed_log(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the typed table at ``path``, partitioned by ``log_date``, and read it back.

    Any Parquet reader sees one complete version, and a failed run leaves the previous one intact.
    Requests with an invalid time are kept in the null date partition.
    """
    typed_df = cast_fields(parse_lines(lines)).withColumn(
        "log_date", utc_date(F.unix_seconds("time"))
    )
    table = BatchTable(
        lines.sparkSession, path, typed_df.schema.toDDL(), partition_by=["log_date"]
    )
    table.replace(0, typed_df)
    return table.read()


def typed_log_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load log files into a typed, date-partitioned table so downstream queries skip parsing."""
    return write_typed_log(
        log_scan(spark, data_dir), output or make_scratch_path(spark, "typed-log")
    )
