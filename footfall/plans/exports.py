"""Hit and session exports for manual inspection and downstream systems."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.columns import bucket
from footfall.functions.times import utc_date
from footfall.operators.sessions import SESSION, sessions
from footfall.operators.timeline import assign_session_positions
from footfall.sources.hits import read_access_hits
from footfall.storage.scratch import make_scratch_path

RECORD_SCHEMA = (
    "client_ip string, user_session_id bigint, record_no bigint, beg_time bigint, "
    "hit_list array<struct<offset_s: bigint, url: string>>, begin_date date"
)

_SAMPLE_RESOLUTION = 1_000_000


def write_timeline(hits: DataFrame, path: str) -> DataFrame:
    """Write hits sorted by client and time to a new directory and return them with ``row_no``.

    Reading the files in name order preserves the global sort order. ``row_no`` is a hit's position
    in its file plus the row count of all preceding files, so no task has to process every row.
    The input partition ID is the last sort key, so that large runs of identical hits can be
    split across range partitions.
    """
    columns = ["client_ip", "time", "url"]
    sorted_hits = (
        hits.withColumn("split", F.spark_partition_id())
        .orderBy("client_ip", "epoch_us", "url", "time", "split")
        .select(*columns)
    )
    sorted_hits.write.option("maxRecordsPerFile", 0).parquet(path)

    stored_hits = (
        hits.sparkSession.read.schema(sorted_hits.schema)
        .parquet(path)
        .select(*columns, "_metadata.file_name", "_metadata.row_index")
    )
    # There is at most one file per shuffle partition, so the global window and broadcast are small.
    file_window = Window.orderBy(
        F.regexp_extract("file_name", r"part-(\d+)", 1).cast("int")
    )
    row_offset = (F.sum("count").over(file_window) - F.col("count")).alias(
        "before_file"
    )
    file_offsets = (
        stored_hits.groupBy("file_name").count().select("file_name", row_offset)
    )
    return stored_hits.join(F.broadcast(file_offsets), "file_name").selectExpr(
        "before_file + row_index + 1 as row_no", *columns
    )


def client_timeline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all hits for inspection, sorted by client and time, and return them numbered."""
    hits = read_access_hits(spark, data_dir)
    return write_timeline(hits, output or make_scratch_path(spark, "timeline"))


def build_session_records(hits: DataFrame, record_size: int = 1000) -> DataFrame:
    """Nest each session's hits, in order, into records of at most ``record_size`` hits.

    Duplicate hits stay collapsed into one row with a count and are only expanded within a record.
    """
    hits_before = F.col("hits_before")
    record_no = F.col("record_no")
    end_position = hits_before + F.col("copies")
    record_numbers = F.sequence(
        bucket(hits_before, record_size) + 1, bucket(end_position - 1, record_size) + 1
    )
    record_end = record_no * record_size
    copies = F.least(end_position, record_end) - F.greatest(
        hits_before, record_end - record_size
    )
    offset = F.col("epoch_ts") - F.col("beg_time")
    entry = F.struct(
        hits_before,
        F.struct(offset.alias("offset_s"), "url").alias("hit"),
        copies.cast("int").alias("copies"),
    )
    entries = F.sort_array(F.collect_list(entry))
    hit_list = F.flatten(
        F.transform(entries, lambda e: F.array_repeat(e["hit"], e["copies"]))
    )
    return (
        assign_session_positions(hits, details=["url"])
        .withColumn("record_no", F.explode(record_numbers))
        .groupBy(*SESSION, "record_no", "beg_time")
        .agg(hit_list.alias("hit_list"))
    )


def session_json_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export sessions with their hits as JSON Lines partitioned by start date; read them back."""
    path = output or make_scratch_path(spark, "session-export")
    records = build_session_records(read_access_hits(spark, data_dir))
    dated_records = records.withColumn("begin_date", utc_date("beg_time"))
    dated_records.hint("rebalance", "begin_date").write.partitionBy("begin_date").json(
        path
    )
    return spark.read.schema(RECORD_SCHEMA).json(path).drop("begin_date")


def sample_clients(hits: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all hits for about ``fraction`` of clients, sampled by a hash of the IP address."""
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), "client_ip"), F.lit(_SAMPLE_RESOLUTION)
    )
    return hits.filter(hash_bucket < round(fraction * _SAMPLE_RESOLUTION))


def client_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete sessions for a deterministic 10% sample of clients, for cheaper analysis."""
    return sessions(sample_clients(read_access_hits(spark, data_dir)))
