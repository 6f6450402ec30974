"""Replay an archived table as a sequence of file deliveries, for backfills.

This lets file-source streaming jobs process historical data the same way as live data.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import utc_date
from footfall.operators.shuffles import skew_join
from footfall.storage import folders
from footfall.storage.scratch import make_scratch_path

_MIN_ROWS_PER_FILE = 10_000


def write_log_files(lines: DataFrame) -> str:
    """Write the ``value`` column as text files to a scratch directory and return its path."""
    path = make_scratch_path(lines.sparkSession, "log-files")
    lines.select("value").write.text(path)
    return path


def delivery_day(arrival_col: Column | str = "delivered_at") -> Column:
    """Return the UTC arrival date as a ``yyyymmdd`` integer, for use as a batch ID."""
    date = utc_date(F.unix_seconds(arrival_col))
    return F.year(date) * 10_000 + F.month(date) * 100 + F.day(date)


def replay_in_arrival_order(
    df: DataFrame, arrival_col: str, input_dir: str, num_batches: int
) -> Iterator[bool]:
    """Replay ``df`` into ``input_dir`` as Parquet, in up to ``num_batches`` arrival-time batches.

    After publishing each batch, the returned iterator yields whether more batches remain.
    """
    spark = df.sparkSession
    arrival_ts = F.unix_seconds(arrival_col)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    row_count, bounds = df.agg(
        F.count("*"), F.percentile_approx(arrival_ts, quantiles)
    ).first()
    batch_id = sum(
        ((arrival_ts > bound).cast("int") for bound in (bounds or [])[:-1]), F.lit(0)
    )
    # Cap the file size, or input sorted by arrival would give one file and one read task per batch.
    max_rows = max(
        row_count // (num_batches * spark.sparkContext.defaultParallelism),
        _MIN_ROWS_PER_FILE,
    )
    staging_dir = make_scratch_path(spark, "deliveries")
    writer = df.withColumn("delivery", batch_id).write.option(
        "maxRecordsPerFile", max_rows
    )
    writer.partitionBy("delivery").parquet(staging_dir)
    return _publish_deliveries(spark, staging_dir, input_dir)


def replay_log_files(lines: DataFrame, input_dir: str) -> Iterator[bool]:
    """Replay archived log files into ``input_dir`` as text, one batch per delivery day.

    Each file is delivered in full on the day its last line arrived. It is written as a directory
    of part files so that large files can be written in parallel; :func:`archived_file_name`
    recovers the original name. After each day, the returned iterator yields whether more remain.
    """
    spark = lines.sparkSession
    file_days = lines.groupBy("file_name").agg(
        delivery_day(F.max("delivered_at")).alias("delivery")
    )
    # Encode file names so partition paths have no characters special to Spark or the file system.
    log_expr = "'named-' || translate(replace(url_encode(file_name), '*', '%2A'), '%', '~') as log"
    staging_dir = make_scratch_path(spark, "deliveries")
    (
        skew_join(lines, file_days, ["file_name"])
        .selectExpr("delivery", log_expr, "value")
        .hint("rebalance", "log")
        .write.partitionBy("delivery", "log")
        .text(staging_dir)
    )
    return _publish_deliveries(spark, staging_dir, input_dir)


def archived_file_name() -> Column:
    """Return the original log file name of a line written by :func:`replay_log_files`."""
    encoded = F.regexp_extract(
        F.substring_index("_metadata.file_path", "/", -2), "-([^/]*)/", 1
    )
    return F.url_decode(F.replace(encoded, F.lit("~"), F.lit("%")))


def _publish_deliveries(
    spark: SparkSession, staging_dir: str, input_dir: str
) -> Iterator[bool]:
    folders.create(spark, input_dir)
    batch_ids = folders.numbered(spark, staging_dir, "delivery")
    for batch_id in batch_ids:
        folders.publish(
            spark,
            f"{staging_dir}/delivery={batch_id}",
            f"{input_dir}/delivery-{batch_id}",
        )
        yield batch_id != batch_ids[-1]
