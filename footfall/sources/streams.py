"""Streaming file sources. Files must appear in the input directory atomically, e.g. by rename."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from footfall.sources.log_lines import source_file_name
from footfall.sources.tables import SCHEMAS
from footfall.storage import folders

# By default Spark silently skips files that are a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "4000000d"


def _create_stream_reader(spark: SparkSession, input_dir: str) -> DataStreamReader:
    folders.create(spark, input_dir)
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )


def read_parquet_stream(spark: SparkSession, input_dir: str, schema: str) -> DataFrame:
    """Stream Parquet files from ``input_dir``, regardless of file age."""
    return _create_stream_reader(spark, input_dir).schema(schema).parquet(input_dir)


def read_table_stream(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of ``table_name``."""
    return read_parquet_stream(spark, input_dir, SCHEMAS[table_name])


def read_log_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream lines from text files in ``input_dir``, with the ``elb_log`` schema.

    ``delivered_at`` is the file's modification time. ``line_no`` is null because a file may be
    split across tasks, and a task doesn't know how many lines precede its split.
    """
    lines = _create_stream_reader(spark, input_dir).text(input_dir)
    return lines.select(
        source_file_name().alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        "value",
    )
