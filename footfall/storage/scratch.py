"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names.

What is written there outlives any executor. Each application works in a subfolder of its own
making, which is removed when the application ends.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.storage import folders

_application_folders: dict[tuple[str, str], str] = {}

# Tables materialized so far by the current ``distilled`` job, keyed by path.
_working_tables: ContextVar[dict[str, DataFrame]] = ContextVar("working_tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary one if unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path without creating it."""
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        _application_folders[key] = folders.create_temporary(spark, checkpoint_dir)
    return f"{_application_folders[key]}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage and lets Spark plan downstream joins from the table's actual size.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "rows")
    rows.write.parquet(path)
    table = _working_tables.get({})[path] = spark.read.schema(rows.schema).parquet(path)
    return table


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so that joins on that key don't shuffle the table.

    The bucket count equals the shuffle partition count, to match the other side of the join. Spark
    reads bucketing metadata only from the catalog, so the table is registered there until loaded.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "buckets")
    table_name = f"footfall_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    try:
        writer.saveAsTable(table_name, format="parquet", path=path)
        table = _working_tables.get({})[path] = spark.table(table_name)
    finally:
        spark.sql(f"drop table if exists {table_name}")
    return table


def distilled(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its intermediate scratch tables when it returns.

    The job must return a table it created with :func:`materialize`, which is kept. Without this
    cleanup, intermediate tables would occupy storage until the application exits.
    """

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        tables_by_path: dict[str, DataFrame] = {}
        token = _working_tables.set(tables_by_path)
        try:
            result = job(*args, **kwargs)
        finally:
            _working_tables.reset(token)
        if not any(table is result for table in tables_by_path.values()):
            raise ValueError(
                "the result must be a table that the job itself has materialized"
            )
        for path, table in tables_by_path.items():
            if table is result:
                _working_tables.get({})[path] = table
            else:
                folders.remove_if_owned(table.sparkSession, path)
        return result

    return wrapper


def materialize_with_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, object]:
    """Materialize ``rows`` and return the table with an aggregate computed in the same pass."""
    observation = Observation()
    table = materialize(rows.observe(observation, metric.alias("metric")))
    return table, observation.get["metric"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the table with its row count."""
    return materialize_with_metric(rows, F.count("*"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but eager, so that Spark plans joins from the actual size.

    If the DataFrame is small enough, Spark broadcasts it and avoids shuffling the other side.
    """
    with cached(rows):
        rows.count()
        yield rows
