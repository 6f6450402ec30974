"""Helpers for running NumPy code in Spark tasks, on size-bounded Arrow batches.

Mapped functions take a batch and return ``Columns``, a dict of column names to arrays or lists.
"""

import ctypes
import os
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.functions.columns import sum_or_zero
from footfall.llm.arrays import run_offsets
from footfall.storage.scratch import materialize

Columns = dict[str, object]

# Input size per function call. A function's intermediate arrays can be up to 50 times as large.
BATCH_BYTES = 2 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``function`` to all rows, in batches that exceed ``batch_bytes`` by at most one row."""
    arrow_schema = _prepare_arrow_udf(rows, schema)

    def process_partition(batches):
        for batch in _release_memory_per_batch(batches):
            for chunk in _split_batch(batch, np.arange(len(batch) + 1), batch_bytes):
                yield _to_record_batch(function(chunk), arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``function`` to batches of complete groups, sorted by the integer column ``key``.

    ``rows`` must be partitioned by the key, and the caller must bound the group size. Small groups
    are batched into one call, which scales to millions of groups; ``batch_bytes=1`` disables this.
    """
    arrow_schema = _prepare_arrow_udf(rows, schema)

    def process_partition(batches):
        for batch in _release_memory_per_batch(_rebatch_by_group(batches, key)):
            for chunk in _split_batch(
                batch, run_offsets(batch[key].to_numpy()), batch_bytes
            ):
                yield _to_record_batch(function(chunk), arrow_schema)

    return rows.sortWithinPartitions(key).mapInArrow(process_partition, schema)


def with_text_columns(
    rows: DataFrame,
    text_col: str,
    function: Callable[[pa.Array], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns that ``function`` derives from ``text_col``, the only column sent to Python."""
    arrow_schema = _prepare_arrow_udf(rows, schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def derive_columns(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _release_memory_per_batch(text_batches):
            batch = pa.record_batch({"text": texts})
            for chunk in _split_batch(batch, np.arange(len(batch) + 1), batch_bytes):
                yield _to_record_batch(
                    function(chunk["text"]), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic, or filter pushdown would make Spark evaluate it twice.
    nondeterministic_udf = derive_columns.asNondeterministic()
    return with_struct_fields(
        rows, nondeterministic_udf(F.col(text_col).cast("string")), arrow_schema.names
    )


def with_struct_fields(
    rows: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add fields of ``struct`` as columns, replacing any existing columns with the same names."""
    temp_col = temp_column_name()
    with_struct = rows.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect, and drop null ids."""
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.where(F.col("doc_id").isNotNull())


def sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort each partition by ``doc_id`` and ``text``, for functions whose output depends on batching.

    Row order after a shuffle is nondeterministic. Without the sort, a task retried after an executor
    loss would see different batches and contradict the output already read from its first attempt.
    """
    return texts.sortWithinPartitions("doc_id", "text")


def compute_shard_count(
    docs: DataFrame, bytes_per_shard: int, bytes_per_row: int = 64
) -> int:
    """Return the number of shards needed for the ``text`` of ``docs`` plus a fixed per-row overhead."""
    total_bytes = sum_or_zero(F.octet_length("text")) + F.count("*") * bytes_per_row
    return docs.agg(total_bytes).first()[0] // bytes_per_shard + 1


def saved(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared scratch storage, and free the upstream shuffle files."""
    materialized = materialize(rows)
    free_shuffle_files(rows.sparkSession)
    return materialized


def free_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection so that Spark deletes the shuffle files of finished steps.

    Spark deletes them only after their plan is garbage collected. Without an explicit collection,
    the large shuffles of successive steps would accumulate on disk.
    """
    spark._jvm.System.gc()


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each query's shuffle files as soon as it finishes.

    :func:`free_shuffle_files` can miss the most recent query, whose plan may still be referenced.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _prepare_arrow_udf(rows: DataFrame, schema: str) -> pa.Schema:
    """Add this package's driver-side path to the workers' PYTHONPATH, and return the Arrow schema."""
    spark = rows.sparkSession
    environment = spark.sparkContext.environment
    existing_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    paths = dict.fromkeys(
        filter(None, [*existing_paths, str(Path(__file__).parents[2])])
    )
    environment["PYTHONPATH"] = os.pathsep.join(paths)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )


def _release_memory_per_batch(batches: Iterator) -> Iterator:
    """Release freed memory to the operating system after each batch.

    Arrow and NumPy retain freed memory in separate pools. Workers are reused across tasks, so they
    would otherwise hold the peak usage of both pools for the rest of the application.
    """
    malloc_trim = (
        getattr(ctypes.CDLL(None), "malloc_trim", None)
        if sys.platform == "linux"
        else None
    )
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        if malloc_trim:
            malloc_trim(0)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(field):
        values = columns[field.name]
        if isinstance(values, pa.Array):
            return values.cast(field.type)
        return pa.array(values, field.type)

    return pa.record_batch([to_arrow_array(field) for field in schema], schema=schema)


def _split_batch(
    batch: pa.RecordBatch, boundaries: np.ndarray, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about ``target_bytes``, only at the given row ``boundaries``."""
    row_bytes = np.full(len(batch), 8 * batch.num_columns)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_bytes += 8 * column.value_lengths().fill_null(0).to_numpy()
    byte_offsets = (np.cumsum(row_bytes) - row_bytes)[boundaries[:-1]]
    for start, end in pairwise(boundaries[run_offsets(byte_offsets // target_bytes)]):
        yield batch.slice(start, end - start)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans two batches."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            complete_groups = pa.concat_batches(
                [*pending, batch.slice(0, last_group_start)]
            )
            pending = []
            yield complete_groups
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
