"""Shuffle and join helpers that prevent Spark optimizer rewrites that scale poorly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import sum_or_zero

# Target number of rows per task for counting or ranking.
_COUNTED_ROWS = 400_000

PARTITION_ID_COL = "_lane"


def shuffled_once(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` by the non-null ``group`` columns so consumers can reuse one shuffle.

    Spark reuses an exchange only if all its consumers need the same rows and columns. By default,
    it would push down each consumer's filters and projections and scan the source once for each.
    """
    non_null_rows = rows.filter(
        " and ".join(f"`{column}` is not null" for column in group)
    )
    return _optimizer_barrier(
        non_null_rows.repartition(*group), [c for c in rows.columns if c not in group]
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, with ``lookup``, which has few rows per key.

    Adaptive query execution (AQE) broadcasts ``lookup`` if it is small at runtime, and otherwise
    splits a hot key across tasks. It does neither if an aggregation before or after the join shares
    the join's partitioning, so the keys pass through an optimizer barrier at both points.
    """
    return _optimizer_barrier(
        rows.join(_optimizer_barrier(lookup, keys), list(keys), how), keys
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the configured number of partitions, regardless of data size.

    AQE coalesces partitions by byte size, which hurts compute-heavy work on small data.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def compute_partition_count(rows: DataFrame, max_rows: int) -> int:
    """Return the configured partition count, or more if needed to fit ``max_rows`` in memory."""
    configured = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, max_rows // _COUNTED_ROWS + 1)


def repartition_with_id(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Hash-partition ``rows`` by ``keys`` and add the partition id as ``PARTITION_ID_COL``."""
    partition_id = F.pmod(F.hash(*keys), F.lit(num_partitions))
    return rows.withColumn(PARTITION_ID_COL, partition_id).repartitionById(
        num_partitions, PARTITION_ID_COL
    )


def distinct_counts(
    rows: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    output_col: str,
    max_rows: int,
    spans_partitions: Column,
) -> DataFrame:
    """Count the distinct values of ``value_cols`` for each group of ``keys``.

    ``rows`` must be partitioned by :func:`repartition_with_id`, and ``spans_partitions`` must be
    true for every value that may occur in several partitions. Only those values are shuffled. The
    rest are counted locally, so a hot key emits one partial count per partition. As in SQL, values
    containing a null are not counted.

    Spark would size tasks by compressed input size, regardless of row count. Here the partition
    count is derived from ``max_rows``, an upper bound on the number of ``rows``.
    """
    has_null = F.expr(" or ".join(f"`{column}` is null" for column in value_cols))
    shuffled_value = F.when(spans_partitions | has_null, F.struct(*value_cols))
    # The last dense rank equals the distinct count, and needs one sort instead of four hash tables.
    window = Window.partitionBy(*keys, PARTITION_ID_COL, "_sent").orderBy(*value_cols)
    rank_cols = {
        output_col: F.dense_rank().over(window),
        "_is_last": F.lead(PARTITION_ID_COL).over(window).isNull(),
    }
    local_count = sum_or_zero(F.when(F.isnull("_sent"), F.col(output_col)))
    shuffled_count = F.count_distinct(
        *[F.col("_sent")[column] for column in value_cols]
    )
    return (
        rows.select(*keys, *value_cols, PARTITION_ID_COL, shuffled_value.alias("_sent"))
        .withColumns(rank_cols)
        .filter("_is_last")
        .repartition(compute_partition_count(rows, max_rows), *keys)
        .groupBy(*keys)
        .agg((local_count + shuffled_count).alias(output_col))
    )


def _optimizer_barrier(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the same rows, passing ``columns`` through a generator opaque to the optimizer."""
    all_cols = rows.columns
    opaque_cols = F.inline(F.array(F.struct(*columns)))
    return rows.select(
        *[name for name in all_cols if name not in columns], opaque_cols
    ).select(*all_cols)
