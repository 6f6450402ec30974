"""Window computations over groups that may be too large for a single task.

Each group is split into blocks along its sort order, and the window is evaluated within each block.
Values from earlier blocks come from either a summary with one row per block or a short overlap.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from footfall.functions.columns import ColumnOrName, bucket
from footfall.operators.shuffles import (
    PARTITION_ID_COL,
    repartition_with_id,
    shuffled_once,
)

_BLOCK = "_block"

# Default block size for with_lookback, in units of the position column.
LOOKBACK_BLOCK_SIZE = 3600


def _with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[ColumnOrName],
    value: ColumnOrName,
    agg_func: Callable[[ColumnOrName], Column],
    window_func: Callable[[ColumnOrName], Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding blocks (``_earlier``) and the current one (``_within``).

    ``_within`` runs up to the current row, and uses ``window_func`` instead of ``agg_func`` if it
    is provided.
    """
    group_cols = [_BLOCK, *keys]
    blocked_df = shuffled_once(rows.withColumn(_BLOCK, block), group_cols)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_summary = (
        blocked_df.groupBy(*group_cols)
        .agg(agg_func(value).alias("_whole"))
        .select(
            *group_cols, agg_func("_whole").over(preceding_window).alias("_earlier")
        )
    )
    within_block = (window_func or agg_func)(value).over(
        Window.partitionBy(*group_cols).orderBy(*order)
    )
    return (
        blocked_df.withColumn("_within", within_block)
        .join(block_summary.hint("merge"), group_cols)
        .drop(_BLOCK)
    )


def with_running_total(
    rows: DataFrame,
    name: str,
    value: ColumnOrName,
    *,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, including rows that tie on ``order``.

    Rows are sorted by ``block``, then by ``order``. ``keys`` and ``block`` must not be null.
    Every column of ``rows`` is shuffled, so select only the required columns first.
    """
    total = F.col("_within") + F.coalesce("_earlier", F.lit(0))
    partial_aggs = _with_running_aggregates(rows, keys, block, order, value, F.sum)
    return partial_aggs.withColumn(name, total).drop("_earlier", "_within")


def with_running_max(
    rows: DataFrame,
    name: str,
    value: ColumnOrName,
    *,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
) -> DataFrame:
    """Add the running maximum of ``value``, ignoring nulls. See :func:`with_running_total`.

    If ``value`` is a struct whose first field is a timestamp, this acts as an as-of self-join.
    """
    partial_aggs = _with_running_aggregates(rows, keys, block, order, value, F.max)
    return partial_aggs.withColumn(name, F.greatest("_earlier", "_within")).drop(
        "_earlier", "_within"
    )


def with_previous_value(
    rows: DataFrame,
    name: str,
    value: ColumnOrName,
    *,
    keys: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add the previous ``value`` for each key, in ascending order.

    Values must be unique per key, and ``block`` must be non-decreasing in ``value``.
    """
    partial_aggs = _with_running_aggregates(
        rows, keys, block, [value], value, F.max, F.lag
    )
    return partial_aggs.withColumn(name, F.coalesce("_within", "_earlier")).drop(
        "_earlier", "_within"
    )


def with_lookback(
    rows: DataFrame,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    keys: Sequence[str],
    position: str,
    reach: int,
    block_size: int = LOOKBACK_BLOCK_SIZE,
    lanes: int | None = None,
) -> DataFrame:
    """Add window columns that look back at most ``reach`` along the integer column ``position``.

    ``build_columns`` takes the window spec and returns the columns to add. The trailing rows of
    each block are replicated into the next block, so the result matches a single window per key.
    If ``lanes`` is set, whole blocks are distributed across that many partitions with
    :func:`repartition_with_id`.
    """
    block_size = max(block_size, reach)
    source_block = bucket(position, block_size)
    target_blocks = F.sequence(
        source_block, bucket(F.col(position) + reach, block_size)
    )
    blocked_df = rows.withColumn(_BLOCK, F.explode(target_blocks))
    group_cols = [_BLOCK, *keys]
    if lanes:
        blocked_df = repartition_with_id(blocked_df, group_cols, lanes)
        group_cols = [*group_cols, PARTITION_ID_COL]
    return (
        blocked_df.withColumns(
            build_columns(Window.partitionBy(*group_cols).orderBy(position))
        )
        .filter(F.col(_BLOCK) == source_block)
        .drop(_BLOCK)
    )


def top_n(
    rows: DataFrame, order: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows by ``order``, ranked from 1. Each task emits at most ``n`` rows."""
    top_rows = rows.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_rows.withColumn(
        rank_col, (F.monotonically_increasing_id() + 1).cast("int")
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows for each key, ranked from 1.

    Spark also applies the limit before the shuffle, so a hot key is never sent in full to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
