"""Mix sources to target weights by upsampling and downsampling their documents.

Source sizes are partially aggregated within each task, so a dominant source causes no skew. The
plan has one row per source and stays a DataFrame: Spark broadcasts it if it is small enough, and
otherwise splits the join for a skewed source across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, sum_or_zero
from footfall.llm.tasks import temp_column_name
from footfall.llm.words import WORD_PATTERN
from footfall.storage.scratch import materialize


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def compute_source_sizes(docs: DataFrame, size: ColumnOrName) -> DataFrame:
    """Sum ``size`` per ``source`` as ``source_size``, including null sources and duplicate rows."""
    return materialize(
        docs.groupBy("source").agg(sum_or_zero(size).alias("source_size"))
    )


def with_cyclic_weights(sources: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign ``weight`` round-robin from ``pattern`` to sources in code point order, nulls last."""
    range_partitioned = sources.repartitionByRange(F.asc_nulls_last("source"))
    with_partition_id = materialize(
        range_partitioned.withColumn("part", F.spark_partition_id())
    )
    preceding_rows = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = (
        with_partition_id.groupBy("part")
        .count()
        .select("part", preceding_rows.alias("earlier"))
    )
    row_num = F.row_number().over(
        Window.partitionBy("part").orderBy(F.asc_nulls_last("source"))
    )
    pattern_idx = ((F.col("earlier") + row_num - 1) % len(pattern)).cast("int")
    weight = F.lit([float(weight) for weight in pattern])[pattern_idx]
    return with_partition_id.join(offsets, "part").select(
        "source", "source_size", weight.alias("weight")
    )


def build_mixing_plan(
    sources: DataFrame, share: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Compute the ``target`` size and sampling ``rate`` of each ``source``.

    ``sources`` must have ``source_size`` and ``weight``. A budget of ``share`` times the total size
    is allocated in proportion to weight. Each target is capped at ``max_rate`` times its source's
    size, and the excess is redistributed among the other sources in the same way. A source with no
    size or no weight gets rate 0.
    """
    sources = materialize(
        sources.select("source", "source_size", "weight").fillna({"weight": 0})
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_rate)
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining = sum_or_zero(size) * float(share) - sum_or_zero(
            F.when(is_capped, cap)
        )
        next_scale = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    target = F.least(weight * scale, cap)
    rate = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def with_copy_counts(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add the plan's ``source_size``, ``target`` and ``rate``, and each document's ``copies``.

    ``copies`` is the rate rounded stochastically: its integer part, plus one with probability equal
    to its fractional part. The draw is a hash of ``seed`` and ``doc_id``, so it is deterministic,
    and rows with equal or null ids share a draw. Sources missing from the plan get 0 copies.
    Existing columns with these four names are replaced.
    """
    plan_fields = ["source_size", "target", "rate"]
    plan_col = temp_column_name()
    plan_structs = plan.select(F.struct("source", *plan_fields).alias(plan_col))
    joined = docs.join(
        plan_structs, F.col("source").eqNullSafe(F.col(plan_col)["source"]), "left"
    )
    rate = F.coalesce(F.col(plan_col)["rate"], F.lit(0.0))
    id_hash = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))
    uniform_draw = F.shiftrightunsigned(id_hash, 11) / float(1 << 53)
    copies = F.floor(rate) + (uniform_draw < rate % 1).cast("int")
    columns = {name: F.col(plan_col)[name] for name in plan_fields}
    return joined.withColumns({**columns, "copies": copies}).drop(plan_col)


def resample_documents(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row of ``docs``, unchanged, once per copy assigned by :func:`with_copy_counts`."""
    with_counts = with_copy_counts(
        docs.select("doc_id", "source", F.struct("*").alias("row")), plan, seed
    )
    return with_counts.select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )
