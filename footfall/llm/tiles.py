"""Partition the members of cells into *tiles*, size-bounded tasks for pairwise comparison.

A member is a row with a ``node``, its ``cell`` and its ``load``. Each cell is hash-partitioned into
chunks with a load of about ``capacity``. A tile holds one or two chunks: members of ``chunk`` are
compared with those of ``other``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.shuffles import skew_join

# Two differently salted partitionings are enough: the chunks of one connect those of the other.
_PRESCAN_ROUNDS = [0, 1]


def build_prescan_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Build single-chunk tiles for cells that span several chunks, at a cost linear in cell size.

    Not every pair is compared, but the edges found still connect nearly all of a large, dense group.
    """
    num_chunks = _chunk_count(F.sum("load") / capacity, F.count("*"))
    oversized_cells = (
        members.groupBy("cell").agg(num_chunks.alias("chunks")).filter("chunks > 1")
    )
    chunk = F.pmod(F.xxhash64("deal", "node"), F.col("chunks"))
    return (
        skew_join(members, oversized_cells, ["cell"], "inner")
        .withColumn("deal", F.explode(F.lit(_PRESCAN_ROUNDS)))
        .withColumns(
            {"chunk": chunk, "other": chunk, "tile": F.xxhash64("cell", "deal", chunk)}
        )
    )


def covering_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Build tiles that cover each pair of a cell's members once, unless they share a ``group``.

    If a cell's largest group exceeds ``capacity``, it gets dedicated chunks, which are not compared
    with each other.
    """
    size_aggs = F.sum("load").alias("load"), F.count("*").alias("n")
    is_large = (F.col("load") > capacity) & (F.col("n") > 1)
    largest_group = F.max(F.when(is_large, F.struct("load", "n", "group")))
    largest_load, largest_count = (
        F.coalesce(largest_group[name], F.lit(0)) for name in ("load", "n")
    )
    cell_layouts = (
        members.groupBy("cell", "group")
        .agg(*size_aggs)
        .groupBy("cell")
        .agg(
            largest_group["group"].alias("apart"),
            _chunk_count(largest_load / capacity, largest_count).alias("apart_chunks"),
            _chunk_count(
                (F.sum("load") - largest_load) / capacity, F.sum("n") - largest_count
            ).alias("mixed_chunks"),
            F.count("*").alias("groups"),
        )
        .filter(F.col("groups") > 1)
    )
    is_dedicated = F.expr("`group` = apart")
    num_mixed = F.col("mixed_chunks")
    num_dedicated = F.col("apart_chunks")
    node_hash = F.xxhash64("node")
    chunk = F.when(
        is_dedicated, num_mixed + F.pmod(node_hash, num_dedicated)
    ).otherwise(F.pmod(node_hash, num_mixed))
    other_chunks = F.sequence(
        F.lit(0),
        F.when(is_dedicated, num_mixed).otherwise(num_mixed + num_dedicated) - 1,
    )
    chunk_pair = F.least("chunk", "other"), F.greatest("chunk", "other")
    return (
        skew_join(members, cell_layouts, ["cell"], "inner")
        .withColumns({"chunk": chunk, "other": F.explode(other_chunks)})
        .withColumn("tile", F.xxhash64("cell", *chunk_pair))
    )


def _chunk_count(load_ratio: Column, member_count: Column) -> Column:
    return F.least(F.ceil(load_ratio), member_count)
