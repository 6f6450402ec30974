"""Exact top-k search by integer inner product, over impact-ordered indexes.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each shard
is indexed once (see :mod:`footfall.llm.impact_index`). Each task searches one shard for one block
and rescores the candidates exactly. The top results from all shards are then merged per query.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName
from footfall.llm.arrays import (
    Ragged,
    serialize_array,
    concat_ranges,
    deserialize_array,
)
from footfall.llm.impact_index import ImpactIndex
from footfall.llm.tasks import Columns, map_batches, map_groups
from footfall.operators.shuffles import spread
from footfall.operators.windows import top_n_per_key
from footfall.storage.scratch import materialize, materialize_with_count

SHARD_VECTORS, BLOCK_QUERIES = 16384, 1024

# The inner product of two vectors below this squared norm fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**61

_QUERY_BATCH_SIZE = 256


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if that is not a 64-bit integer."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` vectors with the highest inner product per query, excluding its own id.

    Both inputs have a ``vec_id`` and an integer array ``vector``. The result has ``query_id``,
    a 1-based ``rank``, ``vec_id`` and ``score``; ties are broken by the smaller ``vec_id``.

    A row is dropped if its id, its vector or any component is null, or if its norm is large enough
    (1.5 billion) that scores could overflow. Shorter vectors are zero-padded. Rows with the same id
    are deduplicated by keeping the smallest vector. Other columns are ignored.
    """
    shards, shard_count = _pack_partitions(
        vectors, shard_vectors, _build_shard, ["ids", *ImpactIndex._fields]
    )
    blocks, block_count = _pack_partitions(
        queries, block_queries, _block, ["query_ids", "queries"]
    )

    def replicate_to_tiles(
        partitions: DataFrame, other_count: int, own_stride: int, other_stride: int
    ) -> DataFrame:
        other_index = F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.lit(other_count - 1))
        )
        tile_id = F.col("part") * own_stride + F.col("other") * other_stride
        replicated = partitions.withColumn("other", other_index).withColumn(
            "tile", tile_id
        )
        return spread(replicated.drop("part", "other"), "tile")

    pairs = replicate_to_tiles(shards, block_count, block_count, 1).join(
        replicate_to_tiles(blocks, shard_count, 1, block_count).hint("merge"), "tile"
    )
    # Fetch k + 1 results, since a query may match itself.
    schema = "query_id bigint, vec_id bigint, score bigint"
    candidates = map_batches(
        pairs, lambda pair: _search_shard(pair, k + 1), schema, batch_bytes=1
    )
    neighbors = candidates.filter(F.col("query_id") != F.col("vec_id"))
    top_neighbors = top_n_per_key(
        neighbors, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_neighbors.select("query_id", "rank", "vec_id", "score")


def _pack_partitions(
    df: DataFrame, partition_size: int, pack_fn, array_names: list[str]
) -> tuple[DataFrame, int]:
    """Hash-partition the valid rows, and materialize each partition as a single packed row.

    Partitions have about ``partition_size`` rows. Returns the packed rows and the partition count.
    """
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df, row_count = materialize_with_count(
        df.select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>"))
        .filter(F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    num_partitions = row_count // partition_size + 1
    partitioned_df = spread(
        valid_df.withColumn("part", F.pmod(F.xxhash64("vec_id"), num_partitions)),
        "part",
    )
    schema = "part bigint, " + ", ".join(f"`{name}` binary" for name in array_names)
    return (
        materialize(map_groups(partitioned_df, "part", pack_fn, schema, batch_bytes=1)),
        num_partitions,
    )


def _build_shard(part: pa.RecordBatch) -> Columns:
    arrays = {
        "ids": part["vec_id"].to_numpy(),
        **ImpactIndex.build(_to_matrix(part))._asdict(),
    }
    return {
        "part": part["part"][:1],
        **{name: serialize_array(array) for name, array in arrays.items()},
    }


def _block(part: pa.RecordBatch) -> Columns:
    ids = serialize_array(part["vec_id"].to_numpy())
    return {
        "part": part["part"][:1],
        "query_ids": ids,
        "queries": serialize_array(_to_matrix(part)),
    }


def _to_matrix(part: pa.RecordBatch) -> np.ndarray:
    """Stack the vectors as rows of a matrix, using the smallest dtype that fits their values."""
    vectors = Ragged.from_lists(part["vector"])
    dtype = np.min_scalar_type(-1 - np.abs(vectors.values).max(initial=0))
    matrix = np.zeros((vectors.rows, max(vectors.counts.max(), 1)), dtype)
    matrix[vectors.owners, concat_ranges(0, vectors.counts)] = vectors.values
    return matrix


def _search_shard(pair: pa.RecordBatch, k: int) -> Columns:
    index = ImpactIndex(
        *(deserialize_array(pair[name]) for name in ImpactIndex._fields)
    )
    ids, query_ids, queries = (
        deserialize_array(pair[name]) for name in ("ids", "query_ids", "queries")
    )
    num_dims = index.vectors.shape[1]
    k = min(k, len(ids))
    queries = np.pad(queries, ((0, 0), (0, num_dims)))[:, :num_dims].astype(np.int64)
    top_ids, top_scores = np.zeros((2, len(queries), k), np.int64)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        for offset, candidates in index.possible_members(
            queries[start : start + _QUERY_BATCH_SIZE], k
        ):
            scores = index.vectors[candidates] @ queries[start + offset]
            top_indices = np.lexsort([ids[candidates], -scores])[:k]
            top_ids[start + offset], top_scores[start + offset] = (
                ids[candidates[top_indices]],
                scores[top_indices],
            )
    return {
        "query_id": query_ids.repeat(k),
        "vec_id": top_ids.ravel(),
        "score": top_scores.ravel(),
    }
