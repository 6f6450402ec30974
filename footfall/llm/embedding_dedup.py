"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Exact duplicates are collapsed first. Each label's vectors are then hash-partitioned into shards of
bounded size, and a graph is built and materialized for each. Every shard queries its own graph and
those of all earlier shards, with one task per shard pair, so a skewed label is distributed over
many tasks. The number of tasks grows quadratically with the size of a label.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import serialize_array, splitmix64, deserialize_array
from footfall.llm.components import (
    UnionFind,
    LinkAccumulator,
    with_connected_components,
)
from footfall.llm.hnsw import BLOCK_SIZE, HnswGraph
from footfall.llm.tasks import Columns, map_batches, map_groups
from footfall.operators.shuffles import skew_join, spread
from footfall.storage.scratch import distilled, materialize

# Target vectors per shard, and a cap on total components that shrinks high-dimensional shards.
SHARD_VECTORS, _SHARD_COMPONENTS = 8192, 1 << 23

# Sample size for the recall check (this many queries plus as many probes), and initial beam width.
_AUDITED, _FIRST_BEAM = 128, 16

# A cosine similarity within this margin below the threshold still indicates a nearby duplicate.
_SIMILARITY_MARGIN = 0.03

_ARRAY_COLUMNS = ("nodes", "copies", "vectors")


@distilled
def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.93,
    min_recall: float = 0.99,
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """Link ``embedding`` vectors with the same ``label`` and cosine similarity >= ``threshold``.

    Returns one row per row of ``embeddings``: ``vec_id``, ``n_links`` (the number of directly
    linked rows), ``component_id`` (the smallest id in its connected component) and ``kept``
    (whether that id is its own). Every link is verified in double precision. The beam width of
    each search is increased until recall against brute force on a sample reaches ``min_recall``.

    A vector has no links if it is null, empty or all zeros, contains a null or non-finite value,
    or has no label. Vectors of different dimensions are never linked. Repeated rows count as
    duplicates, rows with a null ``vec_id`` are dropped, and other columns are ignored.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    hashes = [F.xxhash64(F.lit(seed), "label", "embedding") for seed in range(2)]
    digest = F.when(is_valid, F.struct(*hashes)).alias("digest")
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    rows_with_id = embeddings.filter(F.col("vec_id").isNotNull())
    vectors = rows_with_id.select(
        F.col("vec_id").cast("bigint"), "label", embedding, digest
    )
    value_aggs = [F.any_value(name).alias(name) for name in ("label", "embedding")]
    nodes = materialize(
        vectors.filter(is_valid)
        .groupBy("digest")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), *value_aggs)
    )

    pairs = _shard_pairs(_build_graphs(nodes, shard_vectors))
    link_summaries = map_batches(
        pairs,
        lambda pair: _search_shard_pair(pair, threshold, min_recall),
        LinkAccumulator.SCHEMA,
        batch_bytes=1,
    )
    components = with_connected_components(
        nodes.select("digest", "node", "copies"), link_summaries
    )
    component_id = F.coalesce("component_id", "vec_id")
    return materialize(
        skew_join(vectors, components, ["digest"]).select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
    )


class RangeSearch:
    """Finds a shard's ``vectors`` whose cosine similarity to a query is at least ``threshold``.

    A beam can't hold a cluster of thousands of duplicates, so nodes are clustered up front along
    high-similarity edges. A search that gets close to any node then verifies its whole cluster.
    """

    def __init__(self, vectors: np.ndarray, graph: HnswGraph, threshold: float):
        self._vectors = vectors
        self._graph = graph
        self._threshold = threshold
        union_find = UnionFind(len(vectors))
        union_find.join(*graph.close_links(threshold - _SIMILARITY_MARGIN))
        self._clusters = union_find.roots

    def links(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return a query-by-vector match mask, which is exact if the beam covers the shard."""
        if beam_width >= len(self._vectors):
            return self._true_links(queries)
        nodes, cosines = self._graph.search(
            queries, beam_width, clusters=self._clusters
        )
        query_idx, beam_idx = np.nonzero(
            cosines >= self._threshold - _SIMILARITY_MARGIN
        )
        is_cluster_hit = np.zeros((len(queries), len(self._vectors)), bool)
        is_cluster_hit[query_idx, self._clusters[nodes[query_idx, beam_idx]]] = True
        matches = is_cluster_hit.take(self._clusters, axis=1)
        candidates = np.flatnonzero(matches.any(axis=0))
        matches[:, candidates] &= (
            queries @ self._vectors[candidates].T >= self._threshold
        )
        return matches

    def audited_beam(self, queries: np.ndarray, min_recall: float) -> int:
        """Double the beam width until recall on sampled queries and probes reaches ``min_recall``.

        The sampled queries may have no matches at all. Each synthetic probe has one that is hard
        to find: the probe is a shard vector rotated as far as the threshold allows.
        """
        sample = np.vstack([queries[-_AUDITED:], self._probes()])
        true_counts = self._true_links(sample).sum(axis=1)
        sample = sample[true_counts > 0]
        true_counts = true_counts[true_counts > 0]
        beam_width = _FIRST_BEAM
        while len(sample) and beam_width < len(self._vectors):
            if (
                np.mean(self.links(sample, beam_width).sum(axis=1) / true_counts)
                >= min_recall
            ):
                break
            beam_width *= 2
        return beam_width

    def _true_links(self, queries: np.ndarray) -> np.ndarray:
        return queries @ self._vectors.T >= self._threshold

    def _probes(self) -> np.ndarray:
        originals = self._vectors[-2 * _AUDITED :][:_AUDITED]
        noise = np.random.default_rng(0).normal(size=originals.shape)
        noise -= originals * np.einsum("ij,ij->i", noise, originals)[:, None]
        cosine = min(self._threshold + 1e-6, 1.0)
        return _l2_normalize(
            cosine * originals + np.sqrt(1 - cosine**2) * _l2_normalize(noise)
        )


def _build_graphs(nodes: DataFrame, shard_vectors: int) -> DataFrame:
    """Materialize one graph row per shard. A scope is a (label, vector dimension) pair."""
    scope = F.xxhash64("label", F.size("embedding")).alias("scope")
    scoped = nodes.select(scope, "node", "copies", "embedding")
    shards_needed = F.greatest(
        F.count("*") / shard_vectors, F.sum(F.size("embedding")) / _SHARD_COMPONENTS
    )
    shard_counts = scoped.groupBy("scope").agg(F.ceil(shards_needed).alias("shards"))
    sharded = (
        skew_join(scoped, shard_counts, ["scope"], "inner")
        .withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")))
        .withColumn("key", F.xxhash64("scope", "shard"))
    )
    array_fields = ", ".join(f"{name} binary" for name in (*_ARRAY_COLUMNS, "graph"))
    schema = f"scope bigint, shard bigint, shards bigint, {array_fields}"
    return materialize(
        map_groups(
            spread(sharded, "key"), "key", _build_shard_graph, schema, batch_bytes=1
        )
    )


def _build_shard_graph(shard: pa.RecordBatch) -> Columns:
    shard = shard.take(np.argsort(splitmix64(shard["node"].to_numpy())))
    vectors = shard["embedding"].flatten().to_numpy().reshape(len(shard), -1)
    return {
        **{name: shard[name][:1] for name in ("scope", "shard", "shards")},
        "nodes": serialize_array(shard["node"].to_numpy()),
        "copies": serialize_array(shard["copies"].to_numpy()),
        "vectors": serialize_array(vectors),
        "graph": serialize_array(HnswGraph(_l2_normalize(vectors)).neighbours),
    }


def _shard_pairs(shards: DataFrame) -> DataFrame:
    """Pair each shard with every later shard in its scope, plus an unpaired row for self-search."""
    join_keys = ["scope", "shard", "query_shard"]
    shard = F.col("shard")
    index_side = shards.withColumn(
        "query_shard", F.explode(F.sequence(shard, F.col("shards") - 1))
    )
    query_side = shards.filter(shard > 0).select(
        "scope",
        F.explode(F.sequence(F.lit(0), shard - 1)).alias("shard"),
        *(F.col(name).alias(f"query_{name}") for name in ("shard", *_ARRAY_COLUMNS)),
    )
    pairs = spread(index_side, *join_keys).join(
        spread(query_side, *join_keys).hint("merge"), join_keys, "left"
    )
    return pairs.filter("shard = query_shard or query_nodes is not null")


def _search_shard_pair(
    pair: pa.RecordBatch, threshold: float, min_recall: float
) -> Columns:
    prefixes = ["", "query_"] if pair["query_nodes"][0].is_valid else [""]
    nodes, copies, matrices = (
        [deserialize_array(pair[prefix + name]) for prefix in prefixes]
        for name in _ARRAY_COLUMNS
    )
    vectors = _l2_normalize(matrices[0])
    queries = _l2_normalize(matrices[-1])
    search = RangeSearch(
        vectors, HnswGraph(vectors, deserialize_array(pair["graph"])), threshold
    )
    beam_width = search.audited_beam(queries, min_recall)
    accumulator = LinkAccumulator(np.concatenate(nodes), np.concatenate(copies))
    query_offset = sum(map(len, nodes[:-1]))
    for start in range(0, len(queries), BLOCK_SIZE):
        query_idx, match_idx = np.nonzero(
            search.links(queries[start : start + BLOCK_SIZE], beam_width)
        )
        query_idx = query_idx + query_offset + start
        accumulator.add(
            query_idx[match_idx < query_idx], match_idx[match_idx < query_idx]
        )
    return accumulator.columns()


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, avoiding overflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(float)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
