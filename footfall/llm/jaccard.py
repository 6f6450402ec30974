"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Split each document into segments (see :mod:`footfall.llm.segments`). Most documents share too
   few segments with others to have a match and are pruned here.
2. Assign the rest to buckets (the ``cells`` column) keyed by their rarer shared segments, so that
   every similar pair shares a bucket. Identical shingle sets are deduplicated before the join.
3. Split the buckets into *tiles* of bounded size (see :mod:`footfall.llm.tiles`). Each tile is
   joined using an index of segments and their one-deletion neighbours, and every candidate link is
   verified against the full sets.

No step materializes pairs. Oversized buckets are prescanned to find the documents that are already
connected and those with too much unique text to match. This keeps the cost roughly linear in the
size of a large group of near-duplicates, or of pages that share a template.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.arrays import Ragged, splitmix64
from footfall.llm.components import LinkAccumulator, with_connected_components
from footfall.llm.segments import PartitionScheme, generate_candidates
from footfall.llm.shared_keys import find_duplicate_keys
from footfall.llm.tasks import (
    Columns,
    select_texts_with_id,
    map_batches,
    map_groups,
    saved,
)
from footfall.llm.tiles import covering_tiles, build_prescan_tiles
from footfall.llm.words import shingle_sets
from footfall.operators.graphs import connected_components
from footfall.operators.shuffles import skew_join, spread
from footfall.storage.scratch import distilled

# Shingles per chunk. Each set adds a fixed overhead, which also bounds the pairs per tile.
CHUNK_SHINGLES, _SHINGLES_PER_SET = 1 << 18, 256


@distilled
def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns one row per row of ``docs`` with ``doc_id``, ``n_shingles`` and ``component_id`` (the
    smallest id in its connected component). ``count_links`` adds ``n_links``, the number of
    directly linked rows. Counting is quadratic in a component's distinct texts, but is distributed
    across many tasks.

    Words are ASCII-lowercased, and shingles are compared by 64-bit hash. A text with fewer than
    ``width`` words is a single shingle. A text that is null or has no words matches nothing.
    Duplicate rows count as copies, rows with a null ``doc_id`` are dropped, and other columns are
    ignored.
    """
    partition = PartitionScheme(threshold)
    texts = select_texts_with_id(docs)
    sets = _build_shingle_sets(texts, width, partition)
    set_aggs = [F.min(name).alias(name) for name in ("n_shingles", "cells", "shingles")]
    nodes = saved(
        sets.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), *set_aggs)
    )
    links = _links(nodes.drop("digest"), partition, count_links, chunk_shingles)
    components = with_connected_components(
        nodes.select("digest", "node", "copies"), links
    )

    singletons = sets.filter(F.col("digest").isNull()).withColumn("n_links", F.lit(0))
    members = skew_join(
        sets.select("doc_id", "n_shingles", "digest"), components, ["digest"], "inner"
    )
    result = members.select("doc_id", "n_shingles", "component_id", "n_links").union(
        singletons.select("doc_id", "n_shingles", "doc_id", "n_links")
    )
    return saved(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one full row, with the smallest id, per component of :func:`jaccard_components`."""
    components = jaccard_components(docs, width, threshold)
    canonical_ids = components.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    return (
        docs.join(canonical_ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .to(docs.schema)
    )


@distilled
def _build_shingle_sets(
    texts: DataFrame, width: int, partition: PartitionScheme
) -> DataFrame:
    """Compute ``n_shingles`` per document, plus ``shingles`` and ``digest`` if it has a bucket."""

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], width)
        candidate_shingles = pc.if_else(
            batch["cells"].is_valid(), sets.to_binary(), None
        )
        passthrough = {name: batch[name] for name in ("doc_id", "cells")}
        return {
            **passthrough,
            "n_shingles": sets.counts,
            "shingles": candidate_shingles,
        }

    bucketed = texts.join(_assign_buckets(texts, width, partition), "doc_id", "left")
    schema = "doc_id bigint, cells array<bigint>, n_shingles bigint, shingles binary"
    digest = F.unhex(F.sha2("shingles", 256))
    return saved(
        map_batches(bucketed, compute_shingles, schema).withColumn("digest", digest)
    )


def _assign_buckets(
    texts: DataFrame, width: int, partition: PartitionScheme
) -> DataFrame:
    """Return the bucket ids (``cells``) of each document that may have a match.

    This is prefix filtering. A matching pair shares at least ``agreeing`` segments, so dropping a
    document's ``agreeing - 1`` most frequent shared segments keeps the rarest one that the pair has
    in common. Any bucket key that depends only on the segment then co-locates the pair. The key is
    found in two hops: to the segment's first document, then to that document's smallest ``leads``
    entry. This keeps the number of buckets small for a group of related texts.
    """

    def extract_segment_keys(batch: pa.Array):
        segments = partition.cut(shingle_sets(batch, width))
        counts = segments.signatures.counts
        metadata = [
            np.repeat(x, counts)
            for x in (segments.is_own_band, counts - segments.tolerances)
        ]
        return segments.signatures.values, np.repeat(segments.owners, counts), metadata

    group_cols = ["doc_id", "is_own_band", "agreeing"]
    frequency_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("holders"), "first_doc_id"
    )
    leads = saved(
        find_duplicate_keys(texts, extract_segment_keys, group_cols[1:])
        .groupBy(*group_cols, "holders", "first_doc_id")
        .count()
        .repartition("doc_id")
        .withColumn("commoner", F.sum("count").over(frequency_window))
        .filter(F.col("commoner") >= F.col("agreeing"))
        .groupBy("doc_id")
        .agg(F.collect_set("first_doc_id").alias("leads"))
    )
    first_hop = leads.select("doc_id", F.explode("leads").alias("lead"))
    second_hop = leads.select(
        F.col("doc_id").alias("lead"), F.array_min("leads").alias("cell")
    )
    buckets = F.collect_set(F.coalesce("cell", "lead")).alias("cells")
    return skew_join(first_hop, second_hop, ["lead"]).groupBy("doc_id").agg(buckets)


def _links(
    nodes: DataFrame, partition: PartitionScheme, count_links: bool, chunk_shingles: int
) -> DataFrame:
    """Return link summaries that connect all similar nodes.

    With ``count_links``, every link is counted exactly once.
    """
    join_fn = partial(_join_tiles, partition=partition, count_links=count_links)
    size = F.col("n_shingles")
    members = nodes.withColumns(
        {"cell": F.explode("cells"), "load": size + _SHINGLES_PER_SET}
    )
    prescan = build_prescan_tiles(members, chunk_shingles).withColumn(
        "component", F.col("node")
    )
    prescan_links = _map_tiles(
        prescan.limit(0) if count_links else prescan, join_fn, LinkAccumulator.SCHEMA
    )
    components = connected_components(
        prescan_links.selectExpr("node as src", "root as dst")
    )

    # A set with many unique shingles can only match smaller sets, so two such sets never match.
    max_overlap = size - F.coalesce("own", F.lit(0))
    outlier_group = F.when(~partition.is_similar(max_overlap, size, size), "loner")
    group = F.coalesce(
        F.col("component").cast("string"), outlier_group, F.col("node").cast("string")
    )
    candidates = (
        members.join(
            _count_unique_shingles(prescan.filter("deal = 0")), ["node", "cell"], "left"
        )
        .filter(partition.is_similar(max_overlap, size, max_overlap))
        .join(components, "node", "left")
        .withColumns({"group": group, "component": F.coalesce("component", "node")})
    )
    links = _map_tiles(
        covering_tiles(candidates, chunk_shingles), join_fn, LinkAccumulator.SCHEMA
    )
    return links.union(components.select("node", F.lit(0), "component"))


def _map_tiles(tiles: DataFrame, func, schema: str) -> DataFrame:
    member_cols = ["node", "copies", "n_shingles", "shingles", "cells", "component"]
    projected = tiles.select(*member_cols, "cell", "chunk", "other", "tile")
    return map_groups(spread(projected, "tile"), "tile", func, schema)


def _count_unique_shingles(chunks: DataFrame) -> DataFrame:
    """Count, as ``own``, each node's shingles that no other node in the same bucket has."""

    def find_unique_owners(batch: pa.RecordBatch) -> Columns:
        sets = Ragged.from_binary(batch["shingles"], np.uint64)
        keys = sets.values + splitmix64(batch["cell"].to_numpy())[sets.owners]
        distinct_keys, first_idx, counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        rows = pa.array(sets.owners[first_idx], mask=counts > 1)
        owner_cols = {name: batch[name].take(rows) for name in ("node", "cell")}
        return {"key": distinct_keys.view(np.int64), **owner_cols}

    return saved(
        _map_tiles(chunks, find_unique_owners, "key bigint, node bigint, cell bigint")
        .groupBy("key")
        .agg(
            F.count("*").alias("batches"),
            *[F.max(name).alias(name) for name in ("node", "cell")]
        )
        .filter("batches = 1 and node is not null")
        .groupBy("node", "cell")
        .agg(F.count("*").alias("own"))
    )


class _OverlapCounter:
    """Computes intersection sizes between a set of values and rows of a ragged array."""

    def __init__(self, lists: Ragged):
        distinct, codes = np.unique(lists.values, return_inverse=True)
        self.lists = Ragged(codes, lists.bounds)
        self._is_marked = np.zeros(len(distinct), bool)

    def count(self, values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Count how many of ``values`` each of ``rows`` contains.

        ``values`` must be dictionary codes from ``self.lists``, not the original values.
        """
        selected = self.lists.take(rows)
        self._is_marked[values] = True
        is_match = self._is_marked[selected.values]
        self._is_marked[values] = False
        return Ragged(is_match, selected.bounds).sums(np.int64)


def _join_tiles(
    tiles: pa.RecordBatch, partition: PartitionScheme, count_links: bool
) -> Columns:
    """Find the links within a batch of tiles, counting a pair only in its first shared bucket."""
    tiles = tiles.sort_by([("tile", "ascending"), ("n_shingles", "ascending")])
    tile, bucket, chunk, other = (
        tiles[n].to_numpy() for n in ("tile", "cell", "chunk", "other")
    )
    sets = Ragged.from_binary(tiles["shingles"], np.uint64)
    buckets = Ragged.from_lists(tiles["cells"])
    sizes = sets.counts
    shingle_overlap = _OverlapCounter(sets)
    bucket_overlap = _OverlapCounter(buckets)
    links = LinkAccumulator(tiles["node"].to_numpy(), tiles["copies"].to_numpy())
    _, first_idx, groups = np.unique(
        tiles["component"], return_index=True, return_inverse=True
    )
    links.groups.join(np.arange(len(tiles)), first_idx[groups])

    def verify_candidates(probe: int, candidates: np.ndarray) -> None:
        earlier_buckets = bucket_overlap.lists.row(probe)[
            buckets.row(probe) < bucket[probe]
        ]
        if len(earlier_buckets):
            candidates = candidates[
                bucket_overlap.count(earlier_buckets, candidates) == 0
            ]
        overlap = shingle_overlap.count(shingle_overlap.lists.row(probe), candidates)
        matches = candidates[
            partition.is_similar(overlap, sizes[probe], sizes[candidates])
        ]
        links.add(np.full(len(matches), probe), matches)

    for probe, candidates in generate_candidates(
        partition.cut(sets), tile ^ chunk, tile ^ other
    ):
        # Unless links are counted, one link per component is enough, so start with a small batch.
        batch_size = len(candidates) if count_links else 1
        while len(candidates):
            verify_candidates(probe, candidates[:batch_size])
            candidates, batch_size, roots = (
                candidates[batch_size:],
                8 * batch_size,
                links.groups.roots,
            )
            candidates = candidates[roots[candidates] != roots[probe]]
    return links.columns()
