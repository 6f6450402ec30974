"""Pack documents into full training sequences with balanced compute cost.

Attention cost is quadratic in document length, so sequences with the same token count can differ
widely in cost. Document pieces are hash-partitioned into shards of bounded size and each shard is
packed independently, which takes one shuffle and no global sort.
"""

import heapq
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    Ragged,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from footfall.llm.tasks import (
    Columns,
    sort_deterministically,
    map_batches,
    map_groups,
    compute_shard_count,
)
from footfall.llm.tokens import encoder

# Bytes of text per shard: a few hundred sequences, one of which may be underfilled.
SHARD_BYTES = 8 << 20

# Bytes of text per tokenizer call. Each call costs a pass over all cached words.
_ENCODE_BATCH_BYTES = 4 << 20

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    hidden_size: int = 2048,
    with_ids: bool = True,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack into sequences of ``capacity`` tokens.

    Only documents longer than a sequence are split. Returns one row per piece with ``doc_id``,
    ``start`` (its token offset in the document), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (its position in the sequence, contiguous from 0) and the estimated
    ``cost`` for a model of ``hidden_size``. ``with_ids`` adds the token ``ids`` as little-endian
    unsigned 32-bit integers; without it only piece metadata is shuffled.

    A null or empty text yields just ``end_id``. Every row is packed, even if its ``doc_id`` is
    duplicated or null. Other columns are ignored. Sequence ids are unique but not consecutive.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    num_shards = compute_shard_count(texts, shard_bytes)
    ids_field = ", ids binary" if with_ids else ""

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        ids = encoder(tokenizer_json).encode(batch["text"])
        ids_with_eos = Ragged(
            np.insert(ids.values, ids.bounds[1:], end_id),
            counts_to_offsets(ids.counts + 1),
        )
        return _split_into_pieces(batch["doc_id"], ids_with_eos, capacity, num_shards)

    def pack_shard(shard: pa.RecordBatch) -> Columns:
        tiebreakers = [(name, "ascending") for name in ("doc_id", "start", "ids_crc32")]
        shard = shard.sort_by([("length", "descending"), *tiebreakers])
        lengths = shard["length"].to_numpy()
        costs = training_cost(lengths, hidden_size)
        local_ids, offsets = assign_to_sequences(
            lengths.tolist(), costs.tolist(), capacity
        )
        sequence_ids = np.array(local_ids) * num_shards + shard["shard"].to_numpy()
        placement = {"sequence_id": sequence_ids, "offset": offsets, "cost": costs}
        return dict(zip(shard.column_names, shard.columns)) | placement

    sharded_schema = f"{_PIECE_SCHEMA}, shard bigint{ids_field}"
    pieces = map_batches(
        sort_deterministically(texts),
        tokenize_and_split,
        sharded_schema,
        _ENCODE_BATCH_BYTES,
    )
    packed_schema = (
        f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint, cost double{ids_field}"
    )
    return map_groups(
        pieces.repartition("shard"), "shard", pack_shard, packed_schema, batch_bytes=1
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into each sequence's ``ids``, with ``doc_ids`` and ``lengths``.

    Sequences are padded to ``capacity`` unless their length is already a power of two.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("used")
    )
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("used") == 1, F.col("used")).otherwise(capacity)
    padded = F.rpad(
        concatenated,
        (4 * padded_length).cast("int"),
        F.lit(pad_id.to_bytes(4, "little")),
    )
    return grouped.select(
        "sequence_id",
        padded.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def training_cost(lengths: np.ndarray, hidden_size: int) -> np.ndarray:
    """Estimate the training cost of each piece, in token equivalents.

    A layer of width d takes 24 d^2 n + 4 d n^2 operations for n tokens.
    """
    return lengths + lengths**2 / (6 * hidden_size)


def assign_to_sequences(
    lengths: list[int], costs: list[float], capacity: int
) -> tuple[list[int], list[int]]:
    """Bin-pack pieces sorted by descending length, returning their sequence ids and offsets.

    Each round opens just enough sequences to hold all pending tokens and greedily assigns each
    piece to the lowest-cost sequence with room. Pieces that don't fit carry over to the next round.
    """
    sequence_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    pending, num_opened = range(len(lengths)), 0
    while pending:
        num_needed = -(-sum(lengths[piece] for piece in pending) // capacity)
        cost_heap = [(0.0, num_opened + seq_id, 0) for seq_id in range(num_needed)]
        fill_heap, unassigned = [], []
        for piece in pending:
            while fill_heap and fill_heap[0][0] + lengths[piece] <= capacity:
                used, seq_id, cost = heapq.heappop(fill_heap)
                heapq.heappush(cost_heap, (cost, seq_id, used))
            if cost_heap:
                cost, sequence_ids[piece], offsets[piece] = heapq.heappop(cost_heap)
                used = offsets[piece] + lengths[piece]
                heapq.heappush(
                    fill_heap, (used, sequence_ids[piece], cost + costs[piece])
                )
            else:
                unassigned.append(piece)
        pending, num_opened = unassigned, num_opened + num_needed
    return sequence_ids, offsets


def _split_into_pieces(
    doc_ids: pa.Array, ids: Ragged, capacity: int, num_shards: int
) -> Columns:
    piece_counts = -(-ids.counts // capacity)
    doc_idx = np.repeat(np.arange(ids.rows), piece_counts)
    starts = capacity * concat_ranges(0, piece_counts)
    pieces = Ragged(
        ids.values, np.append(ids.bounds[doc_idx] + starts, len(ids.values))
    )
    doc_hashes = _salted_id_hashes(doc_ids.fill_null(0).to_numpy())
    return {
        "doc_id": doc_ids.take(doc_idx),
        "start": starts,
        "length": pieces.counts,
        "ids_crc32": [zlib.crc32(pieces.row(piece)) for piece in range(pieces.rows)],
        "doc_tokens": ids.counts[doc_idx],
        "shard": splitmix64(doc_hashes[doc_idx] + starts.view(np.uint64)) % num_shards,
        "ids": pieces.to_binary(),
    }


def _salted_id_hashes(doc_ids: np.ndarray) -> np.ndarray:
    """Hash each id, salted with its occurrence index so that duplicates spread across shards."""
    order = np.argsort(doc_ids, kind="stable")
    occurrence_idx = np.empty(len(order), np.uint64)
    occurrence_idx[order] = concat_ranges(0, np.diff(run_offsets(doc_ids[order])))
    return splitmix64(splitmix64(doc_ids) + occurrence_idx)
