"""Find duplicate hashed keys across a large corpus, along with the first occurrence of each.

Duplicate detection derives hundreds of keys from each document, and nearly all of them are unique.
One row per key would be larger than the corpus itself, so keys are shuffled as packed arrays and
only the duplicates are expanded into rows.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import Ragged, run_offsets, splitmix64
from footfall.llm.tasks import (
    Columns,
    sort_deterministically,
    map_batches,
    map_groups,
    saved,
    compute_shard_count,
)
from footfall.operators.shuffles import skew_join

# Bytes of input text per bucket, which yields about a million keys.
BUCKET_BYTES = 12 << 20


def find_duplicate_keys(
    texts: DataFrame,
    extract_keys: Callable[
        [pa.Array], tuple[np.ndarray, np.ndarray, Sequence[np.ndarray]]
    ],
    detail_cols: Sequence[str],
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return one row per occurrence of each key that occurs more than once in ``texts``.

    ``texts`` has ``doc_id`` and ``text``. For a batch of texts, ``extract_keys`` returns the 64-bit
    keys, the index of each key's text, and one integer array for each of the ``detail_cols``.
    Occurrences of the same key must be ordered by text, then by the detail columns.

    Each row has the occurrence's ``doc_id`` and detail columns, the key's occurrence count
    (``holders``), and the ID and detail columns of its smallest occurrence, prefixed with ``first_``.

    To avoid skew from hot keys, only the first occurrence of a key in each batch is bucketed by key.
    The rest are bucketed by document and get their results through a join.
    """
    num_buckets = compute_shard_count(texts, bucket_bytes)
    dtypes = {"key": np.int64, "weight": np.int32, "doc_id": np.int64}
    dtypes |= dict.fromkeys(detail_cols, np.int32)
    occurrence_cols = ["doc_id", *detail_cols]
    agg_cols = ["holders", *(f"first_{name}" for name in occurrence_cols)]

    def pack_buckets(batch: pa.RecordBatch) -> Columns:
        keys, doc_indices, values = extract_keys(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        weights = _first_occurrence_counts(keys)
        bucket = (
            np.where(weights > 0, keys, splitmix64(doc_ids)[doc_indices]) % num_buckets
        )
        order = np.argsort(
            bucket.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        bounds = run_offsets(bucket[order])
        arrays = zip(dtypes.items(), [keys, weights, doc_ids[doc_indices], *values])
        packed = {
            name: Ragged(array.astype(dtype, copy=False)[order], bounds).to_binary()
            for (name, dtype), array in arrays
        }
        return {"bucket": bucket[order[bounds[:-1]]], **packed}

    def match_keys(batch: pa.RecordBatch) -> Columns:
        entries = {
            name: Ragged.from_binary(batch[name], dtype).values
            for name, dtype in dtypes.items()
        }
        keys, weights = entries["key"], entries["weight"]

        def group_weights(sorted_indices: np.ndarray) -> Ragged:
            return Ragged(weights[sorted_indices], run_offsets(keys[sorted_indices]))

        representatives = np.flatnonzero(weights)
        deferred = np.flatnonzero(weights == 0)
        representatives = representatives[np.argsort(keys[representatives])]
        by_key = group_weights(representatives)
        duplicates = representatives[
            np.repeat(by_key.sums(np.int64) > 1, by_key.counts)
        ]
        duplicates = duplicates[
            np.lexsort(
                [entries[name][duplicates] for name in ["key", *occurrence_cols][::-1]]
            )
        ]
        by_key = group_weights(duplicates)
        first_indices = duplicates[by_key.bounds[:-1]]
        aggregates = [
            by_key.sums(np.int64),
            *(entries[name][first_indices] for name in occurrence_cols),
        ]

        # Preserve the input order, in which adjacent rows are similar and compress well.
        group_ids = np.full(len(keys), -1)
        group_ids[duplicates] = by_key.owners
        rows = np.sort(np.append(duplicates, deferred))
        row_groups = pa.array(group_ids[rows], mask=group_ids[rows] < 0)
        return {
            "key": pa.array(keys[rows], mask=weights[rows] == 1),
            **{name: entries[name][rows] for name in occurrence_cols},
            **{
                name: pa.array(values).take(row_groups)
                for name, values in zip(agg_cols, aggregates)
            },
        }

    packed_columns = ", ".join(f"{name} binary" for name in dtypes)
    bucketed = map_batches(
        sort_deterministically(texts), pack_buckets, f"bucket bigint, {packed_columns}"
    )
    schema = ", ".join(
        f"{name} bigint" for name in ["key", *occurrence_cols, *agg_cols]
    )
    matches = saved(
        map_groups(bucketed.repartition("bucket"), "bucket", match_keys, schema)
    )
    resolved = matches.filter(F.col("holders").isNotNull())
    key_lookup = (
        resolved.filter(F.col("key").isNotNull()).select("key", *agg_cols).distinct()
    )
    unresolved = matches.filter(F.col("holders").isNull()).select(
        "key", *occurrence_cols
    )
    return resolved.unionByName(
        skew_join(unresolved, key_lookup, ["key"], "inner")
    ).drop("key")


def _first_occurrence_counts(keys: np.ndarray) -> np.ndarray:
    """Return each key's total count at its first occurrence, and 0 at all later occurrences."""
    order = np.argsort(keys)
    bounds = run_offsets(keys[order])
    weights = np.zeros(len(keys), np.int32)
    weights[np.minimum.reduceat(order, bounds[:-1])] = np.diff(bounds)
    return weights
