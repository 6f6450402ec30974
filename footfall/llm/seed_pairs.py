"""Generate candidate pairs by comparing each seed with its occurrences in earlier documents.

Fetching and aligning all occurrences of a common line would take quadratic time. Instead, a seed's
occurrences are grouped along with their *context*, one byte per nearby word, and pruned as follows:

1. A run of matching words is considered only once, at its first seed.
2. An aligned passage starts and ends with an *anchor*, an exact match long enough to offset an edit.
   Two occurrences must therefore share an anchor outside any span too short to be a passage.
3. Their exact match must form a new passage, or have further matches nearby.
4. Their anchor-to-anchor edit distance must allow a passage with words that aren't covered yet.

One-byte hash collisions only cause false positives, which the alignment resolves, unless five
collisions occur in a row.

The occurrences of a common seed are partitioned into *chunks*, and each pair of chunks is compared
in its own *tile*. No pair is missed, and task memory is independent of seed frequency.

An occurrence with many remaining candidate sources is flagged as ``crowded``. Instead of one row per
pair, it and its sources are each emitted once and aligned in their tile
(see :mod:`footfall.llm.crowds`).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    Ragged,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from footfall.llm.chaining import MAX_EDIT_DROPOFF, compute_edit_cost
from footfall.llm.surroundings import (
    MatchConfig,
    coarse_filter_pairs,
    find_anchor_pairs,
    split_context,
)
from footfall.llm.tasks import (
    Columns,
    free_shuffle_files,
    map_batches,
    map_groups,
    saved,
    compute_shard_count,
)
from footfall.llm.words import WordSpans, ngram_hashes
from footfall.storage.scratch import materialize_bucketed

# Bytes of input text per bucket, which yields about a million seeds.
_BUCKET_BYTES = 6 << 20

# Occurrences per chunk. Each needs up to 15 kB for its anchors while a tile is being compared.
_CHUNK_HOLDERS = 8192

# Batch sizes, in pairs, for the coarse filter, the upper-bound prefilter and alignment scoring.
_WEIGHED_PAIRS = 16_000
_SCREENED_PAIRS = 1000
_COMPARED_PAIRS = 2000

# With more candidate sources than this, an occurrence is aligned in its tile instead of fetching each.
_FETCHED_SOURCES = 4

_HOLDER = (
    "key bigint, alike boolean, mixed int, chunks int, doc_id bigint, word int, from_byte int, "
    "to_byte int, preceding int, digest bigint, cut_back int, cut_on int, surroundings binary"
)
_PAIR = "word bigint, source_id bigint, source_word bigint, from_byte bigint, to_byte bigint"
MEMBER = "word int, tile bigint, party int, preceding int, cut_back int, cut_on int, crowded boolean"


class SharedSeeds(NamedTuple):
    """Each document's ``seeds``, bucketed by ``doc_id``, and the number of tasks to compare them."""

    by_document: DataFrame
    tasks: int


def find_shared_seeds(texts: DataFrame, config: MatchConfig) -> SharedSeeds:
    """Find the seeds in ``texts`` at which a run of shared words can start."""
    num_buckets = compute_shard_count(texts, _BUCKET_BYTES)
    seeds = _find_left_maximal_seeds(
        texts, config.seed_words, num_buckets, _CHUNK_HOLDERS
    )
    by_document = materialize_bucketed(seeds, "doc_id")
    free_shuffle_files(texts.sparkSession)
    return SharedSeeds(by_document, num_buckets)


def find_seed_pairs(
    texts: DataFrame,
    seeds: SharedSeeds,
    covered_spans: DataFrame,
    config: MatchConfig,
    context_words: int,
) -> tuple[DataFrame, DataFrame]:
    """Find the seeds where a document may share a not yet covered passage with an earlier one.

    ``covered_spans`` has a ``doc_id`` and the ``starts`` and ``ends`` of its known passages.

    Returns two DataFrames. The first has one row per candidate pair: ``doc_id``, ``word``,
    ``source_id``, ``source_word``, and the source's byte range (``from_byte``, ``to_byte``) for
    ``context_words`` words around the seed. The second has a ``doc_id`` and a ``member`` for each
    occurrence that is ``crowded`` or is a candidate source of a crowded occurrence.
    """
    seeds_with_spans = materialize_bucketed(
        seeds.by_document.join(covered_spans, "doc_id", "left"), "doc_id"
    )
    occurrences = map_batches(
        texts.join(seeds_with_spans, "doc_id"),
        lambda batch: _build_occurrences(batch, config, context_words),
        _HOLDER,
    )
    by_tile = _assign_tiles(occurrences).repartition(seeds.tasks, "tile")
    schema = f"doc_id bigint, pair struct<{_PAIR}>, member struct<{MEMBER}>"
    candidates = saved(
        map_groups(
            by_tile, "tile", lambda batch: _find_tile_pairs(batch, config), schema
        )
    )
    pairs = candidates.filter(F.col("pair").isNotNull()).select("doc_id", "pair.*")
    return pairs, candidates.filter(F.col("member").isNotNull()).select(
        "doc_id", "member"
    )


def _find_left_maximal_seeds(
    texts: DataFrame, width: int, num_buckets: int, chunk_size: int
) -> DataFrame:
    """Return each document's ``seeds`` that also occur elsewhere after a different word.

    Each seed has its ``word`` offset and the number of ``chunks`` its occurrences are split into.
    Occurrences flagged ``alike`` follow the same word, as nearly all do in repetitive text, and need
    not be compared with each other. The first ``mixed`` chunks hold the remaining occurrences.
    """
    dtypes = {"entry": np.uint64, "doc_id": np.int64, "word": np.int32}

    def pack_buckets(batch: pa.RecordBatch) -> Columns:
        words = WordSpans(batch["text"]).hashes()
        doc_ids = batch["doc_id"].to_numpy()
        counts = np.maximum(words.counts - width + 1, 0)
        positions = concat_ranges(words.bounds[:-1], counts)
        keys = ngram_hashes(words.values, width)[positions]
        # The top 32 key bits suffice: collisions are resolved when the occurrences are compared.
        entries = keys >> 32 << 32 | _previous_word_hashes(words, doc_ids)[positions]
        bucket = (keys % num_buckets).astype(np.min_scalar_type(num_buckets))
        order = np.argsort(bucket, kind="stable")
        bounds = run_offsets(bucket[order])
        arrays = zip(
            dtypes.items(),
            [entries, np.repeat(doc_ids, counts), concat_ranges(0, counts)],
        )
        packed = {
            name: Ragged(array.astype(dtype, copy=False)[order], bounds).to_binary()
            for (name, dtype), array in arrays
        }
        return {"bucket": bucket[order[bounds[:-1]]], **packed}

    def match_seeds(batch: pa.RecordBatch) -> Columns:
        entries, doc_ids, offsets = (
            Ragged.from_binary(batch[name], dtype).values
            for name, dtype in dtypes.items()
        )
        order = np.argsort(entries)
        entries = entries[order]
        bounds = run_offsets(entries >> 32)
        is_left_maximal = entries[bounds[:-1]] != entries[bounds[1:] - 1]
        mask = np.repeat(is_left_maximal, np.diff(bounds))
        sizes = np.diff(bounds)[is_left_maximal]
        shared = Ragged(entries[mask], counts_to_offsets(sizes))
        # If a majority of a seed's occurrences follow the same word, the median entry is one of them.
        is_majority = shared.values == np.repeat(
            shared.values[shared.bounds[:-1] + sizes // 2], sizes
        )
        majority_counts = Ragged(is_majority, shared.bounds).sums(np.int64)
        is_common = sizes > 2 * chunk_size
        mixed_chunks = np.where(
            is_common, -((majority_counts - sizes) // chunk_size), 1
        )
        total_chunks = np.where(
            is_common, mixed_chunks - (-majority_counts // chunk_size), 1
        )
        input_order = np.argsort(order[mask])
        rows = order[mask][input_order]
        seed_indices = shared.owners[input_order]
        return {
            "doc_id": doc_ids[rows],
            "word": offsets[rows],
            "alike": is_majority[input_order],
            "mixed": mixed_chunks[seed_indices],
            "chunks": total_chunks[seed_indices],
        }

    bucketed = map_batches(
        texts, pack_buckets, "bucket bigint, entry binary, doc_id binary, word binary"
    )
    schema = "doc_id bigint, word int, alike boolean, mixed int, chunks int"
    matches = map_groups(
        bucketed.repartition("bucket"), "bucket", match_seeds, schema, batch_bytes=1
    )
    seed = F.struct("word", "alike", "mixed", "chunks")
    return matches.groupBy("doc_id").agg(F.collect_set(seed).alias("seeds"))


def _previous_word_hashes(words: Ragged, doc_ids: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each word's predecessor, or of the document ID for a first word."""
    hashes = np.roll(words.values, 1)
    is_nonempty = words.counts > 0
    hashes[words.bounds[:-1][is_nonempty]] = splitmix64(doc_ids[is_nonempty])
    return hashes.astype(np.uint32)


def _build_occurrences(
    batch: pa.RecordBatch, config: MatchConfig, context_words: int
) -> Columns:
    """Build one row per entry in ``seeds``, with its context zero-padded past the ends of the text.

    ``cut_back`` and ``cut_on`` count the covered words directly before and after the seed. Both are
    -1 if the seed itself is not fully covered.
    """
    spans = WordSpans(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    words = spans.hashes()
    width = config.seed_words
    radius = config.radius
    seeds = batch["seeds"].flatten()
    doc_indices = np.repeat(
        np.arange(len(batch)), batch["seeds"].value_lengths().to_numpy()
    )
    in_bounds = seeds.field("word").to_numpy() + width <= words.counts[doc_indices]
    seeds, doc_indices = seeds.filter(in_bounds), doc_indices[in_bounds]
    offsets = seeds.field("word").to_numpy()
    positions = words.bounds[doc_indices] + offsets
    remaining = words.counts[doc_indices] - offsets - width

    doc_starts = counts_to_offsets(words.counts + radius) + radius
    codes = np.zeros(doc_starts[-1] + width, np.uint8)
    codes[concat_ranges(doc_starts[:-1], words.counts)] = words.values % 255 + 1
    coverage_deltas = np.zeros(len(codes), np.int32)
    for name, delta in [("starts", 1), ("ends", -1)]:
        endpoints = Ragged.from_lists(batch[name])
        clipped = np.minimum(endpoints.values, words.counts[endpoints.owners])
        np.add.at(coverage_deltas, doc_starts[endpoints.owners] + clipped, delta)
    uncovered = np.flatnonzero(np.cumsum(coverage_deltas) == 0)
    seed_starts = doc_starts[doc_indices] + offsets
    next_uncovered = uncovered.searchsorted(seed_starts)
    cut_on = np.maximum(uncovered[next_uncovered] - seed_starts - width, -1)

    ngrams = ngram_hashes(words.values, width).view(np.int64)
    prefix_sums = counts_to_offsets(ngrams)
    words_before = np.minimum(offsets, radius)
    window_sums = (
        prefix_sums[positions + np.minimum(remaining, radius) + 1]
        - prefix_sums[positions - words_before]
    )
    first_word = positions - np.minimum(offsets, context_words)
    last_word = positions + width + np.minimum(remaining, context_words) - 1
    windows = sliding_window_view(codes, width + 2 * radius)[seed_starts - radius]
    return {
        "key": ngrams[positions],
        **{name: seeds.field(name) for name in ("alike", "mixed", "chunks")},
        "doc_id": doc_ids[doc_indices],
        "word": offsets,
        "from_byte": spans.starts[first_word] - spans.origins[doc_indices],
        "to_byte": spans.ends[last_word] - spans.origins[doc_indices],
        "preceding": _previous_word_hashes(words, doc_ids)[positions].view(np.int32),
        "digest": window_sums + ngrams[positions] + words_before,
        "cut_back": np.where(
            cut_on < 0, -1, seed_starts - uncovered[next_uncovered - 1] - 1
        ),
        "cut_on": cut_on,
        "surroundings": Ragged(
            windows.ravel(), np.arange(len(windows) + 1) * windows.shape[1]
        ).to_binary(),
    }


def _assign_tiles(occurrences: DataFrame) -> DataFrame:
    """Replicate each occurrence to every ``tile`` of its chunk and assign its ``party`` there.

    Within a tile, occurrences with the same ``party`` must not be paired, unless it is 0.
    """
    row_hash = "xxhash64(doc_id, word)"
    chunk = f"if(alike and chunks > 1, mixed + pmod({row_hash}, chunks - mixed), pmod({row_hash}, mixed))"
    partners = "sequence(0, if(chunk < mixed, chunks, mixed) - 1)"
    tile = "xxhash64(key, least(chunk, partner), greatest(chunk, partner))"
    party = "case when chunk < partner then 1 when chunk > partner or alike then 2 else 0 end"
    return (
        occurrences.withColumn("chunk", F.expr(chunk))
        .withColumn("partner", F.explode(F.expr(partners)))
        .withColumns({"tile": F.expr(tile), "party": F.expr(party)})
        .drop("key", "alike", "mixed", "chunks", "chunk", "partner")
    )


def _find_tile_pairs(occurrences: pa.RecordBatch, config: MatchConfig) -> Columns:
    """Return a tile's pairs that may form a new passage, and its crowded occurrences and their sources."""
    occurrences = occurrences.sort_by(
        [(name, "ascending") for name in ("tile", "doc_id", "word")]
    )
    # Deduplicate by context: an exact duplicate of an earlier document's context adds nothing as a source.
    doc_ids, tiles, digests = (
        occurrences[name].to_numpy() for name in ("doc_id", "tile", "digest")
    )
    _, first_indices, inverse = np.unique(
        tiles ^ digests, return_index=True, return_inverse=True
    )
    occurrences = occurrences.filter(doc_ids == doc_ids[first_indices[inverse]])
    occurrences = occurrences.filter(_pairable_mask(occurrences, config))
    pairs, is_crowded, is_source = _find_candidate_sources(occurrences, config)

    occurrences = occurrences.drop_columns("surroundings").append_column(
        "crowded", pa.array(is_crowded)
    )
    (targets, sources), members = map(occurrences.take, pairs), occurrences.filter(
        is_crowded | is_source
    )
    source_columns = sources.select(["doc_id", "word", "from_byte", "to_byte"]).columns
    pair = pa.StructArray.from_arrays(
        [targets["word"], *source_columns], _field_names(_PAIR)
    )
    member = members.select(_field_names(MEMBER)).to_struct_array()
    return {
        "doc_id": pa.concat_arrays([targets["doc_id"], members["doc_id"]]),
        "pair": pa.concat_arrays([pair, pa.nulls(len(member), pair.type)]),
        "member": pa.concat_arrays([pa.nulls(len(pair), member.type), member]),
    }


def _field_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _find_candidate_sources(
    occurrences: pa.RecordBatch, config: MatchConfig
) -> tuple[np.ndarray, ...]:
    """Return the pairs of uncrowded occurrences, and masks of the crowded ones and their sources."""
    cut_back = occurrences["cut_back"].to_numpy()
    cut_on = occurrences["cut_on"].to_numpy()
    codes = _context_codes(occurrences, config)
    count = len(occurrences)
    sides = split_context(codes, config)
    candidates = np.empty((2, 0), np.int64)
    is_crowded, is_source = np.zeros((2, count), bool)
    for pending in find_anchor_pairs(occurrences, codes, cut_back, cut_on, config):
        # Skip pairs of a crowded target and a flagged source: they are compared in their tile later.
        while (
            pending := pending[:, ~(is_crowded[pending[0]] & is_source[pending[1]])]
        ).size:
            pairs, pending = np.hsplit(pending, [_WEIGHED_PAIRS])
            pairs = coarse_filter_pairs(pairs, sides, (cut_back, cut_on), config)
            pairs = _prefilter_pairs(pairs, sides, cut_back, cut_on, config)
            targets, sources = np.hstack([candidates, pairs])
            targets, sources = candidates = np.stack(
                np.divmod(np.unique(targets * count + sources), count)
            )
            is_crowded |= np.bincount(targets, minlength=count) > _FETCHED_SOURCES
            is_source[sources[is_crowded[targets]]] = True
            candidates = candidates[:, ~is_crowded[targets]]

    mask = np.zeros(candidates.shape[1], bool)
    for start in range(0, len(mask), _COMPARED_PAIRS):
        batch_slice = slice(start, start + _COMPARED_PAIRS)
        targets, sources = candidates[:, batch_slice]
        contexts = (
            np.vstack([side[indices] for side in sides]).T
            for indices in (targets, sources)
        )
        scores = np.hsplit(_anchored_alignment_scores(*contexts, config), 2)
        mask[batch_slice] = _may_extend_coverage(
            *scores, cut_back[targets], cut_on[targets], config
        )
    return candidates[:, mask], is_crowded, is_source


def _context_codes(occurrences: pa.RecordBatch, config: MatchConfig) -> np.ndarray:
    """Return the context codes as a matrix with one row per occurrence."""
    codes = Ragged.from_binary(occurrences["surroundings"], np.uint8).values
    return codes.reshape(-1, config.seed_words + 2 * config.radius)


def _pairable_mask(occurrences: pa.RecordBatch, config: MatchConfig) -> np.ndarray:
    """Select the sorted occurrences up to and including the last target in each tile.

    A target has an uncovered word nearby and shares its tile with an earlier document.
    """
    doc_ids = occurrences["doc_id"].to_numpy()
    bounds = run_offsets(occurrences["tile"].to_numpy())
    before, after = (
        np.count_nonzero(side, axis=1)
        for side in split_context(_context_codes(occurrences, config), config)
    )
    is_target = (occurrences["cut_back"].to_numpy() < before) | (
        occurrences["cut_on"].to_numpy() < after
    )
    is_target &= doc_ids > np.repeat(doc_ids[bounds[:-1]], np.diff(bounds))
    rows = np.arange(len(occurrences))
    last_targets = np.maximum.reduceat(np.where(is_target, rows, -1), bounds[:-1])
    return rows <= np.repeat(last_targets, np.diff(bounds))


def _prefilter_pairs(
    pairs: np.ndarray, sides, cut_back, cut_on, config: MatchConfig
) -> np.ndarray:
    """Filter pairs using :func:`_score_upper_bounds`, which is much cheaper than scoring them."""
    sources, inverse = np.unique(pairs[1], return_inverse=True)
    spans = [_code_position_ranges(side[sources]) for side in sides]
    mask = np.zeros(len(inverse), bool)
    for start in range(0, len(inverse), _SCREENED_PAIRS):
        batch_slice = slice(start, start + _SCREENED_PAIRS)
        targets, offsets = pairs[0, batch_slice], 256 * inverse[batch_slice]
        ranges = (
            span.take(side[targets].T.copy() + offsets, 0)
            for span, side in zip(spans, sides)
        )
        bounds = (
            _score_upper_bounds(span[..., 0].copy(), span[..., 1].copy(), config)
            for span in ranges
        )
        mask[batch_slice] = _may_extend_coverage(
            *bounds, cut_back[targets], cut_on[targets], config
        )
    return pairs[:, mask]


def _code_position_ranges(words: np.ndarray) -> np.ndarray:
    """Build a lookup table of the first and last position of each code in each row.

    The table is indexed by ``256 * row + code``. Positions are 1-based, and 0 means absent.
    """
    count, size = words.shape
    spans = np.zeros((2, 256 * count), np.min_scalar_type(size))
    indices = words.T.copy() + 256 * np.arange(count)
    for position in range(size):
        spans[0][indices[-1 - position]], spans[1][indices[position]] = (
            size - position,
            position + 1,
        )
    spans[:, ::256] = 0
    return np.stack(spans, axis=1)


def _score_upper_bounds(
    first: np.ndarray, last: np.ndarray, config: MatchConfig
) -> np.ndarray:
    """Compute upper bounds on :func:`_anchored_alignment_scores`.

    ``first`` and ``last`` are each word's first and last position in the source. An alignment ending
    at a word can only match words that appear somewhere in the source, and needs an edit for every
    other word on its longer side.
    """
    (size, count), width = first.shape, config.anchor_words
    cost = np.float32(compute_edit_cost(config.min_identity))
    lengths = np.arange(1, size + 1)[:, None]
    in_source = last > 0
    matches = _accumulate_rows(np.add, in_source.astype(last.dtype))
    is_anchored = in_source.copy()
    for shift in range(1, width):
        is_anchored[shift:] &= in_source[:-shift]
    longer = np.maximum(first, np.repeat(lengths.astype(first.dtype), count, axis=1))
    # A prefix can't have more matches than the furthest source position of any of its words.
    matches -= _accumulate_rows(
        np.maximum, matches - np.minimum(matches, _accumulate_rows(np.maximum, last))
    )
    scores = np.full((size + 2, count), -np.inf, np.float32)
    np.copyto(
        scores[1:-1],
        longer - cost * (longer - np.minimum(matches, last)),
        where=is_anchored,
    )
    scores[0] = 0
    scores[size, size - matches[-1] <= size / cost + MAX_EDIT_DROPOFF] = 1e9
    return scores


def _accumulate_rows(ufunc: np.ufunc, rows: np.ndarray) -> np.ndarray:
    """Compute a prefix scan along axis 0, vectorized over whole rows, unlike NumPy's ``accumulate``."""
    rows = rows.copy()
    for shift in (1 << power for power in range(len(rows).bit_length())):
        rows[shift:] = ufunc(rows[shift:], rows[:-shift])
    return rows


def _may_extend_coverage(
    back, forward, cut_back, cut_on, config: MatchConfig
) -> np.ndarray:
    """Check whether a passage through a seed can reach uncovered words, given both sides' scores."""
    for length in range(config.radius, -1, -1):
        np.maximum(forward[length], forward[length + 1], out=forward[length])
    lengths = np.arange(len(back), dtype=cut_back.dtype)
    long_enough = (
        back + forward[np.maximum(config.min_words - config.seed_words - lengths, 0)]
        > -1e-3
    )
    uncovered_scores = forward[
        np.minimum(cut_on, config.radius) + 1, np.arange(len(cut_on))
    ]
    return (
        long_enough
        & ((lengths[:, None] > cut_back) | (back + uncovered_scores > -1e-3))
    ).any(axis=0)


def _anchored_alignment_scores(
    words: np.ndarray, source: np.ndarray, config: MatchConfig
) -> np.ndarray:
    """Return the best score of an alignment ending in an anchor, by length and pair of columns.

    The score is the length of the longer side minus the edit cost. It is treated as unbounded for an
    alignment that is still active at the end of the columns.
    """
    size, count = words.shape
    cost = np.float32(compute_edit_cost(config.min_identity))
    lengths = np.arange(size + 1)[:, None]
    scores = np.full((size + 2, count), -np.inf, np.float32)
    edits = np.repeat(lengths.astype(np.min_scalar_type(2 * size + 16)), count, axis=1)
    match_runs, active, source = (
        np.zeros_like(edits),
        np.arange(count),
        np.ascontiguousarray(source),
    )
    scores[0], match_runs[0] = 0, config.anchor_words
    for length in range(1, size + 1):
        band_end = min(
            size, int((length + MAX_EDIT_DROPOFF + 1) / max(config.min_identity, 1e-9))
        )
        word = words[length - 1, active]
        row = edits[: band_end + 1]
        is_match = ((source[:band_end] == word) & (word > 0)).view(np.uint8)
        incremented = row + 1
        np.minimum(incremented[:-1] - is_match, incremented[1:], out=row[1:])
        np.multiply(
            match_runs[:band_end] + 1, is_match, out=match_runs[1 : band_end + 1]
        )
        row[0], match_runs[0] = length, 0
        for gap in (1 << power for power in range(MAX_EDIT_DROPOFF.bit_length())):
            np.minimum(row[gap:], row[:-gap] + gap, out=row[gap:])
        longer = np.maximum(lengths[: band_end + 1], length).astype(np.float32)
        # Of two adjacent end positions, the later is at least as good unless it needs another edit.
        is_end = match_runs[: band_end + 1] >= config.anchor_words
        adjacent_ends = is_end[1:] & is_end[:-1]
        is_best = is_end.copy()
        is_worse = adjacent_ends & (row[1:] > row[:-1])
        is_best[1:] &= ~is_worse
        is_best[:-1] &= adjacent_ends == is_worse
        ends, pairs = np.divmod(np.flatnonzero(is_best), len(active))
        np.maximum.at(
            scores[length], active[pairs], longer[ends, 0] - cost * row[ends, pairs]
        )
        if length % MAX_EDIT_DROPOFF == 0 or length == size:
            max_edits = np.minimum(longer / cost + MAX_EDIT_DROPOFF, size).astype(
                edits.dtype
            )
            still_active = (row <= max_edits).any(axis=0) & (word > 0)
            active, edits, match_runs, source = (
                array.compress(still_active, axis=-1)
                for array in (active, edits, match_runs, source)
            )
            if not len(active):
                break
    scores[size, active] = 1e9
    return scores
