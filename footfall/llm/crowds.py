"""Find duplicate passages around hot seeds, where a document matches very many earlier ones.

Among near duplicates, or in texts that repeat one phrase, almost every earlier document is a
candidate source, and almost all of them yield the same passage. Fetching every pair would be
quadratic. Instead, each occurrence of a hot seed (a *member*) is shuffled to its tile once with its
context window and aligned there, earliest source first. A source is skipped only if every word it
could match is already marked for removal, so pruning never retains a word that aligning the source
would have removed.
"""

from collections.abc import Iterator
from copy import copy
from functools import lru_cache
from itertools import tee

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import Ragged, counts_to_offsets, concat_ranges, run_offsets
from footfall.llm.chaining import (
    Passage,
    align_passages,
    chain_matches,
    find_exact_matches,
)
from footfall.llm.seed_pairs import MEMBER
from footfall.llm.surroundings import (
    MatchConfig,
    filter_candidate_pairs,
    coarse_filter_pairs,
    find_anchor_pairs,
    split_context,
)
from footfall.llm.tasks import Columns, map_batches, map_groups
from footfall.llm.words import WordSpans, ngram_hashes
from footfall.operators.shuffles import spread

_MATCH_SCHEMA = (
    "doc_id bigint, start int, end int, source_id bigint, source_start int, source_end int, "
    "identity double"
)

# Number of candidate pairs scored between coverage updates.
_SCORING_BATCH_PAIRS = 4000

# Bytes of text per batch. Every word may be a seed occurrence, each taking over a kilobyte.
_TEXT_BATCH_BYTES = 512 << 10


def find_hot_seed_passages(
    texts: DataFrame, members: DataFrame, config: MatchConfig, context_words: int
) -> DataFrame:
    """Return each document's ``passages`` within ``context_words`` of its ``crowded`` seeds."""
    members_by_doc = members.groupBy("doc_id").agg(
        F.collect_set("member").alias("members")
    )
    occurrences = map_batches(
        texts.join(members_by_doc, "doc_id"),
        lambda batch: _with_context_hashes(batch, config.seed_words, context_words),
        f"doc_id bigint, {MEMBER}, words binary",
        _TEXT_BATCH_BYTES,
    )
    matches = map_groups(
        spread(occurrences, "tile"),
        "tile",
        lambda batch: _align_hot_occurrences(batch, config),
        _MATCH_SCHEMA,
    )
    passage = F.struct(*matches.columns[1:])
    return matches.groupBy("doc_id").agg(F.collect_set(passage).alias("passages"))


def _with_context_hashes(
    batch: pa.RecordBatch, seed_words: int, context_words: int
) -> Columns:
    """Explode ``members`` into rows, adding the 32-bit word hashes of each seed's context window."""
    words, members = WordSpans(batch["text"]).hashes(), batch["members"].flatten()
    doc_indices = np.repeat(
        np.arange(len(batch)), batch["members"].value_lengths().to_numpy()
    )
    in_bounds = (
        members.field("word").to_numpy() + seed_words <= words.counts[doc_indices]
    )
    members, doc_indices = members.filter(in_bounds), doc_indices[in_bounds]
    doc_offsets = counts_to_offsets(words.counts + context_words)
    padded_hashes = np.zeros(
        doc_offsets[-1] + seed_words + 2 * context_words, np.uint32
    )
    padded_hashes[concat_ranges(doc_offsets[:-1] + context_words, words.counts)] = (
        np.maximum(words.values >> 32, 1)
    )
    window_starts = doc_offsets[doc_indices] + members.field("word").to_numpy()
    windows = sliding_window_view(padded_hashes, seed_words + 2 * context_words)[
        window_starts
    ]
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        **{field.name: members.field(field.name) for field in members.type},
        "words": Ragged(
            windows.ravel(), np.arange(len(windows) + 1) * windows.shape[1]
        ).to_binary(),
    }


def _align_hot_occurrences(occurrences: pa.RecordBatch, config: MatchConfig) -> Columns:
    """Align ``crowded`` occurrences to sources in their tile and return passages that add coverage."""
    occurrences = occurrences.sort_by(
        [(name, "ascending") for name in ("tile", "doc_id", "word")]
    )
    hashes = Ragged.from_binary(occurrences["words"], np.uint32).values.reshape(
        len(occurrences), -1
    )
    tiles, doc_ids, offsets = (
        occurrences[name].to_numpy() for name in ("tile", "doc_id", "word")
    )
    contexts = split_context(hashes, config)
    is_hot = occurrences["crowded"].to_numpy(zero_copy_only=False)
    window_starts = offsets - np.count_nonzero(contexts[0], axis=1)
    # Source-only occurrences need no alignment, so treat their whole window as already covered.
    coverage = np.where(
        is_hot, [occurrences["cut_back"], occurrences["cut_on"]], hashes.shape[1]
    )
    doc_bounds = run_offsets(tiles, doc_ids)
    matches = []
    # In repetitive text many occurrences have identical context, so reuse the first one's alignments.
    first_row_by_key, dedup_keys = {}, zip(
        tiles.tolist(), occurrences["party"].to_pylist(), map(bytes, hashes)
    )
    canonical_rows = np.array(
        [first_row_by_key.setdefault(key, row) for row, key in enumerate(dedup_keys)]
    )
    del first_row_by_key

    @lru_cache(_SCORING_BATCH_PAIRS)
    def get_alignments(row: int, source: int) -> Iterator[Passage]:
        """Return a lazy iterator over a pair's passages, computed once and shared by its copies."""
        seed = (
            offsets[row] - window_starts[row],
            offsets[source] - window_starts[source],
        )
        return tee(_align_at_seed(hashes[row], hashes[source], seed, config), 1)[0]

    def extend_coverage(row: int, start: int, end: int) -> bool:
        """Extend coverage for the document's seeds inside a passage; return whether any grew."""
        doc_rows = slice(*doc_bounds[doc_bounds.searchsorted(row, "right") - 1 :][:2])
        extents = np.stack(
            [offsets[doc_rows] - start, end - offsets[doc_rows] - config.seed_words]
        )
        is_wider = (extents > coverage[:, doc_rows]) & (extents >= 0).all(axis=0)
        np.copyto(coverage[:, doc_rows], extents, where=is_wider)
        return is_wider.any()

    def align_pair(row: int, source: int, max_left: int, max_right: int) -> None:
        passages = copy(get_alignments(canonical_rows[row], source))
        while (max_left > coverage[0, row] or max_right > coverage[1, row]) and (
            passage := next(passages, None)
        ):
            span = window_starts[row] + passage[:2]
            source_span = window_starts[source] + passage[2:4]
            if extend_coverage(row, *span):
                matches.append(
                    (
                        doc_ids[row],
                        *span,
                        doc_ids[source],
                        *source_span,
                        passage.identity,
                    )
                )

    for candidates in find_anchor_pairs(occurrences, hashes, *coverage, config):
        candidates = candidates[:, canonical_rows[candidates[1]] == candidates[1]]
        for batch_start in range(0, candidates.shape[1], _SCORING_BATCH_PAIRS):
            pairs = coarse_filter_pairs(
                candidates[:, batch_start : batch_start + _SCORING_BATCH_PAIRS],
                contexts,
                coverage,
                config,
            )
            for pair in filter_candidate_pairs(
                pairs, contexts, coverage, config
            ).T.tolist():
                align_pair(*pair)
    column_names = [field.split()[0] for field in _MATCH_SCHEMA.split(", ")]
    return {
        name: [passage[i] for passage in matches] for i, name in enumerate(column_names)
    }


def _align_at_seed(
    words, source, seed: tuple[int, int], config: MatchConfig
) -> Iterator[Passage]:
    """Align two texts at a seed, first on its own and then chained with the surrounding seeds."""
    words = words[words > 0]
    source = source[source > 0]
    seed_words = config.seed_words
    if not (matches := find_exact_matches(words, source, np.array([seed]))):
        return
    yield from align_passages(
        words, source, matches, config.min_words, config.min_identity
    )

    (seed_match,), ngrams = matches, ngram_hashes(
        np.concatenate([words, source], dtype=np.uint64), seed_words
    )
    text_ngrams = ngrams[: len(words) - seed_words + 1]
    source_ngrams = ngrams[len(words) :]
    prefix_counts = np.maximum(
        [seed_match.start - seed_words + 1, seed_match.source_start - seed_words + 1], 0
    )
    left_seeds = _find_shared_seeds(
        text_ngrams[: prefix_counts[0]], source_ngrams[: prefix_counts[1]]
    )
    right_seeds = _find_shared_seeds(
        text_ngrams[seed_match.end :], source_ngrams[seed_match.source_end :]
    ) + (seed_match.end, seed_match.source_end)
    matches = [
        *find_exact_matches(
            words[: seed_match.start], source[: seed_match.source_start], left_seeds
        ),
        *find_exact_matches(words, source, np.vstack([seed, right_seeds])),
    ]
    if (
        len(
            chain := next(
                chain for chain in chain_matches(matches) if seed_match in chain
            )
        )
        > 1
    ):
        yield from align_passages(
            words, source, chain, config.min_words, config.min_identity
        )


def _find_shared_seeds(ngrams: np.ndarray, source_ngrams: np.ndarray) -> np.ndarray:
    """Return the position of each shared n-gram, paired with its first position in the source."""
    unique_ngrams, first_positions = np.unique(source_ngrams, return_index=True)
    ranks = unique_ngrams.searchsorted(ngrams)
    positions = np.flatnonzero(ranks < unique_ngrams.searchsorted(ngrams, "right"))
    return np.column_stack([positions, first_positions[ranks[positions]]])
