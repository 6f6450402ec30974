"""Filter candidate passage matches using the context around a shared seed.

The *context* of a seed's occurrences is a matrix of word codes with one row per occurrence, the
seed in the middle, and zero padding beyond the ends of the text. All filters here are conservative:
they may let false positives through, and the alignment step makes the final decision.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from footfall.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from footfall.llm.chaining import MAX_EDIT_DROPOFF, compute_edit_cost
from footfall.llm.words import HASH_MULTIPLIER

# Batch sizes for generating occurrence pairs and for extending them.
_LISTED_PAIRS, _FOLLOWED_PAIRS = 1 << 20, 4000

# Number of earlier occurrences of an anchor in the first round, and the growth factor per round.
_FIRST_WAVE, _WAVE_GROWTH = 32, 16

# Number of trailing words in a matching run that may be hash collisions. With one byte per word,
# the probability of more collisions than this is one in a trillion.
_UNCERTAIN_WORDS = 4


class MatchConfig(NamedTuple):
    """Thresholds that define a matching passage and a seed."""

    min_words: int
    min_identity: float
    seed_words: int

    @property
    def radius(self) -> int:
        """The number of context words on each side of a seed."""
        return 2 * self.min_words - self.seed_words

    @property
    def anchor_words(self) -> int:
        """The minimum number of matching words at the end of an aligned passage."""
        return min(int(compute_edit_cost(self.min_identity)), self.seed_words)


def split_context(codes: np.ndarray, rules: MatchConfig) -> list[np.ndarray]:
    """Return the left and right context of each seed, both ordered from the seed outwards."""
    radius = (codes.shape[1] - rules.seed_words) // 2
    return [codes[:, radius - 1 :: -1].copy(), codes[:, -radius:].copy()]


def find_anchor_pairs(
    occurrences: pa.RecordBatch, codes, cut_left, cut_right, rules: MatchConfig
) -> Iterator[np.ndarray]:
    """Yield pairs of occurrences that share an anchor outside an excluded window.

    Row 0 holds the sorted target occurrences and row 1 their earlier matches. The excluded window
    is the span already cut, or else the most common span that is too short to be a passage.
    An anchor's occurrences are processed in rounds, earliest first, and a pair may appear in several
    rounds. If the caller widens ``cut_left`` and ``cut_right`` in place while iterating, the anchors
    within them are skipped.
    """
    tiles, parties, doc_ids, preceding = (
        occurrences[name].to_numpy()
        for name in ("tile", "party", "doc_id", "preceding")
    )
    radius = (codes.shape[1] - rules.seed_words) // 2
    anchors, postings, first_col, last_col = _find_repeated_anchors(codes, tiles, rules)

    # Build one posting list per party, containing only the postings that it may pair with.
    posting_parties = parties.astype(np.int8)[postings]
    is_eligible = np.concatenate([posting_parties != party for party in (-1, 1, 2)])
    eligible, positions = np.tile(postings, 3)[is_eligible], np.cumsum(
        is_eligible, dtype=np.int32
    )
    positions -= is_eligible
    cursors, ends = (
        positions[
            np.repeat(offsets[:-1], np.diff(offsets))
            + posting_parties * np.int64(len(postings))
        ]
        for offsets in (run_offsets(anchors), run_offsets(anchors, doc_ids[postings]))
    )
    del anchors, positions
    has_earlier = np.flatnonzero(ends > cursors)
    postings, first_col, last_col, cursors, ends = (
        array[has_earlier] for array in (postings, first_col, last_col, cursors, ends)
    )

    # Excluding a window avoids generating pairs for the anchors that occur only inside it.
    window_size = rules.min_words - rules.anchor_words
    num_cols = codes.shape[1]
    savings = np.zeros(codes.shape, np.int32)
    counts = (ends - cursors) * (last_col - first_col < window_size)
    np.add.at(
        savings.ravel(),
        postings * num_cols + np.maximum(last_col - window_size + 1, 0),
        counts,
    )
    np.subtract.at(savings.ravel(), postings * num_cols + first_col + 1, counts)
    best_start = np.cumsum(savings, axis=1, out=savings).argmax(axis=1)

    round_size, windows = _FIRST_WAVE, None
    while True:
        cut_end = radius + rules.seed_words + cut_right - rules.anchor_words + 1
        new_windows = np.where(
            cut_right < 0,
            [best_start, best_start + window_size],
            [radius - cut_left, cut_end],
        )
        if not np.array_equal(new_windows, windows):
            start, end = windows = new_windows.astype(np.int32)
            is_outside = (first_col < start[postings]) | (last_col >= end[postings])
            probes = np.flatnonzero(is_outside)
            probes = probes[np.argsort(postings[probes])]
        if not len(probes := probes[cursors[probes] < ends[probes]]):
            return
        rows = postings[probes].astype(np.int64)
        starts = cursors[probes]
        counts = np.minimum(ends[probes] - starts, round_size)
        cursors[probes] += counts
        offsets = run_offsets(rows)
        for chunk in pairwise(
            offsets[
                run_offsets(counts_to_offsets(counts)[offsets[:-1]] // _LISTED_PAIRS)
            ]
        ):
            chunk = slice(*chunk)
            targets = np.repeat(rows[chunk] << 32, counts[chunk])
            pairs = np.sort(
                targets + eligible[concat_ranges(starts[chunk], counts[chunk])]
            )
            pairs = pairs[run_offsets(pairs)[:-1]]
            pairs = np.stack([pairs >> 32, pairs & 0xFFFFFFFF])
            yield pairs[:, np.equal(*tiles[pairs]) & np.not_equal(*preceding[pairs])]
        round_size = min(round_size * _WAVE_GROWTH, len(codes))


def _find_repeated_anchors(
    codes: np.ndarray, keys: np.ndarray, rules: MatchConfig
) -> tuple[np.ndarray, ...]:
    """Return the sorted hashes, rows, and first and last columns of anchors repeated around a seed.

    Anchors can align only on the same side of the seed or, if they overlap it, in the same column.
    """
    width = rules.anchor_words
    radius = (codes.shape[1] - rules.seed_words) // 2
    num_positions = codes.shape[1] - width + 1
    zones = np.arange(num_positions).clip(radius - width, radius + rules.seed_words)
    hashes = keys.view(np.uint64)[:, None] + splitmix64(zones)
    for shift in range(width):
        hashes += codes[:, shift : shift + num_positions]
        hashes *= HASH_MULTIPLIER
    is_needed = (codes[:, :num_positions] > 0) & (codes[:, width - 1 :] > 0)
    # Skip an anchor between two copies of itself, since it can't be the first or last occurrence.
    repeats = hashes[:, 2:] == hashes[:, :-2]
    is_needed[:, 2:-2] &= ~(repeats[:, 2:] & repeats[:, :-2])
    row_bits = len(codes).bit_length()
    column_bits = num_positions.bit_length()
    position_bits = row_bits + column_bits
    hashes &= (1 << 64) - (1 << position_bits)
    hashes |= np.arange(len(codes), dtype=np.uint64)[:, None] << column_bits
    hashes |= np.arange(num_positions, dtype=np.uint64)
    index = hashes[is_needed]
    del hashes
    index.sort()
    is_repeated = np.zeros(len(index) + 1, bool)
    is_repeated[1:-1] = (index[1:] ^ index[:-1]) < 1 << position_bits
    index = index[is_repeated[1:] | is_repeated[:-1]]
    columns = index.astype(np.int32) & (1 << column_bits) - 1
    index >>= column_bits
    offsets = run_offsets(index)
    index = index[offsets[:-1]]
    rows = index.astype(np.int32) & (1 << row_bits) - 1
    return index >> row_bits, rows, columns[offsets[:-1]], columns[offsets[1:] - 1]


def coarse_filter_pairs(
    pairs: np.ndarray, sides, cuts, rules: MatchConfig
) -> np.ndarray:
    """Keep the pairs whose :func:`rough_reaches` allow a passage that extends beyond the cut.

    The two occurrences in a pair must be preceded by different words.
    """
    extensions = [
        np.minimum(
            rough_reaches(side, pairs, rules, differ), _context_lengths(side[pairs[0]])
        )
        for side, differ in zip(sides, [True, False])
    ]
    exceeds_cut = (extensions[0] > cuts[0][pairs[0]]) | (
        extensions[1] > cuts[1][pairs[0]]
    )
    return pairs[
        :, exceeds_cut & (sum(extensions) + rules.seed_words >= rules.min_words)
    ]


def _context_lengths(side: np.ndarray) -> np.ndarray:
    return np.where(side[:, -1] > 0, side.shape[1], (side == 0).argmax(axis=1))


def rough_reaches(
    side: np.ndarray, pairs, rules: MatchConfig, differ: bool = False
) -> np.ndarray:
    """Compute fast upper bounds on :func:`reaches`, using only one byte per word.

    To extend past the common prefix, an alignment must soon match as many bigrams as an anchor
    contains, or it hits the X-drop limit. Set ``differ`` if the first words are known to differ,
    in which case the common prefix is empty.
    """
    context_size = side.shape[1]
    min_bigrams = rules.anchor_words - 1
    (edit_penalty, drop_limit), lengths = _xdrop_params(rules, context_size), np.arange(
        context_size + 1
    )
    max_edits = (lengths + drop_limit - 1) // (edit_penalty + 1)
    upper_bounds = np.full(pairs.shape[1], context_size)
    if not (lookahead := int(np.argmax(lengths - 2 * max_edits - 1 >= min_bigrams))):
        return upper_bounds
    max_shift = max_edits[lookahead] + 1
    for start in range(0, len(upper_bounds), _FOLLOWED_PAIRS):
        chunk = slice(start, start + _FOLLOWED_PAIRS)
        prefix_len, target, source = _skip_common_prefix(
            side, pairs[:, chunk], max_shift, lookahead + max_shift, differ
        )
        target = target[max_shift:-max_shift]
        is_shared = np.zeros(source[1:].shape, bool)
        for shift in range(2 * max_shift + 1):
            is_match = target == source[shift : shift + lookahead]
            is_shared[shift : shift + lookahead - 1] |= is_match[1:] & is_match[:-1]
        is_shared = (is_shared & (source[1:] > 0))[
            max(max_shift - _UNCERTAIN_WORDS, 0) :
        ]
        shared_bigrams = is_shared.sum(axis=0, dtype=np.min_scalar_type(len(is_shared)))
        # X-drop also limits consecutive edits, so the first match must be nearby in both texts.
        gap = (drop_limit - 1) // edit_penalty + 1
        can_extend = (shared_bigrams >= min_bigrams) & (
            target[:gap, None] == source[max_shift:][:gap]
        ).any(axis=(0, 1))
        upper_bounds[chunk] = np.where(can_extend, context_size, prefix_len)
    return upper_bounds


def filter_candidate_pairs(
    pairs: np.ndarray, sides, cuts, rules: MatchConfig
) -> np.ndarray:
    """Keep the pairs whose passage may extend beyond the cut.

    Their left and right :func:`reaches` are appended as two extra rows.
    """
    extensions = np.full(pairs.shape, -1)
    pair_cuts = np.stack([cut[pairs[0]] for cut in cuts])
    for extension, side, cut in zip(extensions, sides, pair_cuts):
        next_word = side[pairs[0], cut.clip(0, side.shape[1] - 1)]
        can_extend = (cut < 0) | ((cut < side.shape[1]) & (next_word > 0))
        extension[can_extend] = reaches(side, pairs[:, can_extend], rules)
    exceeds_cut = (extensions > pair_cuts).any(axis=0)
    pairs, extensions = pairs[:, exceeds_cut], extensions[:, exceeds_cut]
    for extension, side in zip(extensions, sides):
        extension[extension < 0] = reaches(side, pairs[:, extension < 0], rules)
    return np.vstack([pairs, extensions])[
        :, extensions.sum(axis=0) + rules.seed_words >= rules.min_words
    ]


def reaches(side: np.ndarray, pairs: np.ndarray, rules: MatchConfig) -> np.ndarray:
    """For each pair, return the maximum number of words a passage can extend on one side of the seed.

    The word codes must be wide enough to be collision-free.
    """
    prefix_len, target, source = _skip_common_prefix(side, pairs, 0, side.shape[1])
    return prefix_len + _find_alignment_ends(target, source, rules)


def _skip_common_prefix(
    side, pairs, lookbehind: int, lookahead: int, differ: bool = False
) -> tuple[np.ndarray, ...]:
    """Return each pair's common prefix length, and a window of both texts around the prefix's end.

    An alignment consumes the whole prefix before its first edit. Windows have one column per pair.
    """
    context_size = side.shape[1]
    padded = np.zeros((*pairs.shape, lookbehind + context_size + lookahead), side.dtype)
    padded[..., lookbehind:-lookahead] = side.take(pairs, axis=0)
    target, source = padded
    prefix_len = np.zeros(len(target), np.int64)
    if not differ:
        prefix_len = ((target != source) | (target == 0))[:, lookbehind:].argmax(axis=1)
    windows = sliding_window_view(padded, lookbehind + lookahead, axis=2)[
        :, np.arange(len(prefix_len)), prefix_len
    ]
    return prefix_len, *(window.T.copy() for window in windows)


def _xdrop_params(rules: MatchConfig, context_size: int) -> tuple[int, int]:
    """Return the minimum penalty per edit, and the score drop at which an alignment is abandoned."""
    cost = min(compute_edit_cost(rules.min_identity), context_size + 1)
    return int(cost - 1), int(cost * MAX_EDIT_DROPOFF) + int(cost)


def _find_alignment_ends(
    target: np.ndarray, source: np.ndarray, rules: MatchConfig
) -> np.ndarray:
    """Run an X-drop extension on each pair of columns, and return its furthest valid end.

    An alignment's *drop* is how far its score is below its best so far: edits increase it and
    matches reduce it. A passage can only end at a match where the drop is already zero, or at
    another seed, to which it may be chained.
    """
    context_size, num_pairs = target.shape
    (edit_penalty, drop_limit), ends = _xdrop_params(rules, context_size), np.zeros(
        num_pairs, np.int32
    )
    max_gap = (
        min(drop_limit // edit_penalty, context_size) if edit_penalty else context_size
    )
    dtype, active = np.min_scalar_type(
        max(2 * drop_limit, context_size + 1)
    ), np.arange(num_pairs)

    # Drops are indexed by source length, and stored only for the band where any is below the limit.
    drops = np.repeat(
        edit_penalty * np.arange(max_gap + 1, dtype=dtype)[:, None], num_pairs, axis=1
    )
    match_runs = np.zeros_like(drops)
    for length in range(1, context_size + 1):
        word = target[length - 1, active]
        prev_drops = drops[: len(source)]
        is_match = (
            (source[: len(prev_drops)] == word) & (prev_drops < drop_limit) & (word > 0)
        )
        shape = min(len(drops) + max_gap, len(source)) + 1, len(active)
        next_drops = np.full(shape, drop_limit, dtype)
        next_runs = np.zeros(shape, dtype)
        gap_drops = next_drops[: len(drops)]
        diag_drops = next_drops[1:][: len(prev_drops)]
        diag_runs = next_runs[1:][: len(prev_drops)]
        np.multiply(
            match_runs[: len(prev_drops)] + 1, is_match.view(np.uint8), out=diag_runs
        )
        is_end = is_match & ((prev_drops == 0) | (diag_runs >= rules.seed_words))
        candidate_drops = (
            prev_drops
            + edit_penalty
            - is_match.view(np.uint8) * dtype.type(edit_penalty + 1)
        )
        np.minimum(
            diag_drops, candidate_drops * (~is_end).view(np.uint8), out=diag_drops
        )
        np.minimum(gap_drops, drops + edit_penalty, out=gap_drops)
        for gap in (1 << power for power in range(max_gap.bit_length())):
            np.minimum(
                next_drops[gap:],
                next_drops[:-gap] + gap * edit_penalty,
                out=next_drops[gap:],
            )
        ends[active[is_end.any(axis=0)]] = length

        is_viable = (next_drops < drop_limit) & (word > 0)
        if not len(band := np.flatnonzero(is_viable.any(axis=1))):
            break
        drops, match_runs = (
            next_drops[band[0] : band[-1] + 1],
            next_runs[band[0] : band[-1] + 1],
        )
        source, can_extend = source[band[0] :], is_viable.any(axis=0)
        if 3 * np.count_nonzero(can_extend) < 2 * len(active):
            active, drops, match_runs, source = (
                array.compress(can_extend, axis=-1)
                for array in (active, drops, match_runs, source)
            )
    return ends
