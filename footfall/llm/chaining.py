"""Seed-chain-extend alignment of two word sequences.

Shared seeds are extended into exact matches, collinear matches are chained, and the gaps and ends
of each chain are aligned word by word.
"""

from collections.abc import Iterator
from itertools import count
from operator import itemgetter
from typing import NamedTuple

import numpy as np

# Chaining penalty per word skipped in either sequence; a matched word scores 1.
GAP_COST = 0.25

# X-drop threshold: prune an alignment once its score falls more than this many edits below the best.
MAX_EDIT_DROPOFF = 8


class Passage(NamedTuple):
    """An alignment of text words ``[start, end)`` to a source span, with its number of ``edits``."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def identity(self) -> float:
        """One minus the edit count normalized by the length of the longer span."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


def compute_edit_cost(min_identity: float) -> float:
    """Return the edit penalty: the passage length in words per edit allowed at ``min_identity``."""
    return 1 / max(1 - min_identity, 1e-9)


def align_passages(
    text: np.ndarray,
    source: np.ndarray,
    matches: list[Passage],
    min_words: int,
    min_identity: float,
) -> list[Passage]:
    """Chain and extend :func:`find_exact_matches` results into passages of at least ``min_words``."""
    edit_cost = compute_edit_cost(min_identity)
    passages: list[Passage] = []
    is_covered = np.zeros(len(text), bool)
    for chain in chain_matches(matches):
        for merged in _merge_chain(text, source, chain, edit_cost, min_identity):
            if is_covered[merged.start : merged.end].all():
                continue
            passage = _extend_passage(text, source, merged, edit_cost)
            if passage.end - passage.start >= min_words:
                passages.append(passage)
                is_covered[passage.start : passage.end] = True
    return passages


def find_exact_matches(
    text: np.ndarray, source: np.ndarray, seeds: np.ndarray
) -> list[Passage]:
    """Extend seeds in both directions into exact matches that do not overlap in ``text``.

    ``seeds`` must be sorted pairs of positions in ``text`` and ``source``.
    """
    matches = []
    text_positions = np.ascontiguousarray(seeds[:, 0])
    seed_idx = 0
    last_end = 0
    while seed_idx < len(seeds):
        text_pos, source_pos = seeds[seed_idx].tolist()
        if right_len := _common_prefix_length(text[text_pos:], source[source_pos:]):
            left_len = _common_prefix_length(
                text[last_end:text_pos][::-1], source[:source_pos][::-1]
            )
            last_end = text_pos + right_len
            matches.append(
                Passage(
                    text_pos - left_len,
                    last_end,
                    source_pos - left_len,
                    source_pos + right_len,
                )
            )
        seed_idx = max(seed_idx + 1, text_positions.searchsorted(last_end))
    return matches


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries in logarithmic time."""

    def __init__(self, size: int, min_value):
        self._tree = [min_value] * (size + 1)

    def offer(self, index: int, value) -> None:
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index += index & -index

    def best(self, prefix_len: int):
        max_value = self._tree[0]
        while prefix_len:
            max_value = max(max_value, self._tree[prefix_len])
            prefix_len -= prefix_len & -prefix_len
        return max_value


def chain_matches(matches: list[Passage]) -> Iterator[list[Passage]]:
    """Split matches, given in text order, into collinear chains and yield the best-scoring first.

    The gap cost separates into one term per endpoint. Finding a match's best predecessor is
    therefore a prefix-maximum query over source end positions, served by a Fenwick tree.
    """
    source_ends = np.sort([match.source_end for match in matches])
    tree = _MaxFenwickTree(len(matches), (-np.inf, -1))
    scores, predecessors = [], []
    for idx, match in enumerate(matches):
        adjusted_score, best_idx = tree.best(
            int(source_ends.searchsorted(match.source_start, side="right"))
        )
        gain = adjusted_score - GAP_COST * (match.start + match.source_start)
        scores.append(match.end - match.start + max(gain, 0))
        predecessors.append(best_idx if gain > 0 else None)
        adjusted_score = scores[-1] + GAP_COST * (match.end + match.source_end)
        tree.offer(
            int(source_ends.searchsorted(match.source_end)), (adjusted_score, idx)
        )

    unused = set(range(len(matches)))
    for idx in sorted(unused, key=lambda i: -scores[i]):
        chain = []
        while idx in unused:
            unused.remove(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def _merge_chain(
    text, source, chain: list[Passage], edit_cost, min_identity
) -> Iterator[Passage]:
    """Merge consecutive matches if their gap aligns and the result meets ``min_identity``."""
    passage = chain[0]
    for match in chain[1:]:
        gaps = (
            text[passage.end : match.start],
            source[passage.source_end : match.source_start],
        )
        gap_lengths = tuple(map(len, gaps))
        gap_edits = (
            ext[2]
            for ext in _iter_wavefronts(*gaps, edit_cost)
            if ext[:2] == gap_lengths
        )
        edits = passage.edits + next(gap_edits, np.inf)
        merged = passage._replace(
            end=match.end, source_end=match.source_end, edits=edits
        )
        if merged.identity >= min_identity:
            passage = merged
        else:
            yield passage
            passage = match
    yield passage


def _extend_passage(text, source, passage: Passage, edit_cost: float) -> Passage:
    """Extend both ends of a passage to their highest-scoring alignments."""

    def find_best_extension(
        words: np.ndarray, source_words: np.ndarray
    ) -> _AlignmentExtension:
        return _AlignmentExtension(
            *max(_iter_wavefronts(words, source_words, edit_cost), key=itemgetter(3))
        )

    left = find_best_extension(
        text[: passage.start][::-1], source[: passage.source_start][::-1]
    )
    right = find_best_extension(text[passage.end :], source[passage.source_end :])
    return Passage(
        passage.start - left.words,
        passage.end + right.words,
        passage.source_start - left.source_words,
        passage.source_end + right.source_words,
        passage.edits + left.edits + right.edits,
    )


class _AlignmentExtension(NamedTuple):
    words: int
    source_words: int
    edits: int
    score: float


def _iter_wavefronts(
    words: np.ndarray, source: np.ndarray, edit_cost: float
) -> Iterator[tuple]:
    """Yield the furthest-reaching prefix alignments of two sequences by increasing edit count.

    Each tuple has the fields of :class:`_AlignmentExtension`. This loop dominates alignment time,
    so it uses plain tuples and integers.
    """
    words, source, size, source_size = words.data, source.data, len(words), len(source)
    wavefront = {0: 0}
    best_score = 0.0
    max_dropoff = edit_cost * MAX_EDIT_DROPOFF
    for edits in count():
        next_wavefront: dict[int, int] = {}
        penalty = edit_cost * edits
        get_next_offset = next_wavefront.get
        for diagonal, text_pos in wavefront.items():
            source_pos = text_pos - diagonal
            while (
                text_pos < size
                and source_pos < source_size
                and words[text_pos] == source[source_pos]
            ):
                text_pos = text_pos + 1
                source_pos = source_pos + 1
            score = (source_pos if diagonal > 0 else text_pos) - penalty
            if score < best_score - max_dropoff:
                continue
            if score > best_score:
                best_score = score
            yield text_pos, source_pos, edits, score
            if (
                text_pos < size
                and source_pos < source_size
                and get_next_offset(diagonal, -1) <= text_pos
            ):
                next_wavefront[diagonal] = text_pos + 1
            if text_pos < size and get_next_offset(diagonal + 1, -1) <= text_pos:
                next_wavefront[diagonal + 1] = text_pos + 1
            if (
                source_pos < source_size
                and get_next_offset(diagonal - 1, -1) < text_pos
            ):
                next_wavefront[diagonal - 1] = text_pos
        if not (wavefront := next_wavefront):
            return


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size, prefix_len = min(len(left), len(right)), 0
    while prefix_len < size:
        end = min(2 * prefix_len + 256, size)
        if len(
            mismatches := np.flatnonzero(left[prefix_len:end] != right[prefix_len:end])
        ):
            return prefix_len + int(mismatches[0])
        prefix_len = end
    return size
