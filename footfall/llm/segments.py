"""Pigeonhole filter for an exact Jaccard similarity join.

The token universe is hash-partitioned into segments. Two similar sets differ in so few tokens that
some segments must match exactly or differ by only one token. The method follows Deng, Li, Wen and
Feng, "An efficient partition based method for exact set similarity joins", 2015.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from footfall.llm.arrays import Ragged, counts_to_offsets, concat_ranges, splitmix64


class SegmentedSets(NamedTuple):
    """Sets partitioned into segments, once per size band in which a set may have a match.

    Each segmentation has the index of its set (``owners``), whether the band is the set's own, the
    maximum number of tokens by which a match may differ (``tolerances``), and a hash of each
    segment's subset (``signatures``). ``tokens`` holds the subset for every segment.
    """

    owners: np.ndarray
    is_own_band: np.ndarray
    tolerances: np.ndarray
    signatures: Ragged
    tokens: Ragged


class PartitionScheme:
    """The size bands and segment counts for a Jaccard ``threshold``.

    Each pair is searched for in the band of its smaller set. Bands are wide enough that this is
    either the larger set's own band or the one below it.
    """

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        self._shared, self._all = ratio.as_integer_ratio()
        upper_bounds = [0]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append((upper_bounds[-1] + 1) // min(ratio, Fraction(9, 10)))
        self._tops = np.array(upper_bounds[1:])
        max_tolerances = self._tolerance(
            self._tops, self._tops * self._all // self._shared
        )
        # Tolerance + 1 segments would suffice. The extra ones let a set skip its most frequent segments.
        self._segments = max_tolerances + max_tolerances // 8 + 2

    def is_similar(
        self, overlap: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether sets sharing ``overlap`` tokens meet the threshold, using exact arithmetic."""
        return self._all * overlap >= self._shared * (size + other_sizes - overlap)

    def cut(self, sets: Ragged) -> SegmentedSets:
        """Partition each set of sorted 64-bit tokens into segments. Empty sets are skipped."""
        sizes = sets.counts
        own_bands = np.searchsorted(self._tops, sizes)
        lowest_bands = np.searchsorted(
            self._tops, -(-sizes * self._shared // self._all)
        )
        band_counts = (own_bands - lowest_bands + 1) * (sizes > 0)
        set_ids = np.repeat(np.arange(sets.rows), band_counts)
        bands = concat_ranges(lowest_bands, band_counts)
        sizes = sizes[set_ids]
        is_own_band = bands == own_bands[set_ids]
        max_match_sizes = np.where(
            is_own_band, sizes * self._all // self._shared, self._tops[bands]
        )

        counts = self._segments[bands]
        bounds = counts_to_offsets(counts)
        tokens = sets.take(set_ids).values
        segments = (tokens >> 34).view(np.int64) * np.repeat(counts, sizes) >> 30
        segments += np.repeat(bounds[:-1], sizes)
        subsets = Ragged(
            tokens, counts_to_offsets(np.bincount(segments, minlength=bounds[-1]))
        )
        signatures = Ragged(
            subsets.sums() + splitmix64(concat_ranges(bands << 40, counts)), bounds
        )
        return SegmentedSets(
            set_ids,
            is_own_band,
            self._tolerance(sizes, max_match_sizes),
            signatures,
            subsets,
        )

    def _tolerance(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        return (
            (sizes + other_sizes)
            * (self._all - self._shared)
            // (self._all + self._shared)
        )


def allocate_probe_depths(
    exact_costs: np.ndarray, near_costs: np.ndarray, tolerance: int
) -> np.ndarray:
    """Choose each segment's probe depth: skip (0), exact match (1), or within one token (2).

    A set missed by every probe differs in at least as many tokens as the sum of the depths, which is
    chosen to exceed ``tolerance``. The steps that return the fewest postings are selected first.
    """
    costs = np.append(exact_costs, np.maximum(exact_costs, near_costs))
    steps = np.argsort(costs, kind="stable")[: tolerance + 1]
    return np.bincount(steps % len(exact_costs), minlength=len(exact_costs))


class _InvertedIndex:
    """An inverted index from signatures to the sets that have them."""

    def __init__(self, signatures: np.ndarray, set_ids: np.ndarray):
        order = np.argsort(signatures)
        self._signatures = signatures[order]
        self._owners = set_ids[order]

    def locate(self, signatures: np.ndarray) -> np.ndarray:
        """Return the start offset and length of each signature's posting list."""
        starts = np.searchsorted(self._signatures, signatures)
        ends = np.searchsorted(self._signatures, signatures, side="right")
        return np.column_stack([starts, ends - starts])

    def read(self, ranges: np.ndarray) -> np.ndarray:
        return self._owners[concat_ranges(ranges[:, 0], ranges[:, 1])]


def generate_candidates(
    segmented: SegmentedSets, scopes: np.ndarray, probed_scopes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each segmentation's set and the earlier sets in that band that may be similar to it.

    Each set is indexed under its own scope and band, by its segments' subsets and their single-token
    deletions. It searches for matches in its probed scope, and must be ordered by ascending size
    relative to the sets in that scope.
    """
    segmentation_of_segment = segmented.signatures.owners
    segment_of_token = segmented.tokens.owners
    set_ids = segmented.owners[segmentation_of_segment]
    is_indexed = segmented.is_own_band[segmentation_of_segment]
    index_keys, probe_keys = (
        segmented.signatures.values + splitmix64(s)[set_ids]
        for s in (scopes, probed_scopes)
    )

    def deletion_keys(signatures: np.ndarray) -> np.ndarray:
        return signatures[segment_of_token] - segmented.tokens.values

    subset_index = _InvertedIndex(index_keys[is_indexed], set_ids[is_indexed])
    indexed_tokens = is_indexed[segment_of_token]
    deletion_index = _InvertedIndex(
        deletion_keys(index_keys)[indexed_tokens],
        set_ids[segment_of_token[indexed_tokens]],
    )

    exact_hits = subset_index.locate(probe_keys)
    superset_hits = deletion_index.locate(probe_keys)
    subset_hits = subset_index.locate(deletion_keys(probe_keys))
    exact_costs = exact_hits[:, 1] - (is_indexed & (index_keys == probe_keys))
    near_costs = (
        superset_hits[:, 1] + Ragged(subset_hits[:, 1], segmented.tokens.bounds).sums()
    )
    for i, set_id in enumerate(segmented.owners):
        start, end = segmented.signatures.bounds[i : i + 2]
        segments = slice(start, end)
        tokens = slice(*segmented.tokens.bounds[[start, end]])
        depths = allocate_probe_depths(
            exact_costs[segments], near_costs[segments], segmented.tolerances[i]
        )
        postings = [
            subset_index.read(exact_hits[segments][depths > 0]),
            deletion_index.read(superset_hits[segments][depths > 1]),
            subset_index.read(
                subset_hits[tokens][depths[segment_of_token[tokens] - start] > 1]
            ),
        ]
        candidates = np.concatenate(postings)
        if len(earlier := candidates[candidates < set_id]):
            yield set_id, np.unique(earlier)
