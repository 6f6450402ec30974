"""An impact-ordered inverted index over the integer vectors of one shard.

Each dimension is a term. Rows whose component in that dimension quantizes to the same *impact*
form a *segment*. Segments are processed score-at-a-time, largest impacts first (Anh and Moffat,
"Pruned query evaluation using pre-computed impacts", 2006). Queries are evaluated in batches.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from footfall.llm.arrays import run_offsets

# Number of significant bits kept when quantizing a component to an impact.
_IMPACT_BITS = 4

# Approximate cost of rescoring one component, relative to reading one posting.
_RESCORING_COST = 4

# Score bounds use single precision. This fraction of a norm, per dimension, covers rounding error.
_ROUNDING_TOLERANCE = 2.0**-19


class ImpactIndex(NamedTuple):
    """Posting lists grouped into segments, where segment ``i`` is ``rows[bounds[i]:bounds[i + 1]]``.

    Its rows all have ``impacts[i]`` in ``dimensions[i]``. The ``vectors`` are kept for rescoring.
    """

    vectors: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> "ImpactIndex":
        """Index the non-zero components of a matrix."""
        dimensions, rows = np.nonzero(vectors.T)
        mantissas, exponents = np.frexp(vectors[rows, dimensions].astype(np.float32))
        impacts = np.ldexp(
            np.round(mantissas * 2**_IMPACT_BITS), exponents - _IMPACT_BITS
        )
        order = np.lexsort([impacts, -np.abs(impacts)])
        bounds = run_offsets(impacts[order], dimensions[order])
        first_postings = order[bounds[:-1]]
        rows = rows[order].astype(np.min_scalar_type(len(vectors)))
        return cls(
            vectors, rows, bounds, dimensions[first_postings], impacts[first_postings]
        )

    def possible_members(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and candidate rows guaranteed to include its top ``k`` and ties.

        A row's residual (unread postings plus quantization error) can change its score by at most
        the product of the residual and query norms (Cauchy-Schwarz). A row is pruned once ``k``
        others are certain to outscore it. This is checked each time the impacts halve, and a query
        terminates early once rescoring its candidates costs no more than reading the remaining
        postings.
        """
        residuals = self.vectors.astype(np.float32)
        query_norms = _row_norms(queries.astype(np.float32))
        tolerance = _row_norms(residuals) * np.float32(
            _ROUNDING_TOLERANCE * queries.shape[1]
        )
        max_score = int(query_norms.max() + 1) * int(_row_norms(residuals).max() + 1)
        score_dtype = np.min_scalar_type(-2 * max_score)
        weights, active = queries.T.astype(score_dtype, order="C"), np.arange(
            len(queries)
        )
        scores = np.zeros((len(self.vectors), len(queries)), score_dtype)
        exponent_offsets = (
            run_offsets(np.frexp(self.impacts)[1]) if len(self.impacts) else [0, 0]
        )
        for start, end in pairwise(exponent_offsets):
            for segment in range(start, end):
                rows, dimension, impact = self._segment(segment)
                scores[rows] += impact * weights[dimension]
                residuals[rows, dimension] -= impact
            error_bounds = np.outer(
                _row_norms(residuals) + tolerance, query_norms[active]
            )
            is_candidate = scores + error_bounds >= _kth_score_lower_bound(
                k, scores - error_bounds
            )
            rescoring_cost = (
                np.count_nonzero(is_candidate, axis=0) * len(weights) * _RESCORING_COST
            )
            remaining_postings = len(self.rows) - self.bounds[end]
            is_done = (rescoring_cost <= remaining_postings) | (remaining_postings == 0)
            yield from zip(
                active[is_done], map(np.flatnonzero, is_candidate.T[is_done])
            )
            if is_done.all():
                return
            if is_done.any():
                active = active[~is_done]
                scores, weights = (
                    array.compress(~is_done, axis=1) for array in (scores, weights)
                )

    def _segment(self, index: int) -> tuple[np.ndarray, int, int]:
        rows = self.rows[self.bounds[index] : self.bounds[index + 1]].astype(np.intp)
        return rows, self.dimensions[index], int(self.impacts[index])


def _row_norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", rows, rows))


def _kth_score_lower_bound(k: int, scores: np.ndarray) -> np.ndarray:
    """Return a lower bound on each column's ``k``-th highest score, using per-block maxima."""
    block_size = max(len(scores) // (16 * k), 1)
    block_maxima = (
        scores[: len(scores) // block_size * block_size]
        .reshape(-1, block_size, scores.shape[1])
        .max(axis=1)
    )
    return np.sort(block_maxima, axis=0)[-k:][0]
