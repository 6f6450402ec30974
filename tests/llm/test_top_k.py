"""Tests that top-k search returns exact results, including ties."""

from collections import Counter

import numpy as np
import pytest

from footfall.llm.impact_index import ImpactIndex
from footfall.llm.top_k import exact_top_k, quantize
from tests.compare import collect_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def compute_expected_rows(vectors, query_vectors, k):
    rows = Counter()
    for query_id, query in query_vectors:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        )
        rows.update(
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        )
    return rows


@pytest.mark.parametrize("largest", [1, 40, 300_000_000])
def test_results_match_brute_force_across_shards(frame, largest):
    rng = np.random.default_rng(largest)
    matrix = rng.integers(-largest, largest + 1, size=(600, 12))
    matrix[:200], matrix[200] = matrix[0], 0
    vectors = list(zip(rng.permutation(600).tolist(), matrix.tolist()))
    query_vectors = vectors[::8]
    result_df = exact_top_k(
        frame(VECTOR_SCHEMA, vectors), frame(VECTOR_SCHEMA, query_vectors), 7, 250, 30
    )
    assert collect_rows(result_df) == compute_expected_rows(vectors, query_vectors, 7)


def test_early_termination_on_skewed_impacts_retains_all_top_k_candidates():
    class SpyImpactIndex(ImpactIndex):
        postings_read = 0

        def _segment(self, segment_idx):
            SpyImpactIndex.postings_read += (
                self.bounds[segment_idx + 1] - self.bounds[segment_idx]
            )
            return super()._segment(segment_idx)

    rng = np.random.default_rng(7)
    vectors = (
        rng.pareto(1.2, size=(3000, 30)) * rng.choice([-1, 1], (3000, 30))
    ).astype(int)
    query_vectors = rng.integers(-9, 10, size=(20, 30))
    index = SpyImpactIndex.build(vectors)
    candidates = dict(index.possible_members(query_vectors, 5))
    assert len(candidates) == 20 and SpyImpactIndex.postings_read < len(index.rows) / 4
    for query_idx, scores in enumerate(query_vectors @ vectors.T):
        assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(
            candidates[query_idx]
        )


def test_segments_are_sorted_by_absolute_impact_and_index_each_nonzero_component_once():
    vectors = np.array([[3, -100, 0], [3, 98, 1], [0, 95, -3]])
    index = ImpactIndex.build(vectors)
    posting_lists = [rows.tolist() for rows in np.split(index.rows, index.bounds[1:-1])]
    assert list(zip(index.impacts, index.dimensions, posting_lists)) == [
        (-96, 1, [0]),
        (96, 1, [1, 2]),
        (-3, 2, [2]),
        (3, 0, [0, 1]),
        (1, 2, [1]),
    ]


def test_float32_rounding_does_not_prune_top_k_candidates():
    vectors = np.array([[2**30, -(2**30), offset] for offset in range(200)])
    ((_, rows),) = ImpactIndex.build(vectors).possible_members(
        np.array([[2**29 + 1, 2**29, 1]]), 3
    )
    assert {197, 198, 199} <= set(rows)


def test_invalid_vectors_are_excluded_and_large_k_returns_all_neighbors(frame):
    invalid_embeddings = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e30, 1.0],
        [1e9, 1.0],
    ]
    rows = [
        (1, [0.5, -0.01]),
        (2, [0.02]),
        (2, [0.02]),
        (3, []),
        (4, [1.0, 1.0, 1.0]),
        (None, [1.0]),
    ]
    rows = [(*row, "clash") for row in rows + list(enumerate(invalid_embeddings, 10))]
    embeddings_df = frame("vec_id int, embedding array<float>, score string", rows)
    vectors_df = embeddings_df.withColumn("vector", quantize("embedding", 64))
    valid_vectors = [(1, [32, -1]), (2, [1]), (3, []), (4, [64, 64, 64])]
    assert collect_rows(
        exact_top_k(vectors_df, vectors_df, 20, 2, 2)
    ) == compute_expected_rows(valid_vectors, valid_vectors, 20)


def test_empty_vectors_or_queries_return_no_rows(frame):
    vectors_df = frame(VECTOR_SCHEMA, [(1, [1]), (2, [2])])
    empty_df = frame(VECTOR_SCHEMA, [])
    assert (
        exact_top_k(vectors_df, empty_df, 3).count()
        == exact_top_k(empty_df, vectors_df, 3).count()
        == 0
    )
