"""Test embedding near-duplicate detection against a brute-force, all-pairs reference."""

from collections import Counter

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.embedding_dedup import RangeSearch, embedding_components
from footfall.llm.hnsw import HnswGraph
from tests.compare import collect_rows
from tests.llm.brute_force import find_connected_components

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("shard_vectors", [8192, 150])
def test_matches_brute_force_on_clusters_chains_and_duplicates(frame, shard_vectors):
    rng = np.random.default_rng(5)
    base = normalize(rng.normal(size=(400, 24)))
    chain = [base[0]]
    for _ in range(40):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    dense_cluster = rotate_to_cosine(np.tile(base[1], (300, 1)), 0.99, rng)
    near = rotate_to_cosine(base[2:62], 0.931, rng)
    far = rotate_to_cosine(base[62:122], 0.929, rng)
    vectors = np.vstack([base, near, far, base[:30], dense_cluster, chain]).astype(
        np.float32
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.2).astype(int).tolist()
    cosines = normalize(vectors.astype(float)) @ normalize(vectors.astype(float)).T
    components = find_connected_components(
        ids, lambda a, b: labels[a] == labels[b] and cosines[a, b] >= 0.93
    )

    df = frame(EMBEDDING_SCHEMA, list(zip(ids, vectors.tolist(), labels)))
    result = embedding_components(df, min_recall=1.0, shard_vectors=shard_vectors)
    expected = Counter(
        (i, degree, root, i == root) for i, (root, degree) in zip(ids, components)
    )
    assert collect_rows(result) == expected


def test_tuned_beam_width_achieves_high_recall_on_held_out_queries():
    rng = np.random.default_rng(6)
    vectors = normalize(rng.normal(size=(4000, 96)))
    search = RangeSearch(vectors, HnswGraph(vectors), 0.93)
    beam_width = search.audited_beam(
        normalize(rng.normal(size=(50, 96))), min_recall=0.99
    )
    held_out = rotate_to_cosine(vectors[1000:1500], 0.935, rng)
    narrow_recall, tuned_recall = (
        search.links(held_out, w).any(axis=1).mean() for w in (4, beam_width)
    )
    assert 16 < beam_width < 1000
    assert narrow_recall < 0.98 <= tuned_recall


def test_dense_cluster_does_not_saturate_beam():
    rng = np.random.default_rng(7)
    centre, *others = normalize(rng.normal(size=(1001, 64)))
    vectors = rng.permutation(
        [*others, *rotate_to_cosine(np.tile(centre, (1000, 1)), 0.999, rng)]
    )
    graph = HnswGraph(vectors)
    in_cluster = vectors @ centre > 0.99
    clusters = np.where(in_cluster, in_cluster.argmax(), np.arange(len(vectors)))
    baseline, cluster_aware = (
        graph.search(centre[None], 64, clusters=c)[0] for c in (None, clusters)
    )
    assert in_cluster[baseline].all() and 0 < in_cluster[cluster_aware].sum() <= 32
    assert (
        RangeSearch(vectors, graph, 0.93).audited_beam(vectors, min_recall=0.99) <= 32
    )


def test_invalid_vectors_are_singletons(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        (vec_id, vector, 1, "x") for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    rows += [
        (20, [1.0, 2.0], None, "x"),
        (21, [1.0, 2.0], None, "x"),
        (22, [1.0, 2.0, 0.0], 1, "x"),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (31, [1e-30, 2e-30], 1, "x"),
        (30, [1e30, 2e30], 1, "x"),
        (30, [1e30, 2e30], 1, "x"),
    ]
    rows += [(40, [2.0], 1, "x"), (41, [5.0], 1, "x"), (None, [1.0, 2.0], 1, "x")]
    linked = [
        (31, 2, 30, False),
        *[(30, 2, 30, True)] * 2,
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    result = embedding_components(frame(f"{EMBEDDING_SCHEMA}, n_links string", rows))
    assert collect_rows(result) == Counter(singletons + linked)


def test_empty_input_returns_no_rows(frame):
    assert embedding_components(frame(EMBEDDING_SCHEMA, [])).count() == 0


def test_returns_one_row_per_sample_vector(spark, small_data):
    result = queries.embedding_duplicates(spark, small_data)
    assert collect_rows(result, "vec_id") == collect_rows(
        spark.read.parquet(f"{small_data}/embeddings.parquet"), "vec_id"
    )
