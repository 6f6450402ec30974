"""Test that the Jaccard similarity join matches a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from footfall.llm import jaccard, queries
from footfall.llm.arrays import Ragged, counts_to_offsets, splitmix64
from footfall.llm.jaccard import drop_near_duplicates, jaccard_components
from footfall.llm.segments import (
    PartitionScheme,
    allocate_probe_depths,
    generate_candidates,
)
from footfall.llm.tables import read_table
from footfall.llm.tiles import covering_tiles, build_prescan_tiles
from tests.compare import collect_rows
from tests.llm.brute_force import find_connected_components
from tests.llm.made_up import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    split_lowercase_words,
)
from tests.queries import run_concurrently

# Shingle widths, thresholds and chunk sizes.
SETTINGS = [(3, 0.9, 1 << 18), (5, 0.8, 6000), (1, 0.5, 20_000)]


def compute_expected_rows(docs, width, threshold):
    def build_shingles(words):
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }

    def are_linked(left, right):
        overlap = len(sets[left] & sets[right])
        return overlap > 0 and overlap >= min_similarity * (
            len(sets[left]) + len(sets[right]) - overlap
        )

    ids = [row[0] for row in docs]
    sets = [build_shingles(split_lowercase_words(row[1])) for row in docs]
    min_similarity = Fraction(str(threshold))
    components = find_connected_components(ids, are_linked)
    return Counter(
        (i, len(shingles), *component)
        for i, shingles, component in zip(ids, sets, components)
    )


def make_near_duplicate_docs():
    """Generate documents of varied sizes and similarities, including a chain and large clusters."""
    generator = TextGenerator(2)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Two Words", "two\nwords", "É", "é"]
    boilerplate = generator.words(40)
    for size in (1, 4, 6, 11, 12, 21, 40, 75, 130, 400, 3000):
        original = generator.words(size)
        texts += [
            " ".join(generator.edited(original, edits * size // 150 + edits % 2))
            for edits in range(8)
        ]
        texts += [
            " ".join(original[: size * twentieths // 20])
            for twentieths in range(14, 20)
        ]
        texts.append(" ".join(boilerplate + original))
    chain_words = generator.words(400)
    cluster_words = generator.words(120)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 5)]
    texts += [
        " ".join(generator.edited(cluster_words, generator.randrange(5)))
        for _ in range(150)
    ]
    texts += [" ".join(boilerplate + generator.words(i % 30)) for i in range(120)]
    return list(zip(generator.sample(range(-500, 500), len(texts)), texts))


def drop_link_counts(rows):
    return Counter(row[:-1] for row in rows.elements())


@pytest.fixture(scope="module")
def joined(frame):
    docs = make_near_duplicate_docs()
    docs.append(docs[-1])

    def run_join(case):
        width, threshold, chunk, count_links = case
        docs_df = frame(DOCS_SCHEMA, docs).repartition(3)
        return docs, collect_rows(
            jaccard_components(docs_df, width, threshold, count_links, chunk)
        )

    cases = [
        (*setting, count_links) for setting in SETTINGS for count_links in (True, False)
    ]
    yield from run_concurrently(run_join, dict(zip(cases, cases)))


@pytest.mark.parametrize(("width", "threshold", "chunk"), SETTINGS)
def test_components_and_link_counts_match_brute_force(joined, width, threshold, chunk):
    docs, rows_with_counts = joined[width, threshold, chunk, True].result()
    assert rows_with_counts == compute_expected_rows(docs, width, threshold)
    assert joined[width, threshold, chunk, False].result()[1] == drop_link_counts(
        rows_with_counts
    )


def test_sample_documents_match_brute_force(spark, medium_data):
    expected = compute_expected_rows(
        read_table(spark, medium_data, "documents").collect(), 3, 0.9
    )
    assert collect_rows(queries.jaccard_groups(spark, medium_data)) == drop_link_counts(
        expected
    )


def test_near_duplicates_and_templates_produce_few_tile_rows(frame, monkeypatch):
    def spy_covering_tiles(members, capacity):
        tile_row_counts.append(covering_tiles(members, capacity).count())
        return covering_tiles(members, capacity)

    generator, tile_row_counts = TextGenerator(3), []
    original = generator.words(200)
    template = generator.words(100)
    texts = [generator.edited(original, 2) for _ in range(1500)]
    texts += [template + generator.words(15 + i % 40) for i in range(1500)]
    monkeypatch.setattr(jaccard, "covering_tiles", spy_covering_tiles)
    docs = frame(DOCS_SCHEMA, list(enumerate(map(" ".join, texts))))
    component_sizes = collect_rows(
        jaccard_components(docs, chunk_shingles=20_000), "component_id"
    )
    assert component_sizes == {
        (0,): 1500,
        **{(doc_id,): 1 for doc_id in range(1500, 3000)},
    }
    assert sum(tile_row_counts) < len(texts)


def test_tiles_cover_cross_group_pairs_once_and_skip_pairs_within_large_group(spark):
    members = spark.range(3000).selectExpr(
        "id as node", "0 as cell", "1 as load", "if(id < 70, id, -1) as `group`"
    )
    tiles = covering_tiles(members, capacity=50).toArrow().to_pandas()
    self_joined = tiles.merge(
        tiles, left_on=["tile", "other"], right_on=["tile", "chunk"]
    )
    pairs = self_joined[self_joined.node_x < self_joined.node_y]
    assert (
        len(pairs)
        == len(pairs.groupby(["node_x", "node_y"]))
        == 70 * 69 // 2 + 70 * 2930
    )
    assert pairs.node_x.max() < 70 and tiles.groupby("tile").size().max() < 150
    assert build_prescan_tiles(members, capacity=50).count() == 2 * 3000


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.9, 1.0])
def test_index_has_no_false_negatives_with_small_vocabulary(threshold):
    """A small vocabulary makes most segments frequent, which forces probes to use deletions."""
    rng = np.random.default_rng(3)
    samples = (
        np.flatnonzero(rng.random(40) < rng.choice([0.1, 0.6, 0.93]))
        for _ in range(300)
    )
    sets = sorted(
        (np.sort(splitmix64(tokens + 1)) for tokens in samples if len(tokens)), key=len
    )
    scheme = PartitionScheme(threshold)
    segments = scheme.cut(
        Ragged(np.concatenate(sets), counts_to_offsets(list(map(len, sets))))
    )
    scopes = np.zeros(len(sets), int)
    candidate_pairs = [
        (b, a)
        for a, matches in generate_candidates(segments, scopes, scopes)
        for b in matches
    ]
    token_sets = [set(tokens.tolist()) for tokens in sets]
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if scheme.is_similar(
            len(token_sets[a] & token_sets[b]), len(token_sets[a]), len(token_sets[b])
        )
    }
    assert similar_pairs and similar_pairs <= set(candidate_pairs)
    assert len(candidate_pairs) == len(set(candidate_pairs))


def test_allocation_skips_a_common_segment_by_probing_a_rare_one_deeper():
    assert allocate_probe_depths(
        np.array([900, 0, 1]), np.array([0, 2, 50]), tolerance=2
    ).tolist() == [0, 2, 1]


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(frame):
    text = TextGenerator(4).text(60)
    rows = [(text, 7, "b", 1), (text + " more", 3, "a", 2), (text + " more", 3, "a", 2)]
    rows += [(None, 8, None, None), ("", 9, "c", 3), (text, None, "d", 4)]
    docs = frame("text string, doc_id int, component_id string, cells int", rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_rows(deduplicated_df) == Counter([rows[1], rows[3], rows[4]])


def test_empty_input(frame):
    assert jaccard_components(frame(DOCS_SCHEMA, [])).count() == 0
