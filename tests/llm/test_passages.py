"""Test that exact and near-duplicate passages are removed and all other text is preserved."""

from itertools import combinations

import numpy as np
import pytest

from footfall.llm import queries, seed_pairs, surroundings
from footfall.llm.chaining import (
    GAP_COST,
    Passage,
    align_passages,
    chain_matches,
    find_exact_matches,
)
from footfall.llm.passages import remove_repeated_passages
from footfall.llm.tables import read_table
from tests.llm.made_up import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    split_lowercase_words,
    split_words,
)
from tests.shuffled import collect_job_shuffles


def edit_distance(left, right):
    word_ids = np.unique([*left, *right], return_inverse=True)[1]
    offsets = row = np.arange(len(right) + 1)
    for word_id in word_ids[: len(left)]:
        costs = np.minimum(row[1:] + 1, row[:-1] + (word_ids[len(left) :] != word_id))
        row = np.minimum.accumulate(np.append(row[0] + 1, costs) - offsets) + offsets
    return row[-1]


def assert_sound_and_complete(docs, results):
    """Assert that all exact 50-word repeats are removed and each removal resembles its source."""
    words = {doc_id: split_lowercase_words(text) for doc_id, text in docs.items()}
    seen = set()
    assert sorted(results) == sorted(docs)
    for doc_id in sorted(docs):
        doc_words, row = words[doc_id], results[doc_id]
        removed = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        windows = [
            hash(tuple(doc_words[start : start + 50]))
            for start in range(len(doc_words) - 49)
        ]
        repeat_starts = [
            start for start, window in enumerate(windows) if window in seen
        ]
        assert {
            start + offset for start in repeat_starts for offset in range(50)
        } <= removed
        assert row.removed_words == len(removed)
        assert split_words(row.text) == [
            w for i, w in enumerate(split_words(docs[doc_id])) if i not in removed
        ]
        assert removed or row.text == docs[doc_id]
        for start, end, source_id, source_start, source_end, identity in row.passages:
            passage, source = (
                doc_words[start:end],
                words[source_id][source_start:source_end],
            )
            assert source_id < doc_id and len(passage) >= 50 and identity >= 0.8
            max_distance = (1 - identity) * max(len(passage), len(source)) + 1e-6
            assert passage == source or edit_distance(passage, source) <= max_distance
        seen.update(windows)


@pytest.fixture(scope="module")
def planted(frame):
    generator = TextGenerator(8)
    passage, min_length, too_short, self_repeated = (
        generator.words(size) for size in (200, 50, 49, 80)
    )
    lines = [generator.words(20) for _ in range(3)]
    parts_by_doc = {
        100: [
            generator.words(5000, "aéü漢"),
            passage,
            generator.words(30),
            min_length,
            too_short,
        ],
        101: [
            generator.words(40),
            [word.upper() for word in passage],
            generator.words(40),
        ],
        102: [generator.words(10), generator.edited(passage, 14), generator.words(10)],
        103: [min_length, generator.words(70), passage],
        104: [generator.words(9), too_short, generator.words(9)],
        105: [self_repeated, self_repeated],
        106: [["la"] * 30_000],
        107: [["la"] * 20_000],
        **{110 + i: [generator.words(30), line] for i, line in enumerate(lines)},
        120: lines,
        121: [generator.words(5), *lines],
        **{
            200 + i: [generator.words(i % 30), min_length, generator.words(3)]
            for i in range(150)
        },
    }
    docs = {
        doc_id: "\n".join(map(" ".join, parts))
        for doc_id, parts in parts_by_doc.items()
    }
    docs |= dict(enumerate(EDGE_CASE_TEXTS * 2, -5))
    docs_df = frame(
        f"{DOCS_SCHEMA}, sources int", [(*row, 1) for row in docs.items()]
    ).repartition(3)
    return docs, {
        row.doc_id: row for row in remove_repeated_passages(docs_df).collect()
    }


def test_removal_of_planted_passages_is_sound_and_complete(planted):
    assert_sound_and_complete(*planted)


def test_passages_reference_their_first_occurrence(planted):
    _, results = planted
    assert [tuple(passage) for passage in results[101].passages] == [
        (40, 240, 100, 5000, 5200, 1.0)
    ]
    assert [passage.source_start for passage in results[103].passages] == [5230, 5000]
    assert [results[doc_id].removed_words for doc_id in (100, 104, 105, 106, 120)] == [
        0
    ] * 5


def test_edited_passage_is_reported_as_single_match(planted):
    (passage,) = planted[1][102].passages
    assert passage.end - passage.start > 185 and 0.9 < passage.identity < 0.97


def test_removes_repeat_when_earlier_documents_contain_all_its_fragments(frame):
    generator, texts = TextGenerator(11), []
    for size, letters in [
        (50, "abcdef"),
        (51, "abcdef"),
        (70, "abcdef"),
        (50, ["a" * 90, "b" * 90]),
    ]:
        passage = generator.words(size, letters)
        texts += [passage[start : start + 49] for start in range(size - 48)]
        texts += [
            passage[1:50] + generator.words(4) + passage,
            generator.words(3) + passage * 2,
        ]
    repeated_phrases = [generator.words(size) for size in (1, 2, 7, 17, 36)]
    texts += [
        sum(generator.choices(repeated_phrases, [20, 8, 2, 2, 1], k=40), [])
        for _ in range(80)
    ]
    docs = dict(enumerate(map(" ".join, texts)))
    results = remove_repeated_passages(
        frame(DOCS_SCHEMA, docs.items()).repartition(3)
    ).collect()
    assert_sound_and_complete(docs, {row.doc_id: row for row in results})


def replace_words(generator, words, positions):
    return [
        generator.text(1) if pos in positions else word
        for pos, word in enumerate(words)
    ]


def get_removed_passages(frame, texts):
    docs = dict(enumerate(map(" ".join, texts)))
    results = remove_repeated_passages(
        frame(DOCS_SCHEMA, docs.items()).repartition(3)
    ).collect()
    assert_sound_and_complete(docs, {row.doc_id: row for row in results})
    return sorted(results)


def test_removes_edited_copy_when_earlier_documents_contain_its_fragments(frame):
    # The passages, excerpts and edits are synthetic.
    generator, texts, copy_ids = TextGenerator(12), [], []
    for spans in [[(0, 45)], [(0, 45), (20, 60)], [(0, 40), (25, 60)] * 20] * 5:
        passage = generator.words(60)
        texts += [
            generator.words(9) + passage[start:end] + generator.words(9)
            for start, end in spans
        ]
        texts += [
            passage,
            passage[:35],
            passage[28:],
            replace_words(generator, passage, {30}),
        ]
        copy_ids.append(len(texts) - 1)
    removed_counts = {
        row.doc_id: row.removed_words
        for row in get_removed_passages(frame, texts)
        if row.passages
    }
    assert removed_counts == dict.fromkeys(copy_ids, 60)


def test_finds_short_edited_passage_from_single_seed(frame):
    # The passages and edits are synthetic.
    generator, texts = TextGenerator(13), []
    every_tenth = range(9, 50, 10)
    around_one_seed = {6, 13, 20, 29, 36, 44, 52}
    for positions in [every_tenth, around_one_seed] * 20:
        passage = generator.words(60)
        texts += [
            passage,
            generator.words(7)
            + replace_words(generator, passage, positions)
            + generator.words(7),
        ]
    assert [row.removed_words for row in get_removed_passages(frame, texts)] == [
        0,
        60,
    ] * 40


def test_hot_seed_is_split_into_bounded_groups_without_missing_duplicates(
    frame, monkeypatch
):
    # The passages are synthetic. The only intact seed in each copy is the one they all share.
    generator, texts, max_group_sizes = TextGenerator(14), [], []
    shared_line = generator.words(9)
    original_map_groups = seed_pairs.map_groups
    for i in range(100):
        seed_prefix = shared_line[:1] if i % 4 else generator.words(1)
        passage = (
            generator.words(20) + seed_prefix + shared_line[1:] + generator.words(31)
        )
        copy = replace_words(generator, passage, {6, 13, 20, 29, 36, 44, 52})
        texts += [
            generator.words(30) + shared_line,
            *([passage, copy] if i % 3 else [copy, passage]),
        ]

    def spy_map_groups(df, key, *args, **kwargs):
        max_group_sizes.append(df.groupBy(key).count().agg({"count": "max"}).first()[0])
        return original_map_groups(df, key, *args, **kwargs)

    monkeypatch.setattr(seed_pairs, "_CHUNK_HOLDERS", 32, raising=False)
    monkeypatch.setattr(seed_pairs, "map_groups", spy_map_groups)
    assert [row.removed_words for row in get_removed_passages(frame, texts)] == [
        0,
        0,
        60,
    ] * 100
    assert max(max_group_sizes) < 100


@pytest.mark.parametrize(
    "settings", [(50, 0.8, 8), (20, 0.5, 4), (140, 0.9, 8), (30, 1.0, 6)]
)
def test_prefilter_score_is_upper_bound_on_alignment_score(settings):
    config = seed_pairs.MatchConfig(*settings)
    rng = np.random.default_rng(15)
    shape = 300, config.radius
    source = (
        rng.integers(255, size=shape) % rng.integers(1, 255, (300, 1)) + 1
    ).astype("u1")
    is_edited = rng.random(shape) < rng.random((300, 1))
    words = np.where(is_edited, rng.integers(1, 256, shape, "u1"), source)
    words[::3], words[::5, 40:], source[::7, 25:] = np.roll(words[::3], 3, axis=1), 0, 0
    spans = seed_pairs._code_position_ranges(source)[words.T + 256 * np.arange(300)]
    bounds = seed_pairs._score_upper_bounds(spans[..., 0], spans[..., 1], config)
    assert (
        bounds >= seed_pairs._anchored_alignment_scores(words.T, source.T, config)
    ).all()


def make_near_duplicates(generator, passage, count):
    """Return synthetic copies that all replace word 20, so they are grouped under the same seed."""
    return [replace_words(generator, passage, {20}) for _ in range(count)]


def test_intermediate_row_count_is_linear_in_number_of_near_duplicates(
    frame, monkeypatch
):
    generator, row_counts = TextGenerator(16), []
    passage = generator.words(90)
    original_map_groups = seed_pairs.map_groups

    def spy_map_groups(df, key, *args, **kwargs):
        result_df = original_map_groups(df, key, *args, **kwargs)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(seed_pairs, "map_groups", spy_map_groups)
    copies = [
        replace_words(generator, copy, {82})
        for copy in make_near_duplicates(generator, passage, 200)
    ]
    results = get_removed_passages(frame, [passage[:82], *copies])
    assert [row.removed_words for row in results] == [0, 82] + [90] * 199
    assert max(row_counts) < 5 * len(results)


def test_finds_later_source_when_only_it_extends_the_match(frame):
    # The suffixes and edits are synthetic. No suffix has a matching seed of its own.
    generator = TextGenerator(17)
    passage = generator.words(60)
    shared_words = generator.words(6)
    suffixes = [generator.words(12) for _ in range(150)]
    suffixes += [replace_words(generator, suffixes[i], {0, 6}) for i in (3, 40, 149)]
    texts = [
        copy + generator.words(1) + shared_words + suffix
        for copy, suffix in zip(make_near_duplicates(generator, passage, 153), suffixes)
    ]
    results = get_removed_passages(frame, [passage, *texts])
    assert [row.removed_words for row in results] == [0, 60] + [67] * 149 + [79] * 3
    assert [row.passages[0].source_id for row in results[-3:]] == [4, 41, 150]


@pytest.mark.parametrize(
    "settings", [(50, 0.8, 8), (20, 0.5, 4), (60, 0.9, 8), (30, 1.0, 6)]
)
def test_extension_bounds_never_underestimate_alignment(settings):
    config = surroundings.MatchConfig(*settings)
    generator = TextGenerator(18)
    radius = config.radius
    width = config.seed_words
    rows = []
    extensions = []
    for _ in range(150):
        letters, seed = generator.choice(["a", "abcdef"]), generator.words(width)
        contexts = [
            generator.words(generator.randint(0, radius), letters) for _ in range(2)
        ]
        edited = [
            generator.edited(context, generator.randint(0, len(context) // 2))[:radius]
            for context in contexts
        ]
        vocabulary, texts = {}, []
        for left, right in (contexts, edited):
            word_ids = [
                vocabulary.setdefault(word, len(vocabulary) + 1)
                for word in left[::-1] + seed + right
            ]
            rows.append(np.pad(word_ids, (radius - len(left), radius - len(right))))
            texts.append(np.array(word_ids))
        matches = find_exact_matches(
            *texts, np.array([[len(contexts[0]), len(edited[0])]])
        )
        (passage,) = align_passages(*texts, matches, 0, config.min_identity)
        extensions.append(
            [len(contexts[0]) - passage.start, passage.end - len(contexts[0]) - width]
        )
    contexts = surroundings.split_context(np.array(rows, np.uint32), config)
    pairs = np.arange(len(rows)).reshape(-1, 2).T
    extensions = np.array(extensions).T
    for bound_fn in (surroundings.reaches, surroundings.rough_reaches):
        assert (
            [bound_fn(context, pairs, config) for context in contexts] >= extensions
        ).all()


def test_sample_documents(spark, medium_data):
    docs = {
        row.doc_id: row.text
        for row in read_table(spark, medium_data, "documents").collect()
    }
    results = queries.repeated_passages(spark, medium_data).collect()
    assert_sound_and_complete(docs, {row.doc_id: row for row in results})


def test_duplicate_rows_null_ids_and_empty_input(frame):
    text = TextGenerator(9).text(60)
    result_df = remove_repeated_passages(
        frame(DOCS_SCHEMA, [(None, text), *[(1, text), (2, text)] * 2])
    )
    assert (
        sorted(row[:2] for row in result_df.collect())
        == [(1, text)] * 2 + [(2, "")] * 2
    )
    assert remove_repeated_passages(frame(DOCS_SCHEMA, [])).count() == 0


def test_duplicate_ids_with_null_or_blank_text_are_unchanged(frame):
    results = remove_repeated_passages(
        frame(DOCS_SCHEMA, [(1, None), (2, ""), (3, " ")] * 2)
    ).collect()
    assert sorted(results) == sorted(
        [(1, None, 0, []), (2, "", 0, []), (3, " ", 0, [])] * 2
    )


def test_texts_are_shuffled_only_once(spark):
    # The synthetic words are long enough that seeds add little to the shuffle size.
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = np.random.default_rng(19)
    texts = [" ".join(rng.bytes(250).hex() for _ in range(60)) for _ in range(100)]
    docs = session.createDataFrame(list(enumerate(texts + texts[:3])), DOCS_SCHEMA)
    shuffle_bytes = sum(map(sum, collect_job_shuffles(remove_repeated_passages, docs)))
    assert shuffle_bytes < 1.5 * sum(map(len, texts))


def test_best_chain_matches_exhaustive_search():
    def score_chain(chain):
        adjacent_pairs = list(zip(chain, chain[1:]))
        if any(
            after.source_start < before.source_end for before, after in adjacent_pairs
        ):
            return -np.inf
        gaps = sum(
            b.start - a.end + b.source_start - a.source_end for a, b in adjacent_pairs
        )
        return sum(match.end - match.start for match in chain) - GAP_COST * gaps

    generator = TextGenerator(10)
    for _ in range(60):
        matches, start = [], 0
        for _ in range(8):
            start += generator.randrange(9)
            size, source_start = generator.randint(1, 20), generator.randrange(120)
            matches.append(
                Passage(start, start + size, source_start, source_start + size)
            )
            start += size
        subsets = (
            chain for size in range(1, 9) for chain in combinations(matches, size)
        )
        assert score_chain(next(chain_matches(matches))) == max(
            map(score_chain, subsets)
        )


def test_unrelated_words_between_two_matches_split_a_chain():
    source = np.arange(700)
    text = np.concatenate([source[:300], 1000 + source[300:400], source[400:]])
    matches = find_exact_matches(text, source, np.array([[5, 5], [500, 500]]))
    passages = align_passages(text, source, matches, min_words=50, min_identity=0.8)
    assert sorted(passages) == [(0, 300, 0, 300, 0), (400, 700, 400, 700, 0)]
