"""Test the helpers shared by the corpus operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.components import UnionFind
from footfall.llm.shared_keys import find_duplicate_keys
from footfall.llm.tasks import map_groups
from footfall.llm.words import WordSpans
from tests.compare import collect_rows
from tests.llm.made_up import DOCS_SCHEMA, TextGenerator, split_lowercase_words


@given(st.lists(st.none() | st.text("aAbéÉ\0 \t\n\x0b\x1c", max_size=40), max_size=8))
@settings(deadline=None)
def test_word_hashes_match_iff_lowercased_words_match(texts):
    hashes = WordSpans(pa.array(["ignored", *texts], pa.string())[1:]).hashes()
    assert hashes.counts.tolist() == [
        len(split_lowercase_words(text)) for text in texts
    ]
    words = [word for text in texts for word in split_lowercase_words(text)]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


def test_map_groups_passes_one_complete_group_per_call_across_arrow_batches(spark):
    df = spark.range(0, 45_000, 1, 1).selectExpr(
        "if(id < 25000, id div 10000, id div 7) as key"
    )

    def count_rows(group):
        return {"key": group["key"][:1], "count": [len(group)]}

    counts_df = map_groups(
        df, "key", count_rows, "key bigint, count bigint", batch_bytes=1
    )
    assert collect_rows(counts_df) == collect_rows(df.groupBy("key").count())


def test_duplicate_keys_reference_first_occurrence_regardless_of_partitioning(frame):
    generator = TextGenerator(1)
    docs = [
        (doc_id - 40, "common " + generator.text(12, "ab")) for doc_id in range(150)
    ]

    def extract_word_keys(texts):
        hashes = WordSpans(texts).hashes()
        positions = np.arange(len(hashes.values)) - hashes.bounds[hashes.owners]
        return hashes.values, hashes.owners, [positions]

    occurrences = [
        (word, i, pos) for i, text in docs for pos, word in enumerate(text.split())
    ]
    word_counts = Counter(word for word, _, _ in occurrences)
    first_seen = {
        word: location for word, *location in sorted(occurrences, reverse=True)
    }
    expected = Counter(
        (*location, word_counts[w], *first_seen[w])
        for w, *location in occurrences
        if word_counts[w] > 1
    )
    for num_partitions in (1, 5):
        docs_df = frame(DOCS_SCHEMA, docs).repartition(num_partitions)
        assert (
            collect_rows(
                find_duplicate_keys(
                    docs_df, extract_word_keys, ["place"], bucket_bytes=2000
                )
            )
            == expected
        )


def test_union_find_merges_shuffled_chain_into_one_component():
    order = np.random.default_rng(0).permutation(5000)
    union_find = UnionFind(5001)
    union_find.join(order[1:], order[:-1])
    assert union_find.roots.tolist() == [0] * 5000 + [5000]
