"""Test that sequence packing preserves all token IDs, with little padding and balanced cost."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import queries, tokens
from footfall.llm.packing import (
    assign_to_sequences,
    pack_documents,
    assemble_sequences,
    training_cost,
)
from footfall.llm.settings import get_tokenizer_path
from footfall.llm.tables import read_table
from tests.llm.made_up import DOCS_SCHEMA, EDGE_CASE_TEXTS, TextGenerator


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return reference_tokenizer, tokens.CachingEncoder(reference_tokenizer.to_str())


def assert_valid_packing(pieces, docs, tokenizer, capacity):
    """Assert that each token is in one piece and sequences have no gaps; return their lengths."""
    expected = Counter()
    for doc_id, text, *_ in docs:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"
        )
        for start in range(0, len(ids), capacity):
            piece_ids = ids[start : start + capacity]
            expected[
                doc_id, start, len(piece_ids), zlib.crc32(piece_ids), len(ids)
            ] += 1
    assert Counter(tuple(piece)[:5] for piece in pieces) == expected
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_sample_documents_pack_with_little_padding(spark, medium_data, tokenizer):
    docs = read_table(spark, medium_data, "documents").collect()
    sequence_lengths = assert_valid_packing(
        queries.packed_pieces(spark, medium_data).collect(), docs, tokenizer, 4096
    )
    assert np.mean(sequence_lengths) > 0.99 * 4096


def test_query_returns_token_ids_matching_length_and_checksum(
    spark, odd_corpus, tokenizer
):
    pieces = queries.packed_pieces(spark, odd_corpus).collect()
    docs = read_table(spark, odd_corpus, "documents").collect()
    assert_valid_packing(pieces, docs, tokenizer, 4096)
    assert all(
        (len(p.ids), zlib.crc32(p.ids)) == (4 * p.length, p.ids_crc32) for p in pieces
    )


def test_edge_case_rows_round_trip_across_many_shards(frame, tokenizer):
    generator = TextGenerator(15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 255,
        "a " * 256,
        *(generator.text(size) for size in range(0, 200, 3)),
    ]
    docs = [(doc_id, text, "clash") for doc_id, text in enumerate(texts)]
    docs += [(7, "the same row", "clash")] * 300 + [(None, "no id", None)]
    packed_df = pack_documents(
        frame(f"{DOCS_SCHEMA}, length string", docs),
        get_tokenizer_path(),
        2,
        256,
        shard_bytes=20_000,
    )
    pieces = packed_df.collect()
    assert_valid_packing(pieces, docs, tokenizer, 256)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 256, pad_id=9).collect()
    }
    for piece in pieces:
        ids = sequences[piece.sequence_id].ids
        assert (
            zlib.crc32(ids[4 * piece.offset :][: 4 * piece.length]) == piece.ids_crc32
        )
    for row in sequences.values():
        num_tokens = sum(row.lengths)
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == (num_tokens if num_tokens.bit_count() == 1 else 256) and set(
            ids[num_tokens:]
        ) <= {9}


def test_task_retry_with_reordered_rows_is_deterministic(frame):
    docs = [(7, TextGenerator(i).text(i)) for i in range(60)]
    first_attempt, retry = (
        sorted(
            pack_documents(
                frame(DOCS_SCHEMA, rows).coalesce(1),
                get_tokenizer_path(),
                2,
                shard_bytes=2000,
            ).collect()
        )
        for rows in (docs, docs[::-1])
    )
    assert first_attempt == retry


def test_empty_input(frame):
    assert pack_documents(frame(DOCS_SCHEMA, []), get_tokenizer_path(), 2).count() == 0


def test_assigns_piece_to_lowest_cost_sequence_with_capacity():
    """The fourth piece goes to sequence [4, 4], which is longer than [7] but has a lower cost."""
    lengths = [7, 4, 4, 2, 2, 1]
    costs = training_cost(np.array(lengths), hidden_size=1).tolist()
    assert assign_to_sequences(lengths, costs, 10) == (
        [0, 1, 1, 1, 0, 0],
        [0, 0, 4, 8, 7, 9],
    )
    assert assign_to_sequences([6, 6, 6], [1, 1, 1], 10) == ([0, 1, 2], [0, 0, 0])


FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "'s",
    "It",
    "ΟΔΟΣ",
    "İ",
    "e\u0301",
    "\u0301",
    "<|endoftext|>",
]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=5,
    )
)
@settings(deadline=None)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    reference_tokenizer, encoder = encoders
    ids = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids.row(i).tolist() for i in range(ids.rows)] == expected


def test_encodes_words_beyond_cache_capacity(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 700)
    encoder = tokens.CachingEncoder(tokenizer.to_str())
    generator = TextGenerator(16)
    for text in [generator.text(600), generator.text(600)] * 2:
        assert (
            encoder.encode(pa.array([text])).values.tolist()
            == tokenizer.encode(text).ids
        )
