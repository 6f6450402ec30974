"""Test language identification on held-out documents and synthetic mixed-language text."""

from itertools import product

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.arrays import Ragged, counts_to_offsets
from footfall.llm.languages import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from footfall.llm.tables import read_table
from tests.llm.made_up import DOCS_SCHEMA, TextGenerator

ALPHABETS = {
    "front": "abcdefghijklm",
    "back": "ijklmnopqrstu",
    "east": "абвгдежзик",
    "han": "山川田人口",
}


@pytest.fixture(scope="module")
def model(frame):
    generator = TextGenerator(11)
    rows = [
        (generator.text(80, letters), lang)
        for lang, letters in ALPHABETS.items()
        for _ in range(30)
    ]
    rows += [(None, "front"), ("123", "digits"), ("unlabelled words", None)]
    docs = frame(
        f"{DOCS_SCHEMA}, lang string",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    return train_language_model(docs, docs_per_language=20)


@pytest.fixture(scope="module")
def identify(frame, model):
    def run(*texts, language_model=model):
        docs = frame(
            f"{DOCS_SCHEMA}, score string",
            [(*row, "clash") for row in enumerate(texts)],
        )
        return sorted(identify_languages(docs, language_model).collect())

    return run


def test_accuracy_on_held_out_documents(spark, medium_data):
    predictions_df = queries.document_languages(spark, medium_data)
    rows = predictions_df.join(
        read_table(spark, medium_data, "documents"), "doc_id"
    ).collect()
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        0.2 < len(held_out_correct) / len(rows) < 0.3
        and np.mean(held_out_correct) >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_splits_mixed_text_into_language_spans(identify):
    generator = TextGenerator(12)
    sizes = [("front", 30), ("back", 90), ("east", 1), ("front", 20)]
    parts = [
        (generator.text(size, ALPHABETS[lang]).upper(), lang) for lang, size in sizes
    ]
    (row,) = identify("😀 " + ". ".join(text for text, _ in parts) + "!")
    assert [(row.text[span.start : span.end], span.lang) for span in row.spans] == parts
    assert row.lang_pred == "back" and 0.55 < row.score < 0.7


def test_switch_penalty_prevents_span_for_single_foreign_word(identify):
    text = TextGenerator(13).text(10, ALPHABETS["front"])
    (row,) = identify(f"{text} stoutportsupport {text}")
    assert [span.lang for span in row.spans] == ["front"]


def test_script_takes_precedence_over_ngrams(identify):
    unseen_letters, mixed_scripts, unknown_script = identify(
        "щэюя", "山川abcdef", "γλώσσα"
    )
    assert (unseen_letters.lang_pred, unseen_letters.score) == ("east", 1.0)
    assert [span.lang for span in mixed_scripts.spans] == ["han", "front"]
    assert (
        unknown_script.lang_pred,
        unknown_script.score,
        unknown_script.spans[0].lang,
    ) == ("back", 0.0, "und")


def test_texts_without_letters_are_undetermined(identify):
    rows = identify(
        None, "", " \n", "12 + 3 = 😀", "\N{COMBINING ACUTE ACCENT}", chr(0x10FFFF)
    )
    assert {(row.lang_pred, row.score) for row in rows} == {("und", 0.0)}


def test_long_text_is_not_truncated(identify):
    (row,) = identify("abc " * 40_000 + "stu " * 50_000)
    assert (row.lang_pred, round(row.score, 2), len(row.spans)) == ("back", 0.56, 2)


def test_empty_training_data_and_empty_input(frame, model, identify):
    untrained_model = train_language_model(frame(f"{DOCS_SCHEMA}, lang string", []))
    assert model.languages == sorted(ALPHABETS)
    assert identify("some words", language_model=untrained_model)[0].lang_pred == "und"
    assert identify() == []


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(14)
    scores = -rng.integers(0, 6, size=(3, 10)).astype(np.float32)
    counts = rng.integers(0, 7, size=40)
    words = Ragged(rng.integers(0, 10, size=counts.sum()), counts_to_offsets(counts))
    paths = Ragged(viterbi_decode(scores, words, penalty=3), words.bounds)

    def score_path(path, word_ids):
        return scores[list(path), word_ids].sum() - 3 * np.count_nonzero(np.diff(path))

    for i in np.flatnonzero(counts):
        word_ids = words.row(i)
        best_score = max(
            score_path(path, word_ids)
            for path in product(range(3), repeat=len(word_ids))
        )
        assert score_path(paths.row(i), word_ids) == best_score
