"""Tests for the toxicity classifier on held-out documents. The insults are synthetic test data."""

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.tables import read_table
from footfall.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.made_up import DOCS_SCHEMA, EDGE_CASE_TEXTS, TextGenerator

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blunderwhelp", "snollygoster"]


@pytest.fixture(scope="module")
def model(frame):
    generator = TextGenerator(17)
    docs = []
    labels = []
    for doc_id in range(400):
        is_toxic = doc_id % 5 == 0
        docs.append(
            (
                doc_id,
                " ".join(generator.words(40) + [generator.choice(INSULTS)] * is_toxic),
            )
        )
        labels.append((doc_id, int(is_toxic)))
    docs += [docs[0], (None, "no id"), (401, None), (402, "")]
    labels += [(0, 0), (None, 1), (401, 0), (402, 0), (403, 1), (1, None), (2, 7)]
    return train_toxicity_model(
        frame(DOCS_SCHEMA, docs), frame(LABEL_SCHEMA, labels), examples_per_class=200
    )


def scores(frame, model, texts):
    docs_df = frame(
        f"{DOCS_SCHEMA}, score string", [(*row, "clash") for row in enumerate(texts)]
    )
    return [row.score for row in sorted(score_toxicity(docs_df, model).collect())]


def test_detects_unseen_misspellings(frame, model):
    text = TextGenerator(18).text(30)
    suffixes = ["", "BLUNDERWHELP", "blunderwh3lp", "snolygosters", "blunder-whelp"]
    clean_score, *toxic_scores = scores(
        frame, model, [f"{text} {suffix}" for suffix in suffixes]
    )
    assert clean_score < 0.5 < min(toxic_scores)


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(frame, model):
    clean_text = TextGenerator(19).text(100_000)
    *clean_scores, toxic_score = scores(
        frame,
        model,
        [*EDGE_CASE_TEXTS, clean_text, clean_text + " snollygoster" * 3000],
    )
    assert clean_scores[0] == clean_scores[1] and all(
        0 <= score < 0.5 for score in clean_scores
    )
    assert 0.5 < toxic_score <= 1
    assert scores(frame, model, []) == []


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_model_trained_without_toxic_examples_predicts_non_toxic(frame, labels):
    model = train_toxicity_model(
        frame(DOCS_SCHEMA, [(1, "some words")]), frame(LABEL_SCHEMA, labels)
    )
    (score,) = set(scores(frame, model, ["some words", INSULTS[0], None]))
    assert score < 0.5


def test_precision_and_recall_on_held_out_documents(spark, large_data):
    held_out_df = queries.toxicity_scores(spark, large_data).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, large_data, "labels"), "doc_id")
    y_pred, y_true = np.array(
        labelled_df.select("predicted", "toxic").collect(), bool
    ).T
    assert y_true[y_pred].mean() >= 0.9 and y_pred[y_true].mean() >= 0.85
