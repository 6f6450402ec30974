"""Test each corpus pipeline stage, including with edge-case rows and conflicting column names."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.llm.tables import read_table
from footfall.storage.scratch import materialize
from tests.llm.test_jaccard import compute_expected_rows
from tests.queries import run_concurrently

CONFLICTING_COLUMNS = [
    "score",
    "row",
    "copies",
    "n_pseudonyms",
    "component_id",
    "rate",
    "a.b c",
]


@pytest.fixture(scope="module")
def outcomes(spark, small_data, odd_corpus, empty_corpus):
    def run_stages(data_dir, extra_columns=()):
        docs = read_table(spark, data_dir, "documents").select(
            "*", *(F.lit("x").alias(name) for name in extra_columns)
        )
        results = [docs]
        for _, stage in corpus_pipeline.STAGES:
            results.append(materialize(stage(spark, results[-1], data_dir)))
        assert all(result.dtypes == docs.dtypes for result in results[:-1])
        return [result.collect() for result in results]

    cases = {
        "sample": lambda: run_stages(small_data),
        "odd": lambda: run_stages(odd_corpus, CONFLICTING_COLUMNS),
        "whole": lambda: corpus_pipeline.run(spark, small_data).collect(),
        "empty": lambda: corpus_pipeline.run(spark, empty_corpus).collect(),
    }
    yield from run_concurrently(lambda case: case(), cases)


@pytest.mark.parametrize("case", ["sample", "odd"])
def test_each_stage_transforms_previous_stage_output(outcomes, case):
    _, filtered, deduplicated, pseudonymized, mixed, pieces = outcomes[case].result()
    assert all(any(map(str.isalpha, row.text)) for row in filtered)
    canonical_ids = {
        component for _, _, component, _ in compute_expected_rows(filtered, 5, 0.8)
    }
    assert (
        sorted(deduplicated)
        == sorted(row for row in filtered if row.doc_id in canonical_ids)
        != sorted(filtered)
    )

    assert sorted(row.doc_id for row in pseudonymized) == sorted(canonical_ids)
    changed = set(pseudonymized) - set(deduplicated)
    assert changed and all(row.n_chars == len(row.text) for row in changed)

    assert set(mixed) <= set(pseudonymized) and 1 < max(Counter(mixed).values()) <= 3
    assert Counter(p.doc_id for p in pieces if p.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_clean_documents_pass_the_language_filter(outcomes):
    docs, filtered, *_ = outcomes["sample"].result()
    assert {row for row in docs if row.n_chars > 20} <= set(filtered) <= set(docs)


def test_end_to_end_run_matches_stage_by_stage_run(outcomes):
    assert sorted(outcomes["whole"].result()) == sorted(outcomes["sample"].result()[-1])
    assert outcomes["empty"].result() == []


def test_language_filter_keeps_texts_with_words_when_labels_are_null(spark, frame):
    docs = frame(
        "doc_id bigint, text string, lang string", [(1, "word", None), (2, "42", None)]
    )
    assert corpus_pipeline.keep_known_languages(spark, docs, "").collect() == [
        (1, "word", None)
    ]


def test_rerun_resumes_after_last_completed_stage(
    spark, small_data, tmp_path, monkeypatch
):
    def keep_first_ten(spark, docs, sf_dir):
        return docs.filter("doc_id < 10")

    def failing_stage(spark, docs, sf_dir):
        return docs.filter("raise_error('made-up failure') is null")

    def run_pipeline(*stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", list(zip("ab", stages)))
        return corpus_pipeline.run(spark, small_data, str(tmp_path))

    with pytest.raises(Exception, match="made-up failure"):
        run_pipeline(keep_first_ten, failing_stage)
    assert run_pipeline(failing_stage, keep_first_ten).count() == 10
