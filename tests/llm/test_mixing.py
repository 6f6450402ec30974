"""Test mixing plans and the resampling of sources to their target sizes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.llm import mixing
from tests.compare import collect_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, split_words

SOURCE_SCHEMA = "source string, source_size bigint, weight double"


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(frame):
    """Of 1000, "a" is allocated 500 and capped; "b" then rises from 200 to 388 and is capped."""
    rows = [
        ("a", 10, 5.0),
        ("b", 100, 2.0),
        ("c", 490, 1.0),
        (None, 400, 2.0),
        ("d", 0, 9.0),
        ("e", 0, None),
    ]
    plan = {
        row.source: (row.target, row.rate)
        for row in mixing.build_mixing_plan(frame(SOURCE_SCHEMA, rows)).collect()
    }
    assert [plan[source] for source in "abde"] == [(30, 3), (300, 3), (0, 0), (0, 0)]
    assert (plan["c"][0], plan[None][0]) == pytest.approx((670 / 3, 2 * 670 / 3))


def test_rates_are_capped_when_budget_exceeds_source_capacity(frame):
    plan = mixing.build_mixing_plan(
        frame(SOURCE_SCHEMA, [("a", 10, 1.0), ("b", 30, 1.0)]), share=5, max_rate=2
    )
    assert collect_rows(plan, "rate") == {(2.0,): 2}


def test_weights_are_assigned_round_robin_in_code_point_order(frame):
    names = ["", "B", "a", "a10", "a2", "\uffff", "😀", None]
    sources = frame(
        "source string, source_size bigint", [(name, 1) for name in reversed(names)]
    )
    weighted_df = mixing.with_cyclic_weights(sources, [5, 2, 1])
    assert collect_rows(weighted_df, "source", "weight") == Counter(
        zip(names, [5, 2, 1] * 3)
    )


def test_resampling_meets_targets_regardless_of_partitioning(spark, frame):
    docs = spark.range(30_000).selectExpr(
        "id as doc_id", "if(id % 6 = 0, null, 'hot') as source", "'x' as copies"
    )
    plan = mixing.build_mixing_plan(
        frame(SOURCE_SCHEMA, [("hot", 25_000, 3.0), (None, 5_000, 2.0)])
    )
    resampled = collect_rows(mixing.resample_documents(docs, plan))
    assert (
        resampled
        == collect_rows(mixing.resample_documents(docs.repartition(7), plan))
        != collect_rows(mixing.resample_documents(docs, plan, seed=1))
    )
    assert {
        (source, conflicting_value, n)
        for (_, source, conflicting_value), n in resampled.items()
    } == {
        ("hot", "x", 1),
        (None, "x", 2),
        (None, "x", 3),
    }
    source_counts = Counter(source for _, source, _ in resampled.elements())
    assert (source_counts["hot"], source_counts[None]) == pytest.approx(
        (18_000, 12_000), rel=0.02
    )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS * 2, [None], []])
def test_single_source_of_edge_case_rows_is_sampled_once(frame, texts):
    docs = frame(
        "doc_id bigint, text string, source string",
        [(None, text, None) for text in texts],
    )
    sizes = mixing.compute_source_sizes(docs, mixing.word_count("text"))
    total_words = sum(len(split_words(text)) for text in texts)
    assert collect_rows(sizes) == ({(None, total_words): 1} if texts else {})
    resampled_df = mixing.resample_documents(
        docs, mixing.build_mixing_plan(sizes.withColumn("weight", F.lit(1)))
    )
    assert collect_rows(resampled_df) == (collect_rows(docs) if total_words else {})
