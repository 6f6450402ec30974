"""Learn which pages to prefetch after each page."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import sum_or_zero
from footfall.functions.times import midnight
from footfall.operators.shuffles import skew_join
from footfall.operators.trails import trail_steps
from footfall.operators.windows import top_n_per_key
from footfall.site import LOG_CUTOFF
from footfall.sources.hits import read_access_hits
from footfall.storage.scratch import materialize_with_metric


def predict_next_pages(
    steps: DataFrame, cutoff: datetime.date, n: int = 3, prior_weight: float = 25.0
) -> DataFrame:
    """Return the top ``n`` ``predicted`` next pages per page and the ``correct`` test transitions.

    Sessions that begin before ``cutoff`` train a Markov chain, and the rest form the test set. Each
    page's transition counts are smoothed with ``prior_weight`` pseudo-counts that follow the global
    target distribution, so pages with little or no history fall back to the most common targets.
    """
    is_training = F.col("beg_time") < midnight(cutoff)
    transition_counts, num_training_steps = materialize_with_metric(
        steps.groupBy(
            F.col("url").alias("from_url"), F.col("next_url").alias("to_url")
        ).agg(
            F.count_if(is_training).alias("moves"),
            F.count_if(~is_training).alias("test_moves"),
        ),
        sum_or_zero("moves"),
    )
    train_counts = transition_counts.filter(F.col("moves") > 0).drop("test_moves")
    test_counts = transition_counts.filter("test_moves > 0 and to_url is not null")

    prior = [
        F.struct(F.lit(page), F.lit(prior_weight * inbound_count / num_training_steps))
        for page, inbound_count in _top_target_pages(train_counts, n + 1)
    ]
    prior_targets = F.inline(
        F.array(*prior).cast("array<struct<to_url: string, moves: double>>")
    )
    pseudo_counts = (
        test_counts.select("from_url").distinct().select("from_url", prior_targets)
    )
    weights = (
        train_counts.filter(F.col("to_url").isNotNull())
        .unionByName(pseudo_counts)
        .groupBy("from_url", "to_url")
        .agg(F.sum("moves").alias("weight"))
    )
    rank_order = [F.col("to_url") == F.col("from_url"), F.desc("weight"), "to_url"]
    predictions = (
        top_n_per_key(weights, ["from_url"], rank_order, n, "place")
        .groupBy("from_url")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "to_url")))["to_url"].alias(
                "pages"
            )
        )
    )
    correct_count = F.when(
        F.array_contains("pages", F.col("to_url")), F.col("test_moves")
    )
    return (
        skew_join(test_counts, predictions, ["from_url"])
        .groupBy("from_url", F.coalesce("pages", F.array()).alias("predicted"))
        .agg(
            F.sum("test_moves").alias("test_moves"),
            sum_or_zero(correct_count).alias("correct"),
        )
        .select("from_url", "test_moves", "predicted", "correct")
    )


def _top_target_pages(train_counts: DataFrame, n: int) -> list[tuple[str, int]]:
    """Return the top ``n`` training pages by inbound transition count, which may be zero."""
    inbound_counts = train_counts.filter(F.col("to_url").isNotNull()).select(
        "to_url", "moves"
    )
    return (
        inbound_counts.union(train_counts.select("from_url", F.lit(0)))
        .groupBy("to_url")
        .agg(F.sum("moves").alias("arrivals"))
        .orderBy(F.desc("arrivals"), "to_url")
        .take(n)
    )


def next_page_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = LOG_CUTOFF
) -> DataFrame:
    """Predict three pages to prefetch after each page, and evaluate them on later sessions."""
    return predict_next_pages(trail_steps(read_access_hits(spark, data_dir)), cutoff)
