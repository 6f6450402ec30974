"""Compute anomaly scores for sessions, to detect kinds of abuse that have no labels.

Each signal of a session is compared with its distribution over all sessions. Its surprisal is the
negative base-2 logarithm of the fraction of sessions in the same or a higher bin, and the score is
the sum of the surprisals (Li et al., "ECOD: unsupervised outlier detection using empirical
cumulative distribution functions", 2022). The method needs no tuning and every score is explainable.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.columns import sum_or_zero
from footfall.functions.times import MINUTE
from footfall.functions.urls import is_page
from footfall.models.behaviour import behaviour_measures
from footfall.operators.sessions import SESSION, SLICE, activity_spans, merge_spans
from footfall.operators.shuffles import shuffled_once, skew_join
from footfall.sources.hits import read_access_hits
from footfall.storage.scratch import materialize

# Signals are binned into log-scale levels. No count exceeds 2 ** 63, so there are at most 1,008.
_LEVELS_PER_DOUBLING = 16

# Added to the denominator of each rate, so that one error in one hit doesn't look like an attack.
_SMOOTHING_PRIOR = 10


def _anomaly_signals() -> dict[str, Column]:
    """Return the non-negative session signals, where higher values are more suspicious."""
    pages, hits = F.col("pages"), F.col("hits")

    def smoothed_percent(measure: str) -> Column:
        return 100 * F.col(measure) / (hits + _SMOOTHING_PRIOR)

    return {
        "pace": pages * MINUTE / (F.col("ses_len") + MINUTE),
        "volume": pages,
        "client_errors": smoothed_percent("client_errors"),
        "server_errors": smoothed_percent("server_errors"),
        "submissions": smoothed_percent("submissions"),
        "obscure_pages": smoothed_percent("obscure_pages"),
        "no_static_files": pages / (F.col("static_files") + 1),
    }


def score_sessions(hits: DataFrame) -> DataFrame:
    """Return each session's anomaly ``score`` in bits and its top contributing signal."""
    measures = behaviour_measures()
    spans = activity_spans(hits, **measures).join(
        _count_single_client_page_hits(hits), [SLICE, "client_ip"], "left"
    )
    totals = [
        sum_or_zero(measure).alias(measure) for measure in [*measures, "obscure_pages"]
    ]
    session_stats = materialize(merge_spans(spans, aggregates=totals))
    session_cols = [*SESSION, "beg_time", "ses_len", "hits"]
    level_cols = [
        F.floor(F.log2(signal + 1) * _LEVELS_PER_DOUBLING).alias(name)
        for name, signal in _anomaly_signals().items()
    ]
    signal_levels = session_stats.select(*session_cols, *level_cols).unpivot(
        session_cols, None, "signal", "level"
    )

    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(signal_window.orderBy(F.desc("level")))
    surprisals = (
        signal_levels.groupBy("signal", "level")
        .count()
        .select(
            "signal",
            "level",
            F.log2(F.sum("count").over(signal_window) / tail_count).alias("surprise"),
        )
    )
    return (
        signal_levels.join(F.broadcast(surprisals), ["signal", "level"])
        .groupBy(*session_cols)
        .agg(
            F.round(F.sum("surprise"), 6).alias("score"),
            F.max(F.struct("surprise", "signal"))["signal"].alias("main_signal"),
        )
    )


def _count_single_client_page_hits(hits: DataFrame) -> DataFrame:
    """Count hits on pages that no other client requested, per client and time slice."""
    page_hits = hits.filter(is_page("url")).withColumn("page", F.xxhash64("url"))
    group_keys = [SLICE, "client_ip", "page"]
    views = shuffled_once(
        activity_spans(page_hits, group_keys[1:]).select(*group_keys, "hits"),
        group_keys,
    )
    client_hash = F.xxhash64("client_ip")
    page_flags = views.groupBy("page").agg(
        (F.min(client_hash) == F.max(client_hash)).alias("is_private")
    )
    return (
        skew_join(views, page_flags.filter("is_private"), ["page"], "left_semi")
        .groupBy(SLICE, "client_ip")
        .agg(F.sum("hits").alias("obscure_pages"))
    )


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session for anomalies in its request rate, errors and requested pages."""
    return score_sessions(read_access_hits(spark, data_dir))
