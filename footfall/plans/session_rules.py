"""Evaluate sessionization rules: gap thresholds, the gap distribution and a maximum duration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.columns import bucket
from footfall.operators.rates import hits_per_second, throttle_events
from footfall.operators.sessions import (
    CLIENT,
    SESSION_GAP,
    SLICE,
    activity_spans,
    with_sessions,
    with_slice,
)
from footfall.operators.timeline import pauses
from footfall.sources.hits import read_access_hits
from footfall.storage.scratch import materialize


def sweep_gap_thresholds(
    hits: DataFrame, gaps: Sequence[int] = (60, 300, 600, 900, 1800, 3600)
) -> DataFrame:
    """Compute session counts and lengths for each inactivity threshold in ``gaps``.

    Activity spans built for the smallest gap are valid for every threshold, so the hits are read
    and sorted only once.
    """
    client_window = Window.partitionBy("client_ip").orderBy("beg_time")
    spans_df = activity_spans(hits, width=min(gaps)).withColumns(
        {
            "pause_before": F.col("beg_time") - F.lag("end_time").over(client_window),
            "pause_after": F.lead("beg_time").over(client_window) - F.col("end_time"),
        }
    )
    start_columns, gap_stats = {}, []
    for gap in gaps:
        is_start = F.coalesce(F.col("pause_before") >= gap, F.lit(True))
        is_end = F.coalesce(F.col("pause_after") >= gap, F.lit(True))
        start_columns[f"begin_{gap}"] = F.max(F.when(is_start, F.col("beg_time"))).over(
            client_window
        )
        session_length = F.when(is_end, F.col("end_time") - F.col(f"begin_{gap}"))
        gap_stats.append(
            F.struct(
                F.lit(gap).alias("gap_seconds"),
                F.count_if(is_end).alias("sessions"),
                F.count_if(is_start & is_end & (F.col("hits") == 1)).alias(
                    "single_hit_sessions"
                ),
                F.avg(session_length).alias("avg_ses_len"),
                F.max(session_length).alias("max_ses_len"),
            )
        )
    return (
        spans_df.withColumns(start_columns)
        .agg(F.array(*gap_stats).alias("all"))
        .select(F.inline("all"))
    )


def gap_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts and lengths across inactivity thresholds."""
    return sweep_gap_thresholds(read_access_hits(spark, data_dir))


def compute_gap_histogram(hits: DataFrame) -> DataFrame:
    """Count the gaps between each client's hits in power-of-two buckets (at most 64 rows)."""
    gap_from = F.expr("if(pause = 0, 0L, shiftleft(1L, length(bin(pause)) - 1))").alias(
        "gap_from"
    )
    running_window = Window.orderBy("gap_from")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("gaps").over(running_window) / F.sum("gaps").over(
        total_window
    )
    return (
        pauses(hits)
        .groupBy(gap_from)
        .agg(
            F.sum("occurrences").alias("gaps"),
            F.count_distinct("client_ip").alias("clients"),
        )
        .withColumn("cumulative_share", cumulative_share)
    )


def hit_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of gaps between hits. Its trough suggests a session timeout."""
    return compute_gap_histogram(read_access_hits(spark, data_dir))


def cap_sessions(
    hits: DataFrame, max_duration: int = 1800, gap: int = SESSION_GAP
) -> DataFrame:
    """Sessionize hits, also splitting at the first hit ``max_duration`` seconds or more in.

    ``cause`` records why each session started: ``first``, ``pause`` or ``limit``. Only sessions
    that reach the maximum duration are scanned for split points. A time slice contains at most
    one split point, which divides it into two spans.
    """
    slice_width = min(gap, max_duration)
    per_second_df = materialize(hits_per_second(hits, CLIENT))
    long_sessions_df = with_sessions(per_second_df.drop("hits"), gap=gap).filter(
        F.col("ses_len") >= max_duration
    )
    split_points_df = throttle_events(
        long_sessions_df, ["client_ip", "beg_time"], max_duration
    ).select(
        "client_ip",
        bucket("epoch_ts", slice_width).alias(SLICE),
        F.col("epoch_ts").alias("cut"),
    )
    is_after_split = F.coalesce(F.col("epoch_ts") >= F.col("cut"), F.lit(False)).alias(
        "after_cut"
    )
    client_window = Window.partitionBy("client_ip").orderBy("beg_time")
    idle_seconds = F.col("beg_time") - F.lag("end_time").over(client_window)
    cause = (
        F.when(F.col("pause").isNull(), "first")
        .when(F.col("pause") >= gap, "pause")
        .when(F.col("after_cut"), "limit")
    )
    return (
        with_slice(per_second_df, slice_width)
        .join(split_points_df, ["client_ip", SLICE], "left")
        .groupBy("client_ip", SLICE, is_after_split)
        .agg(
            F.min("epoch_ts").alias("beg_time"),
            F.max("epoch_ts").alias("end_time"),
            F.sum("hits").alias("hits"),
        )
        .withColumn("pause", idle_seconds)
        .withColumn("cause", cause)
        .withColumn("user_session_id", F.count("cause").over(client_window))
        .groupBy("client_ip", "user_session_id")
        .agg(
            F.min("beg_time").alias("beg_time"),
            F.max("end_time").alias("end_time"),
            (F.max("end_time") - F.min("beg_time")).alias("ses_len"),
            F.sum("hits").alias("hits"),
            F.max("cause").alias("cause"),
        )
    )


def capped_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap sessions at under 30 minutes, so pollers and gateways don't create unbounded ones."""
    return cap_sessions(read_access_hits(spark, data_dir))
