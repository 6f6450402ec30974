"""Load, error and latency metrics for site operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import round_down, sum_or_zero
from footfall.functions.fields import duration, is_client_error, is_server_error
from footfall.functions.sketches import hll_sketch
from footfall.functions.times import DAY, HOUR, MINUTE, utc_date
from footfall.functions.urls import is_page
from footfall.operators.quantiles import exact_percentiles
from footfall.operators.rates import hits_per_second, open_sessions, with_trailing_rate
from footfall.operators.sessions import (
    CLIENT,
    SESSION,
    SESSION_GAP,
    SLICE,
    Measure,
    build_session_index,
    sessions,
    with_sessions,
    with_slice,
)
from footfall.operators.windows import with_lookback
from footfall.sources.hits import read_access_hits
from footfall.storage.scratch import materialize, make_scratch_path


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open session counts and peak concurrency per minute, for capacity planning."""
    return (
        open_sessions(sessions(read_access_hits(spark, data_dir)), [], MINUTE)
        .withColumnRenamed("period_start", "minute_start")
        .drop("peak_time")
    )


def peak_rates(hits: DataFrame, span: int = MINUTE) -> DataFrame:
    """Return each client's peak hit count in any ``span`` seconds, and when it first occurred."""
    return (
        with_trailing_rate(hits_per_second(hits, CLIENT), CLIENT, span)
        .groupBy("client_ip")
        .agg(
            F.sum("hits").alias("hits"),
            F.max("rate").alias("peak_hits"),
            F.max_by("epoch_ts", F.struct("rate", -F.col("epoch_ts"))).alias(
                "peak_time"
            ),
        )
    )


def client_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's peak 60-second request rate, for bot detection and rate limiting."""
    return peak_rates(read_access_hits(spark, data_dir))


def aggregate_load_per_minute(hits: DataFrame) -> DataFrame:
    """Count ``hits`` and ``clients`` per minute, zero-filling idle minutes on dates with hits."""
    active_minutes_df = materialize(
        hits.groupBy(round_down("epoch_ts", MINUTE).alias("minute_start")).agg(
            F.count("*").alias("hits"), F.count_distinct("client_ip").alias("clients")
        )
    )
    day = F.col("day_start")
    return (
        active_minutes_df.select(round_down("minute_start", DAY).alias("day_start"))
        .distinct()
        .select(
            F.explode(F.sequence(day, day + DAY - MINUTE, F.lit(MINUTE))).alias(
                "minute_start"
            )
        )
        .join(active_minutes_df, "minute_start", "left")
        .fillna(0)
    )


def flag_spikes(load_df: DataFrame, factor: int = 3, min_hits: int = 10) -> DataFrame:
    """Add the preceding hour's mean load as a baseline and flag minutes above ``factor`` times it."""
    lookback_df = with_lookback(
        load_df,
        lambda window: {
            "past_hour": F.sum("hits").over(window.rangeBetween(-HOUR, -1))
        },
        keys=[],
        position="minute_start",
        reach=HOUR,
        block_size=DAY,
    )
    past_hour = F.coalesce("past_hour", F.lit(0))
    hits = F.col("hits")
    minutes_per_hour = HOUR // MINUTE
    return lookback_df.select(
        *load_df.columns,
        (past_hour / minutes_per_hour).alias("baseline"),
        ((hits >= min_hits) & (hits * minutes_per_hour > past_hour * factor)).alias(
            "is_spike"
        ),
    )


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load per minute, flagging spikes relative to the preceding hour."""
    return flag_spikes(aggregate_load_per_minute(read_access_hits(spark, data_dir)))


def aggregate_hourly_backend_health(hits: DataFrame) -> DataFrame:
    """Aggregate hits, server errors, affected sessions and mean/p95 latency by backend and hour."""
    keys = ["backend_ip", "hour_start"]
    is_failed = F.col("failed")
    # Keep the client and time slice only on errors: they are the join keys for the session lookup.
    histogram_df = materialize(
        with_slice(hits, SESSION_GAP)
        .withColumn("hour_start", round_down("epoch_ts", HOUR))
        .withColumn("failed", is_server_error("elb_status_code"))
        .withColumns(
            {name: F.when(is_failed, F.col(name)) for name in (SLICE, "client_ip")}
        )
        .groupBy(
            *keys,
            duration("backend_time").alias("seconds"),
            is_failed,
            SLICE,
            "client_ip",
        )
        .count()
    )
    latency_count = F.when(F.col("seconds").isNotNull(), F.col("count"))
    totals_df = histogram_df.groupBy(*keys).agg(
        F.sum("count").alias("hits"),
        sum_or_zero(F.when(is_failed, F.col("count"))).alias("errors"),
        (F.sum(F.col("seconds") * latency_count) / F.sum(latency_count)).alias(
            "avg_backend_time"
        ),
    )
    affected_sessions_df = (
        histogram_df.filter(is_failed)
        .join(build_session_index(hits), [SLICE, "client_ip"])
        .groupBy(*keys)
        .agg(F.count_distinct(*SESSION).alias("hurt_sessions"))
    )
    return (
        totals_df.join(affected_sessions_df, keys, "left")
        .fillna(0, ["hurt_sessions"])
        .join(
            exact_percentiles(histogram_df, keys, "seconds", {"p95_backend_time": 95}),
            keys,
            "left",
        )
        .select(
            *keys,
            "hits",
            "errors",
            "hurt_sessions",
            "avg_backend_time",
            "p95_backend_time",
        )
    )


def backend_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backend's hourly errors, latency and number of sessions affected by errors."""
    return aggregate_hourly_backend_health(read_access_hits(spark, data_dir))


def compute_exit_rates_by_outcome(
    hits: DataFrame, slow_seconds: float = 1.0
) -> DataFrame:
    """Compute the share of page hits that were their session's last page, by response outcome."""
    page_time_us = F.when(is_page("url"), F.col("epoch_us"))
    outcome = (
        F.when(is_server_error("elb_status_code"), "server_error")
        .when(is_client_error("elb_status_code"), "client_error")
        .when(duration("backend_time") >= slow_seconds, "slow")
        .otherwise("ok")
    )
    return (
        with_sessions(
            hits.withColumn("outcome", outcome),
            last_page=Measure.greatest(page_time_us),
        )
        .filter(is_page("url"))
        .groupBy("outcome")
        .agg(
            F.count("*").alias("page_hits"),
            F.count_if(F.col("epoch_us") == F.col("last_page")).alias("exits"),
        )
        .withColumn("exit_rate", F.col("exits") / F.col("page_hits"))
    )


def session_exit_by_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exit rates after errors, slow responses and normal responses."""
    return compute_exit_rates_by_outcome(read_access_hits(spark, data_dir))


def hourly_summaries(hits: DataFrame, precision: int = 14) -> DataFrame:
    """Return the hit count and HyperLogLog sketches of clients and URLs for each hour."""
    return hits.groupBy(round_down("epoch_ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("hits"),
        hll_sketch("client_ip", precision).alias("clients"),
        hll_sketch("url", precision).alias("urls"),
    )


def roll_up_hourly_summaries(hourly_df: DataFrame) -> DataFrame:
    """Roll up hits and approximate distinct counts by hour, day, trailing week and overall."""

    def roll_up(
        df: DataFrame, grain: str, period_start: Column, *extra_aggs: Column
    ) -> DataFrame:
        return df.groupBy(
            F.lit(grain).alias("grain"), period_start.alias("period_start")
        ).agg(
            F.sum("hits").alias("hits"),
            F.hll_union_agg("clients").alias("clients"),
            F.hll_union_agg("urls").alias("urls"),
            *extra_aggs,
        )

    daily_df = roll_up(hourly_df, "day", round_down("hour_start", DAY))
    day_offsets_df = daily_df.withColumn("place", F.explode(F.lit(list(range(7)))))
    week_start = F.col("period_start") - F.col("place") * DAY
    weekly_df = roll_up(
        day_offsets_df, "week", week_start, F.max("place").alias("last_place")
    )
    return (
        hourly_df.selectExpr(
            "'hour' as grain", "hour_start as period_start", "hits", "clients", "urls"
        )
        .union(daily_df)
        .union(weekly_df.filter(F.col("last_place") == 6).drop("last_place"))
        .union(roll_up(daily_df, "all", F.lit(None).cast("bigint")))
        .withColumns(
            {name: F.hll_sketch_estimate(name) for name in ("clients", "urls")}
        )
    )


def distinct_count_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write hourly summaries and use them to estimate distinct clients and URLs per period."""
    path = output or make_scratch_path(spark, "hourly-summaries")
    hourly_df = hourly_summaries(read_access_hits(spark, data_dir))
    hourly_df.write.parquet(path)
    return roll_up_hourly_summaries(spark.read.schema(hourly_df.schema).parquet(path))


def compute_daily_latency_percentiles(
    hits: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate ``backend_time`` percentiles per load balancer and date.

    The relative rank error is at most ``1 / accuracy``.
    """
    probabilities = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    quantiles = F.percentile_approx("seconds", list(probabilities.values()), accuracy)
    return (
        hits.withColumn("seconds", duration("backend_time"))
        .groupBy("elb", utc_date("epoch_ts").alias("log_date"))
        .agg(
            F.count("seconds").alias("requests"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
        .filter(F.col("requests") > 0)
    )


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily percentiles of backend response time for each load balancer."""
    return compute_daily_latency_percentiles(read_access_hits(spark, data_dir))


def find_heavy_hitters(
    hits: DataFrame,
    dimensions: Sequence[str] = ("client_ip", "url", "ua"),
    min_share: float = 0.005,
) -> DataFrame:
    """Return exact counts of the dimension values that occur in at least ``min_share`` of hits."""
    pairs = [
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("item"))
        for d in dimensions
    ]
    counts_df = (
        hits.select(F.inline(F.array(*pairs)))
        .groupBy("dimension", "item")
        .agg(F.count("*").alias("hits"))
    )
    total_hits = counts_df.agg(F.sum("hits") / len(dimensions)).scalar()
    # Checking for null inside the CASE prevents predicate pushdown below the aggregation, so the
    # total can reuse the same counts.
    return counts_df.filter(
        F.when(F.col("item").isNotNull(), F.col("hits")) / total_hits >= min_share
    )


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients, URLs and user agents that each account for at least 0.5% of traffic."""
    return find_heavy_hitters(read_access_hits(spark, data_dir))
