"""Engagement metrics (URLs viewed and time spent) per session, client and day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.columns import bucket
from footfall.functions.times import DAY, utc_date
from footfall.functions.urls import is_page
from footfall.operators.bootstrap import bootstrap_ratio_intervals
from footfall.operators.quantiles import exact_percentiles
from footfall.operators.sessions import SESSION, Measure, sessions, with_sessions
from footfall.operators.shuffles import skew_join
from footfall.operators.windows import top_n_per_key, with_running_total
from footfall.plans.reports import (
    URL_COLUMNS,
    aggregate_client_engagement,
    build_descending_order,
    sessionize_with_url_counts,
)
from footfall.sources.beacons import read_beacons
from footfall.sources.hits import read_access_hits
from footfall.storage.scratch import materialize


def session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end and start time, in epoch seconds, of each session in the access log."""
    return sessions(read_access_hits(spark, data_dir)).select(
        *SESSION, "end_time", "beg_time"
    )


def count_session_urls(hits: DataFrame, condition: Column | None = None) -> DataFrame:
    """Count exact ``distinct_urls`` per session, optionally only those matching ``condition``."""
    url = F.col("url") if condition is None else F.when(condition, F.col("url"))
    return (
        with_sessions(hits.withColumn("url", url))
        .groupBy(*SESSION)
        .agg(F.count_distinct("url").alias("distinct_urls"))
    )


def session_urls_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct URL count per session, shuffling sketches instead of URLs."""
    return sessionize_with_url_counts(read_access_hits(spark, data_dir)).select(
        *URL_COLUMNS
    )


def session_urls_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct URL count per session."""
    return count_session_urls(read_access_hits(spark, data_dir))


def session_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct URLs per session, excluding static assets (a weak engagement signal)."""
    return count_session_urls(read_access_hits(spark, data_dir), is_page("url"))


def with_time_rank(clients: DataFrame) -> DataFrame:
    """Add ``time_rank``: 1 plus the number of clients with a larger ``total_ses_len``.

    Ranks distinct totals instead of clients, because the data is heavily skewed to a total of 0.
    """
    cumulative_counts = with_running_total(
        clients.groupBy("total_ses_len").count(),
        "at_least",
        "count",
        keys=[],
        order=[F.desc("total_ses_len")],
        block=-bucket("total_ses_len", 10_000),
    )
    ranks = cumulative_counts.selectExpr(
        "total_ses_len", "at_least - count + 1 as time_rank"
    )
    return skew_join(clients, ranks, ["total_ses_len"]).select(
        *clients.columns, "time_rank"
    )


def client_total_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's total session time and global rank."""
    clients = aggregate_client_engagement(sessions(read_access_hits(spark, data_dir)))
    return with_time_rank(clients.select("client_ip", "sessions", "total_ses_len"))


def summarize_days(hits: DataFrame) -> DataFrame:
    """Aggregate engagement by UTC date.

    A session is counted on its start date, but its time spent is split at midnight.
    """
    # A session has exactly one distinct page if its min and max page hashes are equal.
    page_hash = F.when(is_page("url"), F.xxhash64("url"))
    sessions_df = sessions(
        hits, low_page=Measure.least(page_hash), high_page=Measure.greatest(page_hash)
    )
    day_start = F.col("day") * DAY
    is_start_day = F.col("beg_time") >= day_start
    seconds_in_day = F.least("end_time", day_start + DAY) - F.greatest(
        "beg_time", day_start
    )
    days = F.sequence(bucket("beg_time", DAY), bucket("end_time", DAY))
    return (
        sessions_df.withColumn("day", F.explode(days))
        .groupBy(utc_date(day_start).alias("log_date"))
        .agg(
            F.count_distinct("client_ip").alias("active_clients"),
            F.count_if(is_start_day).alias("sessions"),
            F.count_if(is_start_day & (F.col("user_session_id") == 1)).alias(
                "first_sessions"
            ),
            F.count_if(is_start_day & (F.col("low_page") == F.col("high_page"))).alias(
                "bounces"
            ),
            F.avg(F.when(is_start_day, F.col("ses_len"))).alias("avg_ses_len"),
            F.sum(seconds_in_day).alias("seconds_spent"),
        )
    )


def daily_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of sessions, new and active clients, bounces and time spent."""
    return summarize_days(read_access_hits(spark, data_dir))


def compute_session_length_percentiles(sessions_df: DataFrame) -> DataFrame:
    """Compute exact ``ses_len`` percentiles for first visits, return visits and all visits."""
    visit_kind = F.when(F.col("user_session_id") == 1, "first").otherwise("return")
    histogram = (
        sessions_df.withColumn(
            "visit_kind", F.explode(F.array(visit_kind, F.lit("all")))
        )
        .groupBy("visit_kind", "ses_len")
        .count()
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    return (
        histogram.groupBy("visit_kind")
        .agg(F.sum("count").alias("sessions"), F.max("ses_len").alias("max_ses_len"))
        .join(
            exact_percentiles(histogram, ["visit_kind"], "ses_len", percentiles),
            "visit_kind",
        )
        .select("visit_kind", "sessions", *percentiles, "max_ses_len")
    )


def session_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session length percentiles, since a few very long sessions distort the mean."""
    return compute_session_length_percentiles(
        sessions(read_access_hits(spark, data_dir))
    )


def compute_cohort_retention(beacons: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of cookies grouped by the date first received."""
    active_dates = F.collect_set(utc_date(F.unix_seconds("received_at"))).alias("dates")
    cohort_size = F.max("cookies").over(Window.partitionBy("cohort_date"))
    return (
        beacons.filter(F.col("cookie_id").isNotNull())
        .groupBy("cookie_id")
        .agg(active_dates)
        .select(
            F.array_min("dates").alias("cohort_date"), F.explode("dates").alias("date")
        )
        .groupBy("cohort_date", F.datediff("date", "cohort_date").alias("day_offset"))
        .agg(F.count("*").alias("cookies"))
        .withColumn("retention", F.col("cookies") / cohort_size)
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each day's new browsers that are active on each later day."""
    return compute_cohort_retention(read_beacons(spark, data_dir))


def rank_daily_top_clients(sessions_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` clients by session time per date, with their previous-day rank.

    The previous rank can be outside the top ``n``. It is computed by counting higher-ranked
    clients, which avoids sorting a full day.
    """
    daily_totals = materialize(
        sessions_df.groupBy(utc_date("beg_time").alias("log_date"), "client_ip").agg(
            F.sum("ses_len").alias("total_ses_len")
        )
    )
    order = build_descending_order("total_ses_len", "client_ip")
    top_clients = top_n_per_key(daily_totals, ["log_date"], order, n, "day_rank")
    sort_key = F.struct((-F.col("total_ses_len")).alias("deficit"), "client_ip").alias(
        "standing"
    )
    previous_day = daily_totals.select(
        F.date_add("log_date", 1).alias("log_date"), "client_ip", sort_key
    )
    top_client_keys = previous_day.join(
        top_clients, ["log_date", "client_ip"], "left_semi"
    )
    all_client_keys = previous_day.selectExpr("log_date", "standing as rival")
    previous_ranks = (
        skew_join(all_client_keys, top_client_keys, ["log_date"], "inner")
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy("log_date", "client_ip")
        .agg(F.count("*").alias("previous_rank"))
    )
    return top_clients.join(previous_ranks, ["log_date", "client_ip"], "left").select(
        "log_date",
        F.col("day_rank").cast("bigint"),
        "client_ip",
        "total_ses_len",
        "previous_rank",
    )


def daily_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most engaged clients per day, with their previous-day rank."""
    return rank_daily_top_clients(sessions(read_access_hits(spark, data_dir)))


def bootstrap_mean_length_intervals(
    sessions_df: DataFrame, min_clients: int = 50
) -> DataFrame:
    """Compute the mean session length and its 95% confidence interval per ``log_date``.

    The row with a null ``log_date`` covers all dates. Uses a cluster bootstrap by client, because
    a client's sessions are not independent. With fewer than ``min_clients`` clients the interval
    would be unreliable, so its bounds are null.
    """
    periods = F.explode(F.array(utc_date("beg_time"), F.lit(None)))
    client_totals = (
        sessions_df.withColumn("log_date", periods)
        .groupBy("client_ip", "log_date")
        .agg(F.sum("ses_len").alias("total"), F.count("*").alias("size"))
    )
    has_min_clients = F.col("units") >= min_clients
    return bootstrap_ratio_intervals(client_totals, ["log_date"]).select(
        "log_date",
        F.col("size").alias("sessions"),
        F.col("units").alias("clients"),
        F.col("ratio").alias("avg_ses_len"),
        *[
            F.when(has_min_clients, F.col(bound)).alias(f"ci_{bound}")
            for bound in ("low", "high")
        ],
    )


def session_length_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confidence intervals for the daily mean session length.

    These help distinguish real changes from noise caused by a few heavy clients.
    """
    return bootstrap_mean_length_intervals(sessions(read_access_hits(spark, data_dir)))
