"""Predict a session's length and distinct URL count from its early activity."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.times import MINUTE, midnight
from footfall.functions.urls import is_page, url_path
from footfall.models.linear import fit_linear
from footfall.operators.sessions import (
    SESSION,
    SESSION_GAP,
    Measure,
    sessions,
    with_sessions,
)
from footfall.site import HOME_PATH, LOG_CUTOFF, PRODUCT_PATH_PATTERN
from footfall.sources.hits import read_access_hits
from footfall.storage.scratch import materialize

# After this many sessions, a client's historical mean has the same weight as the global mean.
_MIN_HISTORY_SESSIONS = 3


def forecast_session_lengths(
    hits: DataFrame, cutoff: datetime.date, gap: int = SESSION_GAP
) -> DataFrame:
    """Predict, at its first hit, the length of each session that begins on or after ``cutoff``.

    Features come from that hit and from earlier sessions of the same IP address and browser.
    Lengths span many orders of magnitude, so their logarithm is modelled.
    """
    first_hit = Measure.least(F.struct("epoch_us", "url", "ua"))
    sessions_df = sessions(hits, gap=gap, first_hit=first_hit).select(
        "*", "first_hit.*"
    )
    log_length = F.log1p("ses_len")
    client_window = Window.partitionBy("client_ip").orderBy("user_session_id")
    features = {
        **_habit("address", log_length, "client_ip"),
        **_habit("browser", log_length, "client_ip", "ua"),
        "last_length": F.lag(log_length).over(client_window),
        "time_away": F.log1p(F.col("beg_time") - F.lag("end_time").over(client_window)),
        "is_new": F.col("user_session_id") == 1,
        "opens_on_page": is_page("url"),
        "opens_on_home": url_path("url") == HOME_PATH,
        "opens_on_product": url_path("url").rlike(PRODUCT_PATH_PATTERN),
    }
    examples = materialize(
        sessions_df.withColumns(features).select(
            *SESSION, "beg_time", "end_time", "ses_len", *features
        )
    )
    estimate = _fit_estimator(examples, list(features), log_length, cutoff, gap)
    return examples.filter(F.col("beg_time") >= midnight(cutoff)).select(
        *SESSION, "ses_len", F.expm1(estimate).alias("predicted_len")
    )


def predict_session_length(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = LOG_CUTOFF
) -> DataFrame:
    """Return each session's actual length and the length predicted at its start."""
    return forecast_session_lengths(read_access_hits(spark, data_dir), cutoff)


def forecast_url_counts(
    hits: DataFrame,
    cutoff: datetime.date,
    early_seconds: int = MINUTE,
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Predict the distinct URL count of each session that begins on or after ``cutoff``.

    The prediction is made ``early_seconds`` into the session. The model estimates a growth factor
    for the URL count at that point, so the prediction is never below that count.
    """
    log_growth = F.log1p("distinct_urls") - F.log1p("early_urls")
    features = {
        **_habit("address", log_growth, "client_ip"),
        "urls_seen": F.log1p("early_urls"),
        "pages_seen": F.log1p("early_pages"),
        "hits_seen": F.log1p("early_hits"),
        "active_share": F.col("active_until") / early_seconds,
    }
    examples = materialize(
        _early_session_features(hits, early_seconds, gap).withColumns(features)
    )
    estimate = _fit_estimator(examples, list(features), log_growth, cutoff, gap)
    early_urls = F.col("early_urls")
    predicted_urls = early_urls + (early_urls + 1) * F.expm1(estimate)
    return examples.filter(F.col("beg_time") >= midnight(cutoff)).select(
        *SESSION, early_urls, "distinct_urls", predicted_urls.alias("predicted_urls")
    )


def predict_session_urls(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = LOG_CUTOFF
) -> DataFrame:
    """Predict each session's distinct URL count from its first minute."""
    return forecast_url_counts(read_access_hits(spark, data_dir), cutoff)


def _early_session_features(hits: DataFrame, early_seconds: int, gap: int) -> DataFrame:
    """Return each session's distinct URL count and its activity in the first ``early_seconds``."""
    session_cols = [*SESSION, "beg_time", "end_time"]
    offset = F.col("epoch_ts") - F.col("beg_time")
    is_early_url = F.col("url").isNotNull() & (F.col("early_hits") > 0)
    return (
        with_sessions(hits, gap=gap)
        .groupBy(*session_cols, "url")
        .agg(
            F.count_if(offset < early_seconds).alias("early_hits"),
            F.max(F.when(offset < early_seconds, offset)).alias("active_until"),
        )
        .groupBy(*session_cols)
        .agg(
            F.count("url").alias("distinct_urls"),
            F.count_if(is_early_url).alias("early_urls"),
            F.count_if(is_early_url & is_page("url")).alias("early_pages"),
            F.sum("early_hits").alias("early_hits"),
            F.max("active_until").alias("active_until"),
        )
    )


def _habit(prefix: str, metric: Column, *keys: str) -> dict[str, Column]:
    """Return the smoothed mean of ``metric`` over a key's earlier sessions, and its weight."""
    history_window = (
        Window.partitionBy(*keys)
        .orderBy("user_session_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_count = F.count("*").over(history_window)
    return {
        f"{prefix}_habit": F.sum(metric).over(history_window)
        / (history_count + _MIN_HISTORY_SESSIONS),
        f"{prefix}_trust": history_count / (history_count + _MIN_HISTORY_SESSIONS),
    }


def _fit_estimator(
    examples: DataFrame,
    feature_names: list[str],
    target: Column,
    cutoff: datetime.date,
    gap: int,
) -> Column:
    """Fit on sessions known to have ended by the cutoff, and return the estimate clipped at 0."""
    completed_sessions = examples.filter(F.col("end_time") <= midnight(cutoff) - gap)
    model = fit_linear(
        completed_sessions, {name: F.col(name) for name in feature_names}, target
    )
    return F.greatest(model.estimate(), F.lit(0.0))
