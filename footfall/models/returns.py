"""Predict the probability that each known client returns soon."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import round_down, sum_or_zero
from footfall.functions.times import DAY, HOUR, midnight
from footfall.models.linear import fit_logistic
from footfall.operators.sessions import activity_spans, assign_session_ids
from footfall.site import LOG_CUTOFF
from footfall.sources.hits import read_access_hits
from footfall.storage.scratch import materialize


def predict_return_probability(
    hits: DataFrame,
    cutoff: datetime.date,
    horizon_days: int = 2,
    training_snapshots: int = 3,
) -> DataFrame:
    """Score each client seen before ``cutoff`` on returning within the horizon, with the outcome.

    The model is trained on ``training_snapshots`` daily snapshots taken at earlier midnights, far
    enough back that their labels were known at the cutoff.
    """
    cutoff_ts = midnight(cutoff)
    horizon = horizon_days * DAY
    snapshot_times = [
        cutoff_ts,
        *(
            cutoff_ts - horizon - days_back * DAY
            for days_back in range(training_snapshots)
        ),
    ]
    snapshots = materialize(_build_client_snapshots(hits, snapshot_times, horizon))
    as_of = F.col("as_of")
    features = {
        "sessions": F.log("sessions"),
        "hits": F.log("hits"),
        "active_days": F.log("active_days"),
        "recent_hits": F.log1p("recent_hits"),
        "hours_away": F.log1p((as_of - F.col("last_time")) / HOUR),
        "hours_known": F.log1p((as_of - F.col("first_time")) / HOUR),
    }
    model = fit_logistic(
        snapshots.filter(as_of < cutoff_ts), features, F.col("returned")
    )
    return snapshots.filter(as_of == cutoff_ts).select(
        "client_ip", "returned", model.chance().alias("score")
    )


def _build_client_snapshots(
    hits: DataFrame, snapshot_times: list[int], horizon: int
) -> DataFrame:
    """Build point-in-time features and a ``returned`` label per client and midnight (``as_of``)."""
    day, as_of = F.col("day_start"), F.col("as_of")
    daily_activity = (
        assign_session_ids(activity_spans(hits))
        .groupBy("client_ip", round_down("beg_time", DAY).alias("day_start"))
        .agg(
            F.max("user_session_id").alias("sessions_so_far"),
            F.sum("hits").alias("hits"),
            F.min("beg_time").alias("first_time"),
            F.max("end_time").alias("last_time"),
        )
    )
    is_past = day < as_of
    is_recent = is_past & (day >= as_of - horizon)
    return (
        daily_activity.withColumn(
            "as_of", F.explode(F.lit(snapshot_times).cast("array<bigint>"))
        )
        .filter(day < as_of + horizon)
        .groupBy("client_ip", as_of)
        .agg(
            F.max(F.when(is_past, F.col("sessions_so_far"))).alias("sessions"),
            F.sum(F.when(is_past, F.col("hits"))).alias("hits"),
            F.count_if(is_past).alias("active_days"),
            sum_or_zero(F.when(is_recent, F.col("hits"))).alias("recent_hits"),
            F.min("first_time").alias("first_time"),
            F.max(F.when(is_past, F.col("last_time"))).alias("last_time"),
            F.bool_or(~is_past).alias("returned"),
        )
        .filter(F.col("active_days") > 0)
    )


def predict_client_return(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = LOG_CUTOFF
) -> DataFrame:
    """Predict each known client's probability of returning within two days, with the outcome."""
    return predict_return_probability(read_access_hits(spark, data_dir), cutoff)
