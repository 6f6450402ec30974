"""Forecast the next minute's load, so that capacity can be added before it is needed."""

import datetime
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from footfall.functions.columns import round_down
from footfall.functions.times import DAY, MINUTE, midnight
from footfall.models.linear import fit_linear
from footfall.operators.windows import with_lookback
from footfall.site import LOG_CUTOFF
from footfall.sources.hits import read_access_hits
from footfall.storage.scratch import materialize

# Window sizes, in minutes, of the trailing load averages used as features.
_LOOKBACK_MINUTES = (1, 2, 3, 5, 15, 60)


def forecast_load(
    hits: DataFrame,
    cutoff: datetime.date,
    training_days: int = 8,
    forecast_days: int = 2,
) -> DataFrame:
    """Return ``actual_rps`` and ``predicted_rps`` per minute for the days starting at ``cutoff``.

    The model is an autoregression with daily seasonality, fitted on the days before the cutoff.
    Each forecast uses only earlier minutes.
    """
    cutoff_ts = midnight(cutoff)
    load_by_minute = materialize(
        _build_lag_features(
            hits, cutoff_ts - training_days * DAY, cutoff_ts + forecast_days * DAY
        )
    )
    minute_start = F.col("minute_start")
    daily_phase = F.pmod(minute_start, DAY) * (2 * math.pi / DAY)
    features = {
        **{f"past_{n}": F.col(f"past_{n}") for n in _LOOKBACK_MINUTES},
        "daily_sine": F.sin(daily_phase),
        "daily_cosine": F.cos(daily_phase),
    }
    model = fit_linear(
        load_by_minute.filter(minute_start < cutoff_ts),
        features,
        F.col("actual_rps"),
        ridge=1e-4,
    )
    return load_by_minute.filter(minute_start >= cutoff_ts).select(
        minute_start,
        "actual_rps",
        F.greatest(model.estimate(), F.lit(0.0)).alias("predicted_rps"),
    )


def _build_lag_features(hits: DataFrame, start_ts: int, end_ts: int) -> DataFrame:
    """Return the load and its trailing averages for every minute in ``[start_ts, end_ts)``."""

    def trailing_averages(window: WindowSpec) -> dict[str, Column]:
        avg_rps = F.avg("actual_rps")
        return {
            f"past_{n}": avg_rps.over(window.rowsBetween(-n, -1))
            for n in _LOOKBACK_MINUTES
        }

    observed_load = hits.groupBy(
        round_down("epoch_ts", MINUTE).alias("minute_start")
    ).agg((F.count("*") / MINUTE).alias("actual_rps"))
    all_minutes = hits.sparkSession.range(start_ts, end_ts, MINUTE).toDF("minute_start")
    return with_lookback(
        all_minutes.join(observed_load, "minute_start", "left").fillna(0.0),
        trailing_averages,
        keys=[],
        position="minute_start",
        reach=max(_LOOKBACK_MINUTES) * MINUTE,
        block_size=DAY,
    )


def predict_next_minute_load(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = LOG_CUTOFF
) -> DataFrame:
    """Return the predicted and actual requests per second for each minute."""
    return forecast_load(read_access_hits(spark, data_dir), cutoff)
