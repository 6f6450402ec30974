"""Conversion analyses: checkout funnel, campaign attribution and visits to purchase."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.columns import bucket
from footfall.functions.times import DAY, MICROS_PER_SECOND, epoch_second
from footfall.functions.urls import campaign_of, url_path, strip_query_string
from footfall.operators.sessions import SESSION, Measure, sessions, with_sessions
from footfall.operators.shuffles import skew_join
from footfall.operators.timeline import ORDERING_SLICE_SECONDS
from footfall.operators.windows import with_running_max
from footfall.site import CHECKOUT_PATHS, PURCHASE_PATH
from footfall.sources.beacons import read_beacons
from footfall.sources.hits import events_to_hits, read_access_hits
from footfall.storage.scratch import materialize


def compute_funnel(hits: DataFrame, paths: Sequence[str] = CHECKOUT_PATHS) -> DataFrame:
    """Return each funnel step's session count, conversion rate and average time since entry.

    Sessions must visit ``paths`` in order. A session reaches a step at its earliest matching hit
    strictly after it reached the previous step. Because that is a minimum, each step needs only a
    join and an aggregation, and no session has to be sorted.
    """
    step_hits = materialize(
        with_sessions(hits)
        .select(*SESSION, "epoch_us", url_path("url").alias("path"))
        .filter(F.col("path").isin(*paths))
        .distinct()
    )
    stages = []
    for step_no, path in enumerate(paths, start=1):
        matching_hits = step_hits.filter(F.col("path") == path)
        if stages:
            matching_hits = skew_join(
                matching_hits, stages[-1], SESSION, "inner"
            ).filter("epoch_us > reached")
        else:
            matching_hits = matching_hits.withColumn("entered", F.col("epoch_us"))
        stages.append(
            matching_hits.groupBy(*SESSION).agg(
                F.lit(step_no).alias("stage"),
                F.min("entered").alias("entered"),
                F.min("epoch_us").alias("reached"),
            )
        )

    def summarize_step(step_no: int, path: str) -> Column:
        is_current = F.col("stage") == step_no
        is_previous = F.col("stage") == step_no - 1
        elapsed_seconds = epoch_second("reached") - epoch_second("entered")
        return F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(path).alias("path"),
            F.count_if(is_current).alias("sessions"),
            F.try_divide(F.count_if(is_current), F.count_if(is_previous)).alias(
                "share_of_previous"
            ),
            F.avg(F.when(is_current, elapsed_seconds)).alias("avg_seconds"),
        )

    summaries = F.array(*[summarize_step(*step) for step in enumerate(paths, start=1)])
    return (
        reduce(DataFrame.union, stages)
        .agg(summaries.alias("steps"))
        .select(F.inline("steps"))
    )


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each checkout step in order, to show where buyers drop off."""
    return compute_funnel(read_access_hits(spark, data_dir))


def attribute_purchases(
    beacons: DataFrame, lookback_seconds: int = 7 * DAY, goal_path: str = PURCHASE_PATH
) -> DataFrame:
    """Count touches and conversions per campaign using last-touch attribution.

    Purchases with no touch in the preceding ``lookback_seconds`` are counted under a null campaign.
    """
    events = materialize(
        events_to_hits(beacons.dropna(subset=["cookie_id"]))
        .select(
            "cookie_id",
            "hit_id",
            "epoch_us",
            "epoch_ts",
            campaign_of("page_url").alias("campaign"),
            (url_path(strip_query_string("page_url")) == goal_path).alias("converts"),
        )
        .filter("campaign is not null or converts")
    )
    is_touch = F.col("campaign").isNotNull()
    events_with_last_touch = with_running_max(
        events,
        "touch",
        F.when(is_touch, F.struct("epoch_us", "hit_id", "epoch_ts", "campaign")),
        keys=["cookie_id"],
        order=["epoch_us"],
        block=bucket("epoch_ts", ORDERING_SLICE_SECONDS),
    )
    touch_age_us = F.col("epoch_us") - F.col("touch.epoch_us")
    attributed_touch = F.when(
        touch_age_us <= lookback_seconds * MICROS_PER_SECOND, F.col("touch")
    )
    conversions = events_with_last_touch.filter("converts").select(
        attributed_touch["campaign"].alias("campaign"),
        F.lit(True).alias("converts"),
        (F.col("epoch_ts") - attributed_touch["epoch_ts"]).alias("delay"),
    )
    return (
        conversions.union(
            events.filter(is_touch).select("campaign", F.lit(False), F.lit(None))
        )
        .groupBy("campaign")
        .agg(
            F.count_if(~F.col("converts")).alias("touches"),
            F.count_if("converts").alias("conversions"),
            F.avg("delay").alias("avg_delay"),
        )
    )


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the cookie's last campaign touch in the preceding seven days."""
    return attribute_purchases(read_beacons(spark, data_dir))


def aggregate_visits_before_purchase(
    beacons: DataFrame, goal_path: str = PURCHASE_PATH
) -> DataFrame:
    """Count, per ``visit_no``, the cookies with no prior purchase and those that buy on that visit.

    ``avg_wait`` is the mean time in seconds from a buyer's first hit to their first purchase.
    """
    purchase_ts = F.when(
        url_path(strip_query_string("page_url")) == goal_path, F.col("epoch_ts")
    )
    hits = events_to_hits(beacons.dropna(subset=["cookie_id"]))
    cookie_window = Window.partitionBy("cookie_id").orderBy("user_session_id")
    min_aggs = {"first_purchase": F.min("purchase"), "first_hit": F.min("beg_time")}
    return (
        sessions(hits, ["cookie_id"], purchase=Measure.least(purchase_ts))
        .withColumns({name: agg.over(cookie_window) for name, agg in min_aggs.items()})
        .filter("purchase is not distinct from first_purchase")
        .groupBy(F.col("user_session_id").alias("visit_no"))
        .agg(
            F.count("*").alias("cookies"),
            F.count("purchase").alias("buyers"),
            F.avg(F.col("purchase") - F.col("first_hit")).alias("avg_wait"),
        )
    )


def visits_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first purchases by visit number, to show how long a campaign takes to convert."""
    return aggregate_visits_before_purchase(read_beacons(spark, data_dir))
