"""Streaming monitoring jobs: traffic per load balancer, request bursts and abandoned carts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.columns import bucket
from footfall.functions.fields import is_server_error
from footfall.functions.sketches import hll_sketch
from footfall.functions.times import MICROS_PER_SECOND, MINUTE
from footfall.functions.urls import url_path, strip_query_string
from footfall.operators.rates import (
    hits_per_second,
    throttle_events,
    with_trailing_rate,
)
from footfall.operators.sessions import CLIENT
from footfall.site import CART_PATH, PURCHASE_PATH
from footfall.sources.hits import events_to_hits
from footfall.storage.tables import KeyedTable
from footfall.streaming.job import BufferedEventJob, WatermarkedJob

WINDOW_SCHEMA = (
    "elb string, window_start bigint, hits bigint, errors bigint, clients bigint"
)


class TrafficWindows(WatermarkedJob):
    """Upsert sliding-window metrics per load balancer into ``windows`` on each micro-batch."""

    length = 15 * MINUTE
    slide = 5 * MINUTE

    event_schema = "elb string, client_ip string, epoch_ts bigint, failed boolean"
    settings = {
        "windows": {
            # Expired windows emit no output, so state eviction can wait for the next data batch.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            # State is only a few dozen windows per load balancer, regardless of traffic volume.
            "spark.sql.shuffle.partitions": "8",
        }
    }

    def __init__(self, arrivals: DataFrame, path: str):
        super().__init__(arrivals, path)
        keys = ["elb", "window_start"]
        self.windows = KeyedTable(self.spark, f"{path}/windows", WINDOW_SCHEMA, keys)

    def events(self, df: DataFrame) -> DataFrame:
        return df.withColumn("failed", is_server_error("elb_status_code"))

    def writers(self) -> dict[str, DataStreamWriter]:
        updates = (
            self.admitted_events()
            .groupBy(
                "elb",
                F.window("second", f"{self.length} seconds", f"{self.slide} seconds"),
            )
            .agg(
                F.count("*").alias("hits"),
                F.count_if("failed").alias("errors"),
                F.hll_sketch_estimate(hll_sketch("client_ip")).alias("clients"),
            )
            .withColumn("window_start", F.unix_seconds("window.start"))
        )
        writer = updates.writeStream.outputMode("update").foreachBatch(self._store)
        return {**super().writers(), "windows": writer}

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the updated windows. A replayed batch must still run to commit its state."""
        if self.windows.holds(batch_id):
            updates.write.format("noop").mode("append").save()
        else:
            self.windows.apply(batch_id, updates)

    def result(self) -> DataFrame:
        return self.windows.read()


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hits, errors and estimated clients per load balancer in sliding 15-minute windows."""
    return TrafficWindows.replay(spark, data_dir)


class BurstAlerts(BufferedEventJob):
    """Alert when a client reaches ``threshold`` hits in ``span`` seconds, once per ``cooldown``."""

    threshold = 20
    span = MINUTE
    cooldown = memory = 15 * MINUTE

    event_schema = "client_ip string, epoch_ts bigint, hits bigint"
    result_schema = "client_ip string, alert_time bigint, hits bigint"

    def events(self, df: DataFrame) -> DataFrame:
        return hits_per_second(df, CLIENT)

    def settle(
        self,
        events: DataFrame,
        prior_results: DataFrame,
        prev_watermark: int,
        watermark: int,
    ) -> DataFrame:
        event_ts = F.col("epoch_ts")
        final_counts = (
            events.filter(
                (event_ts > prev_watermark - self.span) & (event_ts < watermark)
            )
            .groupBy("client_ip", event_ts)
            .agg(F.sum("hits").alias("hits"))
        )
        cooldown_end = (F.max("alert_time") + self.cooldown).alias("rests_until")
        bursts = (
            with_trailing_rate(final_counts, CLIENT, self.span)
            .filter(F.col("rate") >= self.threshold)
            .join(
                prior_results.groupBy("client_ip").agg(cooldown_end),
                "client_ip",
                "left",
            )
            .filter(event_ts >= F.greatest("rests_until", F.lit(prev_watermark)))
        )
        return (
            throttle_events(bursts, CLIENT, self.cooldown)
            .join(bursts, ["client_ip", "epoch_ts"])
            .selectExpr("client_ip", "epoch_ts as alert_time", "rate as hits")
        )


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for request bursts, at most one per client every 15 minutes."""
    return BurstAlerts.replay(spark, data_dir)


class AbandonedCarts(BufferedEventJob):
    """Report cart views with no purchase by the same cookie within the ``patience`` timeout.

    Time is bucketed by the timeout, so each view only needs to be checked against two purchases:
    the last in its own bucket and the first in the next. This avoids a many-to-many join.
    """

    source = "cookie_hits"
    arrival = "received_at"
    patience = memory = 15 * MINUTE

    event_schema = "hit_id bigint, cookie_id bigint, epoch_us bigint, epoch_ts bigint, is_purchase boolean"
    result_schema = "hit_id bigint, cookie_id bigint, cart_time bigint"

    def timed(self, arrivals: DataFrame) -> DataFrame:
        path = url_path(strip_query_string("page_url"))
        views = events_to_hits(arrivals.dropna(subset=["cookie_id"]))
        funnel_views = views.filter(path.isin(CART_PATH, PURCHASE_PATH))
        return funnel_views.withColumn("is_purchase", path == PURCHASE_PATH)

    def events(self, df: DataFrame) -> DataFrame:
        return df.select(*self.admitted.columns).distinct()

    def settle(
        self,
        events: DataFrame,
        prior_results: DataFrame,
        prev_watermark: int,
        watermark: int,
    ) -> DataFrame:
        join_keys = ["cookie_id", "slice"]
        bucketed_df = events.withColumn("slice", bucket("epoch_ts", self.patience))
        purchases = (
            bucketed_df.filter("is_purchase")
            .withColumn("ahead", F.explode(F.lit([0, 1])))
            .withColumn("slice", F.col("slice") - F.col("ahead"))
            .groupBy(*join_keys)
            .agg(
                F.max(F.when(F.col("ahead") == 0, F.col("epoch_us"))).alias(
                    "last_here"
                ),
                F.min(F.when(F.col("ahead") == 1, F.col("epoch_us"))).alias(
                    "first_ahead"
                ),
            )
        )
        view_time_us = F.col("epoch_us")
        is_converted = (F.col("last_here") > view_time_us) | (
            F.col("first_ahead") < view_time_us + self.patience * MICROS_PER_SECOND
        )
        is_due = (F.col("epoch_ts") + self.patience).between(
            prev_watermark, watermark - 1
        )
        return (
            bucketed_df.filter(~F.col("is_purchase") & is_due)
            .join(purchases, join_keys, "left")
            .filter(~F.coalesce(is_converted, F.lit(False)))
            .selectExpr("hit_id", "cookie_id", "epoch_ts as cart_time")
            .distinct()
        )


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cart views with no purchase within 15 minutes, as beacon events arrive."""
    return AbandonedCarts.replay(spark, data_dir)
