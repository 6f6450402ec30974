"""Streaming ingestion jobs that parse log lines into hits and deduplicate beacons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import utc_date
from footfall.sources.beacons import first_copies
from footfall.sources.hits import parse_lines_permissive
from footfall.storage.scratch import cached, measured
from footfall.storage.tables import BatchTable
from footfall.streaming.job import StreamJob

HIT_SCHEMA = (
    "file_name string, line_no bigint, log_date date, epoch_ts bigint, client_ip string, "
    "url string, ua string"
)
REJECT_SCHEMA = "file_name string, line_no bigint, value string"
BEACON_SCHEMA = (
    "hit_id bigint, received_time bigint, epoch_ts bigint, cookie_id bigint, account_id bigint, "
    "client_ip string, page_url string"
)


class LogIngest(StreamJob):
    """Parse log lines into ``hits``, partitioned by date. Invalid lines go to ``rejects``."""

    def __init__(self, arrivals: DataFrame, path: str):
        super().__init__(arrivals, path)
        self.hits = BatchTable(
            self.spark, f"{path}/hits", HIT_SCHEMA, partition_by=["log_date"]
        )
        self.rejects = BatchTable(self.spark, f"{path}/rejects", REJECT_SCHEMA)

    def process(self, arrivals: DataFrame, batch_id: int) -> None:
        """Parse a micro-batch once and route each row to ``hits`` or ``rejects``."""
        parsed_df = (
            parse_lines_permissive(arrivals)
            .withColumn("log_date", utc_date("epoch_ts"))
            .withColumn("value", F.when(F.col("epoch_ts").isNull(), F.col("value")))
            .select(*self.hits.columns, "value")
        )
        with cached(parsed_df):
            self.hits.append(batch_id, parsed_df.filter(F.col("epoch_ts").isNotNull()))
            self.rejects.append(batch_id, parsed_df.filter(F.col("epoch_ts").isNull()))

    def result(self) -> DataFrame:
        return self.hits.read()


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log lines into a hits table, quarantining invalid lines."""
    return LogIngest.replay(spark, data_dir)


class BeaconDeduplicator(StreamJob):
    """Deduplicate beacons by ``hit_id``, keeping the first one received.

    Duplicates can arrive arbitrarily late, so a watermark can't safely evict seen IDs from state.
    The output table serves as the state instead: its IDs are scanned and semi-joined with the
    micro-batch. The scan skips files outside the batch's ID range, which helps when IDs increase
    over time.
    """

    source = "cookie_hits"
    arrival = "received_at"

    def __init__(self, arrivals: DataFrame, path: str):
        super().__init__(arrivals, path)
        self.beacons = BatchTable(self.spark, f"{path}/beacons", BEACON_SCHEMA)

    def process(self, arrivals: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch and append the beacons that aren't already stored."""
        epoch_cols = {
            "received_time": F.unix_seconds("received_at"),
            "epoch_ts": F.unix_seconds("ts"),
        }
        with measured(arrivals.select("hit_id")) as incoming_ids:
            min_id, max_id = incoming_ids.agg(F.min("hit_id"), F.max("hit_id")).first()
            stored_df = self.beacons.read().filter(
                F.col("hit_id").between(min_id, max_id)
            )
            seen_df = stored_df.join(incoming_ids, "hit_id", "left_semi")
            new_df = first_copies(arrivals).join(seen_df, "hit_id", "left_anti")
            self.beacons.append(batch_id, new_df.withColumns(epoch_cols))

    def result(self) -> DataFrame:
        return self.beacons.read()


def stream_cookie_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once beacon feed into a table with one row per beacon."""
    return BeaconDeduplicator.replay(spark, data_dir)
