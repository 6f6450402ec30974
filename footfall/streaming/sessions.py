"""Streaming sessionization: append-only final sessions, and a leaderboard updated by late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.operators.rates import hits_per_second
from footfall.operators.session_updates import SESSION_SCHEMA
from footfall.operators.sessions import CLIENT, SESSION_GAP
from footfall.operators.windows import top_n
from footfall.plans.incremental import SessionTable
from footfall.plans.reports import build_descending_order
from footfall.sources.hits import lines_to_hits
from footfall.storage.scratch import measured
from footfall.storage.tables import BatchTable, KeyedTable
from footfall.streaming.job import END_OF_TIME, FINAL_BATCH, StreamJob, WatermarkedJob

TOTAL_SCHEMA = "client_ip string, total_ses_len bigint, sessions bigint"


class StreamingSessionizer(WatermarkedJob):
    """Sessionize on-time hits and append each session to ``sessions`` once it is final.

    Hits are pre-aggregated per second and merged into sessions within each task before the shuffle,
    so a high-volume client sends a few intervals to the state store instead of every hit.
    """

    event_schema = "client_ip string, epoch_ts bigint, hits bigint"
    settings = {
        "sessions": {
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
            "spark.sql.streaming.noDataMicroBatches.enabled": "true",
        }
    }

    def __init__(self, arrivals: DataFrame, path: str, gap: int = SESSION_GAP):
        super().__init__(arrivals, path)
        self.gap = gap

    def events(self, df: DataFrame) -> DataFrame:
        return hits_per_second(df, CLIENT)

    def writers(self) -> dict[str, DataStreamWriter]:
        # Spark merges adjacent windows. Subtract 1 ms so a pause of exactly `gap` ends the session.
        window = F.session_window("second", f"{self.gap * 1000 - 1} milliseconds")
        writer = (
            self.admitted_events()
            .groupBy("client_ip", window)
            .agg(
                F.min("epoch_ts").alias("beg_time"),
                F.max("epoch_ts").alias("end_time"),
                (F.max("epoch_ts") - F.min("epoch_ts")).alias("ses_len"),
                F.sum("hits").alias("hits"),
            )
            .drop("session_window")
            .writeStream.format("parquet")
        )
        return {
            **super().writers(),
            "sessions": writer.option("path", f"{self.path}/sessions"),
        }

    def publish_rest(self) -> None:
        """Append a far-future sentinel event to advance the watermark past every open session."""
        sentinel_sql = (
            f"SELECT string(NULL) AS client_ip, {END_OF_TIME} AS epoch_ts, 0L AS hits"
        )
        self.admitted.append(FINAL_BATCH, self.spark.sql(sentinel_sql))

    def result(self) -> DataFrame:
        return self.spark.read.schema(SESSION_SCHEMA).parquet(f"{self.path}/sessions")


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the log as it arrives, publishing each session once."""
    return StreamingSessionizer.replay(spark, data_dir)


class Leaderboard(StreamJob):
    """Publish the top ``size`` clients by total session time after each batch, including late hits.

    Totals never decrease, so only the previous leaderboard and the clients updated by the current
    batch need to be ranked.
    """

    def __init__(self, arrivals: DataFrame, path: str, size: int = 10):
        super().__init__(arrivals, path)
        self.size = size
        self.sessions = SessionTable(self.spark, f"{path}/sessions")
        self.totals = KeyedTable(
            self.spark, f"{path}/totals", TOTAL_SCHEMA, keys=["client_ip"]
        )
        self.boards = BatchTable(
            self.spark, f"{path}/boards", f"board_rank int, {TOTAL_SCHEMA}"
        )

    def process(self, arrivals: DataFrame, batch_id: int) -> None:
        """Update the sessions, totals and leaderboard, skipping any step already committed."""
        self.sessions.merge(batch_id, lines_to_hits(arrivals))
        sums = [F.sum(metric).alias(metric) for metric in ("total_ses_len", "sessions")]
        with measured(self.sessions.gains(batch_id)) as deltas:
            existing = self.totals.read(
                lambda df: df.join(deltas, "client_ip", "left_semi")
            )
            self.totals.apply(
                batch_id, deltas.unionByName(existing).groupBy("client_ip").agg(*sums)
            )

        changed = self.totals.changes.read([batch_id]).drop("deleted")
        unchanged = self.boards.read_latest(before=batch_id).join(
            changed, "client_ip", "left_anti"
        )
        candidates = changed.unionByName(unchanged.drop("board_rank"))
        order = build_descending_order("total_ses_len", "client_ip")
        self.boards.append(batch_id, top_n(candidates, order, self.size, "board_rank"))

    def result(self) -> DataFrame:
        return self.boards.read_latest()


def stream_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten clients by total session time, updating as late data arrives."""
    return Leaderboard.replay(spark, data_dir)
