"""Log retention: expire old hits and archive one summary row per expired session."""

import datetime
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.columns import bucket
from footfall.functions.times import DAY, midnight
from footfall.functions.urls import request_url
from footfall.operators.sessions import SESSION_GAP, with_sessions
from footfall.site import RETENTION_CUTOFFS
from footfall.sources.hits import read_access_hits
from footfall.sources.tables import SCHEMAS
from footfall.storage import folders
from footfall.storage.scratch import make_scratch_path
from footfall.storage.tables import BatchTable

HIT_SCHEMA = f"{SCHEMAS['access_log']}, epoch_ts bigint, day bigint"
ARCHIVE_SCHEMA = "client_ip string, beg_time bigint, end_time bigint, hits bigint, distinct_urls bigint"

# Subdirectory holding an expiry batch's cutoff and expired sessions. Readers of the hits ignore it.
_EXPIRY_PATH = "_expiry"


class RetainedLog:
    """A ``hits`` table partitioned by day, plus an ``archive`` of sessions whose hits have expired.

    Each expiry is written as a new batch of ``hits``. It contains the pre-cutoff hits of sessions
    that span the cutoff, and supersedes the pre-cutoff partitions of all earlier batches. The
    rename that publishes the batch commits the expiry atomically. The remaining steps are cleanup
    that any later call completes, so a crash at any point never loses or duplicates a session.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.hits = BatchTable(spark, f"{path}/hits", HIT_SCHEMA, partition_by=["day"])
        self.archive = BatchTable(spark, f"{path}/archive", ARCHIVE_SCHEMA)

    def store(self, hits: DataFrame) -> None:
        """Append hits. Only expire complete days: late hits cannot extend an archived session."""
        self.hits.commit(self.hits.next_batch(), self._stage(hits))

    def expire(self, cutoff: datetime.date) -> list[str]:
        """Archive the sessions that ended before ``cutoff``, then run :meth:`tidy_up`.

        Only partitions up to the cutoff are read, and only the retained hits are rewritten.
        """
        cutoff_ts = midnight(cutoff)
        batches = self.hits.batches()
        cutoff_day = cutoff_ts // DAY
        if batches and not any(
            cutoff_day <= applied for applied in self._cutoffs(batches[-1])
        ):
            # Read one session gap past the cutoff to detect sessions that continue beyond it.
            candidates_df = self.stored_hits().filter(
                f"day <= {cutoff_day} and epoch_ts < {cutoff_ts + SESSION_GAP}"
            )
            sessionized_df = with_sessions(candidates_df).filter(
                F.col("day") < cutoff_day
            )
            has_ended = F.col("end_time") < cutoff_ts
            staging_path = self._stage(sessionized_df.filter(~has_ended))
            _summarize_sessions(sessionized_df.filter(has_ended)).write.parquet(
                f"{staging_path}/{_EXPIRY_PATH}/sessions"
            )
            folders.create(
                self.spark, f"{staging_path}/{_EXPIRY_PATH}/cutoff={cutoff_day}"
            )
            self.hits.commit(batches[-1] + 1, staging_path)
        return self.tidy_up()

    def tidy_up(self) -> list[str]:
        """Archive expired sessions, then delete superseded partitions and uncommitted writes.

        Stale directories written by an earlier run are no longer read, but this run does not own
        them and leaves them in place. Their paths are returned for the table owner to remove.
        """
        folders.create(self.spark, self.archive.path)
        for batch, sessions_path in self._waiting_sessions().items():
            self.archive.commit(batch, sessions_path)
        superseded_paths = [
            f"{self.hits.folder(batch)}/day={day}"
            for batch, first_day in self._first_days().items()
            for day in folders.numbered(self.spark, self.hits.folder(batch), "day")
            if day < first_day
        ]
        stale_paths = superseded_paths + self.hits.staged_folders()
        return [
            path
            for path in stale_paths
            if not folders.remove_if_owned(self.spark, path)
        ]

    def stored_hits(self) -> DataFrame:
        """Return the hits that have not expired."""
        first_days = F.create_map(
            *(F.lit(n) for pair in self._first_days().items() for n in pair)
        )
        first_day = first_days.cast("map<bigint, bigint>")[F.col("batch")]
        stored_df = self.hits.read_numbered(self.hits.batches())
        return stored_df.filter(first_day.isNull() | (F.col("day") >= first_day)).drop(
            "batch"
        )

    def sessions(self) -> DataFrame:
        """Return live and archived sessions, numbered across both, with a ``stored_hits`` count."""
        pending_df = self.spark.read.schema(ARCHIVE_SCHEMA).parquet(
            *self._waiting_sessions().values()
        )
        archived_df = (
            self.archive.read().union(pending_df).withColumn("stored_hits", F.lit(0))
        )
        live_df = _summarize_sessions(with_sessions(self.stored_hits())).selectExpr(
            "*", "hits as stored_hits"
        )
        session_id = F.row_number().over(
            Window.partitionBy("client_ip").orderBy("beg_time")
        )
        return live_df.union(archived_df).select(
            "client_ip",
            session_id.cast("bigint").alias("user_session_id"),
            *live_df.columns[1:],
        )

    def _stage(self, hits: DataFrame) -> str:
        dated_df = hits.withColumn("day", bucket("epoch_ts", DAY)).select(
            *self.hits.columns
        )
        return self.hits.stage(dated_df.hint("rebalance", "day"))

    def _cutoffs(self, batch: int) -> list[int]:
        """Return the cutoff day of an expiry batch as a list, or an empty list for other batches."""
        return folders.numbered(
            self.spark, f"{self.hits.folder(batch)}/{_EXPIRY_PATH}", "cutoff"
        )

    def _first_days(self) -> dict[int, int]:
        """Map each batch that precedes an expiry to the first day that is not superseded."""
        first_days, later_cutoffs = {}, []
        for batch in reversed(self.hits.batches()):
            if later_cutoffs:
                first_days[batch] = max(later_cutoffs)
            later_cutoffs += self._cutoffs(batch)
        return first_days

    def _waiting_sessions(self) -> dict[int, str]:
        """Return the paths of expired sessions not yet archived (e.g. after a crash), by batch."""
        paths = {
            n: f"{self.hits.folder(n)}/{_EXPIRY_PATH}/sessions"
            for n in self.hits.batches()
        }
        return {
            batch: path
            for batch, path in paths.items()
            if folders.exists(self.spark, path)
        }


def _summarize_sessions(sessionized_df: DataFrame) -> DataFrame:
    distinct_urls = F.count_distinct(request_url("request")).alias("distinct_urls")
    return sessionized_df.groupBy("client_ip", "beg_time", "end_time", "hits").agg(
        distinct_urls
    )


def log_retention_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[datetime.date] = RETENTION_CUTOFFS,
) -> DataFrame:
    """Store the log and expire old hits, reducing storage without changing any session."""
    log = RetainedLog(spark, output or make_scratch_path(spark, "retained-log"))
    if not log.hits.batches():
        log.store(read_access_hits(spark, data_dir))
    for cutoff in cutoffs:
        if stale_paths := log.expire(cutoff):
            warnings.warn(
                f"remove what an earlier run wrote: {' '.join(stale_paths)}",
                stacklevel=2,
            )
    return log.sessions()
