"""Incremental loads and upserts that can be safely restarted after a failure at any point."""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import epoch_second, utc_date
from footfall.operators.session_updates import (
    SESSION_SCHEMA,
    overlaps_span_dates,
    compute_session_changes,
)
from footfall.operators.sessions import activity_spans
from footfall.sources.hits import lines_to_hits, read_access_hits, read_raw_hits
from footfall.sources.log_lines import source_file_name
from footfall.sources.replay import archived_file_name, replay_log_files, delivery_day
from footfall.sources.tables import read_table
from footfall.storage import folders
from footfall.storage.scratch import materialize, measured, make_scratch_path
from footfall.storage.tables import BatchTable, KeyedTable

HIT_SCHEMA = (
    "file_name string, epoch_us bigint, epoch_ts bigint, client_ip string, url string, ua string, "
    "log_date date"
)
PROFILE_SCHEMA = (
    "client_ip string, first_time bigint, hits bigint, active_dates array<date>, "
    "last_hit struct<epoch_us: bigint, ua: string>"
)

# Relative path of a load's file manifest. Readers of the hit table skip names that begin with "_".
_FILE_MANIFEST_PATH = "_loaded/files"


class StagedLoad(NamedTuple):
    """A load that has been written to ``folder`` but not yet committed."""

    folder: str
    file_count: int


class LogLoader:
    """Append hits from the text files in ``inbox`` to a table, loading each file exactly once.

    A load's hits and file manifest are written to one hidden staging directory and committed with
    an atomic rename, so a failure leaves either both or neither visible. Files must be complete
    when they appear in the inbox and must not change afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        path: str,
        file_name: Column | None = None,
        files_per_load: int = 100_000,
    ):
        self.spark = spark
        self.inbox = inbox
        self.file_name = source_file_name() if file_name is None else file_name
        self.files_per_load = files_per_load
        self.hits = BatchTable(spark, path, HIT_SCHEMA, partition_by=["log_date"])

    def run(self) -> int:
        """Load all new files and return the number of files loaded."""
        loaded_count = 0
        for load in self.stage():
            self.hits.commit(self.hits.next_batch(), load.folder)
            loaded_count += load.file_count
        return loaded_count

    def stage(self) -> Iterator[StagedLoad]:
        """Stage new files in batches, partitioning hits by event date, and yield each load.

        The inbox is listed once. The new paths are materialized and fetched a partition at a time.
        """
        listing = self.spark.read.load(
            self.inbox, "binaryFile", recursiveFileLookup=True
        )
        new_files = materialize(
            listing.select("path").join(self.loaded_files(), "path", "left_anti")
        )
        pending_paths = (
            row.path for row in new_files.orderBy("path").toLocalIterator()
        )
        while paths := list(islice(pending_paths, self.files_per_load)):
            lines = self.spark.read.text(list(map(folders.literal, paths)))
            hits = lines_to_hits(
                lines.select("value", self.file_name.alias("file_name"))
            )
            staging_dir = self.hits.stage(
                hits.withColumn("log_date", utc_date("epoch_ts"))
            )
            manifest = new_files.filter(F.col("path").between(paths[0], paths[-1]))
            manifest.write.parquet(f"{staging_dir}/{_FILE_MANIFEST_PATH}")
            yield StagedLoad(staging_dir, len(paths))

    def loaded_files(self) -> DataFrame:
        """Return the ``path`` of every file in a committed load."""
        manifest_paths = [
            f"{self.hits.folder(batch_id)}/{_FILE_MANIFEST_PATH}"
            for batch_id in self.hits.batches()
        ]
        return self.spark.read.schema("path string").parquet(*manifest_paths)


def incremental_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hit table day by day and summarize the loaded hits per file and date.

    To exercise crash recovery, the first load is staged but never committed, so the next run has
    to reload its files. A final run confirms that no files remain.
    """
    inbox = make_scratch_path(spark, "inbox")
    loader = LogLoader(
        spark, inbox, make_scratch_path(spark, "hit-table"), archived_file_name()
    )
    for day, _ in enumerate(
        replay_log_files(read_table(spark, data_dir, "elb_log"), inbox)
    ):
        if day == 0:
            next(loader.stage(), None)
        loader.run()
    loader.run()
    return (
        loader.hits.read()
        .groupBy("file_name", "log_date")
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct("client_ip").alias("clients"),
            F.min("epoch_ts").alias("first_time"),
            F.max("epoch_ts").alias("last_time"),
        )
    )


class SessionTable:
    """A table of client sessions, upserted from batches of hits that may be arbitrarily late."""

    def __init__(self, spark: SparkSession, path: str):
        partition_cols = ["end_date", "begin_date"]
        delta_fields = "gained_seconds bigint, gained_sessions bigint"
        schema = f"{SESSION_SCHEMA}, {delta_fields}, end_date date, begin_date date"
        self.table = KeyedTable(
            spark, path, schema, ["client_ip", "beg_time"], partition_by=partition_cols
        )

    def merge(self, batch_id: int, hits: DataFrame) -> None:
        """Merge a batch of hits, skipping it if already applied. Batch IDs must be increasing."""
        if self.table.holds(batch_id):
            return
        with measured(activity_spans(hits)) as spans:
            date_cols = {
                "begin_date": utc_date("beg_time"),
                "end_date": utc_date("end_time"),
            }
            self.table.apply(
                batch_id,
                compute_session_changes(self.near(spans), spans).withColumns(date_cols),
            )

    def near(self, spans: DataFrame) -> DataFrame:
        """Read sessions for the clients in ``spans``, pruned to partitions on or near their dates.

        Sessions only grow, so if one version of a session matches the filter, later ones do too.
        """
        date_filter = overlaps_span_dates(spans)
        clients = spans.select("client_ip")
        return self.table.read(
            lambda df: df.filter(date_filter).join(clients, "client_ip", "left_semi")
        )

    def read(self) -> DataFrame:
        """Return one row per session."""
        return self.table.read().drop(
            "gained_seconds", "gained_sessions", "begin_date", "end_date"
        )

    def gains(self, batch_id: int) -> DataFrame:
        """Return a merged batch's per-client deltas for ``total_ses_len`` and ``sessions``."""
        changes = self.table.changes.read([batch_id]).filter("not deleted")
        return changes.groupBy("client_ip").agg(
            F.sum("gained_seconds").alias("total_ses_len"),
            F.sum("gained_sessions").alias("sessions"),
        )


class ProfileTable:
    """A table of per-client aggregates that don't depend on the order in which hits arrive."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, PROFILE_SCHEMA, keys=["client_ip"])

    def merge(self, batch_id: int, hits: DataFrame) -> None:
        """Merge a batch of hits, skipping it if already applied. Batch IDs must be increasing."""
        if self.table.holds(batch_id):
            return
        last_hit = F.max(F.struct("epoch_us", "ua")).alias("last_hit")
        updates = hits.groupBy("client_ip").agg(
            F.min("epoch_ts").alias("first_time"),
            F.count("*").alias("hits"),
            F.collect_set(utc_date("epoch_ts")).alias("active_dates"),
            last_hit,
        )
        all_dates = F.array_union("old.active_dates", "new.active_dates")
        with measured(updates):
            existing = self.table.read(
                lambda df: df.join(updates, "client_ip", "left_semi")
            )
            joined = updates.alias("new").join(
                existing.alias("old"), "client_ip", "left"
            )
            merged = joined.select(
                "client_ip",
                F.least("old.first_time", "new.first_time").alias("first_time"),
                (F.coalesce("old.hits", F.lit(0)) + F.col("new.hits")).alias("hits"),
                F.coalesce(all_dates, "new.active_dates").alias("active_dates"),
                F.greatest("old.last_hit", "new.last_hit").alias("last_hit"),
            )
            self.table.apply(batch_id, merged)

    def read(self) -> DataFrame:
        """Return one row per client."""
        return self.table.read().select(
            "client_ip",
            "first_time",
            epoch_second("last_hit.epoch_us").alias("last_time"),
            "hits",
            F.size("active_dates").cast("bigint").alias("active_days"),
            F.col("last_hit.ua").alias("last_ua"),
        )


def _iter_hit_batches(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the access log as batch 0, then one batch of raw log hits per delivery day."""
    yield 0, read_access_hits(spark, data_dir)
    staging_dir = make_scratch_path(spark, "deliveries")
    hits = read_raw_hits(spark, data_dir).select(*columns, delivery_day().alias("day"))
    hits.write.partitionBy("day").parquet(staging_dir)
    reader = spark.read.schema(hits.drop("day").schema)
    for day in folders.numbered(spark, staging_dir, "day"):
        yield day, reader.parquet(f"{staging_dir}/day={day}")


def session_table_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the session table from historical data, then upsert each daily batch."""
    table = SessionTable(spark, output or make_scratch_path(spark, "session-table"))
    for batch_id, hits in _iter_hit_batches(spark, data_dir, ["client_ip", "epoch_ts"]):
        table.merge(batch_id, hits)
    return table.read()


def client_profile_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the client profile table from historical data, then upsert each daily batch."""
    table = ProfileTable(spark, output or make_scratch_path(spark, "client-profiles"))
    columns = ["client_ip", "epoch_us", "epoch_ts", "ua"]
    for batch_id, hits in _iter_hit_batches(spark, data_dir, columns):
        table.merge(batch_id, hits)
    return table.read()
