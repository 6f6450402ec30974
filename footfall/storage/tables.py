"""Parquet tables with exactly-once writes, keyed by batch ID.

Each batch is written to a hidden staging directory and then renamed into place. Partial writes
are never visible, and a retried batch is detected by its existing directory. Data is never
overwritten, and a process deletes only batches it wrote. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.storage import folders

_STAGING_PREFIX = "_staged-"


class BatchTable:
    """An append-only table partitioned by ``batch=<id>``, readable by any Parquet reader."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self._stored = StructType.fromDDL(f"{schema}, batch bigint")
        self.columns = self._stored.names[:-1]

    def batches(self, before: int | None = None) -> list[int]:
        """List committed batch IDs in ascending order, optionally only those below ``before``."""
        batch_ids = folders.numbered(self.spark, self.path, "batch")
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return folders.exists(self.spark, self.folder(batch_id))

    def next_batch(self) -> int:
        """Return the latest batch ID plus one, or 0 if there are no batches."""
        return max(self.batches(), default=-1) + 1

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a hidden staging directory and return its path for :meth:`commit`."""
        staging_dir = folders.make_unique_path(self.path, _STAGING_PREFIX)
        df.select(*self.columns).write.partitionBy(*self.partition_by).parquet(
            staging_dir
        )
        return staging_dir

    def commit(self, batch_id: int, staging_dir: str) -> None:
        """Publish a staging directory as the given batch."""
        folders.publish(self.spark, staging_dir, self.folder(batch_id))

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        if not self.holds(batch_id):
            self.commit(batch_id, self.stage(df))

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as the given batch, keeping any previous data in a hidden backup directory.

        The old batch is moved only after the new one is staged, and is restored on failure.
        """
        staging_dir = self.stage(df)
        backup_dir = f"{self.path}/_replaced-{uuid.uuid4().hex}"
        if self.holds(batch_id):
            folders.publish(self.spark, self.folder(batch_id), backup_dir)
        try:
            self.commit(batch_id, staging_dir)
        finally:
            if not self.holds(batch_id) and folders.exists(self.spark, backup_dir):
                folders.publish(self.spark, backup_dir, self.folder(batch_id))

    def retire(self, batch_ids: Iterable[int]) -> list[int]:
        """Delete the given batches if this process owns them, and return the deleted IDs."""
        return [
            batch_id
            for batch_id in batch_ids
            if folders.remove_if_owned(self.spark, self.folder(batch_id))
        ]

    def staged_folders(self) -> list[str]:
        """List the staging directories that have not been committed."""
        return [
            f"{self.path}/{name}"
            for name in folders.names(self.spark, self.path, _STAGING_PREFIX)
        ]

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        reader = self.spark.read.schema(self._stored)
        if batch_ids:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_ids)).select(*self._stored.names)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self.read_numbered(
            self.batches() if batch_ids is None else batch_ids
        ).drop("batch")

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch, for tables where each batch supersedes the previous one."""
        return self.read(self.batches(before)[-1:])

    def folder(self, batch_id: int) -> str:
        """Return the path of the batch's partition directory."""
        return f"{self.path}/batch={batch_id}"


class _Layer(NamedTuple):
    """A snapshot or change batch in ``table``, covering batch IDs ``since`` through ``batch``."""

    table: BatchTable
    since: int
    batch: int


class KeyedTable:
    """A merge-on-read table with one row per key, supporting batched upserts and deletes.

    Each batch writes only its changed rows, which are merged with earlier versions at read time.
    Every ``snapshot_every`` batches, changes are compacted into a snapshot to keep reads cheap.
    Compaction includes an older snapshot or the base layer only if it is no larger than the data
    selected so far, which avoids rewriting a large history for small batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        change_schema = f"{schema}, deleted boolean"
        self.changes = BatchTable(spark, f"{path}/changes", change_schema, partition_by)
        self.snapshots = BatchTable(
            spark, f"{path}/snapshots", change_schema, partition_by
        )

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been applied."""
        return self.changes.holds(batch_id)

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Idempotently upsert ``changes``, one row per key. A true ``deleted`` deletes the key."""
        applied_ids = self.changes.batches()
        if batch_id in applied_ids:
            return
        if applied_ids and batch_id < applied_ids[-1]:
            raise ValueError(
                f"batch {batch_id} is older than batch {applied_ids[-1]}, which is applied"
            )
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", F.lit(False))
        self.changes.append(batch_id, self._in_few_files(changes))
        if (len(applied_ids) + 1) % self.snapshot_every == 0:
            self._take_snapshot()

    def read(
        self, filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current rows, optionally filtered by ``filter_fn``.

        ``filter_fn`` is applied to the stored row versions before any shuffle. If it keeps a
        version, it must also keep all later versions of that key.
        """
        *newer_layers, base_layer = self._layers() or [None]
        base_df = filter_fn(self._versions([base_layer] if base_layer else [])).drop(
            "batch"
        )
        if newer_layers:
            changes_df = filter_fn(self._versions(newer_layers))
            latest_df = (
                self._latest(changes_df)
                if len(newer_layers) > 1
                else changes_df.drop("batch")
            )
            base_df = base_df.join(changes_df, self.keys, "left_anti").unionByName(
                latest_df
            )
        return base_df.filter("not deleted").select(*self.changes.columns[:-1])

    def _layers(self) -> list[_Layer]:
        """Return the snapshots and change batches that cover all applied batches, newest first."""
        layers = []
        snapshot_ids = self.snapshots.batches()
        for batch_id in reversed(self.changes.batches()):
            if layers and batch_id >= layers[-1].since:
                continue
            if batch_id in snapshot_ids:
                marker_dir = f"{self.snapshots.folder(batch_id)}/_holds"
                (first_batch_id,) = folders.numbered(self.spark, marker_dir, "since")
                layers.append(_Layer(self.snapshots, first_batch_id, batch_id))
            else:
                layers.append(_Layer(self.changes, batch_id, batch_id))
        return layers

    def _versions(self, layers: list[_Layer]) -> DataFrame:
        changes_df, snapshots_df = (
            table.read_numbered(
                [layer.batch for layer in layers if layer.table is table]
            )
            for table in (self.changes, self.snapshots)
        )
        return changes_df.union(snapshots_df)

    def _latest(self, versions: DataFrame) -> DataFrame:
        value_cols = [name for name in self.changes.columns if name not in self.keys]
        return versions.groupBy(*self.keys).agg(
            *[F.max_by(name, "batch").alias(name) for name in value_cols]
        )

    def _in_few_files(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` to avoid writing a small file per task in every partition."""
        return df.hint("rebalance", *self.changes.partition_by)

    def _take_snapshot(self) -> None:
        """Delete data superseded by earlier snapshots (now unread); compact the newest layers."""
        layers = self._layers()
        for table in (self.snapshots, self.changes):
            active_ids = {layer.batch for layer in layers if layer.table is table}
            for batch_id in table.retire(set(table.batches()) - active_ids):
                # Leave an empty directory to mark the batch as applied.
                folders.create(self.spark, self.changes.folder(batch_id))

        merged_layers, merged_bytes = [], 0
        for layer in layers:
            layer_bytes = folders.size(self.spark, layer.table.folder(layer.batch))
            is_snapshot_or_base = layer.table is self.snapshots or layer is layers[-1]
            if merged_layers and is_snapshot_or_base and layer_bytes > merged_bytes:
                break
            merged_layers.append(layer)
            merged_bytes += layer_bytes
        snapshot_df = self._latest(self._versions(merged_layers))
        if merged_layers == layers:
            snapshot_df = snapshot_df.filter("not deleted")
        staging_dir = self.snapshots.stage(self._in_few_files(snapshot_df))
        folders.create(
            self.spark, f"{staging_dir}/_holds/since={merged_layers[-1].since}"
        )
        self.snapshots.commit(layers[0].batch, staging_dir)
