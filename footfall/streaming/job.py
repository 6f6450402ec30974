"""Base classes for streaming jobs: input stream, checkpointing and lifecycle management."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.sources.hits import (
    LATE_THRESHOLD_SECONDS,
    parse_lines_permissive,
    is_on_time,
)
from footfall.sources.replay import replay_in_arrival_order
from footfall.sources.streams import read_parquet_stream, read_table_stream
from footfall.sources.tables import SCHEMAS, read_table
from footfall.storage import folders
from footfall.storage.scratch import cached, make_scratch_path
from footfall.storage.tables import BatchTable

# Sentinels: a batch ID above any that Spark assigns, and an epoch second after any log timestamp.
FINAL_BATCH, END_OF_TIME = 2**31 - 1, 10**12

# Serialize query starts so that one job's config overrides cannot leak into another.
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that reads from ``arrivals`` and writes under ``path``.

    The stream has the schema of the ``source`` table, and ``arrival`` names its arrival time
    column. All state is stored under ``path``, so a new job with the same stream and path resumes
    where the previous one stopped.
    """

    source = "elb_log"
    arrival = "delivered_at"

    # Spark config overrides, keyed by query name.
    settings: Mapping[str, Mapping[str, str]] = {}

    def __init__(self, arrivals: DataFrame, path: str):
        self.spark = arrivals.sparkSession
        self.arrivals = arrivals
        self.path = path

    @abstractmethod
    def process(self, arrivals: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, even after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the stream writers keyed by checkpoint name, ordered upstream to downstream."""
        return {
            "arrivals": self.arrivals.writeStream.foreachBatch(
                self._process_unless_finished
            )
        }

    def publish_rest(self) -> None:
        """Flush results that were waiting for more input. Must be idempotent."""

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        return [
            self._start(name, writer, trigger)
            for name, writer in self.writers().items()
        ]

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        for name in self.writers():
            self._catch_up_with(name)

    def finish(self) -> None:
        """Process the remaining input and flush pending results. Any later input is an error."""
        input_query, *downstream_queries = self.writers()
        self._catch_up_with(input_query)
        folders.create(self.spark, f"{self.path}/_finished")
        self.publish_rest()
        for name in downstream_queries:
            self._catch_up_with(name)

    def _process_unless_finished(self, arrivals: DataFrame, batch_id: int) -> None:
        if folders.exists(self.spark, f"{self.path}/_finished"):
            raise RuntimeError(
                f"input arrived after the job in {self.path} was finished"
            )
        self.process(arrivals, batch_id)

    def _start(
        self, name: str, writer: DataStreamWriter, trigger: dict
    ) -> StreamingQuery:
        checkpoint_path = f"{self.path}/checkpoints/{name}"
        with _QUERY_START_LOCK, _override_conf(self.spark, self.settings.get(name, {})):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)

    def _catch_up_with(self, name: str) -> None:
        query = self._start(name, self.writers()[name], {"availableNow": True})
        try:
            query.awaitTermination()
        finally:
            query.stop()

    @classmethod
    def replay(
        cls, spark: SparkSession, data_dir: str, num_chunks: int = 3
    ) -> DataFrame:
        """Replay the source table in chunks, restarting the job for each, and return the result."""
        input_dir = make_scratch_path(spark, "inbox")
        path = make_scratch_path(spark, "stream")
        source_df = read_table(spark, data_dir, cls.source)
        job = cls(read_table_stream(spark, input_dir, cls.source), path)
        for has_more in replay_in_arrival_order(
            source_df, cls.arrival, input_dir, num_chunks
        ):
            if has_more:
                job.catch_up()
        job.finish()
        return job.result()


class WatermarkedJob(StreamJob):
    """A job that processes only on-time rows and routes the rest to the ``untimely`` table.

    The *watermark* is the earliest second that can still receive events. It lags the latest event
    by the allowed lateness and never decreases. A row older than the watermark is late regardless
    of its arrival time, e.g. when an old file is moved into the input directory. Each batch is
    split once, so every row is either on time or rejected, never both. On-time rows are converted
    to events and appended to ``admitted``.
    """

    event_schema: str

    # Retention in seconds: how far behind the watermark an event can still affect a result.
    memory = 0

    def __init__(self, arrivals: DataFrame, path: str):
        super().__init__(arrivals, path)
        self.admitted = BatchTable(self.spark, f"{path}/admitted", self.event_schema)
        self.untimely = BatchTable(self.spark, f"{path}/untimely", SCHEMAS[self.source])
        self.ledger = BatchTable(
            self.spark, f"{path}/ledger", "recent bigint, newest_ts bigint"
        )

    def timed(self, arrivals: DataFrame) -> DataFrame:
        """Return the relevant input rows with their source columns and parsed event fields."""
        hits = parse_lines_permissive(arrivals).filter(F.col("epoch_ts").isNotNull())
        return hits.select(
            *arrivals.columns, "epoch_ts", "client_ip", "elb", "elb_status_code"
        )

    @abstractmethod
    def events(self, df: DataFrame) -> DataFrame:
        """Convert on-time rows to events, which must have an ``epoch_ts`` column."""

    def process(self, arrivals: DataFrame, batch_id: int) -> None:
        max_ts_by_batch = self.recent_batches(before=batch_id)
        prev_watermark = compute_watermark(max_ts_by_batch)
        is_admitted = is_on_time(self.arrival) & (F.col("epoch_ts") >= prev_watermark)
        with cached(self.timed(arrivals)) as parsed_df:
            self.untimely.append(batch_id, parsed_df.filter(~is_admitted))
            self.admitted.append(batch_id, self.events(parsed_df.filter(is_admitted)))
        if (
            max_ts := self.admitted.read([batch_id]).agg(F.max("epoch_ts")).first()[0]
        ) is not None:
            max_ts_by_batch[batch_id] = max_ts
        watermark = compute_watermark(max_ts_by_batch)
        self.advance(batch_id, list(max_ts_by_batch), prev_watermark, watermark)

        entries = [
            [b, ts]
            for b, ts in max_ts_by_batch.items()
            if ts + self.memory >= watermark
        ]
        entry = F.explode(F.lit(entries).cast("array<array<bigint>>")).alias("entry")
        df = self.spark.range(1, numPartitions=1).select(entry)
        self.ledger.append(
            batch_id, df.selectExpr("entry[0] as recent", "entry[1] as newest_ts")
        )
        self.ledger.retire(self.ledger.batches(before=batch_id)[:-1])

    def advance(
        self, batch_id: int, batch_ids: list[int], prev_watermark: int, watermark: int
    ) -> None:
        """Handle a watermark update. ``batch_ids`` lists the admitted batches still retained."""

    def recent_batches(self, before: int | None = None) -> dict[int, int]:
        """Return the maximum ``epoch_ts`` of each retained admitted batch, keyed by batch ID."""
        return dict(self.ledger.read_latest(before).collect())

    def admitted_events(self) -> DataFrame:
        """Stream the admitted events, watermarked on ``second``. None is behind the watermark."""
        events = read_parquet_stream(self.spark, self.admitted.path, self.event_schema)
        timestamped_df = events.withColumn("second", F.timestamp_seconds("epoch_ts"))
        return timestamped_df.withWatermark(
            "second", f"{LATE_THRESHOLD_SECONDS} seconds"
        )


def compute_watermark(max_ts_by_batch: dict[int, int]) -> int:
    """Return the earliest second that can still receive events, given each batch's latest event."""
    return (
        max(max_ts_by_batch.values(), default=-END_OF_TIME) - LATE_THRESHOLD_SECONDS + 1
    )


class BufferedEventJob(WatermarkedJob):
    """A job that buffers each event until no on-time event can change its result.

    Spark's keyed state would hold all buffered events for a key in a single task. Here they stay in
    the ``admitted`` table, so they are evaluated by the same parallel operators as in a batch job.
    Each event is written once, and its batch is deleted when no result depends on it any more.
    """

    result_schema: str

    def __init__(self, arrivals: DataFrame, path: str):
        super().__init__(arrivals, path)
        self.published = BatchTable(self.spark, f"{path}/published", self.result_schema)

    @abstractmethod
    def settle(
        self,
        events: DataFrame,
        prior_results: DataFrame,
        prev_watermark: int,
        watermark: int,
    ) -> DataFrame:
        """Return the results finalized between two watermarks, given recent ``prior_results``."""

    def advance(
        self, batch_id: int, batch_ids: list[int], prev_watermark: int, watermark: int
    ) -> None:
        oldest_id = min(batch_ids, default=batch_id)
        self.admitted.retire(self.admitted.batches(before=oldest_id))
        if batch_ids and watermark > prev_watermark:
            prior_df = self.published.read(
                [b for b in self.published.batches(batch_id) if b >= oldest_id]
            )
            final_df = self.settle(
                self.admitted.read(batch_ids), prior_df, prev_watermark, watermark
            )
            self.published.append(batch_id, final_df)

    def publish_rest(self) -> None:
        max_ts_by_batch = self.recent_batches()
        self.advance(
            FINAL_BATCH,
            list(max_ts_by_batch),
            compute_watermark(max_ts_by_batch),
            END_OF_TIME,
        )

    def result(self) -> DataFrame:
        return self.published.read()


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark config. A query keeps the values it was started with."""
    original_conf = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
