"""Sessionize each visitor's hits, starting a new session after ``gap`` or more idle seconds.

A window over all hits of a key would sort a crawler's entire traffic in one task. Instead, time is
bucketed into slices no wider than the gap. Two hits in one slice are less than a gap apart, so they
share a session, and a slice can be pre-aggregated to a *span* (first second, last second, count)
before any shuffle. Only spans are sorted, and with the default gap a key has at most 96 of them per
day, regardless of its hit count.

Key columns must not be null. Session ids are numbered from the start of the input, so adding
earlier hits renumbers them; the stable identifier of a session is its key plus ``beg_time``.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, bucket
from footfall.functions.sketches import hll_sketch
from footfall.operators.shuffles import shuffled_once

# Inactivity timeout in seconds. A gap of exactly this length also ends the session.
SESSION_GAP = 900

CLIENT = ("client_ip",)
SESSION = ("client_ip", "user_session_id")

# Always the first grouping column, because a number sorts much faster than an IP address string.
SLICE = "time_slice"

# A slice with more hits than this is considered skewed, and is salted to join in several tasks.
HITS_PER_LANE = 100_000

# Limit on the most skewed slices to broadcast. No other slice can hold over 0.01% of all hits.
_MAX_CROWDED_SLICES = 10_000


class Measure(NamedTuple):
    """A session metric that can be partially aggregated per slice and then merged."""

    of_hits: Column
    merge: Callable[[str], Column]

    @classmethod
    def least(cls, value: ColumnOrName) -> "Measure":
        return cls(F.min(value), F.min)

    @classmethod
    def greatest(cls, value: ColumnOrName) -> "Measure":
        return cls(F.max(value), F.max)

    @classmethod
    def total(cls, value: ColumnOrName) -> "Measure":
        return cls(F.sum(value), F.sum)

    @classmethod
    def count_if(cls, condition: Column) -> "Measure":
        return cls(F.count_if(condition), F.sum)

    @classmethod
    def approx_distinct(cls, value: ColumnOrName) -> "Measure":
        return cls(
            hll_sketch(value), lambda c: F.hll_sketch_estimate(F.hll_union_agg(c))
        )


def with_slice(hits: DataFrame, width: int) -> DataFrame:
    """Add the index of the ``width``-second time slice that contains each hit."""
    if width < 1:
        raise ValueError(
            f"a gap or slice must be at least one second long, not {width}"
        )
    return hits.withColumn(SLICE, bucket("epoch_ts", width))


def activity_spans(
    hits: DataFrame,
    keys: Sequence[str] = CLIENT,
    width: int = SESSION_GAP,
    **measures: Measure,
) -> DataFrame:
    """Aggregate hits per key and slice into ``beg_time``, ``end_time``, ``hits`` and measures."""
    return (
        with_slice(hits, width)
        .groupBy(SLICE, *keys)
        .agg(
            F.min("epoch_ts").alias("beg_time"),
            F.max("epoch_ts").alias("end_time"),
            F.count("*").alias("hits"),
            *[measure.of_hits.alias(name) for name, measure in measures.items()],
        )
    )


def assign_session_ids(
    spans: DataFrame, keys: Sequence[str] = CLIENT, gap: int = SESSION_GAP
) -> DataFrame:
    """Add ``user_session_id``, from 1 per key, to continuous activity spans, which may overlap."""
    key_window = Window.partitionBy(*keys).orderBy("beg_time")
    active_until = F.max("end_time").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_id = F.expr(f"sum(if(beg_time - _active_until < {gap:d}, 0, 1))").over(
        key_window
    )
    return (
        spans.withColumn("_active_until", active_until)
        .withColumn("user_session_id", session_id)
        .drop("_active_until")
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str] = CLIENT,
    gap: int = SESSION_GAP,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Merge spans that are less than ``gap`` seconds apart into sessions."""
    return (
        assign_session_ids(spans, keys, gap)
        .groupBy(*keys, "user_session_id")
        .agg(
            F.min("beg_time").alias("beg_time"),
            F.max("end_time").alias("end_time"),
            F.expr("max(end_time) - min(beg_time) as ses_len"),
            F.sum("hits").alias("hits"),
            *aggregates,
        )
    )


def sessions(
    hits: DataFrame,
    keys: Sequence[str] = CLIENT,
    gap: int = SESSION_GAP,
    **measures: Measure,
) -> DataFrame:
    """Aggregate hits into one row per session.

    The columns are the keys, ``user_session_id``, ``beg_time`` and ``end_time`` (the first and last
    epoch second), ``ses_len`` (their difference), ``hits`` and one for each measure.
    """
    aggregates = [measure.merge(name).alias(name) for name, measure in measures.items()]
    return merge_spans(
        activity_spans(hits, keys, gap, **measures), keys, gap, aggregates
    )


def with_session_metrics(
    spans: DataFrame,
    keys: Sequence[str] = CLIENT,
    gap: int = SESSION_GAP,
    **measures: Measure,
) -> DataFrame:
    """Return one row per span, with the id, bounds and measures of its whole session."""
    session_window = Window.partitionBy(*keys, "user_session_id")
    metrics = {
        "beg_time": F.min("beg_time"),
        "end_time": F.max("end_time"),
        "hits": F.sum("hits"),
        **{name: measure.merge(name) for name, measure in measures.items()},
    }
    return (
        assign_session_ids(spans, keys, gap)
        .withColumns(
            {name: metric.over(session_window) for name, metric in metrics.items()}
        )
        .withColumn("ses_len", F.expr("end_time - beg_time"))
    )


def build_session_index(
    hits: DataFrame,
    keys: Sequence[str] = CLIENT,
    gap: int = SESSION_GAP,
    **measures: Measure,
) -> DataFrame:
    """Map each key and non-empty ``SLICE`` to its session's row from :func:`sessions`."""
    return with_session_metrics(
        activity_spans(hits, keys, gap, **measures), keys, gap, **measures
    )


def with_sessions(
    hits: DataFrame,
    keys: Sequence[str] = CLIENT,
    gap: int = SESSION_GAP,
    lane_size: int = HITS_PER_LANE,
    keep_lanes: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Enrich each hit with its session's columns from :func:`sessions`.

    Hits are joined to sessions on key and slice, which distributes a hot key across the cluster.
    An outer join is used so that Spark never chooses the hits as the broadcast side.

    A burst of duplicate hits lands in one slice and compresses too well for Spark to detect the
    skew. Skewed slices are therefore salted, and the session row is replicated for each salt value.

    With ``keep_lanes``, each hit also gets its ``SLICE``, its salt (``lane``) and a skew flag
    (``is_crowded``). A window partitioned by slice, keys and ``lane`` then needs no extra shuffle.
    """
    join_keys = [SLICE, *keys]
    spans = shuffled_once(
        activity_spans(hits, keys, gap, **measures), join_keys
    ).withColumn("_lanes", F.expr(f"ceil(hits / {lane_size:d})"))
    skewed_slices = (
        spans.filter("_lanes > 1")
        .orderBy(F.desc("_lanes"), *join_keys)
        .limit(_MAX_CROWDED_SLICES)
    )
    session_index = with_session_metrics(spans, keys, gap, **measures).withColumn(
        "_lane", F.expr("explode(sequence(0L, _lanes - 1))")
    )
    enriched_hits = (
        with_slice(hits, gap)
        .join(
            F.broadcast(skewed_slices.select(*join_keys, "_lanes")), join_keys, "left"
        )
        .withColumn("_lane", F.expr("spark_partition_id() % coalesce(_lanes, 1)"))
        .join(session_index.drop("_lanes"), [*join_keys, "_lane"], "left")
    )
    if keep_lanes:
        salt_cols = {"lane": F.col("_lane"), "is_crowded": F.isnotnull("_lanes")}
        return enriched_hits.withColumns(salt_cols).drop("_lane", "_lanes")
    return enriched_hits.drop(SLICE, "_lane", "_lanes")
