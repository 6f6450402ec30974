"""Incrementally update stored sessions with new hits, without reprocessing earlier hits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import bucket
from footfall.functions.times import DAY
from footfall.operators.sessions import (
    CLIENT,
    SESSION_GAP,
    Measure,
    with_session_metrics,
)

SESSION_SCHEMA = (
    "client_ip string, beg_time bigint, end_time bigint, ses_len bigint, hits bigint"
)


def compute_session_changes(
    stored: DataFrame,
    spans: DataFrame,
    keys: Sequence[str] = CLIENT,
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Compute the upserts and deletes that new activity ``spans`` make to ``stored`` sessions.

    Changes are identified by key and ``beg_time``. New hits may start a session, extend one at
    either end or merge several. Each resulting session yields a row with the deltas for its key,
    ``gained_seconds`` and ``gained_sessions``. Each stored session whose ``beg_time`` no longer
    starts a session yields a row marked as ``deleted``.

    ``spans`` is read several times, so it should be cached.
    """
    columns = [*keys, "beg_time", "end_time", "hits"]
    matching_sessions = stored.join(spans, list(keys), "left_semi")
    combined_spans = (
        spans.selectExpr(*columns, "true as is_new")
        .union(matching_sessions.selectExpr(*columns, "false"))
        .selectExpr(
            "*",
            "beg_time as own_beg_time",
            "is_new as touched",
            "if(is_new, 0, end_time - beg_time) as old_seconds",
            "if(is_new, 0, 1) as old_sessions",
        )
    )
    measures = {name: Measure.total(name) for name in ("old_seconds", "old_sessions")}
    session_window = Window.partitionBy(*keys, "user_session_id").orderBy(
        "own_beg_time", "is_new"
    )
    return (
        with_session_metrics(
            combined_spans, keys, gap, touched=Measure.greatest("touched"), **measures
        )
        .withColumn("deleted", F.row_number().over(session_window) > 1)
        .filter("touched and not (deleted and is_new)")
        .selectExpr(
            *keys,
            "own_beg_time as beg_time",
            "end_time",
            "ses_len",
            "hits",
            "ses_len - old_seconds as gained_seconds",
            "1 - old_sessions as gained_sessions",
            "deleted",
        )
    )


def overlaps_span_dates(spans: DataFrame, gap: int = SESSION_GAP) -> Column:
    """Build a predicate: ``begin_date`` to ``end_date`` covers a date within ``gap`` of a span.

    This enables partition pruning on a table partitioned by the two dates, however many outlier
    dates the spans have. Only distinct dates are collected to the driver, so the list stays small.
    """
    day_range = F.sequence(
        bucket(F.col("beg_time") - gap, DAY), bucket(F.col("end_time") + gap, DAY)
    )
    days = [day for (day,) in spans.select(F.explode(day_range)).distinct().collect()]
    first_day = F.unix_date("begin_date")
    last_day = F.unix_date("end_date")
    return F.exists(
        F.from_json(F.lit(str(days)), "array<int>"),
        lambda day: day.between(first_day, last_day),
    )
