"""Order each key's hits without sorting the entire key in a single task.

Hits are sorted within short time slices. Values that depend on other slices come from a summary
with one row per slice. Time slicing cannot split a large number of identical hits, so duplicates
are aggregated into counts before the shuffle instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import epoch_second
from footfall.operators.sessions import (
    CLIENT,
    SESSION_GAP,
    SLICE,
    assign_session_ids,
    with_slice,
)
from footfall.operators.shuffles import shuffled_once

# Width, in seconds, of the time slices within which each key's hits are sorted.
ORDERING_SLICE_SECONDS = 300

# Maximum number of duplicate hits represented by one shuffled row.
DUPLICATES_PER_CHUNK = 100_000


def _count_duplicate_hits(
    hits: DataFrame, keys: Sequence[str], details: Sequence[str], gap: int
) -> DataFrame:
    """Return each distinct hit with its time slice and its occurrence count (``copies``)."""
    return (
        hits.groupBy(*keys, "epoch_us", *details)
        .agg(F.count("*").alias("copies"))
        .withColumn("epoch_ts", epoch_second("epoch_us"))
        .transform(with_slice, min(gap, ORDERING_SLICE_SECONDS))
    )


def assign_session_positions(
    hits: DataFrame,
    keys: Sequence[str] = CLIENT,
    details: Sequence[str] = (),
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Return each distinct hit with its count (``copies``) and its position in its session.

    Only the key, timestamp and ``details`` columns are retained. ``details`` also breaks timestamp
    ties, nulls first. The session is identified by ``user_session_id`` and ``beg_time``.
    ``hits_before`` counts the session's earlier hits, and ``next_ts`` is the epoch second of its
    next hit, or null if there is none.
    """
    group_cols = [SLICE, *keys]
    hit_counts = shuffled_once(
        _count_duplicate_hits(hits, keys, details, gap), group_cols
    )
    spans = hit_counts.groupBy(*group_cols).agg(
        F.min("epoch_ts").alias("beg_time"),
        F.max("epoch_ts").alias("end_time"),
        F.sum("copies").alias("hits"),
    )
    session_window = Window.partitionBy(*keys, "user_session_id").orderBy(SLICE)
    slice_summary = assign_session_ids(spans, keys, gap).select(
        *group_cols,
        "user_session_id",
        F.min("beg_time").over(session_window).alias("beg_time"),
        (F.sum("hits").over(session_window) - F.col("hits")).alias("in_earlier_slices"),
        F.lead("beg_time").over(session_window).alias("next_slice_ts"),
    )
    slice_window = Window.partitionBy(*group_cols).orderBy("epoch_us", *details)
    window_cols = {
        "so_far": F.sum("copies").over(slice_window),
        "next_ts": F.lead("epoch_ts").over(slice_window),
    }
    return (
        hit_counts.withColumns(window_cols)
        .join(slice_summary.hint("merge"), group_cols)
        .withColumn("hits_before", F.expr("in_earlier_slices + so_far - copies"))
        .withColumn("next_ts", F.coalesce("next_ts", "next_slice_ts"))
        .drop(SLICE, "so_far", "in_earlier_slices", "next_slice_ts")
    )


def with_previous_hit(
    hits: DataFrame,
    keys: Sequence[str] = CLIENT,
    details: Sequence[str] = (),
    gap: int = SESSION_GAP,
    bundle_size: int = DUPLICATES_PER_CHUNK,
) -> DataFrame:
    """Return every hit with its ``user_session_id`` and the ``previous`` hit for its key.

    Retained columns and hit ordering match :func:`assign_session_positions`. ``previous`` is a
    struct of ``epoch_us`` and the ``details`` columns, and is null for a key's first hit.
    Duplicates are split into chunks of at most ``bundle_size`` so that separate tasks can explode
    them back into rows.
    """
    order_cols = ["epoch_us", *details]
    hit_struct = F.struct(*order_cols)
    group_cols = [SLICE, *keys, "bundle"]
    chunks = (
        _count_duplicate_hits(hits, keys, details, gap)
        .withColumn(
            "bundle", F.expr(f"explode(sequence(0L, (copies - 1) div {bundle_size:d}))")
        )
        .withColumn(
            "copies",
            F.expr(f"least(copies - bundle * {bundle_size:d}, {bundle_size:d})"),
        )
        .transform(shuffled_once, group_cols)
    )
    spans = chunks.groupBy(*group_cols).agg(
        F.min("epoch_ts").alias("beg_time"),
        F.max("epoch_ts").alias("end_time"),
        F.max(hit_struct).alias("last_hit"),
    )
    cross_slice_window = Window.partitionBy(*keys, "bundle").orderBy(SLICE)
    slice_summary = assign_session_ids(spans, keys, gap).select(
        *group_cols,
        "user_session_id",
        F.lag("last_hit").over(cross_slice_window).alias("carried"),
    )
    slice_window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    is_first_copy = F.expr("bundle = 0 and copy = 1")
    previous_hit = F.when(is_first_copy, F.coalesce("previous", "carried")).otherwise(
        hit_struct
    )
    return (
        chunks.withColumn("previous", F.lag(hit_struct).over(slice_window))
        .join(slice_summary.hint("merge"), group_cols)
        .withColumn("copy", F.expr("explode(sequence(1L, copies))"))
        .select(
            *keys,
            *order_cols,
            "epoch_ts",
            previous_hit.alias("previous"),
            "user_session_id",
        )
    )


def sessionize(
    hits: DataFrame,
    keys: Sequence[str] = CLIENT,
    details: Sequence[str] = (),
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Extend :func:`with_previous_hit` with the intermediate sessionization columns.

    ``epoch_prev_ts`` is the previous hit's epoch second, or -1 if there is none, and ``diff_ses``
    is ``epoch_ts`` minus that value. ``session`` is 1 for a session's first hit and 0 otherwise.
    """
    previous_ts = epoch_second("previous.epoch_us")
    return (
        with_previous_hit(hits, keys, details, gap)
        .withColumn("epoch_prev_ts", F.coalesce(previous_ts, F.lit(-1)))
        .withColumn("diff_ses", F.col("epoch_ts") - F.col("epoch_prev_ts"))
        .withColumn(
            "session", F.when(F.col("epoch_ts") - previous_ts < gap, 0).otherwise(1)
        )
    )


def with_run_numbers(
    hits: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Number each key's runs of consecutive rows with the same ``value`` (gaps and islands).

    Adds ``run_no`` and ``opens_run``, which flags the first row of each run. ``order`` must start
    with a time column and have no ties. ``value`` must not be null.
    """
    group_cols = [SLICE, *keys]
    slice_window = Window.partitionBy(*group_cols).orderBy(*order)
    sliced_hits = shuffled_once(
        with_slice(hits, ORDERING_SLICE_SECONDS), group_cols
    ).withColumn("_before", F.lag(value).over(slice_window))
    change_count = F.count_if(F.col(value) != F.col("_before"))
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    run_count = F.expr("sum(changes + int(opening is distinct from _carried))").over(
        cross_slice_window
    )
    slice_summary = (
        sliced_hits.groupBy(*group_cols)
        .agg(
            change_count.alias("changes"),
            F.min_by(value, F.struct(*order)).alias("opening"),
            F.max_by(value, F.struct(*order)).alias("closing"),
        )
        .withColumn("_carried", F.lag("closing").over(cross_slice_window))
        .select(
            *group_cols, "_carried", (run_count - F.col("changes")).alias("_first_run")
        )
    )
    return (
        sliced_hits.withColumn("_changes", change_count.over(slice_window))
        .join(slice_summary.hint("merge"), group_cols)
        .select(
            *hits.columns,
            F.expr("_first_run + _changes as run_no"),
            (~F.col(value).eqNullSafe(F.coalesce("_before", "_carried"))).alias(
                "opens_run"
            ),
        )
    )


def pauses(hits: DataFrame, keys: Sequence[str] = CLIENT) -> DataFrame:
    """Return the gaps between each key's consecutive hits as ``pause`` and ``occurrences``.

    Gaps are in whole seconds, and the same ``pause`` may appear in multiple rows. Before the
    shuffle, hits are reduced to the set of active seconds in each slice, whose size is bounded by
    the slice width.
    """
    slices = (
        with_slice(hits, SESSION_GAP)
        .groupBy(SLICE, *keys)
        .agg(
            F.sort_array(F.collect_set("epoch_ts")).alias("seconds"),
            F.count("*").alias("hits"),
        )
        .transform(shuffled_once, [SLICE, *keys])
    )
    # The first second has no predecessor in its slice, so its row counts zero-second gaps instead.
    intra_slice_gaps = slices.selectExpr(
        "*", "posexplode(seconds) as (place, second)"
    ).selectExpr(
        *keys,
        "if(place = 0, 0, second - seconds[place - 1]) as pause",
        "if(place = 0, hits - size(seconds), 1) as occurrences",
    )
    previous_end_ts = F.lag(F.array_max("seconds")).over(
        Window.partitionBy(*keys).orderBy(SLICE)
    )
    cross_slice_gaps = slices.withColumn("beg_time", F.array_min("seconds")).select(
        *keys, F.col("beg_time") - previous_end_ts, F.lit(1)
    )
    return intra_slice_gaps.union(cross_slice_gaps).filter(
        "pause is not null and occurrences > 0"
    )
