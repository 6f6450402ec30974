"""Build navigation paths (trails): the ordered sequence of pages viewed in each session.

Static files are excluded, timestamp ties are broken by URL, and consecutive views of the same page
(reloads) collapse into one step. Steps are computed within short time slices and combined using a
summary with one row per slice, so a very long session is never processed by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import MICROS_PER_SECOND, epoch_second
from footfall.functions.urls import is_page
from footfall.operators.sessions import (
    CLIENT,
    SESSION_GAP,
    SLICE,
    with_session_metrics,
    with_slice,
)
from footfall.operators.shuffles import shuffled_once
from footfall.operators.timeline import ORDERING_SLICE_SECONDS


def trail_steps(
    hits: DataFrame, keys: Sequence[str] = CLIENT, gap: int = SESSION_GAP
) -> DataFrame:
    """Return one row per step in each session's navigation path.

    Each step has a 1-based ``step_no``, a ``url`` and a start time (``epoch_ts``), as well as
    ``next_url`` and ``next_ts``, which are null for the last step. The session is described by the
    keys, ``user_session_id``, ``beg_time`` and ``ses_len``, all computed over both page and
    non-page hits.
    """
    group_cols = [SLICE, *keys]
    slice_window = Window.partitionBy(*group_cols).orderBy("is_page", "epoch_us", "url")
    views = (
        _deduplicate_page_views(hits, keys, min(gap, ORDERING_SLICE_SECONDS))
        .withColumn("came_from", F.lag("url").over(slice_window))
        .withColumn("is_step", F.expr("url is distinct from came_from"))
    )
    window_cols = {
        "local_no": F.row_number().over(slice_window),
        "next_url": F.lead("url").over(slice_window),
        "next_us": F.lead("epoch_us").over(slice_window),
    }
    return (
        views.filter("is_step")
        .withColumns(window_cols)
        .join(_compute_slice_boundaries(views, keys, gap).hint("merge"), group_cols)
        .filter("came_from is not null or continues = 0")
        .withColumn(
            "next_ts", epoch_second(F.coalesce("next_us", "later_step.epoch_us"))
        )
        .selectExpr(
            *keys,
            "user_session_id",
            "beg_time",
            "ses_len",
            "steps_before + local_no - continues as step_no",
            "url",
            "epoch_ts",
            "coalesce(next_url, later_step.url) as next_url",
            "next_ts",
        )
    )


def _deduplicate_page_views(
    hits: DataFrame, keys: Sequence[str], slice_seconds: int
) -> DataFrame:
    """Deduplicate page hits. Other hits only extend the session, so keep one row per second."""
    return (
        with_slice(hits, slice_seconds)
        .withColumn("is_page", is_page("url"))
        .selectExpr(
            SLICE,
            *keys,
            f"if(is_page, epoch_us, epoch_ts * {MICROS_PER_SECOND}) as epoch_us",
            "if(is_page, url, null) as url",
        )
        .distinct()
        .transform(shuffled_once, [SLICE, *keys])
        .withColumns(
            {"is_page": F.isnotnull("url"), "epoch_ts": epoch_second("epoch_us")}
        )
    )


def _compute_slice_boundaries(
    views: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Compute the values needed to merge each slice's local steps into the session's full path.

    ``continues`` is 1 if the slice starts on the page that the session was already on,
    ``steps_before`` counts the steps in earlier slices, and ``later_step`` is the first step that
    starts in a later slice.
    """
    step_sql = "struct(epoch_us, url)"
    slice_summary = views.groupBy(SLICE, *keys).agg(
        F.min("epoch_ts").alias("beg_time"),
        F.max("epoch_ts").alias("end_time"),
        F.count("*").alias("hits"),
        F.count_if("is_step").alias("local_steps"),
        F.expr("max(if(came_from is null, url, null)) as first_url"),
        F.expr(f"min(if(url != came_from, {step_sql}, null)) as second_step"),
        F.expr(f"max(if(is_step, {step_sql}, null)).url as last_url"),
        F.expr("min(if(is_step, epoch_us, null)) as first_us"),
    )
    session_window = Window.partitionBy(*keys, "user_session_id").orderBy(SLICE)
    is_continuation = F.col("first_url").eqNullSafe(
        F.lag("last_url").over(session_window)
    )
    first_step_sql = "struct(first_us as epoch_us, first_url as url)"
    new_step_count = F.expr("local_steps - continues")
    next_new_step = F.expr(
        f"lead(if(continues = 1, second_step, {first_step_sql})) ignore nulls"
    )
    return (
        with_session_metrics(slice_summary, keys, gap)
        .filter("local_steps > 0")
        .withColumn("continues", is_continuation.cast("int"))
        .select(
            SLICE,
            *keys,
            "user_session_id",
            "beg_time",
            "ses_len",
            "continues",
            (F.sum(new_step_count).over(session_window) - new_step_count).alias(
                "steps_before"
            ),
            next_new_step.over(session_window).alias("later_step"),
        )
    )


def count_transitions(steps: DataFrame) -> DataFrame:
    """Count transitions (``moves``) from ``url`` to ``next_url``, which is null for an exit."""
    return steps.groupBy("url", "next_url").agg(F.count("*").alias("moves"))
