"""Group hits into page views: a page plus the images, style sheets and scripts that it loaded.

Hits are shuffled once for sessionization and pre-aggregated per time slice in the same stage. Most
views fall within one slice. Only the partial aggregates of the remaining views are shuffled again.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.columns import bucket, sum_or_zero
from footfall.functions.fields import byte_count
from footfall.functions.times import epoch_second
from footfall.functions.urls import is_static
from footfall.operators.sessions import (
    CLIENT,
    SESSION,
    SESSION_GAP,
    SLICE,
    with_sessions,
)
from footfall.operators.timeline import ORDERING_SLICE_SECONDS
from footfall.operators.windows import with_running_max
from footfall.sources.hits import read_access_hits
from footfall.storage.scratch import materialize

_SESSION_AGENT_KEYS = (*SESSION, "ua")


def page_views(hits: DataFrame) -> DataFrame:
    """Return one row per page view, with ``assets``, ``asset_bytes`` and ``load_micros``.

    A view is identified by session, user agent, timestamp and page URL. Each asset is attributed to
    the user agent's latest view in the session, with timestamp ties going to the greatest URL.
    Assets that precede any view are grouped into a view with a null ``url``, so every asset is
    counted exactly once.
    """
    partial_views = materialize(_build_partial_views(hits))
    complete, incomplete = (
        partial_views.filter(condition).drop("is_whole")
        for condition in ("is_whole", "not is_whole")
    )
    return complete.unionByName(_merge_partial_views(incomplete)).select(
        *_SESSION_AGENT_KEYS,
        F.timestamp_micros("first_us").alias("view_time"),
        "url",
        "assets",
        "asset_bytes",
        (F.col("last_us") - F.col("first_us")).alias("load_micros"),
    )


def _build_partial_views(hits: DataFrame) -> DataFrame:
    """Pre-aggregate views within each time slice, flagging complete ones with ``is_whole``.

    Assets before a slice's first page form a partial view with a null ``url``. In a skewed slice, a
    salt bucket does not see every page, so the assets at each timestamp form such a partial view.
    """
    # From here on, ``url`` is set only for pages and ``size`` only for assets.
    size = F.coalesce(byte_count("sent_bytes"), F.lit(0)).cast("decimal(18, 0)")
    classified_hits = hits.withColumns(
        {
            "url": F.when(~is_static("url"), F.col("url")),
            "size": F.when(is_static("url"), size),
        }
    )
    sessionized = (
        with_sessions(classified_hits, keep_lanes=True)
        .dropna(subset=[*CLIENT, "ua"])
        .dropna("all", subset=["url", "size"])
    )

    salted_window = Window.partitionBy(SLICE, *CLIENT, "lane", "ua")
    ordered_window = salted_window.orderBy("epoch_us", F.asc_nulls_last("url"))
    is_skewed = F.col("is_crowded")
    window_exprs = {
        "opened_us": F.first("epoch_us"),
        "latest_url": F.last("url", ignorenulls=True),
        "assets": F.count("size"),
        "asset_bytes": F.sum("size"),
        "next_us": F.lead("epoch_us"),
        "next_url": F.lead("url"),
    }
    is_slice_end = F.isnull("next_us")
    is_last_duplicate = F.expr("next_us > epoch_us or next_url is distinct from url")
    is_partial_view_end = is_slice_end | (
        is_last_duplicate & (F.isnotnull("next_url") | is_skewed)
    )
    may_span_slices = is_slice_end & (F.col(SLICE) < bucket("end_time", SESSION_GAP))

    def diff_from_previous(total_col: str) -> Column:
        return F.zeroifnull(total_col) - F.zeroifnull(
            F.lag(total_col).over(ordered_window)
        )

    return (
        sessionized.withColumns(
            {name: expr.over(ordered_window) for name, expr in window_exprs.items()}
        )
        .filter(is_partial_view_end)
        .select(
            *_SESSION_AGENT_KEYS,
            F.when(is_skewed, F.col("url")).otherwise(F.col("latest_url")).alias("url"),
            F.coalesce(F.lag("next_us").over(ordered_window), "opened_us").alias(
                "first_us"
            ),
            F.col("epoch_us").alias("last_us"),
            diff_from_previous("assets").alias("assets"),
            diff_from_previous("asset_bytes")
            .cast("decimal(38, 0)")
            .alias("asset_bytes"),
            (F.isnotnull("latest_url") & ~is_skewed & ~may_span_slices).alias(
                "is_whole"
            ),
        )
    )


def _merge_partial_views(partial_views: DataFrame) -> DataFrame:
    """Merge each partial view with a null ``url`` into the latest preceding view that has one."""
    aggregates = [
        F.max("last_us").alias("last_us"),
        F.sum("assets").alias("assets"),
        sum_or_zero("asset_bytes").alias("asset_bytes"),
    ]
    view_key = F.when(F.col("url").isNotNull(), F.struct("first_us", "url"))
    with_latest_view = with_running_max(
        partial_views.groupBy(*_SESSION_AGENT_KEYS, "first_us", "url").agg(*aggregates),
        "latest_view",
        view_key,
        keys=_SESSION_AGENT_KEYS,
        order=["first_us"],
        block=bucket(epoch_second("first_us"), ORDERING_SLICE_SECONDS),
    )
    return (
        with_latest_view.withColumn("view", F.coalesce(view_key, "latest_view"))
        .groupBy(*_SESSION_AGENT_KEYS, "view")
        .agg(
            F.col("view.url").alias("url"),
            F.min("first_us").alias("first_us"),
            *aggregates,
        )
        .drop("view")
    )


def page_view_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page view's total asset size and load time, to identify slow pages."""
    return page_views(read_access_hits(spark, data_dir))
