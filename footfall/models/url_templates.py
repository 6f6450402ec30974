"""Infer URL templates, such as ``/p/{id}/reviews``, that represent page types.

A path is split into segments, and each segment is classified (its ``shape``) as a static file of
some type, an id (it contains a digit) or a name. Segments are grouped by shape and position in the
site. If a group's hits are spread over many values, the position is a variable; otherwise its values
are kept as literals. The spread is measured by perplexity, which is robust to rare mistyped URLs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.urls import file_extension, is_static, url_path
from footfall.operators.sessions import SESSION, with_sessions
from footfall.operators.shuffles import skew_join
from footfall.sources.hits import read_access_hits
from footfall.storage.scratch import materialize

_ID_PLACEHOLDER = "{id}"
_NAME_PLACEHOLDER = "{name}"


def _segment_placeholder(segment: Column) -> Column:
    return (
        F.when(is_static(segment), F.concat(F.lit("*."), file_extension(segment)))
        .when(segment.rlike("[0-9]"), _ID_PLACEHOLDER)
        .when(segment != "", _NAME_PLACEHOLDER)
        .otherwise("")
    )


def infer_path_templates(
    hits: DataFrame, min_ids: float = 3, min_names: float = 12
) -> DataFrame:
    """Return each distinct ``path`` with its ``hits`` and its ``template``.

    A position is a variable once its perplexity (the effective number of values) reaches ``min_ids``
    for ids or ``min_names`` for names. Static files are always grouped by extension.
    """
    paths = materialize(
        hits.filter(F.col("url").isNotNull())
        .groupBy(url_path("url").alias("path"))
        .agg(F.count("*").alias("hits"))
    )
    segments = _segments(paths)
    weight, shape = F.col("weight"), F.col("shape")
    entropy = F.log(F.sum(weight)) - F.sum(weight * F.log(weight)) / F.sum(weight)
    min_perplexity = (
        F.when(shape == _ID_PLACEHOLDER, min_ids)
        .when(shape == _NAME_PLACEHOLDER, min_names)
        .otherwise(0)
    )
    positions = (
        segments.groupBy("place", shape, "segment")
        .agg(F.sum("hits").alias("weight"))
        .groupBy("place", shape)
        .agg((F.round(F.exp(entropy), 6) >= min_perplexity).alias("is_variable"))
    )
    template_part = (
        F.when(F.col("is_variable"), shape).otherwise(F.col("segment")).alias("part")
    )
    ordered_parts = F.sort_array(F.collect_list(F.struct("depth", template_part)))[
        "part"
    ]
    return (
        skew_join(segments, positions, ["place", "shape"])
        .groupBy("path_key")
        .agg(
            F.max("path").alias("path"),
            F.max("hits").alias("hits"),
            F.array_join(ordered_parts, "/").alias("template"),
        )
        .drop("path_key")
    )


def _segments(paths: DataFrame) -> DataFrame:
    """Explode paths into segments. ``place`` hashes the depth, section and parent, with ids masked.

    Only the first segment's row stores the full path, to avoid duplicating very deep paths.
    """

    def masked_ancestor(depth: Column) -> Column:
        segment = F.when(depth < F.col("depth"), F.get("segments", depth))
        return F.when(segment.rlike("[0-9]"), _ID_PLACEHOLDER).otherwise(segment)

    depth = F.col("depth")
    return (
        paths.withColumns(
            {"path_key": F.unhex(F.sha1("path")), "segments": F.split("path", "/")}
        )
        .select("*", F.posexplode("segments").alias("depth", "segment"))
        .select(
            "path_key",
            F.when(depth == 0, F.col("path")).alias("path"),
            "hits",
            depth,
            "segment",
            _segment_placeholder(F.col("segment")).alias("shape"),
            F.xxhash64(
                depth, masked_ancestor(F.lit(1)), masked_ancestor(depth - 1)
            ).alias("place"),
        )
    )


def mine_templates(hits: DataFrame) -> DataFrame:
    """Return each ``template`` with its ``paths`` count, total ``hits`` and most requested path."""
    top_path = F.min(F.struct(-F.col("hits"), "path"))["path"].alias("example_path")
    return (
        infer_path_templates(hits)
        .groupBy("template")
        .agg(F.count("*").alias("paths"), F.sum("hits").alias("hits"), top_path)
    )


def url_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the site's page types as URL templates with placeholders for ids and static files."""
    return mine_templates(read_access_hits(spark, data_dir))


def count_session_templates(hits: DataFrame) -> DataFrame:
    """Count the ``distinct_paths`` and ``distinct_templates`` in each session."""
    templates = infer_path_templates(hits).select("path", "template")
    session_paths = (
        with_sessions(hits).select(*SESSION, url_path("url").alias("path")).distinct()
    )
    return (
        skew_join(session_paths, templates, ["path"])
        .groupBy(*SESSION)
        .agg(
            F.count("path").alias("distinct_paths"),
            F.count_distinct("template").alias("distinct_templates"),
        )
    )


def session_page_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the page types in each session, so that pages sharing a template count only once."""
    return count_session_templates(read_access_hits(spark, data_dir))
