"""Mine frequent page sequences from session paths, allowing gaps between pages.

Sequences grow by one page per pass, as in PrefixSpan (Pei et al., 2001). For each session that
contains a frequent sequence, only the end step of its earliest occurrence is kept. Paths are stored
as one row per step, so their length is not limited by task memory.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.storage.scratch import materialize, materialize_with_count


def mine_frequent_sequences(
    steps: DataFrame, session_keys: Sequence[str], min_sessions: int, max_length: int
) -> DataFrame:
    """Find all sequences of up to ``max_length`` pages in at least ``min_sessions`` sessions.

    ``steps`` has the ``session_keys`` columns, ``step_no`` and ``url``, and is read twice. The
    result has ``page_sequence`` (space-separated URLs), ``page_count`` and ``sessions``.
    """
    session_keys = list(session_keys)

    def filter_by_support(candidates: DataFrame, length: int) -> tuple[DataFrame, int]:
        return materialize_with_count(
            candidates.groupBy("page_sequence")
            .agg(F.lit(length).alias("page_count"), F.count("*").alias("sessions"))
            .filter(F.col("sessions") >= min_sessions)
        )

    session_pages = steps.select(
        *session_keys, F.col("url").alias("page_sequence")
    ).distinct()
    frequent_pages, _ = filter_by_support(session_pages, 1)
    steps = materialize(
        steps.join(
            frequent_pages.selectExpr("page_sequence as url"), "url", "left_semi"
        )
    )
    visits = steps.groupBy(*session_keys, "url").agg(
        F.min("step_no").alias("first_step"), F.max("step_no").alias("last_step")
    )

    results = [frequent_pages]
    prefix_ends = visits.selectExpr(
        *session_keys, "url as page_sequence", "first_step as end_step"
    )
    for length in range(2, max_length + 1):
        candidates = (
            prefix_ends.join(visits, session_keys)
            .filter(F.col("last_step") > F.col("end_step"))
            .withColumn("page_sequence", F.concat_ws(" ", "page_sequence", "url"))
        )
        frequent, frequent_count = filter_by_support(candidates, length)
        results.append(frequent)
        if not frequent_count or length == max_length:
            break
        prefix_ends = materialize(
            candidates.join(frequent, "page_sequence", "left_semi")
            .join(steps, [*session_keys, "url"])
            .filter(F.col("step_no") > F.col("end_step"))
            .groupBy(*session_keys, "page_sequence")
            .agg(F.min("step_no").alias("end_step"))
        )
    return reduce(DataFrame.union, results)
