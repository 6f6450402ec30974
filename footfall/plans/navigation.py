"""Site navigation queries. Most take the session steps built by ``operators.trails`` as input."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from footfall.functions.columns import sum_or_zero
from footfall.functions.fields import is_client_error, is_success
from footfall.functions.urls import is_page
from footfall.operators.lookups import lookup_url_sections
from footfall.operators.quantiles import exact_percentiles
from footfall.operators.sequences import mine_frequent_sequences
from footfall.operators.sessions import SESSION, with_sessions
from footfall.operators.shuffles import (
    distinct_counts,
    skew_join,
    compute_partition_count,
)
from footfall.operators.timeline import assign_session_positions, with_previous_hit
from footfall.operators.trails import trail_steps
from footfall.operators.windows import (
    LOOKBACK_BLOCK_SIZE,
    top_n_per_key,
    top_n,
    with_lookback,
)
from footfall.plans.reports import build_descending_order
from footfall.sources.hits import read_access_hits
from footfall.sources.tables import read_table
from footfall.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)


def read_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the access log and return the navigation steps of each session."""
    return trail_steps(read_access_hits(spark, data_dir))


def count_entries_and_exits(steps: DataFrame) -> DataFrame:
    """Count the sessions, entries, exits and bounces for each page."""
    is_entry = F.col("step_no") == 1
    is_exit = F.col("next_url").isNull()
    return steps.groupBy("url").agg(
        F.count_distinct(*SESSION).alias("sessions"),
        F.count_if(is_entry).alias("entries"),
        F.count_if(is_exit).alias("exits"),
        F.count_if(is_entry & is_exit).alias("bounces"),
        F.avg(F.when(is_entry, F.col("ses_len"))).alias("avg_entry_ses_len"),
    )


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entries, exits and bounces per page, and average session length by landing page."""
    return count_entries_and_exits(read_steps(spark, data_dir))


def compute_dwell_times(steps: DataFrame) -> DataFrame:
    """Compute the mean and exact median dwell time (seconds until the next page) per page."""
    dwell = (F.col("next_ts") - F.col("epoch_ts")).alias("dwell")
    histogram = materialize(steps.groupBy("url", dwell).count())
    timed_visits = F.when(F.col("dwell").isNotNull(), F.col("count"))
    totals = histogram.groupBy("url").agg(
        F.sum("count").alias("visits"),
        sum_or_zero(timed_visits).alias("timed_visits"),
        (F.sum(F.col("dwell") * timed_visits) / F.sum(timed_visits)).alias("avg_dwell"),
    )
    medians = exact_percentiles(histogram, ["url"], "dwell", {"median_dwell": 50})
    return totals.join(medians, "url", "left")


def page_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long visitors stay on each page before navigating to the next."""
    return compute_dwell_times(read_steps(spark, data_dir))


def compute_transition_shares(steps: DataFrame) -> DataFrame:
    """Count page-to-page transitions and their ``share`` of the source page's outgoing total."""
    transitions = materialize(
        steps.filter(F.col("next_url").isNotNull())
        .groupBy(F.col("url").alias("from_url"), F.col("next_url").alias("to_url"))
        .agg(F.count("*").alias("moves"), F.count_distinct(*SESSION).alias("sessions"))
    )
    out_totals = transitions.groupBy("from_url").agg(F.sum("moves").alias("leaving"))
    share = (F.col("moves") / F.col("leaving")).alias("share")
    return skew_join(transitions, out_totals, ["from_url"]).select(
        *transitions.columns, share
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often visitors navigate directly from one page to another."""
    return compute_transition_shares(read_steps(spark, data_dir))


def find_top_path_prefixes(
    steps: DataFrame, length: int = 4, n: int = 100
) -> DataFrame:
    """Return the ``n`` most common path prefixes, using each session's first ``length`` pages."""
    first_steps = F.sort_array(F.collect_list(F.struct("step_no", "url")))
    prefixes = (
        steps.filter(F.col("step_no") <= length)
        .groupBy(*SESSION, "ses_len")
        .agg(F.array_join(first_steps["url"], " ").alias("opening"))
        .groupBy("opening")
        .agg(F.count("*").alias("sessions"), F.avg("ses_len").alias("avg_ses_len"))
    )
    ranked = top_n(
        prefixes, build_descending_order("sessions", "opening"), n, "path_rank"
    )
    return ranked.select("path_rank", *prefixes.columns)


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 100 most common session path prefixes."""
    return find_top_path_prefixes(read_steps(spark, data_dir))


def count_cooccurring_pages(
    steps: DataFrame, session_keys: list[str], distance: int, step_count: int = 0
) -> DataFrame:
    """Count the ``sessions`` in which ``url`` and ``other_url`` occur within ``distance`` steps.

    Each pair is returned in both directions. Each page is also paired with itself, which counts the
    sessions that visit it. A step is paired only with the ``distance`` preceding steps, so the cost
    is linear in path length rather than quadratic. Steps must be numbered from 1 without gaps.
    ``step_count``, if known, determines the number of partitions used to count the pairs.

    A session that fits in one lookback block is aggregated by the same task that sorted it.
    """

    def build_lookback(window: WindowSpec) -> dict[str, Column]:
        lagged_urls = [
            F.lag("url", offset).over(window) for offset in range(1, distance + 1)
        ]
        block = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return {
            "recent": F.array("url", *lagged_urls),
            "block_end": F.max("step_no").over(block),
        }

    def build_pair(url_col: str, other_url_col: str) -> Column:
        return F.struct(
            F.col(url_col).alias("url"), F.col(other_url_col).alias("other_url")
        )

    max_pairs = step_count * (distance + 1)
    num_partitions = compute_partition_count(steps, max_pairs)
    cooccurrences = (
        with_lookback(
            steps,
            build_lookback,
            keys=session_keys,
            position="step_no",
            reach=distance,
            lanes=num_partitions,
        )
        .withColumn("other_url", F.explode("recent"))
        .dropna(subset=["url", "other_url"])
        .withColumns(
            {"a": F.least("url", "other_url"), "b": F.greatest("url", "other_url")}
        )
    )
    is_long_session = F.col("block_end") >= LOOKBACK_BLOCK_SIZE - 1
    pairs = distinct_counts(
        cooccurrences, ["a", "b"], session_keys, "sessions", max_pairs, is_long_session
    )
    directions = F.array_distinct(F.array(build_pair("a", "b"), build_pair("b", "a")))
    return pairs.select(F.inline(directions), "sessions")


def companion_pages(
    steps: DataFrame, distance: int = 5, min_sessions: int = 2, n: int = 5
) -> DataFrame:
    """Return each page's top ``n`` co-occurring pages and the share of its sessions with each."""
    steps, step_count = materialize_with_count(steps.select(*SESSION, "step_no", "url"))
    pair_counts = count_cooccurring_pages(steps, list(SESSION), distance, step_count)
    frequent_pairs = materialize(pair_counts.filter(F.col("sessions") >= min_sessions))
    pairs = frequent_pairs.filter("url != other_url")
    page_sessions = frequent_pairs.filter("url = other_url").selectExpr(
        "url", "sessions as visiting"
    )
    confidence = (F.col("sessions") / F.col("visiting")).alias("confidence")
    # Rank within salt buckets first, so that no single task receives all pairs of a popular page.
    num_partitions = compute_partition_count(pairs, step_count * distance)
    order = build_descending_order("sessions", "other_url")
    salted = pairs.withColumn(
        "lane", F.pmod(F.xxhash64("other_url"), F.lit(num_partitions))
    )
    top_per_salt = top_n_per_key(
        salted.repartition(num_partitions, "url", "lane"),
        ["url", "lane"],
        order,
        n,
        "place",
    )
    return (
        top_n_per_key(
            top_per_salt.repartition(num_partitions, "url"),
            ["url"],
            order,
            n,
            "pair_rank",
        )
        .join(page_sessions, "url")
        .select("url", "pair_rank", "other_url", "sessions", confidence)
    )


def pages_visited_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each page, the five pages most often visited near it in the same session."""
    return companion_pages(read_steps(spark, data_dir))


def common_sequences(
    steps: DataFrame, min_percent: int = 2, min_sessions: int = 5, max_length: int = 5
) -> DataFrame:
    """Return sequences of two or more pages that meet the absolute and relative minimum support."""
    steps, session_count = materialize_with_metric(
        steps.select(*SESSION, "step_no", "url"), F.count_if(F.col("step_no") == 1)
    )
    min_support = max(min_sessions, (session_count * min_percent + 99) // 100)
    return mine_frequent_sequences(steps, SESSION, min_support, max_length).filter(
        F.col("page_count") > 1
    )


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ordered page sequences shared by many sessions. Pages need not be consecutive."""
    return common_sequences(read_steps(spark, data_dir))


def aggregate_traffic_by_section(hits: DataFrame, routes: DataFrame) -> DataFrame:
    """Total hits, sessions, clients and time per section. Gaps count toward the preceding hit."""
    hit_durations = assign_session_positions(hits, details=["url"]).selectExpr(
        *SESSION, "url", "copies as hits", "coalesce(next_ts - epoch_ts, 0) as seconds"
    )
    return (
        skew_join(hit_durations, lookup_url_sections(hits, routes), ["url"])
        .fillna("other", ["site_section"])
        .groupBy("site_section", "client_ip")
        .agg(
            F.sum("hits").alias("hits"),
            F.count_distinct("user_session_id").alias("sessions"),
            F.sum("seconds").alias("seconds"),
        )
        .groupBy("site_section")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("sessions").alias("sessions"),
            F.count("*").alias("clients"),
            F.sum("seconds").alias("seconds_spent"),
        )
    )


def section_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hits, sessions and session time by site section."""
    routes = read_table(spark, data_dir, "url_routes")
    return aggregate_traffic_by_section(read_access_hits(spark, data_dir), routes)


def find_client_error_transitions(hits: DataFrame) -> DataFrame:
    """Find transitions within a session from a successful page to another page that returned 4xx.

    The log has no referrer, so the previous page is used as a proxy. A status below 400 counts as
    successful. Static files are not steps, but like any hit they keep the session open.
    """
    status = F.col("elb_status_code")
    status_flags = {"refused": is_client_error(status), "worked": is_success(status)}
    pages = with_sessions(hits.withColumns(status_flags)).filter(is_page("url"))
    return (
        with_previous_hit(pages, details=["url", *status_flags, "beg_time"])
        .filter(
            "beg_time = previous.beg_time and refused and previous.worked and url != previous.url"
        )
        .groupBy(F.col("previous.url").alias("from_url"), F.col("url").alias("to_url"))
        .agg(
            F.count("*").alias("moves"), F.count_distinct("client_ip").alias("clients")
        )
    )


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transitions ending in a client error. High client counts indicate broken links."""
    return find_client_error_transitions(read_access_hits(spark, data_dir))
