"""The six engagement reports, as individual queries and as a single batch job over log files."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.sessions import SESSION, Measure, sessions
from footfall.operators.windows import top_n
from footfall.sources.hits import lines_to_hits, read_raw_hits
from footfall.sources.log_lines import read_lines
from footfall.sources.replay import write_log_files
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize

URL_COLUMNS = (*SESSION, "distinct_urls")
LENGTH_COLUMNS = (*SESSION, "end_time", "beg_time", "ses_len")


class Report(NamedTuple):
    title: str
    columns: tuple[str, ...]


REPORTS = {
    1: Report("Sessions with the most distinct URLs (estimated)", URL_COLUMNS),
    2: Report("Session lengths", LENGTH_COLUMNS),
    3: Report("Mean session length", ("avg_ses_len",)),
    4: Report("Mean session length by client", ("client_ip", "avg_ses_len")),
    5: Report("Longest sessions", LENGTH_COLUMNS),
    6: Report("Clients with the most time in sessions", ("client_ip", "total_ses_len")),
}


def sessionize_with_url_counts(hits: DataFrame, **options) -> DataFrame:
    """Return sessions with an approximate ``distinct_urls`` count, in one pass over the hits."""
    return sessions(hits, distinct_urls=Measure.approx_distinct("url"), **options)


def compute_mean_session_length(sessions_df: DataFrame) -> DataFrame:
    """Return one row with the mean session length. Single-hit sessions have length 0."""
    return sessions_df.agg(F.avg("ses_len").alias("avg_ses_len"))


def aggregate_client_engagement(sessions_df: DataFrame) -> DataFrame:
    """Aggregate ``sessions``, ``hits``, ``total_ses_len`` and ``avg_ses_len`` per client."""
    return sessions_df.groupBy("client_ip").agg(
        F.count("*").alias("sessions"),
        F.sum("hits").alias("hits"),
        F.sum("ses_len").alias("total_ses_len"),
        F.avg("ses_len").alias("avg_ses_len"),
    )


def build_descending_order(metric: str, *keys: str) -> list[Column | str]:
    """Build a descending sort order on ``metric``, with ``keys`` as deterministic tiebreakers."""
    return [F.desc(metric), *keys]


def get_top_sessions(sessions_df: DataFrame, metric: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` sessions by the ``metric`` column."""
    return sessions_df.orderBy(build_descending_order(metric, *SESSION)).limit(n)


def get_top_clients(clients_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` clients by ``total_ses_len``."""
    return clients_df.orderBy(
        build_descending_order("total_ses_len", "client_ip")
    ).limit(n)


def build_report_lines(
    sessions_df: DataFrame,
    top: int = 10,
    max_sessions: int = 100,
    max_clients: int = 20,
) -> DataFrame:
    """Union the rows of all ``REPORTS`` into one table, keyed by ``report`` and ``line_rank``."""
    clients_df = aggregate_client_engagement(sessions_df)
    report_specs = {
        1: (sessions_df, build_descending_order("distinct_urls", *SESSION), top),
        2: (sessions_df, SESSION, max_sessions),
        3: (compute_mean_session_length(sessions_df), ["avg_ses_len"], 1),
        4: (clients_df, ["client_ip"], max_clients),
        5: (sessions_df, build_descending_order("ses_len", *SESSION), top),
        6: (clients_df, build_descending_order("total_ses_len", "client_ip"), top),
    }
    report_dfs = [
        top_n(df, order, n, "line_rank").select(
            F.lit(report_id).alias("report"), "line_rank", *REPORTS[report_id].columns
        )
        for report_id, (df, order, n) in report_specs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )


def print_reports(lines_df: DataFrame) -> None:
    """Print each report from :func:`build_report_lines` as a table, without truncation."""
    rows = sorted(lines_df.collect(), key=lambda row: row.line_rank)
    for report_id, (title, columns) in REPORTS.items():
        cells = [
            [str(row[name]) for name in columns]
            for row in rows
            if row.report == report_id
        ]
        widths = [max(map(len, column)) for column in zip(columns, *cells, strict=True)]
        print(f"\n{report_id}. {title}")
        for line in [columns, ["-" * width for width in widths], *cells]:
            print("  ".join(map(str.ljust, line, widths)).rstrip())


def run_reports(
    spark: SparkSession, paths: str | list[str], top: int = 10, **options
) -> DataFrame:
    """Parse and sessionize log files once, print the six reports and return their rows."""
    sessions_df = materialize(
        sessionize_with_url_counts(lines_to_hits(read_lines(spark, paths)), **options)
    )
    lines_df = materialize(build_report_lines(sessions_df, top))
    print_reports(lines_df)
    return lines_df


def session_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job end to end, from the archived log's text files to the printed reports."""
    return run_reports(spark, write_log_files(read_table(spark, data_dir, "elb_log")))


def top_sessions_by_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sessions by approximate distinct URL count."""
    sessions_df = sessionize_with_url_counts(read_raw_hits(spark, data_dir))
    return get_top_sessions(sessions_df, "distinct_urls").select(*URL_COLUMNS)


def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time and length of each session in the raw log."""
    return sessions(read_raw_hits(spark, data_dir)).select(*LENGTH_COLUMNS)


def session_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 sessions in key order, as a deterministic preview of the log."""
    return session_lengths(spark, data_dir).orderBy(*SESSION).limit(100)


def avg_session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean length of all sessions in the raw log."""
    return compute_mean_session_length(sessions(read_raw_hits(spark, data_dir)))


def client_avg_session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean session length per client."""
    clients_df = aggregate_client_engagement(sessions(read_raw_hits(spark, data_dir)))
    return clients_df.select("client_ip", "avg_ses_len")


def top_sessions_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 longest sessions. A client may appear more than once."""
    return get_top_sessions(session_lengths(spark, data_dir), "ses_len")


def top_clients_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 clients by total session time."""
    clients_df = aggregate_client_engagement(sessions(read_raw_hits(spark, data_dir)))
    return get_top_clients(clients_df).select("client_ip", "total_ses_len")
