"""Hit-level views: each request with its previous hit, inactivity gap and session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.sessions import SESSION_GAP, Measure, with_sessions
from footfall.operators.timeline import sessionize
from footfall.plans.ingest import log_scan
from footfall.sources.hits import lines_to_hits, read_access_hits


def sessionize_hits(hits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return each hit with its previous timestamp, gap, session-start flag and session ID."""
    return sessionize(hits, details=["url", "time"], gap=gap).select(
        "time",
        "client_ip",
        F.col("previous.time").alias("previous_ts"),
        "epoch_ts",
        "epoch_prev_ts",
        "diff_ses",
        "session",
        "url",
        "user_session_id",
    )


def sessionize_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and sessionize log files, keeping the intermediate columns behind the session ID."""
    return sessionize_hits(lines_to_hits(log_scan(spark, data_dir)))


def sessionize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the access log, whose requests are already parsed into columns."""
    return sessionize_hits(read_access_hits(spark, data_dir))


def previous_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's timestamp with that of the same client's previous hit."""
    return sessionize_requests(spark, data_dir).select(
        "client_ip", "time", "previous_ts"
    )


def hit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client's inactivity gap before each hit, in whole seconds."""
    return sessionize(read_access_hits(spark, data_dir)).select(
        "client_ip", "epoch_ts", "epoch_prev_ts", "diff_ses"
    )


def session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit with a flag indicating whether it starts a session."""
    return sessionize(read_access_hits(spark, data_dir)).select(
        "client_ip", "epoch_ts", "session"
    )


def session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with only its session ID, which needs a join but no sort of the hits."""
    return with_sessions(read_access_hits(spark, data_dir)).select(
        "client_ip", "time", "request", "user_session_id"
    )


def filter_return_visits(hits: DataFrame) -> DataFrame:
    """Keep the hits from each client's second and later sessions."""
    return with_sessions(hits).filter(F.col("user_session_id") >= 2)


def return_visit_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits from repeat visits, for analysis separately from first visits."""
    return filter_return_visits(read_access_hits(spark, data_dir)).select(
        "client_ip", "time", "epoch_ts", "url", "user_session_id"
    )


def with_session_bounds(hits: DataFrame) -> DataFrame:
    """Add ``beg_session`` and ``end_session``: the session's first and last raw timestamps."""
    event_time = F.struct("epoch_us", "time")
    bounds = {
        "beg_session": Measure.least(event_time),
        "end_session": Measure.greatest(event_time),
    }
    return with_sessions(hits, **bounds).withColumns(
        {name: F.col(name)["time"] for name in bounds}
    )


def hit_session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit with the start and end times of its session."""
    return with_session_bounds(read_access_hits(spark, data_dir)).select(
        "client_ip", "time", "url", "user_session_id", "beg_session", "end_session"
    )
