"""Identity resolution: sessionization by keys other than the IP address, and their accuracy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.fields import standard_agent
from footfall.functions.times import HOUR
from footfall.operators.rates import open_sessions
from footfall.operators.sessions import SESSION_GAP, Measure, sessions, with_sessions
from footfall.operators.shuffles import skew_join
from footfall.operators.timeline import with_run_numbers
from footfall.operators.visitors import stitch_cookies
from footfall.sources.beacons import read_beacons
from footfall.sources.hits import events_to_hits, read_access_hits
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize

# Identity keys to evaluate against the cookie baseline, mapped to their columns.
IDENTITY_KEYS = {
    "cookie": ("cookie_id",),
    "ip": ("client_ip",),
    "ip_port": ("client_ip", "client_port"),
    "ip_agent": ("client_ip", "agent"),
    "ip_port_agent": ("client_ip", "client_port", "agent"),
}

# All identity keys are sessionized together. Columns that a key doesn't use get these defaults.
_KEY_COLUMN_DEFAULTS = {"cookie_id": 0, "client_ip": "", "client_port": 0, "agent": 0}


def sessions_by_ip_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize by IP address and port to separate clients behind a shared address."""
    return sessions(read_access_hits(spark, data_dir), ["client_ip", "client_port"])


def sessions_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize by IP address, port and normalized user agent."""
    hits = read_access_hits(spark, data_dir).withColumn("agent", standard_agent("ua"))
    return sessions(hits, ["client_ip", "client_port", "agent"])


def sessions_by_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a generic event table by its stable user ID."""
    events = read_table(spark, data_dir, "events").dropna(subset=["user_id"])
    return sessions(events_to_hits(events), ["user_id"])


def cookie_sessions(beacons: DataFrame) -> DataFrame:
    """Sessionize beacons by cookie and count the distinct IP ``addresses`` per session."""
    hits = events_to_hits(beacons.dropna(subset=["cookie_id"]))
    return (
        with_sessions(
            materialize(hits.select("cookie_id", "epoch_ts", "client_ip")),
            ["cookie_id"],
        )
        .groupBy(
            "cookie_id", "user_session_id", "beg_time", "end_time", "ses_len", "hits"
        )
        .agg(F.count_distinct("client_ip").alias("addresses"))
    )


def sessions_by_cookie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize by cookie, so that an IP address change doesn't split a session."""
    return cookie_sessions(read_beacons(spark, data_dir))


def compare_identity_keys(beacons: DataFrame) -> DataFrame:
    """Sessionize by each key in ``IDENTITY_KEYS`` and score the result against cookie sessions.

    Precision and recall are measured over pairs of beacons that share a session. Pair counts are
    derived from group sizes, so the pairs are never materialized.
    """
    valid_hits = events_to_hits(
        beacons.dropna(subset=["cookie_id", "client_ip", "client_port", "ua"])
    )
    agent_hash = F.xxhash64(standard_agent("ua"))
    hits = materialize(
        valid_hits.withColumn("agent", agent_hash).select(
            *_KEY_COLUMN_DEFAULTS, "epoch_ts"
        )
    )

    def build_key_struct(key_kind: str) -> Column:
        fields = [
            (F.col(name) if name in IDENTITY_KEYS[key_kind] else F.lit(default)).alias(
                name
            )
            for name, default in _KEY_COLUMN_DEFAULTS.items()
        ]
        return F.struct(F.lit(key_kind).alias("key_kind"), *fields)

    def count_pairs(size_col: str) -> Column:
        return F.col(size_col).cast("double") * (F.col(size_col) - 1) / 2

    keys = ["key_kind", *_KEY_COLUMN_DEFAULTS]
    keyed_hits = with_sessions(hits, ["cookie_id"]).select(
        F.inline(F.array(*map(build_key_struct, IDENTITY_KEYS))),
        "epoch_ts",
        F.col("cookie_id").alias("true_cookie"),
        F.col("user_session_id").alias("true_session"),
        F.col("hits").alias("true_hits"),
    )
    overlaps = (
        with_sessions(keyed_hits, keys)
        .groupBy(
            *keys, "user_session_id", "hits", "ses_len", "true_cookie", "true_session"
        )
        .agg(
            F.count("*").alias("overlap"),
            F.sum((F.col("true_hits") - 1) / 2).alias("true_pairs"),
        )
    )
    session_pair_counts = overlaps.groupBy(
        *keys, "user_session_id", "hits", "ses_len"
    ).agg(
        F.sum(count_pairs("overlap")).alias("agreed_pairs"),
        F.sum("true_pairs").alias("true_pairs"),
    )
    # A placeholder row with null metrics keeps each key in the result when there are no beacons.
    placeholder_rows = beacons.sparkSession.range(1).select(
        F.explode(F.lit(list(IDENTITY_KEYS))).alias("key_kind")
    )
    true_positives = F.sum("agreed_pairs")
    return (
        session_pair_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("key_kind")
        .agg(
            F.count_if(F.col("user_session_id") == 1).alias("identities"),
            F.count("user_session_id").alias("sessions"),
            F.avg("ses_len").alias("avg_ses_len"),
            F.try_divide(true_positives, F.sum(count_pairs("hits"))).alias(
                "pair_precision"
            ),
            F.try_divide(true_positives, F.sum("true_pairs")).alias("pair_recall"),
        )
    )


def identity_key_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well IP address, port and user agent approximate the cookie as a session key."""
    return compare_identity_keys(read_beacons(spark, data_dir))


def find_shared_addresses(beacons: DataFrame) -> DataFrame:
    """Return IP addresses with multiple cookies, and their peak number of concurrent sessions."""
    keys = ["client_ip", "cookie_id"]
    sessions_df = sessions(events_to_hits(beacons.dropna(subset=keys)), keys)
    shared_ips = (
        sessions_df.groupBy("client_ip")
        .agg(
            F.count_if(F.col("user_session_id") == 1).alias("cookies"),
            F.count("*").alias("sessions"),
        )
        .filter(F.col("cookies") >= 2)
    )
    peak_concurrency = (
        open_sessions(sessions_df, ["client_ip"], HOUR)
        .groupBy("client_ip")
        .agg(
            F.max("peak_open").alias("peak_open"),
            F.max_by("peak_time", F.struct("peak_open", -F.col("peak_time"))).alias(
                "peak_time"
            ),
        )
    )
    return shared_ips.join(peak_concurrency, "client_ip")


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IP addresses shared by several browsers, where IP-based sessions conflate visitors."""
    return find_shared_addresses(read_beacons(spark, data_dir))


def compute_address_spans(beacons: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Group each cookie's consecutive beacons from the same IP address into spans.

    ``mid_session`` flags spans that end with an address change during a session.
    """
    hits = events_to_hits(beacons.dropna(subset=["cookie_id", "client_ip"]))
    numbered_hits = with_run_numbers(
        hits.select("cookie_id", "epoch_us", "epoch_ts", "hit_id", "client_ip"),
        keys=["cookie_id"],
        order=["epoch_us", "hit_id"],
        value="client_ip",
    )
    # A span's first beacon is also assigned to the previous span, to provide its next_time.
    span_numbers = F.expr("sequence(run_no - int(opens_run), run_no)")
    in_span = F.col("span_no") == F.col("run_no")
    epoch_ts = F.col("epoch_ts")
    return (
        numbered_hits.withColumn("span_no", F.explode(span_numbers))
        .filter(F.col("span_no") > 0)
        .groupBy("cookie_id", "span_no")
        .agg(
            F.max(F.when(in_span, F.col("client_ip"))).alias("client_ip"),
            F.min(epoch_ts).alias("first_time"),
            F.max(F.when(in_span, epoch_ts)).alias("last_time"),
            F.count_if(in_span).alias("hits"),
            F.max(F.when(~in_span, epoch_ts)).alias("next_time"),
        )
        .withColumn(
            "mid_session",
            F.coalesce(F.col("next_time") - F.col("last_time") < gap, F.lit(False)),
        )
    )


def cookie_address_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each browser's IP history, showing how often an address change splits a session."""
    return compute_address_spans(read_beacons(spark, data_dir))


def visitor_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one stable visitor ID to all cookies that are linked through shared accounts."""
    return stitch_cookies(read_beacons(spark, data_dir))


def aggregate_visitor_engagement(beacons: DataFrame) -> DataFrame:
    """Aggregate sessions, hits and total session time per stitched visitor."""
    beacons = materialize(
        beacons.select("cookie_id", "account_id", "ts").dropna(subset=["cookie_id"])
    )
    sessions_df = sessions(
        skew_join(events_to_hits(beacons), stitch_cookies(beacons), ["cookie_id"]),
        ["visitor_id"],
        low_cookie=Measure.least("cookie_id"),
        high_cookie=Measure.greatest("cookie_id"),
    )
    return sessions_df.groupBy("visitor_id").agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("low_cookie") < F.col("high_cookie")).alias(
            "multi_cookie_sessions"
        ),
        F.sum("hits").alias("hits"),
        F.sum("ses_len").alias("total_ses_len"),
    )


def stitched_visitor_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement per visitor across devices, cookie resets and IP address changes."""
    return aggregate_visitor_engagement(read_beacons(spark, data_dir))
