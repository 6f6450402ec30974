"""Audience analyses: client browsers, networks and robot traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import sum_or_zero
from footfall.functions.fields import byte_count, duration, standard_agent
from footfall.functions.urls import is_page
from footfall.operators.lookups import (
    USER_AGENT_FACETS,
    with_user_agent_families,
    with_network,
)
from footfall.operators.sessions import Measure, activity_spans, merge_spans, sessions
from footfall.operators.shuffles import shuffled_once, skew_join
from footfall.operators.similarity import find_similar_sets
from footfall.plans.reports import aggregate_client_engagement, get_top_clients
from footfall.sources.hits import read_access_hits
from footfall.sources.labels import get_latest_labels
from footfall.sources.tables import read_table


def standardize_agents(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``ua`` with its standardized form, families and request count."""
    agent_counts = requests.groupBy("ua").agg(F.count("*").alias("requests"))
    return with_user_agent_families(agent_counts, rules).select(
        "ua", standard_agent("ua").alias("agent"), *USER_AGENT_FACETS, "requests"
    )


def standard_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the user agents in the access log so that they can be compared."""
    requests = read_table(spark, data_dir, "access_log")
    return standardize_agents(requests, read_table(spark, data_dir, "ua_rules"))


def aggregate_engagement_by_agent(hits: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate sessions by their first hit's browser and platform, at each cube ``grain``."""
    facets = ["browser", "platform"]
    sessions_df = sessions(hits, first_hit=Measure.least(F.struct("epoch_us", "ua")))
    grain = F.get(
        F.lit(["both", "browser", "platform", "all"]), F.grouping_id().cast("int")
    )
    return (
        with_user_agent_families(
            sessions_df.select("client_ip", "ses_len", "first_hit.ua"), rules, facets
        )
        .fillna("other", facets)
        .cube(*facets)
        .agg(
            grain.alias("grain"),
            F.count("*").alias("sessions"),
            F.count_distinct("client_ip").alias("clients"),
            F.avg("ses_len").alias("avg_ses_len"),
        )
        .select("grain", *facets, "sessions", "clients", "avg_ses_len")
    )


def engagement_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session counts and average lengths by browser and platform, with subtotals."""
    rules = read_table(spark, data_dir, "ua_rules")
    return aggregate_engagement_by_agent(read_access_hits(spark, data_dir), rules)


def aggregate_engagement_by_network(hits: DataFrame, networks: DataFrame) -> DataFrame:
    """Aggregate engagement by network ``provider`` and ``kind``, looking up each IP only once."""
    return (
        with_network(aggregate_client_engagement(sessions(hits)), networks)
        .fillna("unknown", ["kind"])
        .groupBy("provider", "kind")
        .agg(
            F.count("*").alias("clients"),
            F.sum("sessions").alias("sessions"),
            F.sum("hits").alias("hits"),
            (F.sum("total_ses_len") / F.sum("sessions")).alias("avg_ses_len"),
        )
    )


def sessions_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engagement by network, separating home, office, carrier and data centre traffic."""
    networks = read_table(spark, data_dir, "ip_networks")
    return aggregate_engagement_by_network(read_access_hits(spark, data_dir), networks)


def aggregate_human_engagement(
    hits: DataFrame, rules: DataFrame, labels: DataFrame
) -> DataFrame:
    """Aggregate engagement per client, excluding robot user agents and IPs labelled as robots."""
    spans = activity_spans(hits, ["client_ip", "ua"])
    human_spans = with_user_agent_families(spans, rules, ["robot"]).filter(
        F.col("robot").isNull()
    )
    robots = get_latest_labels(labels).filter("is_robot")
    return aggregate_client_engagement(merge_spans(human_spans)).join(
        robots, "client_ip", "left_anti"
    )


def top_human_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most engaged clients, excluding known robots, which would dominate."""
    clients = aggregate_human_engagement(
        read_access_hits(spark, data_dir),
        read_table(spark, data_dir, "ua_rules"),
        read_table(spark, data_dir, "client_labels"),
    )
    return get_top_clients(clients).select(
        "client_ip", "total_ses_len", "sessions", "hits"
    )


def aggregate_load_by_robot(hits: DataFrame, rules: DataFrame) -> DataFrame:
    """Sum hits, megabytes sent and backend time per ``robot`` family (null for other traffic)."""
    sent_bytes = byte_count("sent_bytes").cast("double")
    metrics = {
        "hits": F.lit(1),
        "sent_mb": sent_bytes / 1e6,
        "backend_seconds": duration("backend_time"),
    }
    device_totals = hits.groupBy("client_ip", "ua").agg(
        *[F.sum(col).alias(name) for name, col in metrics.items()]
    )
    return (
        with_user_agent_families(device_totals, rules, ["robot"])
        .groupBy("robot")
        .agg(
            F.count_distinct("client_ip").alias("clients"),
            *[sum_or_zero(name).alias(name) for name in metrics],
        )
    )


def robot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bandwidth and backend time per known robot, to help decide which to throttle."""
    return aggregate_load_by_robot(
        read_access_hits(spark, data_dir), read_table(spark, data_dir, "ua_rules")
    )


def aggregate_tls_usage(hits: DataFrame) -> DataFrame:
    """Count hits, clients and clients that used no other TLS version, per ``ssl_protocol``.

    A client is an (IP address, user agent) pair, so a modern browser doesn't mask a legacy device
    on the same IP. Plain HTTP (``-``) does not count as a fallback for TLS; its
    ``dependent_clients`` are those that never used TLS at all.
    """
    client_keys = ["client_ip", "ua"]
    is_tls = F.col("ssl_protocol") != "-"
    protocol_usage = shuffled_once(
        hits.groupBy(*client_keys, "ssl_protocol").count(),
        [*client_keys, "ssl_protocol"],
    )
    version_counts = protocol_usage.groupBy(*client_keys).agg(
        F.count_if(is_tls).alias("versions")
    )
    return (
        skew_join(protocol_usage, version_counts, client_keys)
        .groupBy("ssl_protocol")
        .agg(
            F.sum("count").alias("hits"),
            F.count("*").alias("clients"),
            F.count_if(F.col("versions") == is_tls.cast("int")).alias(
                "dependent_clients"
            ),
        )
    )


def tls_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage of each TLS version and how many clients would lose access if it is retired."""
    return aggregate_tls_usage(read_access_hits(spark, data_dir))


def find_similar_clients(
    hits: DataFrame, threshold: float = 0.6, min_pages: int = 20
) -> DataFrame:
    """Return client pairs whose page sets have a Jaccard similarity of at least ``threshold``."""
    client_pages = hits.filter(is_page("url")).selectExpr(
        "client_ip as owner", "url as item"
    )
    return find_similar_sets(client_pages, threshold, min_pages).toDF(
        "client_a", "client_b", "shared_pages", "jaccard"
    )


def similar_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that request nearly the same pages, such as a scraper using multiple addresses."""
    return find_similar_clients(read_access_hits(spark, data_dir))
