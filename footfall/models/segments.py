"""Cluster clients into segments of similar engagement."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.sessions import sessions
from footfall.plans.reports import aggregate_client_engagement
from footfall.sources.hits import read_access_hits
from footfall.storage.scratch import materialize_with_metric

ENGAGEMENT_METRICS = ("sessions", "hits", "total_ses_len", "distinct_urls")

# A standard deviation below this is floating-point noise on a metric that is constant.
_MIN_SPREAD = 1e-12


def compute_engagement_metrics(hits: DataFrame) -> DataFrame:
    """Compute the exact ``ENGAGEMENT_METRICS`` for each client."""
    url_counts = hits.groupBy("client_ip").agg(
        F.count_distinct("url").alias("distinct_urls")
    )
    return (
        aggregate_client_engagement(sessions(hits))
        .join(url_counts, "client_ip")
        .select("client_ip", *ENGAGEMENT_METRICS)
    )


def segment_clients(
    clients: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` by k-means on the standardized logarithms of the ``ENGAGEMENT_METRICS``.

    Segments are numbered from 0 for the least engaged, so that they are comparable across runs.
    """
    log_metrics = [F.log1p(metric) for metric in ENGAGEMENT_METRICS]
    stats_expr = F.array(
        *[
            F.array(F.avg(log_metric), F.stddev_pop(log_metric))
            for log_metric in log_metrics
        ]
    )
    clients, stats = materialize_with_metric(clients, stats_expr)
    scaled_features = [
        (log_metric - mean) / stddev
        for log_metric, (mean, stddev) in zip(log_metrics, stats, strict=True)
        if stddev and stddev > _MIN_SPREAD
    ]
    if not scaled_features:
        return clients.withColumn("segment", F.lit(0))

    features_df = clients.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)
    engagement = [float(centroid.sum()) for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(engagement)), key=engagement.__getitem__)
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *clients.columns, segment.cast("int").alias("segment")
    )


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each client to one of five segments, from least to most engaged."""
    return segment_clients(
        compute_engagement_metrics(read_access_hits(spark, data_dir))
    )
