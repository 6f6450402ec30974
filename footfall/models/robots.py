"""Train a robot classifier on labelled IP addresses and score every client."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import midnight
from footfall.models.behaviour import behaviour_measures
from footfall.models.linear import fit_logistic
from footfall.operators.sessions import Measure, sessions
from footfall.site import LABEL_CUTOFF
from footfall.sources.hits import read_access_hits
from footfall.sources.labels import get_latest_labels
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize


def build_client_features(hits: DataFrame) -> DataFrame:
    """Build one row of behavioural features per ``client_ip``. None is derived from the address."""
    url_hash = F.xxhash64("url")
    session_stats = sessions(
        hits,
        **behaviour_measures(),
        low_url=Measure.least(url_hash),
        high_url=Measure.greatest(url_hash),
    )
    total_hits = F.sum("hits")

    def hit_share(measure: str) -> Column:
        return (F.sum(measure) / total_hits).alias(f"share_{measure}")

    return session_stats.groupBy("client_ip").agg(
        *map(
            hit_share,
            ["pages", "client_errors", "submissions", "with_query", "without_platform"],
        ),
        F.log(total_hits).alias("volume"),
        F.log(F.count("*")).alias("visits"),
        F.log1p(F.avg("ses_len")).alias("stay"),
        F.log1p(F.sum("ses_len") / total_hits).alias("pause"),
        F.when(F.sum("static_files") == 0, F.log(total_hits)).alias(
            "volume_without_static_files"
        ),
        F.when(F.min("low_url") == F.max("high_url"), F.log(total_hits)).alias(
            "volume_on_one_url"
        ),
    )


def score_robots(
    hits: DataFrame, labels: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Return each client's label (``is_robot``), its ``label_use`` and its robot probability.

    Labels from before ``cutoff`` form the ``train`` set; later ones are held out for ``test``.
    """
    labelled_ts = F.unix_seconds("labeled_at")
    label_use = (
        F.when(labelled_ts < midnight(cutoff), "train")
        .when(labelled_ts.isNotNull(), "test")
        .otherwise("none")
    )
    client_features = build_client_features(hits)
    clients = materialize(
        client_features.join(get_latest_labels(labels), "client_ip", "left").withColumn(
            "label_use", label_use
        )
    )
    features = {
        name: F.col(name) for name in client_features.columns if name != "client_ip"
    }
    model = fit_logistic(
        clients.filter("label_use = 'train'"), features, F.col("is_robot"), 0.1
    )
    return clients.select(
        "client_ip", "label_use", "is_robot", model.chance().alias("score")
    )


def robot_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = LABEL_CUTOFF
) -> DataFrame:
    """Predict each client's robot probability from its behaviour, not its declared identity."""
    labels = read_table(spark, data_dir, "client_labels")
    return score_robots(read_access_hits(spark, data_dir), labels, cutoff)
