"""Labels that classify client IP addresses as bot or non-bot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_robot`` label and its ``labeled_at`` per ``client_ip``."""
    return (
        labels.filter(F.col("is_robot").isNotNull())
        .groupBy("client_ip")
        .agg(F.max(F.struct("labeled_at", "label_id", "is_robot")).alias("latest"))
        .select("client_ip", "latest.is_robot", "latest.labeled_at")
    )
