"""Export a pseudonymized copy of the log that can be shared and yields the same sessions."""

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.digests import hmac_sha256
from footfall.functions.fields import standard_agent
from footfall.operators.shuffles import skew_join
from footfall.sources.hits import read_raw_hits
from footfall.storage.scratch import materialize, make_scratch_path

# Default secret: pseudonyms are consistent within one process and cannot be reproduced outside it.
_EPHEMERAL_SECRET = secrets.token_hex(32)

# 32 hex digits are 128 bits, which makes the risk of a pseudonym collision negligible.
_PSEUDONYM_DIGITS = 32


def pseudonymize_hits(hits: DataFrame, secret: str, min_clients: int = 5) -> DataFrame:
    """Replace client IPs and URLs with HMAC pseudonyms, and drop query strings.

    A ``url`` or normalized ``agent`` stays in cleartext only if at least ``min_clients`` distinct
    IPs share it, since rarer values could identify a person. The secret is never written to a
    table, but it appears in Spark's query plan, so event logs are as sensitive as the raw log.
    """
    cleartext_fields = ["url", "agent"]
    hits = hits.withColumn("agent", standard_agent("ua"))
    common_values_df = materialize(
        hits.unpivot("client_ip", cleartext_fields, "field", "text")
        .groupBy("field", "text")
        .agg(F.count_distinct("client_ip").alias("clients"))
        .filter(F.col("clients") >= min_clients)
    )
    for field in cleartext_fields:
        allowlist_df = common_values_df.filter(F.col("field") == field).select(
            "text", "text"
        )
        hits = skew_join(hits, allowlist_df.toDF(field, f"clear_{field}"), [field])

    def pseudonymize(field: str) -> Column:
        digest = hmac_sha256(secret.encode(), F.concat(F.lit(f"{field}:"), field))
        return F.substring(digest, 1, _PSEUDONYM_DIGITS)

    return hits.select(
        "file_name",
        "line_no",
        "time",
        pseudonymize("client_ip").alias("client_key"),
        pseudonymize("url").alias("url_key"),
        *[F.col(f"clear_{field}").alias(field) for field in cleartext_fields],
        "elb_status_code",
    )


def pseudonymized_log_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Export the raw log without IP addresses, query strings or rare values, and read it back."""
    path = output or make_scratch_path(spark, "shared-log")
    pseudonymized_df = pseudonymize_hits(
        read_raw_hits(spark, data_dir), secret or _EPHEMERAL_SECRET
    )
    pseudonymized_df.write.parquet(path)
    return spark.read.schema(pseudonymized_df.schema).parquet(path)
