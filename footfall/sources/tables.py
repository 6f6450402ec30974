"""Schemas and reader for the input tables, stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.log_lines import FIELDS

SCHEMAS = {
    "elb_log": "file_name string, line_no bigint, delivered_at timestamp, value string",
    "access_log": ", ".join(f"{field} string" for field in FIELDS),
    "cookie_hits": (
        "hit_id bigint, ts timestamp, received_at timestamp, cookie_id bigint, account_id bigint, "
        "client_ip string, client_port int, ua string, page_url string"
    ),
    "client_labels": "label_id bigint, client_ip string, is_robot boolean, labeled_at timestamp",
    "ip_networks": (
        "network_id bigint, first_ip bigint, last_ip bigint, provider string, kind string"
    ),
    "ua_rules": "rule_id bigint, facet string, priority int, token string, family string",
    "url_routes": "path_prefix string, site_section string",
    "events": "user_id bigint, ts timestamp",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema. Timestamps without a time zone are treated as UTC."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
