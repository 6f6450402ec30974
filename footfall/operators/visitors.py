"""Identity stitching: group cookies into visitors using the accounts they sign in to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.graphs import connected_components
from footfall.operators.shuffles import skew_join
from footfall.storage.scratch import materialize


def stitch_cookies(beacons: DataFrame) -> DataFrame:
    """Map each ``cookie_id`` to a ``visitor_id`` and its ``cookies`` and ``accounts`` counts.

    A visitor is a connected component of cookies linked by shared accounts, identified by its
    minimum ``cookie_id``. An account's cookies are linked to its minimum cookie rather than
    pairwise, so even a widely shared account adds only one edge per cookie.
    """
    cookie_accounts = materialize(
        beacons.filter(F.col("cookie_id").isNotNull())
        .select("cookie_id", "account_id")
        .distinct()
    )
    sign_ins = cookie_accounts.filter(F.col("account_id").isNotNull())
    min_cookie_per_account = sign_ins.groupBy("account_id").agg(
        F.min("cookie_id").alias("anchor")
    )
    edges = skew_join(sign_ins, min_cookie_per_account, ["account_id"]).selectExpr(
        "anchor as src", "cookie_id as dst"
    )
    components = connected_components(edges).withColumnRenamed("node", "cookie_id")
    cookie_components = materialize(
        cookie_accounts.selectExpr("cookie_id", "0 as anchored")
        .union(min_cookie_per_account.selectExpr("anchor", "1"))
        .groupBy("cookie_id")
        .agg(F.sum("anchored").alias("anchored"))
        .join(components, "cookie_id", "left")
        .withColumn("component", F.coalesce("component", "cookie_id"))
    )
    visitors = cookie_components.groupBy("component").agg(
        F.min("cookie_id").alias("visitor_id"),
        F.count("*").alias("cookies"),
        F.sum("anchored").alias("accounts"),
    )
    return skew_join(cookie_components, visitors, ["component"]).select(
        "cookie_id", "visitor_id", "cookies", "accounts"
    )
