"""Recommend products from the categories that a browser has viewed.

A product's category (the ``shelf`` column) is inferred from all visits: it is the listing page that
typically leads to the product. A browser's affinity for a category measures its views relative to
that category's overall share, and a product's score is that affinity times its popularity.

Within a category, the product ranking is the same for every browser. The best unseen products are
therefore always near the top of a category, and the exact top N is found without comparing pairs
of browsers or pairs of products.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import bucket, sum_or_zero
from footfall.functions.times import midnight
from footfall.functions.urls import url_path, strip_query_string
from footfall.operators.shuffles import skew_join
from footfall.operators.timeline import ORDERING_SLICE_SECONDS
from footfall.operators.windows import (
    top_n_per_key,
    with_running_max,
    with_running_total,
)
from footfall.site import BEACON_CUTOFF, PRODUCT_PATH_PATTERN, PRODUCT_PREFIX
from footfall.sources.beacons import read_beacons
from footfall.sources.hits import events_to_hits
from footfall.storage.scratch import materialize, materialize_with_metric

# Sentinel category containing every product. It can't collide with a path, as paths exclude "?".
_GLOBAL_CATEGORY = "?"

# A browser's baseline affinity, which also applies to categories that it never viewed.
_AFFINITY_PRIOR = 2.0

# Added to a category's share of all views, so that one view of a tiny category isn't overweighted.
_SHARE_DAMPING = 0.03

# Equally popular products are hashed into this many buckets, so that they can be sorted in parallel.
_NUM_BUCKETS = 256

# Candidate ranks are generated in blocks of this size, to avoid huge arrays for crawlers.
_RANK_BLOCK_SIZE = 1000


def recommend_products(
    beacons: DataFrame, cutoff: datetime.date, n: int = 10
) -> DataFrame:
    """Return the top ``n`` unseen products for each cookie with a product view before ``cutoff``."""
    views = materialize(_product_views(beacons, cutoff))
    products, total_views = materialize_with_metric(
        _assign_categories(views), sum_or_zero("viewers")
    )
    seen_products = views.select("cookie_id", "product").distinct()
    category = F.explode(F.array_compact(F.array("own_shelf", F.lit(_GLOBAL_CATEGORY))))
    catalog = products.select("product", "viewers", category.alias("shelf"))

    category_shares = catalog.groupBy("shelf").agg(
        (F.sum("viewers") / max(total_views, 1)).alias("share")
    )
    relative_views = F.col("count") / (F.col("share") + _SHARE_DAMPING)
    affinity = (
        F.when(F.col("shelf") == _GLOBAL_CATEGORY, 0).otherwise(relative_views)
        + _AFFINITY_PRIOR
    )
    category_views = (
        skew_join(seen_products, catalog, ["product"], "inner")
        .groupBy("cookie_id", "shelf")
        .count()
    )
    block_start = F.col("first")
    max_rank = F.col("count") + n
    candidate_ranks = (
        skew_join(category_views, category_shares, ["shelf"])
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANK_BLOCK_SIZE)))
        )
        .withColumn(
            "place",
            F.explode(
                F.sequence(
                    block_start, F.least(block_start + _RANK_BLOCK_SIZE - 1, max_rank)
                )
            ),
        )
    )
    scores = (
        skew_join(
            candidate_ranks, _rank_by_popularity(catalog), ["shelf", "place"], "inner"
        )
        .select(
            "cookie_id", "product", "lot", (affinity * F.col("viewers")).alias("score")
        )
        .unionByName(seen_products, allowMissingColumns=True)
        .groupBy("cookie_id", "product")
        .agg(
            F.max("score").alias("score"),
            F.max("lot").alias("lot"),
            F.bool_or(F.col("score").isNull()).alias("is_seen"),
        )
        .filter("not is_seen")
    )
    top_products = top_n_per_key(
        scores, ["cookie_id"], [F.desc("score"), "lot", "product"], n, "rec_rank"
    )
    return top_products.select("cookie_id", "rec_rank", "product")


def _product_views(beacons: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Return each cookie's product views, with the last preceding non-product page as ``listing``."""
    path = F.col("path")
    is_listing = ~path.startswith(PRODUCT_PREFIX)
    page_views = (
        events_to_hits(beacons.dropna(subset=["cookie_id"]), "received_at")
        .filter(F.col("epoch_ts") < midnight(cutoff))
        .withColumn("path", url_path(strip_query_string("page_url")))
        .filter(is_listing | path.rlike(PRODUCT_PATH_PATTERN))
        .select("cookie_id", "epoch_us", "epoch_ts", "path")
    )
    with_listing = with_running_max(
        page_views,
        "came_from",
        F.when(is_listing, F.struct("epoch_us", "path")),
        keys=["cookie_id"],
        order=["epoch_us"],
        block=bucket("epoch_ts", ORDERING_SLICE_SECONDS),
    )
    return with_listing.filter(~is_listing).select(
        "cookie_id", path.alias("product"), F.col("came_from.path").alias("listing")
    )


def _assign_categories(views: DataFrame) -> DataFrame:
    """Return each product's ``viewers`` and category (``own_shelf``), null if it has no listing.

    Listings that refer many product views overall, such as the search page, are down-weighted.
    """
    referrals = views.dropna(subset=["listing"]).groupBy("product", "listing").count()
    listing_totals = referrals.groupBy("listing").agg(F.sum("count").alias("reach"))
    scored_listing = F.struct(F.col("count") / F.sqrt("reach"), "listing")
    categories = (
        skew_join(referrals, listing_totals, ["listing"])
        .groupBy("product")
        .agg(F.max(scored_listing)["listing"].alias("own_shelf"))
    )
    viewer_counts = views.groupBy("product").agg(
        F.count_distinct("cookie_id").alias("viewers")
    )
    return viewer_counts.join(categories, "product", "left")


def _rank_by_popularity(catalog: DataFrame) -> DataFrame:
    """Add each product's rank within its category as ``place``, where 1 has the most viewers."""
    return with_running_total(
        catalog.withColumn("lot", F.pmod(F.xxhash64("product"), _NUM_BUCKETS)),
        "place",
        F.lit(1),
        keys=["shelf"],
        order=["product"],
        block=F.col("lot") - F.col("viewers") * _NUM_BUCKETS,
    )


def page_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = BEACON_CUTOFF
) -> DataFrame:
    """Recommend ten unseen product pages for each browser, based on all browsers' visits."""
    return recommend_products(read_beacons(spark, data_dir), cutoff)
