"""An exact Jaccard similarity join over sets stored as one row per member.

Candidates are generated by prefix filtering: with items ordered from rare to common, two similar
sets must share several of their rarest items (Xiao, Wang, Lin and Yu, "Efficient similarity joins
for near duplicate detection", 2008). If items are hashed into fewer groups than that required
overlap, some group must contain two shared items (Wang et al., "Local similarity search for
unstructured text", 2016). Sets are therefore compared only if they share a *pair* of rare items, so
a single popular item generates no candidates. No set is collected in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.sketches import set_fingerprint
from footfall.operators.shuffles import skew_join
from footfall.storage.scratch import materialize

# A set is split into one hash group per this many items of required overlap.
_SHARED_PER_HAND = 8

# Items are ordered by logarithmic frequency band, then by hash bucket within the band. This gives
# few ties while bounding the number of levels in a set of any size.
_BANDS_PER_DOUBLING = 4
_NUM_BUCKETS = 256

_ROUNDING_TOLERANCE = 1e-6


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find pairs of sets with ``min_size`` or more items and a Jaccard index >= ``threshold``.

    ``members`` has ``owner`` and ``item``, and may contain duplicates. The result has ``owner_a``,
    which is less than ``owner_b``, the number of ``shared`` items and ``jaccard``. Identical sets
    are deduplicated to one representative before comparison.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    members = materialize(members.select("owner", "item").distinct())
    owners = materialize(_assign_set_representatives(members, min_size))
    representatives = owners.filter(F.col("owner") == F.col("set"))
    items = materialize(_get_shared_items(members.join(representatives, "owner")))

    self_pairs = representatives.selectExpr(
        "set as a", "set as b", "size as shared", "1d as jaccard"
    )
    return (
        _verify_candidate_pairs(
            _generate_candidate_pairs(items, threshold), items, threshold
        )
        .unionByName(self_pairs)
        .join(owners.selectExpr("set as a", "owner as one"), "a")
        .join(owners.selectExpr("set as b", "owner as other"), "b")
        .filter("a != b or one < other")
        .selectExpr(
            "least(one, other) as owner_a",
            "greatest(one, other) as owner_b",
            "shared",
            "jaccard",
        )
    )


def _assign_set_representatives(members: DataFrame, min_size: int) -> DataFrame:
    """Map each ``owner`` with ``min_size`` or more items to its ``size`` and canonical ``set``."""
    sets = (
        members.groupBy("owner")
        .agg(F.count("*").alias("size"), set_fingerprint("item").alias("content"))
        .filter(F.col("size") >= min_size)
    )
    representatives = sets.groupBy("size", "content").agg(F.min("owner").alias("set"))
    return skew_join(sets, representatives, ["size", "content"]).select(
        "owner", "size", "set"
    )


def _get_shared_items(members: DataFrame) -> DataFrame:
    """Return the items that occur in multiple sets, with a ``level`` that rises with frequency."""
    band = F.floor(F.log2("count") * _BANDS_PER_DOUBLING)
    level = (band * _NUM_BUCKETS + F.pmod(F.xxhash64("item"), _NUM_BUCKETS)).alias(
        "level"
    )
    levels = (
        members.groupBy("item").count().filter(F.col("count") > 1).select("item", level)
    )
    return skew_join(members, levels, ["item"], "inner").select(
        "set", "size", "item", "level"
    )


def _signatures(items: DataFrame, threshold: float) -> DataFrame:
    """Hash each set's rare item pairs into signatures, for each size class of a smaller match.

    ``rest`` is an upper bound on the overlap with a set whose rarest shared items include the pair.
    Sets so small that one shared item may suffice skip hash grouping (``hands`` is 0) and use
    single-item signatures.
    """

    def size_class(size: Column) -> Column:
        return F.length(F.bin(F.greatest(F.floor(size), F.lit(1)))) - 1

    set_window = Window.partitionBy("set")
    suffix_counts = (
        items.groupBy("set", "level")
        .count()
        .withColumn("rest", F.sum("count").over(set_window.orderBy(F.desc("level"))))
        .withColumn("shareable", F.sum("count").over(set_window))
    )
    size = F.col("size")
    num_groups = F.col("hands")
    item_hash = F.xxhash64("item")
    size_classes = F.sequence(size_class(size * threshold), size_class(size))
    group_id = F.when(
        num_groups > 0, F.pmod(F.xxhash64(item_hash), num_groups)
    ).otherwise(item_hash)
    return (
        items.join(suffix_counts, ["set", "level"])
        .withColumn("class", F.explode(size_classes))
        .withColumn("hands", F.floor(F.pow(2, "class") * threshold / _SHARED_PER_HAND))
        .withColumn(
            "rest",
            F.least(F.col("rest") + num_groups, "shareable") + _ROUNDING_TOLERANCE,
        )
        .filter(F.col("rest") >= size * threshold)
        .groupBy("set", size, "class", num_groups, group_id.alias("hand"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct(item_hash.alias("item"), "rest"))
            ).alias("cards")
        )
        .selectExpr("*", "posexplode(cards) as (place, one)")
        .selectExpr(
            "*",
            "explode(slice(cards, place + if(hands > 0, 2, 1), size(cards))) as other",
        )
        .select(
            "set",
            size,
            F.xxhash64("class", "one.item", "other.item").alias("signature"),
            F.least("one.rest", "other.rest").alias("rest"),
            (F.col("class") == size_class(size)).alias("in_own_class"),
        )
    )


def _generate_candidate_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Return pairs that share a signature and have enough items left to reach ``threshold``."""
    signatures = materialize(_signatures(items, threshold))
    min_overlap_ratio = threshold / (1 + threshold)
    smaller_set_filter = F.col("in_own_class") & (
        F.col("rest") >= F.col("size") * 2 * min_overlap_ratio
    )

    def alias_side(side: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "signature",
            f"set as {side}",
            f"size as size_{side}",
            f"rest as rest_{side}",
        )

    return (
        alias_side("a", signatures.filter(smaller_set_filter))
        .join(alias_side("b", signatures), "signature")
        .filter("size_a < size_b or size_a = size_b and a < b")
        .filter(
            F.least("rest_a", "rest_b")
            >= (F.col("size_a") + F.col("size_b")) * min_overlap_ratio
        )
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Filter candidates by exact Jaccard index, looking up the smaller set's items in the larger."""
    return (
        candidates.join(items.selectExpr("set as a", "item"), "a")
        .join(items.selectExpr("set as b", "item"), ["b", "item"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"))
        .selectExpr(
            "a", "b", "shared", "shared / (size_a + size_b - shared) as jaccard"
        )
        .filter(F.col("jaccard") >= threshold)
    )
