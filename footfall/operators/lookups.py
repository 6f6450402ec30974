"""Look up values in rule tables by substring, longest prefix or narrowest range.

These are non-equi conditions, so joining on them directly compares every value with every rule.
Each lookup derives an equi-join key instead, which lets Spark broadcast small rule tables and
shuffle large ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import bucket, evaluate_once
from footfall.functions.fields import ipv4_number
from footfall.functions.urls import url_path
from footfall.operators.shuffles import skew_join
from footfall.storage.scratch import materialize

USER_AGENT_FACETS = ("browser", "platform", "robot")

_TOKEN_PREFIX_LENGTH = 3
_MAX_IPV4 = 2**32 - 1
_ADDRESSES_PER_BLOCK = 2**16


def with_user_agent_families(
    df: DataFrame, rules: DataFrame, facets: Sequence[str] = USER_AGENT_FACETS
) -> DataFrame:
    """Add one column per facet with the ``family`` of the best matching rule for ``ua``, or null.

    A rule matches if its ``token`` is a case-insensitive literal substring of the user agent. The
    lowest ``priority`` wins, with ties broken by lowest ``rule_id``. Each distinct user agent is
    matched once. ``df`` is materialized because it is read twice, so prefer aggregating it first.
    """
    rules = rules.filter(F.col("facet").isin(*facets)).withColumn(
        "token", F.lower("token")
    )
    df = materialize(df)
    return skew_join(df, _join_agent_families(df, rules, facets), ["ua"])


def _join_agent_families(
    df: DataFrame, rules: DataFrame, facets: Sequence[str]
) -> DataFrame:
    """Match each user agent against only the rules whose token prefix is one of its n-grams."""
    text = F.col("text")

    def ngrams(length: int) -> Column:
        positions = F.sequence(F.lit(1), F.length(text) + 1)
        return F.transform(positions, lambda pos: F.substring(text, pos, F.lit(length)))

    join_keys = F.array_distinct(
        F.concat(*[ngrams(length) for length in range(_TOKEN_PREFIX_LENGTH + 1)])
    )
    precedence = F.struct("priority", "rule_id", "family")
    return (
        df.select("ua")
        .distinct()
        .withColumn("text", F.lower("ua"))
        .withColumn("key", F.explode(join_keys))
        .join(
            rules.withColumn("key", F.substring("token", 1, _TOKEN_PREFIX_LENGTH)),
            "key",
        )
        .filter(text.contains(F.col("token")))
        .groupBy("ua")
        .agg(
            *[
                F.min(F.when(F.col("facet") == f, precedence))["family"].alias(f)
                for f in facets
            ]
        )
    )


def lookup_url_sections(urls: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the ``site_section`` of each distinct ``url`` by longest path prefix match.

    Each path is truncated to every prefix length in ``routes`` and equi-joined with the prefixes.
    URLs without a matching route are omitted.
    """
    prefix_lengths = routes.agg(F.collect_set(F.length("path_prefix"))).scalar()
    return (
        urls.select("url")
        .distinct()
        .withColumn("path", evaluate_once(url_path("url")))
        .withColumn("lengths", prefix_lengths)
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("length") <= F.length("path"))
        .withColumn("path_prefix", F.left("path", "length"))
        .join(routes, "path_prefix")
        .groupBy("url")
        .agg(F.max_by("site_section", "length").alias("site_section"))
    )


def with_network(clients: DataFrame, networks: DataFrame) -> DataFrame:
    """Add the ``provider`` and ``kind`` of the narrowest IPv4 range containing ``client_ip``.

    ``clients`` has one row per address. Ties are broken by ``network_id``, and unmatched addresses
    get nulls. Ranges are exploded into the /16 blocks they overlap, so an address is compared only
    with the ranges in its own block.
    """
    first_ip = F.greatest("first_ip", F.lit(0))
    last_ip = F.least("last_ip", F.lit(_MAX_IPV4))
    blocks = F.sequence(
        bucket(first_ip, _ADDRESSES_PER_BLOCK), bucket(last_ip, _ADDRESSES_PER_BLOCK)
    )
    width = F.col("last_ip").cast("decimal(20)") - F.col("first_ip")
    ranges = networks.filter(first_ip <= last_ip).select(
        "first_ip",
        "last_ip",
        F.struct(width.alias("width"), "network_id", "provider", "kind").alias(
            "network"
        ),
        F.explode(blocks).alias("block"),
    )
    ip_number = F.col("_number")
    in_block = bucket(ip_number, _ADDRESSES_PER_BLOCK) == F.col("block")
    in_range = ip_number.between(F.col("first_ip"), F.col("last_ip"))
    # Hash non-IPv4 addresses to negative numbers to avoid skew on a single join key.
    fallback_number = -1 - F.pmod(F.xxhash64("client_ip"), F.lit(_MAX_IPV4))
    return (
        clients.withColumn(
            "_number", F.coalesce(ipv4_number("client_ip"), fallback_number)
        )
        .join(ranges, in_block & in_range, "left")
        .groupBy(*clients.columns)
        .agg(F.min("network").alias("network"))
        .select(*clients.columns, "network.provider", "network.kind")
    )
