"""Poisson bootstrap confidence intervals for a ratio of sums.

Each resample weights every unit by a Poisson(1) count, so no list of units is needed to sample from.
Identical units share one draw, since a sum of Poisson counts is also Poisson, so the cost scales
with the number of distinct units rather than with traffic. Draws are hash-based and deterministic.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.shuffles import spread


def bootstrap_ratio_intervals(
    units: DataFrame,
    keys: Sequence[str],
    num_resamples: int = 1000,
    confidence_level: float = 0.95,
) -> DataFrame:
    """Compute ``sum(total) / sum(size)`` and its bootstrap confidence interval for each key.

    The result has the number of ``units``, their summed ``size``, the exact ``ratio``, and the
    percentile bounds ``low`` and ``high`` that cover ``confidence_level`` of the resampled ratios.
    """
    group_cols = [*keys, "total", "size"]
    resample = F.col("resample")
    unit_count = F.col("count")
    is_original = resample == 0
    weight = F.when(is_original, unit_count).otherwise(
        poisson_quantile(unit_count, F.col("deviate"))
    )
    ratios = (
        spread(units.groupBy(*group_cols).count(), "total", "size")
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples))))
        .withColumn("deviate", normal(F.xxhash64(*group_cols, resample)))
        .withColumn("weight", weight)
        .groupBy(*keys, resample)
        .agg(
            F.sum("weight").alias("units"),
            F.expr("sum(weight * size) as size"),
            F.expr("try_divide(sum(weight * total), sum(weight * size)) as ratio"),
        )
    )
    observed_stats = [
        F.max(F.when(is_original, F.col(c))).alias(c)
        for c in ("units", "size", "ratio")
    ]
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
    bounds = F.percentile(F.when(~is_original, F.col("ratio")), quantiles)
    return ratios.groupBy(*keys).agg(
        *observed_stats, bounds[0].alias("low"), bounds[1].alias("high")
    )


def normal(hash_value: Column) -> Column:
    """Convert the two halves of a 64-bit hash to a standard normal deviate using Box-Muller."""
    u1 = (F.shiftrightunsigned(hash_value, 32) + 0.5) / 2**32
    u2 = F.pmod(hash_value, 2**32) / 2**32
    return F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)


def poisson_quantile(mean: Column, deviate: Column) -> Column:
    """Approximate the Poisson count at the same quantile as a standard normal ``deviate``.

    Uses the second-order expansion in Giles, "Algorithm 955: Approximation of the inverse
    Poisson cumulative distribution function", 2016. The error in its probabilities is at most 0.011
    for a ``mean`` of 1, and smaller for larger means.
    """
    stddev = F.sqrt(mean)
    z = F.greatest(deviate, -2 * stddev)
    count = mean + stddev * z + (z * z + 2) * (1 / 6 - z / (72 * stddev))
    return F.greatest(F.floor(count), F.lit(0))
