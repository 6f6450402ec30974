"""Compute exact percentiles without collecting the values of a group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.shuffles import skew_join

_BANDS_PER_DOUBLING = 16
_ZERO_BAND = -(2**31)


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return, for each key, the values at ascending ranks ``ceil(n * percent / 100)``.

    ``histogram`` holds the frequency (``count``) of each non-negative value of ``value_col`` per
    key. A value may appear in several rows, and nulls are ignored. ``percentiles`` maps output
    column names to integer percentages.

    Values are binned into narrow logarithmic bands, at most a few thousand per key. The band counts
    identify which band contains each target rank, and only those bands are sorted.
    """
    band = F.coalesce(
        F.floor(F.log2(value_col) * _BANDS_PER_DOUBLING), F.lit(_ZERO_BAND)
    )
    banded = histogram.filter(F.col(value_col).isNotNull()).withColumn("band", band)

    def contains_rank(percent: int, offset: Column, count: Column) -> Column:
        rank = F.expr(f"(n * {percent:d} + 99) div 100")
        return (offset < rank) & (rank <= offset + count)

    key_window = Window.partitionBy(*keys)
    band_count = F.col("in_band")
    band_offset = F.col("before_band")
    target_bands = (
        banded.groupBy(*keys, "band")
        .agg(F.sum("count").alias("in_band"))
        .withColumn("n", F.sum(band_count).over(key_window))
        .withColumn(
            "before_band",
            F.sum(band_count).over(key_window.orderBy("band")) - band_count,
        )
        .filter(
            F.array_max(
                F.array(
                    *[
                        contains_rank(p, band_offset, band_count)
                        for p in percentiles.values()
                    ]
                )
            )
        )
    )
    count = F.col("count")
    cumulative_count = F.sum(count).over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    return (
        skew_join(banded, target_bands, [*keys, "band"], "inner")
        .groupBy(*keys, "band", "n", "before_band", value_col)
        .agg(F.sum(count).alias("count"))
        .withColumn("before", band_offset + cumulative_count - count)
        .groupBy(*keys)
        .agg(
            *[
                F.min(
                    F.when(
                        contains_rank(percent, F.col("before"), count), F.col(value_col)
                    )
                ).alias(name)
                for name, percent in percentiles.items()
            ]
        )
    )
