"""Learn the session inactivity threshold from the gaps between hits.

On a log scale, within-session and between-session gaps form a bimodal distribution. A two-component
Gaussian mixture is fitted to it, and the threshold is where the second becomes more likely (Halfaker
et al., "User session identification based on strong regularities in inter-activity time", 2015).

Spark aggregates all gaps into fewer than 6,000 narrow bins. The fit needs only each bin's count,
mean and variance, so it requires no further pass over the log.
"""

import bisect
import itertools
import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.timeline import pauses
from footfall.sources.hits import read_access_hits

# Gaps are whole seconds. Without a lower bound, a component would collapse onto the 1-second gap.
MIN_SD = 0.5

_BINS_PER_UNIT = 128
_NUM_INITIAL_POINTS = 6
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-8
_FIT_COLUMNS = ("short_weight", "short_mean", "short_sd", "long_mean", "long_sd")


class BinStats(NamedTuple):
    """The ``count``, ``mean`` and ``variance`` of the values in each bin."""

    count: np.ndarray
    mean: np.ndarray
    variance: np.ndarray


class GaussianMixture(NamedTuple):
    """The ``weight``, ``mean`` and ``sd`` of two normal components."""

    weight: np.ndarray
    mean: np.ndarray
    sd: np.ndarray

    def log_densities(self, mean: np.ndarray, variance: np.ndarray) -> np.ndarray:
        """Return the mean weighted log density of each bin (row) under each component (column)."""
        squared_deviations = (mean[:, None] - self.mean) ** 2 + variance[:, None]
        return np.log(
            self.weight / (self.sd * math.sqrt(math.tau))
        ) - squared_deviations / (2 * self.sd**2)


def fit_mixture(bins: BinStats) -> GaussianMixture:
    """Run EM from multiple initializations and return the best fit, components sorted by mean."""
    initial_means = np.linspace(bins.mean.min(), bins.mean.max(), _NUM_INITIAL_POINTS)
    initial_mixtures = [
        GaussianMixture(np.full(2, 0.5), np.array(means), np.array(sds))
        for means in itertools.combinations(initial_means, 2)
        for sds in [(1.0, 1.0), (MIN_SD, 3.0), (3.0, MIN_SD)]
    ]
    _, best = max(
        (_run_em(bins, initial) for initial in initial_mixtures), key=lambda fit: fit[0]
    )
    return GaussianMixture(*(param[np.argsort(best.mean)] for param in best))


def _run_em(bins: BinStats, mixture: GaussianMixture) -> tuple[float, GaussianMixture]:
    """Run expectation maximization and return the mean log-likelihood and the fitted mixture."""
    bin_weights = bins.count / bins.count.sum()
    log_likelihood = -math.inf
    for _ in range(_MAX_ITERATIONS):
        log_densities = mixture.log_densities(bins.mean, bins.variance)
        log_marginal = np.logaddexp(log_densities[:, 0], log_densities[:, 1])
        prev_log_likelihood = log_likelihood
        log_likelihood = float(bin_weights @ log_marginal)
        if log_likelihood - prev_log_likelihood < _TOLERANCE:
            break
        responsibilities = (
            np.exp(log_densities - log_marginal[:, None]) * bin_weights[:, None]
            + np.finfo(float).tiny
        )
        weight = responsibilities.sum(axis=0)
        mean = bins.mean @ responsibilities / weight
        variance = (bins.mean**2 + bins.variance) @ responsibilities / weight - mean**2
        mixture = GaussianMixture(
            weight, mean, np.sqrt(np.maximum(variance, MIN_SD**2))
        )
    return log_likelihood, mixture


def find_gap_threshold(mixture: GaussianMixture) -> int | None:
    """Find the first whole second between the means where the long component is at least as likely."""

    def is_long_gap(seconds: int) -> bool:
        short_log_density, long_log_density = mixture.log_densities(
            np.log([seconds]), np.zeros(1)
        )[0]
        return bool(long_log_density >= short_log_density)

    lower, upper = (math.floor(math.exp(mean)) for mean in mixture.mean)
    candidates = range(lower + 1, upper + 1)
    index = bisect.bisect_left(candidates, True, key=is_long_gap)
    return candidates[index] if index < len(candidates) else None


def fit_gap_model(hits: DataFrame) -> DataFrame:
    """Return one row with the number of ``gaps``, the mixture and the ``gap_seconds`` threshold.

    With fewer than two distinct gap lengths no model can be fitted, and only ``gaps`` is non-null.
    """
    log_gap = F.log("pause")
    occurrences = F.col("occurrences")
    rows = (
        pauses(hits)
        .filter(F.col("pause") > 0)
        .groupBy(F.floor(log_gap * _BINS_PER_UNIT).alias("bin"))
        .agg(
            F.sum(occurrences).alias("gaps"),
            (F.sum(log_gap * occurrences) / F.sum(occurrences)).alias("mean"),
            (F.sum(log_gap * log_gap * occurrences) / F.sum(occurrences)).alias(
                "mean_square"
            ),
            (F.min("pause") < F.max("pause")).alias("varies"),
        )
        .collect()
    )
    params, threshold = [None] * len(_FIT_COLUMNS), None
    if len(rows) > 1 or any(row.varies for row in rows):
        count, mean, mean_square = np.array([row[1:4] for row in sorted(rows)]).T
        mixture = fit_mixture(
            BinStats(count, mean, np.maximum(mean_square - mean**2, 0))
        )
        (weight, _), (short_mean, long_mean), (short_sd, long_sd) = np.array(
            mixture
        ).tolist()
        params, threshold = [
            weight,
            short_mean,
            short_sd,
            long_mean,
            long_sd,
        ], find_gap_threshold(mixture)
    return hits.sparkSession.range(0, 1, 1, 1).select(
        F.lit(sum(row.gaps for row in rows)).cast("bigint").alias("gaps"),
        *[
            F.lit(v).cast("double").alias(name)
            for name, v in zip(_FIT_COLUMNS, params, strict=True)
        ],
        F.lit(threshold).cast("bigint").alias("gap_seconds"),
    )


def learn_session_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the inactivity threshold that best separates gaps within and between sessions."""
    return fit_gap_model(read_access_hits(spark, data_dir))
