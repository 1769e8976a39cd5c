"""P-values for rank tests.

Spark has no distribution functions, so these are Arrow UDFs. They receive one row of aggregated
statistics per test, never the raw observations.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, struct


def _normal_two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _inversion_count_cdf(n: int, max_inversions: int) -> float:
    """Return the fraction of permutations of n values with at most ``max_inversions``."""
    pmf = np.ones(1)
    for size in range(2, n + 1):
        pmf = np.convolve(pmf, np.full(size, 1 / size))[: max_inversions + 1]
    return float(pmf.sum())


def kendall_two_sided_p_value(
    n: int, concordant: int, discordant: int, tie_term: int
) -> float:
    """Return the two-sided p-value of Kendall's test: exact without ties, else normal-approximated.

    ``tie_term`` is the sum of t(t - 1)(2t + 5) over the groups of t tied values.
    """
    if n < 3 or concordant + discordant == 0:
        return math.nan
    if tie_term == 0:
        return min(1.0, 2 * _inversion_count_cdf(n, min(concordant, discordant)))
    variance = (n * (n - 1) * (2 * n + 5) - tie_term) / 18
    return _normal_two_sided_p_value((concordant - discordant) / math.sqrt(variance))


def correlation_tails(r: float, n: int) -> float:
    """Return the two-sided p-value of a correlation of n pairs, using Student's t with n - 2 dof.

    Uses the finite series of Abramowitz and Stegun 26.7.3 and 26.7.4, with sin(theta) = |r|.
    """
    if n < 3 or math.isnan(r):
        return math.nan
    sine, dof = abs(r), n - 2
    if sine >= 1:
        return 0.0
    cosine = math.sqrt(1 - sine * sine)
    powers = np.arange(dof % 2, dof - 1, 2)
    weights = np.cumprod(np.maximum(powers - 1, 1) / np.maximum(powers, 1))
    series = sine * float(weights @ cosine**powers)
    central_prob = (math.asin(sine) + series) * 2 / math.pi if dof % 2 else series
    return max(0.0, 1 - central_prob)


def kendall_p_value(
    n: Column, concordant: Column, discordant: Column, tie_term: Column
) -> Column:
    """Apply ``kendall_two_sided_p_value`` to columns; null where the test is undefined."""

    @pandas_udf("double")
    def p_values(test_stats: pd.DataFrame) -> pd.Series:
        rows = test_stats.itertuples(index=False)
        return pd.Series(
            [kendall_two_sided_p_value(*row) for row in rows], dtype="float64"
        )

    return p_values(struct(n, concordant, discordant, tie_term))


def correlation_p_value(r: Column, n: Column) -> Column:
    """Apply ``correlation_tails`` to columns; null where the test is undefined."""

    @pandas_udf("double")
    def p_values(correlations: pd.Series, sample_sizes: pd.Series) -> pd.Series:
        return pd.Series(
            map(correlation_tails, correlations, sample_sizes), dtype="float64"
        )

    return p_values(r, n)
