"""Vectorized tail probabilities of test statistics.

Small upper tails are computed directly rather than as one minus the lower tail, so tiny p-values retain precision.
An undefined statistic or undefined degrees of freedom produce NaN.
"""

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np

_MAX_TERMS = 100_000

# Scalar evaluation is faster than vectorized evaluation for arrays up to this size.
_SCALAR_THRESHOLD = 32


def _apply_elementwise(func: Callable[..., float], *arrays) -> np.ndarray:
    return np.asarray(np.frompyfunc(func, len(arrays), 1)(*arrays), dtype=float)


def _broadcast_floats(*values) -> tuple[np.ndarray, ...]:
    return np.broadcast_arrays(*(np.asarray(value, dtype=float) for value in values))


def _beta_fraction(a, b, x, y):
    """Evaluate the incomplete beta continued fraction (DiDonato and Morris, 1992) on floats or arrays."""
    lambda_plus_one = a * y - b * x + 1
    value = lentz_c = a * lambda_plus_one / (a + 1)
    lentz_d = 0.0
    for m in range(1, _MAX_TERMS):
        common_term = m * (b - m) * x / (a + 2 * m - 1)
        numerator = common_term * (a + m - 1) * (a + b + m - 1) * x / (a + 2 * m - 1)
        denominator = (
            m
            + common_term
            + (a + m) * (lambda_plus_one + m * (1 + y)) / (a + 2 * m + 1)
        )
        lentz_d = 1 / (denominator + numerator * lentz_d)
        lentz_c = denominator + numerator / lentz_c
        value = value * lentz_c * lentz_d
        if m % 8 == 0 and not np.any(abs(lentz_c * lentz_d - 1) > 1e-14):
            break
    return value


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ln B(a, b), using Stirling's series for large arguments to avoid cancellation between log-gammas."""
    small, large = np.minimum(a, b), np.maximum(a, b)
    total = a + b
    stirling = (
        small
        - (large - 0.5) * np.log1p(small / large)
        - small * np.log(total)
        + small / (12 * large * total)
    )
    exact = _apply_elementwise(math.lgamma, large) - _apply_elementwise(
        math.lgamma, total
    )
    return _apply_elementwise(math.lgamma, small) + np.where(
        large > 1e4, stirling, exact
    )


def f_upper(statistic, numerator_df, denominator_df) -> np.ndarray:
    """Return the F upper tail. Small statistics use the complement of the lower tail, which converges faster."""
    statistic, df1, df2 = _broadcast_floats(statistic, numerator_df, denominator_df)
    df1 = np.where(df1 > 0, df1, np.nan)
    df2 = np.where(df2 > 0, df2, np.nan)
    with np.errstate(all="ignore"):
        odds = np.maximum(statistic, 0) * df1 / df2
        use_lower = statistic < 1 + 1.5 / df1
        a, b, odds = (
            np.where(use_lower, df1, df2) / 2,
            np.where(use_lower, df2, df1) / 2,
            np.where(use_lower, 1 / odds, odds),
        )
        beta_args = a, b, 1 / (1 + odds), 1 / (1 + 1 / odds)
        prefactor = np.exp(
            -a * np.log1p(odds) - b * np.log1p(1 / odds) - _log_beta(a, b)
        )
        tail = prefactor / (
            _apply_elementwise(_beta_fraction, *beta_args)
            if a.size <= _SCALAR_THRESHOLD
            else _beta_fraction(*beta_args)
        )
    return np.where(use_lower, 1 - tail, tail)[()]


def t_two_sided(statistic, df) -> np.ndarray:
    return f_upper(np.square(np.asarray(statistic, dtype=float)), 1, df)


def t_critical(level: float, df) -> np.ndarray:
    """Find the two-sided critical t value at confidence `level` by bisection, once per distinct df."""
    unique_df, inverse_indices = np.unique(
        np.asarray(df, dtype=float), return_inverse=True
    )
    low = np.full(unique_df.shape, -25.0)
    high = np.full(unique_df.shape, 25.0)
    for _ in range(55):
        mid = (low + high) / 2
        below_critical = t_two_sided(np.exp(mid), unique_df) > 1 - level
        low = np.where(below_critical, mid, low)
        high = np.where(below_critical, high, mid)
    return np.where(unique_df > 0, np.exp(high), np.nan)[inverse_indices]


def chi_square_upper(statistic, df) -> np.ndarray:
    """Return the chi-square upper tail, using the limit of df * F as the denominator df tends to infinity."""
    statistic, df = _broadcast_floats(statistic, df)
    with np.errstate(all="ignore"):
        return f_upper(statistic / df, df, 1e20)


def normal_upper(z) -> np.ndarray:
    return 0.5 * _apply_elementwise(
        math.erfc, np.asarray(z, dtype=float) / math.sqrt(2)
    )


def mills_ratio(z) -> np.ndarray:
    """Return the normal upper tail divided by the density, for z >= 0.

    Uses Laplace's continued fraction for large z to avoid underflow.
    """
    z = np.asarray(z, dtype=float)
    small_z = np.minimum(z, 5)
    large_z = np.maximum(z, 5)
    fraction = large_z
    for term in range(60, 0, -1):
        fraction = large_z + term / fraction
    return np.where(
        z < 5,
        normal_upper(small_z) * np.exp(small_z * small_z / 2) * math.sqrt(2 * math.pi),
        1 / fraction,
    )


def normal_quantile(probability) -> np.ndarray:
    return _apply_elementwise(NormalDist().inv_cdf, probability)
