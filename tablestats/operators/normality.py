"""Tests of whether a column, such as a model's residuals, is normally distributed."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from numpy.polynomial.chebyshev import Chebyshev, cheb2poly
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, kurtosis, skewness, stddev

from tablestats.functions import as_column, quoted, tails
from tablestats.functions.significance import apply_vectorized
from tablestats.operators.joins import join_summary
from tablestats.operators.ordering import GroupOrdering, position
from tablestats.operators.tasks import map_rows
from tablestats.session import checkpoint

SHAPIRO_MAX_ROWS = 5000

# Royston (1995), lowest power first: corrections to the two outermost weights in 1/sqrt(n), then the mean
# and log standard deviation of the transformed W, in n up to 11 rows and in ln(n) from 12.
_SHAPIRO_WEIGHT_COEFFICIENTS = (
    (0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056),
    (0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
)
_SMALL_MEAN = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_LOG_SD = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_LOG_SD = (-0.4803, -0.082676, 0.0030302)

# Stephens (1986): for a modified statistic up to each bound, the quadratic that gives ln(1 - p) in the
# first two ranges and ln(p) in the last two.
_CRAMER_VON_MISES_COEFFICIENTS = {
    0.0275: (-13.953, 775.5, -12542.61),
    0.051: (-5.903, 179.546, -1515.29),
    0.092: (0.886, -31.62, 10.897),
    1.1: (1.111, -34.242, 12.832),
}
_ANDERSON_DARLING_COEFFICIENTS = {
    0.2: (-13.436, 101.14, -223.73),
    0.34: (-8.318, 42.796, -59.938),
    0.6: (0.9177, -4.279, -1.38),
    10.0: (1.2937, -5.709, 0.0186),
}


def _shapiro_weights(n: int) -> np.ndarray:
    scores = tails.normal_quantile((np.arange(1, n + 1) - 0.375) / (n + 0.25))
    weights = scores / np.linalg.norm(scores)
    outer = 2 if n > 5 else 1 if n > 3 else 0
    for place in range(outer):
        weights[-1 - place] += polyval(n**-0.5, _SHAPIRO_WEIGHT_COEFFICIENTS[place])
        weights[place] = -weights[-1 - place]
    inner = weights[outer : n - outer]
    inner *= np.sqrt(1 - 2 * np.sum(np.square(weights[:outer]))) / np.linalg.norm(inner)
    return weights


def with_normal_log_tails(df: DataFrame, z: str) -> DataFrame:
    """Add `log_below` and `log_above`: the logarithms of the normal probabilities on either side of a column.

    They are native expressions, and finite even where a tail underflows. With t = 4 / (4 + |z|), the logarithm of
    Mills' ratio over t is so smooth in t that one polynomial gives it to 13 digits for every z.
    """

    def smooth_part(t: np.ndarray) -> np.ndarray:
        return np.log(tails.mills_ratio(4 / t - 4) / t)

    coefficients = cheb2poly(
        Chebyshev.interpolate(smooth_part, 24, domain=[0, 1]).coef
    ).tolist()
    polynomial = reduce(
        lambda inner, coefficient: f"({inner}) * _u + {coefficient!r}D",
        reversed(coefficients),
        "0D",
    )
    z = quoted(z)
    smaller = f"{polynomial} - ln(1 + abs({z}) / 4) - ({z} * {z} + ln(2 * pi())) / 2"
    larger = "log1p(-exp(_tail))"
    return (
        df.withColumn("_u", expr(f"8 / (4 + abs({z})) - 1"))
        .withColumn("_tail", expr(smaller))
        .selectExpr(
            "*",
            f"IF({z} < 0, _tail, {larger}) AS log_below",
            f"IF({z} < 0, {larger}, _tail) AS log_above",
        )
        .drop("_u", "_tail")
    )


def _shapiro_p_value(w: np.ndarray, n: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        gap = np.log1p(-np.minimum(w, 1))
        bent = -np.log(np.maximum(0.459 * n - 2.273 - gap, 0))
        small = (bent - polyval(n, _SMALL_MEAN)) / np.exp(polyval(n, _SMALL_LOG_SD))
        large = (gap - polyval(np.log(n), _LARGE_MEAN)) / np.exp(
            polyval(np.log(n), _LARGE_LOG_SD)
        )
        three = np.clip(6 / np.pi * np.arcsin(np.sqrt(np.minimum(w, 1))) - 2, 0, 1)
        return np.where(
            n == 3, three, tails.normal_upper(np.where(n < 12, small, large))
        )


def _stephens_p_value(statistic: np.ndarray, curves: dict[float, tuple]) -> np.ndarray:
    statistic = np.minimum(statistic, max(curves))
    values = [
        np.exp(np.minimum(polyval(statistic, curve), 0)) for curve in curves.values()
    ]
    return np.select(
        [statistic <= bound for bound in curves],
        [1 - values[0], 1 - values[1], *values[2:]],
        np.nan,
    )


def _kolmogorov_p_value(distance: np.ndarray, n: np.ndarray) -> np.ndarray:
    scaled = np.maximum(distance * np.sqrt(n), 0.1)
    k = np.arange(1, 51)
    return np.clip(
        2 * np.exp(-2 * np.square(np.outer(scaled, k))) @ (-1.0) ** (k - 1), 0, 1
    )


_P_VALUE_FUNCTIONS = {
    "kolmogorov_smirnov": _kolmogorov_p_value,
    "cramer_von_mises": lambda w, n: _stephens_p_value(
        w * (1 + 0.5 / n), _CRAMER_VON_MISES_COEFFICIENTS
    ),
    "anderson_darling": lambda a, n: _stephens_p_value(
        a * (1 + 0.75 / n + 2.25 / n**2), _ANDERSON_DARLING_COEFFICIENTS
    ),
    "shapiro_wilk": _shapiro_p_value,
}


def normality_tests(
    df: DataFrame, value: str, row_id: str, by: Sequence[str] = ()
) -> DataFrame:
    """Kolmogorov-Smirnov, Cramer-von Mises, Anderson-Darling and Shapiro-Wilk: one row per group and `test`.

    The normal has the group's own mean and sd. `row_id` orders tied values. A group needs three values that
    are not all equal, and Shapiro-Wilk is defined only up to 5,000.
    """
    values = df.select(*by, row_id, as_column(value).cast("double").alias("_value"))
    values = checkpoint(values).dropna(subset=["_value"])
    scales = values.groupBy(*by).agg(
        count("*").alias("n"),
        avg("_value").alias("_mean"),
        stddev("_value").alias("_sd"),
    )
    sizes = scales.select("n").where(col("n").between(3, SHAPIRO_MAX_ROWS)).distinct()
    weights = map_rows(
        sizes,
        lambda n: [(_shapiro_weights(n),)],
        ["n"],
        "_weights array<double>",
        keep=["n"],
    )
    places = GroupOrdering(values, ["_value", row_id], by).add(i=position())
    rows = join_summary(
        places, scales.where("n >= 3 AND _sd > 0").join(weights, "n", "left"), by
    ).selectExpr(
        *by,
        "n",
        "i",
        "try_divide(_value - _mean, _sd) AS z",
        "get(_weights, try_cast(i - 1 AS int)) AS weight",
    )
    rows = with_normal_log_tails(rows, "z")
    statistics = rows.groupBy(*by, "n").agg(
        expr(
            "max(greatest(i / n - exp(log_below), exp(log_below) - (i - 1) / n)) AS kolmogorov_smirnov"
        ),
        expr(
            "1 / (12 * n) + sum(pow(exp(log_below) - (2 * i - 1) / (2 * n), 2)) AS cramer_von_mises"
        ),
        expr(
            "-sum(1 + ((2 * i - 1) * log_below + (2 * (n - i) + 1) * log_above) / n) AS anderson_darling"
        ),
        expr("pow(sum(weight * z), 2) / (n - 1) AS shapiro_wilk"),
    )
    tested = statistics.withColumns(
        {
            f"{test}_p": apply_vectorized(p, test, "n")
            for test, p in _P_VALUE_FUNCTIONS.items()
        }
    )
    tests = ", ".join(f"'{test}', {test}, {test}_p" for test in _P_VALUE_FUNCTIONS)
    stacked = tested.selectExpr(
        *by,
        "n",
        f"stack({len(_P_VALUE_FUNCTIONS)}, {tests}) AS (test, statistic, p_value)",
    )
    return stacked.where("statistic IS NOT NULL")


def jarque_bera(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Test normality by `skewness` and `excess_kurtosis`; the statistic is chi-square with 2 df."""
    shape = df.groupBy(*by).agg(
        count(value).alias("n"),
        skewness(value).alias("skewness"),
        kurtosis(value).alias("excess_kurtosis"),
    )
    return shape.selectExpr(
        "*",
        "n * (pow(skewness, 2) / 6 + pow(excess_kurtosis, 2) / 24) AS statistic",
        "exp(-statistic / 2) AS p_value",
    )
