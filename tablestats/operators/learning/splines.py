"""Exact cubic smoothing splines, computed in time linear in the number of knots.

The spline's values and slopes at the knots solve a block-tridiagonal system. It is solved with forward and backward
passes of an information filter (Wecker and Ansley, 1983), which never divides by the knot spacing and so stays accurate
when knots nearly coincide. `flexibility` is the inverse of the roughness penalty; the solver is vectorized over it.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_LOG_FLEXIBILITIES = np.arange(-20.0, 100.0, 3.0)
_FINITE_DIFFERENCE_STEP = 1e-4
_DOF_TOLERANCE = 1e-8


def _forward_information_filter(
    gaps: np.ndarray, weights: np.ndarray, means: np.ndarray, flexibility: np.ndarray
) -> np.ndarray:
    """Return the information matrix [[a, b], [b, c]] and vector (u, v) of each knot's value and slope, given earlier knots."""
    information = np.zeros((5, len(weights), len(flexibility)))
    a, b, c, u, v = information[:, 0]
    for knot, (gap, weight, mean) in enumerate(
        zip(gaps.tolist(), weights.tolist(), means.tolist()), 1
    ):
        a, u = a + weight, u + weight * mean
        determinant = (a * c - b * b) * (knot > 1)
        slope_var = flexibility * gap
        # Prediction step: extrapolate linearly to the next knot, then add the process noise for the gap.
        b, c, v = b - a * gap, c - (2 * b - a * gap) * gap, v - u * gap
        value_var = slope_var * (gap * gap / 3)
        cov = slope_var * (gap / 2)
        upper = 1 + a * value_var + b * cov
        lower = 1 + b * cov + c * slope_var
        scale = 1 / (upper + lower - 1 + determinant * value_var * slope_var / 4)
        u, v = (lower * u - (a * cov + b * slope_var) * v) * scale, (
            upper * v - (b * value_var + c * cov) * u
        ) * scale
        a = (a + determinant * slope_var) * scale
        b = (b - determinant * cov) * scale
        c = (c + determinant * value_var) * scale
        information[:, knot] = a, b, c, u, v
    return information


def _smooth(
    gaps: np.ndarray, weights: np.ndarray, means: np.ndarray, flexibility: np.ndarray
) -> tuple:
    """Return fitted values and slopes, indexed by (knot, flexibility), and the degrees of freedom of each fit."""
    information = _forward_information_filter(
        gaps[::-1], weights[::-1], means[::-1], flexibility
    )[:, ::-1]
    information[[1, 4]] *= -1
    information += _forward_information_filter(gaps, weights, means, flexibility)
    a, b, c, u, v = information
    a += weights[:, None]
    u += (weights * means)[:, None]
    determinant = a * c - b * b
    return (
        (c * u - b * v) / determinant,
        (a * v - b * u) / determinant,
        weights @ (c / determinant),
    )


def _solve_flexibilities(
    gaps: np.ndarray, weights: np.ndarray, dofs: np.ndarray
) -> np.ndarray:
    """Find the flexibility for each target in `dofs` by grid search, then Newton's method with a bisection fallback."""

    def compute_dofs(log_flex: np.ndarray) -> np.ndarray:
        return _smooth(gaps, weights, np.zeros(len(weights)), np.exp(log_flex))[2]

    with np.errstate(all="ignore"):
        grid_dofs = np.fmax.accumulate(compute_dofs(_LOG_FLEXIBILITIES))
        upper_index = np.clip(np.searchsorted(grid_dofs, dofs), 1, len(grid_dofs) - 1)
        low, high = _LOG_FLEXIBILITIES[[upper_index - 1, upper_index]]
        log_flex, unconverged = (
            np.where(dofs > 2, np.interp(dofs, grid_dofs, _LOG_FLEXIBILITIES), -np.inf),
            dofs > 2,
        )
        while unconverged.any():
            current_dofs, perturbed_dofs = np.split(
                compute_dofs(np.append(log_flex, log_flex + _FINITE_DIFFERENCE_STEP)), 2
            )
            low, high = np.where(current_dofs < dofs, log_flex, low), np.where(
                current_dofs < dofs, high, log_flex
            )
            unconverged &= ~(np.abs(current_dofs - dofs) <= _DOF_TOLERANCE * dofs) & (
                high - low > _DOF_TOLERANCE
            )
            newton = log_flex + _FINITE_DIFFERENCE_STEP * (dofs - current_dofs) / (
                perturbed_dofs - current_dofs
            )
            log_flex = np.where(
                unconverged,
                np.where((low < newton) & (newton < high), newton, (low + high) / 2),
                log_flex,
            )
    return np.exp(log_flex)


class Spline(NamedTuple):
    knots: np.ndarray
    values: np.ndarray
    slopes: np.ndarray

    def at(self, x: np.ndarray) -> np.ndarray:
        """Evaluate the spline at `x` by cubic Hermite interpolation, extrapolating linearly outside the knot range."""
        knots, values, slopes = self
        clipped_x = np.clip(x, knots[0], knots[-1])
        left = (
            np.minimum(np.searchsorted(knots, clipped_x, "right"), len(knots) - 1) - 1
        )
        dx = np.diff(knots)[left]
        dy = np.diff(values)[left]
        t = (clipped_x - knots[left]) / dx
        correction = (1 - t) * (slopes[left] * dx - dy) - t * (
            slopes[left + 1] * dx - dy
        )
        extrapolation = (x - clipped_x) * np.where(x < clipped_x, slopes[0], slopes[-1])
        return values[left] + t * dy + t * (1 - t) * correction + extrapolation


def fit_splines(
    knots: np.ndarray, weights: np.ndarray, means: np.ndarray, dofs: Sequence[float]
) -> list[Spline]:
    """Fit one spline per value in `dofs`. Requires sorted, distinct `knots` and 2 <= dof < len(knots)."""
    span = knots[-1] - knots[0]
    weights = weights / weights.sum()
    gaps = np.diff(knots) / span
    grand_mean = weights @ means
    values, slopes, _ = _smooth(
        gaps,
        weights,
        means - grand_mean,
        _solve_flexibilities(gaps, weights, np.array(dofs, float)),
    )
    return [
        Spline(knots, grand_mean + fit_values, fit_slopes / span)
        for fit_values, fit_slopes in zip(values.T, slopes.T)
    ]
