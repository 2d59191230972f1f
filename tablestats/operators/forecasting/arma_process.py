"""Stationary seasonal ARMA processes and their exact predictions, vectorized across lanes (independent fits).

The first axis of every array is lag or time. Shocks have unit variance.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# With unit-variance shocks, prediction precision cannot exceed 1. The margin allows for rounding error.
MAX_PRECISION = 1 / 0.999


def _build_lag_polynomial(
    nonseasonal: np.ndarray, seasonal: np.ndarray, period: int, length: int
) -> np.ndarray:
    """Return the first `length` coefficients of (1 + nonseasonal(B)) (1 + seasonal(B^period))."""
    product = np.zeros((length, *nonseasonal.shape[1:]))
    for cycle, factor in enumerate([1, *seasonal]):
        product[cycle * period] += factor
        product[cycle * period + 1 : cycle * period + 1 + len(nonseasonal)] += (
            factor * nonseasonal
        )
    return product


def _apply_inverse_filter(values: np.ndarray, polynomial: np.ndarray) -> np.ndarray:
    """Apply the inverse of a lag polynomial with constant term 1, assuming presample values are 0."""
    result = values.copy()
    for t in range(1, len(result)):
        num_lags = min(t, len(polynomial) - 1)
        result[t] -= np.einsum(
            "i...,i...", polynomial[num_lags:0:-1], result[t - num_lags : t]
        )
    return result


def _autocovariances(ar_poly: np.ndarray, shock_covariances: np.ndarray) -> np.ndarray:
    """Solve the Yule-Walker equations by eliminating one lag at a time (Tunnicliffe Wilson, 1979).

    A root on the unit circle produces NaN in the affected lane only.
    """
    systems = [np.stack([ar_poly, shock_covariances])]
    for lag in range(len(ar_poly) - 1, 0, -1):
        reflection_coefficient = systems[-1][0, lag]
        reduced = (
            systems[-1][:, :lag] - reflection_coefficient * systems[-1][:, lag:0:-1]
        )
        reduced *= 1 / np.where(reduced[0, 0] > 0, reduced[0, 0], np.nan)
        systems.append(reduced)
    result = np.empty_like(shock_covariances)
    for lag, (polynomial, rhs) in enumerate(reversed(systems)):
        result[lag] = rhs[lag] - np.einsum(
            "i...,i...", polynomial[lag:0:-1], result[:lag]
        )
    return result


class ArmaProcess(NamedTuple):
    """Nonseasonal and seasonal AR and MA coefficients. MA terms use the positive sign convention."""

    ar: np.ndarray
    ma: np.ndarray
    sar: np.ndarray
    sma: np.ndarray
    period: int

    @classmethod
    def from_partials(
        cls, pacf: np.ndarray, order: Sequence[int], period: int
    ) -> "ArmaProcess":
        """Convert each component's partial autocorrelations to coefficients using the Durbin-Levinson recursion."""
        ar, ma, sar, sma = components = [
            component.copy() for component in np.split(pacf, np.cumsum(order)[:-1])
        ]
        for component in components:
            for lag in range(1, len(component)):
                component[:lag] -= component[lag] * component[lag - 1 :: -1]
        return cls(ar, -ma, sar, -sma, period)

    @property
    def longest_ar_lag(self) -> int:
        return len(self.ar) + len(self.sar) * self.period

    @property
    def longest_ma_lag(self) -> int:
        return len(self.ma) + len(self.sma) * self.period

    def _polynomials(self, min_length: int = 2) -> tuple[np.ndarray, np.ndarray]:
        length = max(min_length, self.longest_ar_lag + 1, self.longest_ma_lag + 1)
        ar_poly = _build_lag_polynomial(-self.ar, -self.sar, self.period, length)
        return ar_poly, _build_lag_polynomial(self.ma, self.sma, self.period, length)

    def impulse_response(self, length: int) -> np.ndarray:
        """Return the response to a unit shock over `length` steps, starting at lag 0."""
        ar_poly, ma_poly = self._polynomials(length)
        return _apply_inverse_filter(ma_poly, ar_poly)[:length]

    def _without_autoregression(self, values: np.ndarray) -> np.ndarray:
        """Apply the nonseasonal and then the seasonal AR filter, assuming presample values are 0."""
        result = values.copy()
        buffer = np.empty(values.shape)
        for lag, coefficient in enumerate(self.ar, 1):
            result[lag:] -= np.multiply(coefficient, values[:-lag], out=buffer[lag:])
        # Update in place from the last cycle backward, so earlier cycles still hold the nonseasonal filter's output.
        for end in range(len(result), self.period, -self.period):
            for cycle, coefficient in enumerate(self.sar, 1):
                lag = cycle * self.period
                if lag < end:
                    start = max(end - self.period, lag)
                    result[start:end] -= coefficient * result[start - lag : end - lag]
        return result

    def conditional_errors(self, deviations: np.ndarray, start: int) -> np.ndarray:
        """Return one-step errors from the conditional recursion, assuming errors before `start` are 0."""
        ar_residuals = self._without_autoregression(deviations)
        ar_residuals[:start] = 0
        return _apply_inverse_filter(
            ar_residuals, self._polynomials()[1][: self.longest_ma_lag + 1]
        )

    def _stationary_start(self) -> tuple[np.ndarray, np.ndarray]:
        """Return an observation's variance and its covariances with the next state, from the Yule-Walker equations."""
        ar_poly, ma_poly = self._polynomials()
        ar_size = self.longest_ar_lag + 1
        ma_size = self.longest_ma_lag + 1
        response = _apply_inverse_filter(ma_poly[:ma_size], ar_poly[:ar_size])
        shock_covariances = np.zeros_like(ma_poly)
        for lag in range(ma_size):
            shock_covariances[lag] = np.einsum(
                "i...,i...", ma_poly[lag:ma_size], response[: ma_size - lag]
            )
        autocovariances = _autocovariances(
            ar_poly[:ar_size], shock_covariances[:ar_size]
        )
        gain = shock_covariances[1:]
        for lag in range(1, ar_size):
            gain[lag - 1] -= np.einsum(
                "i...,i...", ar_poly[lag:ar_size], autocovariances[: ar_size - lag]
            )
        return autocovariances[0], gain

    def innovations(
        self, deviations: np.ndarray, observed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact one-step prediction errors and their precisions (inverse variances).

        Uses the Chandrasekhar form of the Kalman filter (Mélard, 1984), which updates two vectors instead of a
        covariance matrix. Applying the AR filter first (Ansley, 1979) quickly shrinks those vectors to the length of
        the MA polynomial. Precision is 0 past the end of a series.
        """
        variance, covariances = self._stationary_start()
        ar_lag = self.longest_ar_lag
        ma_lag = self.longest_ma_lag
        errors = self._without_autoregression(deviations)
        precisions = np.empty(deviations.shape)
        # gain[0] holds the prediction error variance.
        gain = self._polynomials()[0] * variance
        gain[1:] += covariances
        # The update vector shifts by one lag per step, alternating between two buffers.
        update, next_update = np.zeros((2, *gain.shape))
        update[:-1] = covariances
        num_steps = len(errors) if ma_lag else min(len(errors), ar_lag)
        for t in range(num_steps):
            size = min(max(ma_lag + 1, ar_lag - t), len(errors) - t)
            precision = np.divide(observed[t], gain[0], precisions[t])
            update_weight = update[0] * precision
            gain_tail = gain[1:size]
            buffer = next_update[: size - 1]
            errors[t + 1 : t + size] -= np.multiply(
                gain_tail, errors[t] * precision, buffer
            )
            np.subtract(
                update[1:size], np.multiply(gain_tail, update_weight, buffer), buffer
            )
            correction = update[:size]
            correction *= update_weight
            gain[:size] -= correction
            if t <= ar_lag:
                next_update[size - 1] = 0
            update, next_update = next_update, update
        np.divide(observed[num_steps:], gain[0], precisions[num_steps:])
        return errors, precisions

    def predictions(
        self, deviations: np.ndarray, observed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact one-step prediction and error variance for every observation, including the first.

        Past the end of a series, the predictions are forecasts and their variance is NaN. A variance below the shock
        variance indicates rounding error from roots too close to the unit circle and is also returned as NaN.
        """
        errors, precisions = self.innovations(deviations * observed, observed)
        forecasts = _apply_inverse_filter(
            np.where(observed, 0, -errors),
            self._polynomials()[0][: self.longest_ar_lag + 1],
        )
        variances = 1 / np.where(
            (precisions > 0) & (precisions < MAX_PRECISION), precisions, np.nan
        )
        return np.where(observed, deviations - errors, forecasts), variances
