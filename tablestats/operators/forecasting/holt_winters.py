"""Additive Holt-Winters smoothing, with smoothing weights and initial state fitted by least squares."""

from collections.abc import Iterable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tablestats.operators.forecasting.lanes import minimize_squares, pad_and_stack
from tablestats.operators.forecasting.regular import YEAR, RegularSeries
from tablestats.operators.tasks import map_chunks
from tablestats.session import get_parallelism

# Initial (alpha, beta, gamma) for a slow- and a fast-adapting model. A third run starts from `_fit_linear_baseline`.
STARTING_WEIGHTS = ((0.3, 0.03, 0.1), (0.8, 0.008, 0.02))

# Each smoothing step does little work per trial, so large batches are needed to amortize the call overhead.
_TRIAL_BATCH_SIZE = 8192

_MODEL_SCHEMA = """alpha double, beta double, gamma double, level0 double, trend0 double, season0 array<double>,
    mse double, forecasts array<double>, std_errors array<double>, converged boolean"""


def _weights(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Map the first three parameters from [0, 1] to weights with 0 <= beta <= alpha and 0 <= gamma <= 1 - alpha."""
    alpha = parameters[0]
    return alpha, alpha * parameters[1], (1 - alpha) * parameters[2]


def _predictions(
    parameters: np.ndarray, values: np.ndarray, observed: np.ndarray
) -> np.ndarray:
    """Return one-step predictions. Past the end of a series, error correction stops and they become forecasts."""
    alpha, beta, gamma = _weights(parameters)
    level = parameters[3].copy()
    trend = parameters[4].copy()
    season = parameters[5:].copy()
    predictions = np.empty((len(values), *level.shape))
    for t, prediction in enumerate(predictions):
        level += trend
        np.add(level, season[t % len(season)], out=prediction)
        error = (values[t] - prediction) * observed[t]
        level += alpha * error
        trend += beta * error
        season[t % len(season)] += gamma * error
    return predictions


def _fit_linear_baseline(values: np.ndarray, period: int) -> np.ndarray:
    """Fit a linear trend with seasonal effects by least squares and return it as parameters with zero weights."""
    t = np.arange(len(values))
    trend, *season = np.linalg.lstsq(
        np.column_stack([t + 1, np.eye(period)[t % period]]), values
    )[0]
    return np.array([0, 0, 0, 0, trend, *season])


def _fit(horizon: int, period: int, rows: list[tuple]) -> Iterable[list[tuple]]:
    series = [values for (values,) in rows]
    scales = [values.std() or 1.0 for values in series]
    standardized = [(y - y[:period].mean()) / scale for y, scale in zip(series, scales)]
    scaled, observed = pad_and_stack(standardized)
    lane_to_series = np.tile(np.arange(len(series)), len(STARTING_WEIGHTS) + 1)
    base_params = [
        (alpha, beta / alpha, gamma / (1 - alpha), 0, 0)
        for alpha, beta, gamma in STARTING_WEIGHTS
    ]
    adaptive_params = [
        (*params, *y[:period]) for params in base_params for y in standardized
    ]
    initial_params = np.array(
        [*adaptive_params, *(_fit_linear_baseline(y, period) for y in standardized)]
    )
    lower = np.full(initial_params.shape, -np.inf)
    upper = np.full(initial_params.shape, np.inf)
    lower[:, :3], upper[:, :3] = 0, 1

    def compute_residuals(trials: np.ndarray, lanes: np.ndarray) -> np.ndarray:
        values, mask = (
            1.0 * matrix.take(lane_to_series[lanes], axis=1)[:, None]
            for matrix in (scaled, observed)
        )
        return (values - _predictions(trials, values, mask)) * mask

    fitted_params, sse, converged = minimize_squares(
        compute_residuals,
        initial_params,
        lower,
        upper,
        trials_at_once=_TRIAL_BATCH_SIZE,
    )
    best_lanes = sse.reshape(-1, len(series)).argmin(axis=0) * len(series) + np.arange(
        len(series)
    )
    horizon_padding = ((0, horizon), (0, 0))
    predictions = _predictions(
        fitted_params[best_lanes].T,
        np.pad(scaled, horizon_padding),
        np.pad(observed, horizon_padding),
    )
    steps = np.arange(horizon)
    for values, scale, best_lane, predicted in zip(
        series, scales, best_lanes, predictions.T
    ):
        n = len(values)
        center = values[:period].mean()
        parameters = fitted_params[best_lane]
        predicted, (alpha, beta, gamma) = center + scale * predicted, _weights(
            parameters
        )
        level, trend, *season = scale * parameters[3:]
        mse = np.mean(np.square(values - predicted[:n]))
        impulse_response = np.where(
            steps == 0, 1, alpha + beta * steps + gamma * (steps % period == 0)
        )
        std_errors = np.sqrt(
            mse * n / (n - len(parameters) + 1) * np.cumsum(np.square(impulse_response))
        )
        initial_state = (
            center + level + np.mean(season),
            trend,
            season - np.mean(season),
        )
        yield [
            (
                alpha,
                beta,
                gamma,
                *initial_state,
                mse,
                predicted[n : n + horizon],
                std_errors,
                bool(converged[best_lane]),
            )
        ]


def holt_winters(
    series: RegularSeries, horizon: int = YEAR, min_length: int = 36, period: int = YEAR
) -> DataFrame:
    """Fit an additive Holt-Winters model to each gap-free series with at least `min_length` observations.

    Returns one row per series with the smoothing weights, initial state, `mse` and forecasts. Alpha, beta and gamma
    are the fractions of each error added to the level, trend and current seasonal effect. `season0` holds `period`
    effects that start at the first observation and sum to 0. `converged` indicates whether the optimizer converged.
    """
    packed_df = series.unbroken(max(min_length, 2 * period, period + 5))
    partitioned_df = packed_df.repartition(
        get_parallelism(packed_df.sparkSession), *series.keys
    )
    passthrough_cols = [*series.keys, "length", "last_period"]
    return map_chunks(
        partitioned_df,
        partial(_fit, horizon, period),
        ["values"],
        _MODEL_SCHEMA,
        passthrough_cols,
    )
