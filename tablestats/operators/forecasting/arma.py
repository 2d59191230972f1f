"""Grid search over stationary, invertible seasonal ARMA models.

Spark distributes all (series, order) pairs across partitions. Each task fits one order to a batch of series by
maximizing the exact Gaussian likelihood of all observations, and an aggregation selects each series' lowest AICc.
"""

import itertools
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, pmod

from tablestats.operators.forecasting.arma_process import MAX_PRECISION, ArmaProcess
from tablestats.operators.forecasting.lanes import minimize_squares, pad_and_stack
from tablestats.operators.forecasting.regular import YEAR, RegularSeries
from tablestats.operators.joins import join_summary
from tablestats.operators.ordering import descending
from tablestats.operators.ranking import get_first_row_per_group
from tablestats.operators.tasks import map_chunks
from tablestats.session import get_parallelism
from tablestats.sources.tables import literal_rows

ORDER_COLUMNS = ["p", "q", "seasonal_p", "seasonal_q"]
MAX_ORDER = 5
MAX_SEASONAL_ORDER = 2

# Bounds and initial first-lag values for the partial autocorrelations of the ar, ma, sar and sma components.
# Bounds below 1 keep the roots outside the unit circle.
_PARTIAL_BOUNDS = (0.998, 0.95, 0.998, 0.95)
_PARTIAL_STARTS = (0.9, 0.0, 0.5, 0.0)

# A model is adequate if its sum of squared one-step errors is at most this multiple of an AR(1) baseline's.
ADEQUATE_RATIO = 1.1

# A few fits converge much later than the rest. Large batches amortize the cost of those final iterations.
_SERIES_BATCH_SIZE = 2048

_CANDIDATE_SCHEMA = """with_mean boolean, log_likelihood double, aicc double, converged boolean, adequate boolean,
    mean double, variance double, ar array<double>, ma array<double>, sar array<double>, sma array<double>,
    forecasts array<double>, std_errors array<double>"""


def _max_lag(period: int) -> int:
    return MAX_ORDER + MAX_SEASONAL_ORDER * period


def _estimate_fit_cost(period: int, order: Sequence[int]) -> int:
    """Estimate relative fit time. More parameters mean more and costlier iterations, and MA terms enlarge the state."""
    return (sum(order) + 1) ** 2 * (order[1] + order[3] * period + 10)


def _ar1_squared_error(values: np.ndarray, start: int) -> float:
    """Return the sum of squared errors of an AR(1) model with a mean, from index `start` onward."""
    current, lagged = (
        segment - segment.mean() for segment in (values[start:], values[start - 1 : -1])
    )
    return current @ current - (
        (current @ lagged) ** 2 / (lagged @ lagged) if lagged.any() else 0
    )


def _spread(precisions: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Return the geometric mean of the prediction variances, or NaN if rounding error made any of them invalid."""
    # Multiplying in blocks of eight avoids most log calls without risking underflow.
    block_products = (
        precisions[t : t + 8].prod(axis=0, where=observed[t : t + 8])
        for t in range(0, len(precisions), 8)
    )
    geometric_mean = np.exp(-sum(map(np.log, block_products)) / observed.sum(axis=0))
    return np.where(precisions.max(axis=0) < MAX_PRECISION, geometric_mean, np.nan)


def _fit_order(
    order: Sequence[int], series: Sequence[np.ndarray], horizon: int, period: int
) -> Iterable[list[tuple]]:
    """Fit `order` to each series with and without a mean.

    The first half of the lanes estimate a mean bounded by the series' range; the second half fix it at 0.
    """
    values, observed = (
        np.pad(np.tile(matrix, 2), ((0, horizon), (0, 0)))
        for matrix in pad_and_stack(series)
    )
    with_mean = np.repeat([True, False], len(series))
    scale = np.tile([y.std() or 1.0 for y in series], 2)
    mean_start_and_bounds = (
        np.tile([(y.mean(), y.min(), y.max()) for y in series], (2, 1)).T
        / scale
        * with_mean
    )
    scaled = values[:-horizon, None] / scale
    bounds = np.repeat(_PARTIAL_BOUNDS, order)
    initial_pacf = [
        start * (lag == 0)
        for start, num_lags in zip(_PARTIAL_STARTS, order)
        for lag in range(num_lags)
    ]
    initial_params, lower, upper = (
        np.column_stack([np.tile(row, (len(scale), 1)), mean])
        for row, mean in zip((initial_pacf, -bounds, bounds), mean_start_and_bounds)
    )

    def compute_residuals(trials: np.ndarray, lanes: np.ndarray) -> np.ndarray:
        """Return residuals scaled so that minimizing their sum of squares maximizes the likelihood."""
        deviations = scaled.take(lanes, axis=2) - trials[-1]
        mask = observed[:-horizon, None].take(lanes, axis=2)
        errors, precisions = ArmaProcess.from_partials(
            trials[:-1], order, period
        ).innovations(deviations, 1.0 * mask)
        precisions *= _spread(precisions, mask)
        errors *= np.sqrt(precisions, out=precisions)
        return errors

    fitted_params, sse, converged = minimize_squares(
        compute_residuals, initial_params, lower, upper
    )
    process = ArmaProcess.from_partials(fitted_params.T[:-1], order, period)
    mean = np.where(with_mean, fitted_params[:, -1] * scale, 0)
    n = observed.sum(axis=0)
    k = sum(order) + with_mean + 1
    predicted, variances = process.predictions(values - mean, observed)
    errors = values - mean - predicted
    mean_square = np.maximum(sse / n, 1e-24) * scale**2
    log_likelihood = np.where(
        np.isfinite(mean_square), -n / 2 * (np.log(2 * np.pi * mean_square) + 1), np.nan
    )
    aicc = 2 * k * n / (n - k - 1) - 2 * log_likelihood

    # Consumers may apply the stored coefficients with the conditional recursion, so its errors must also be
    # adequate regardless of how it is initialized.
    max_lag = _max_lag(period)
    residual_sets = [
        errors,
        *(
            process.conditional_errors(values - mean, start)
            for start in (0, process.longest_ar_lag, max_lag)
        ),
    ]
    max_sse = np.max(
        [
            np.sum(np.square(residuals * observed)[max_lag:], axis=0)
            for residuals in residual_sets
        ],
        axis=0,
    )
    adequate = max_sse <= ADEQUATE_RATIO * np.tile(
        [_ar1_squared_error(y, max_lag) for y in series], 2
    )

    variance = mean_square / _spread(np.where(observed, 1 / variances, 0), observed)
    forecasts = mean + np.take_along_axis(
        predicted, n + np.arange(horizon)[:, None], axis=0
    )
    std_errors = np.sqrt(
        variance * np.cumsum(np.square(process.impulse_response(horizon)), axis=0)
    )
    fit_stats = (with_mean, log_likelihood, aicc, converged, adequate, mean, variance)
    rows = list(
        zip(
            *(
                column.T.tolist()
                for column in (*fit_stats, *process[:4], forecasts, std_errors)
            )
        )
    )
    return (rows[lane :: len(series)] for lane in range(len(series)))


def _fit(horizon: int, period: int, rows: list[tuple]) -> Iterable[list[tuple]]:
    for order, order_rows in itertools.groupby(rows, key=lambda row: row[:-1]):
        with np.errstate(all="ignore"):
            fits = _fit_order(order, [row[-1] for row in order_rows], horizon, period)
        yield from fits


def arma_candidates(
    series: RegularSeries,
    horizon: int = YEAR,
    min_length: int = 48,
    max_order: int = MAX_ORDER,
    period: int = YEAR,
) -> DataFrame:
    """Fit every combination of `ORDER_COLUMNS` that sums to at most `max_order`, with and without a mean.

    Returns one row per candidate and gap-free series with at least `min_length` observations. `period` is the
    seasonal period. Failed fits have a null `aicc`. `adequate` compares the one-step errors with an AR(1) baseline,
    starting after the maximum lag of any candidate.
    """
    required_length = _max_lag(period) + MAX_ORDER + 4
    if max_order > MAX_ORDER or min_length < required_length or period < 2:
        raise ValueError(
            f"orders go up to {MAX_ORDER}, series need {required_length} values, and a period at least 2"
        )
    nonseasonal = range(min(max_order + 1, period))
    seasonal = range(MAX_SEASONAL_ORDER + 1)
    orders = [
        order
        for order in itertools.product(nonseasonal, nonseasonal, seasonal, seasonal)
        if sum(order) <= max_order
    ]
    order_grid = literal_rows(
        [
            (order_id, *order)
            for order_id, order in enumerate(
                sorted(orders, key=partial(_estimate_fit_cost, period), reverse=True)
            )
        ],
        ", ".join(f"{name} int" for name in ["_case", *ORDER_COLUMNS]),
    )
    pairs_df = (
        series.unbroken(min_length)
        .drop("period_numbers")
        .select("*", inline(order_grid))
    )
    # Tasks are most efficient with many series of one order, so split each order only enough to keep all cores busy.
    # Schedule the most expensive orders first so that cheaper ones fill the idle slots.
    partitions_per_order = -(-get_parallelism(pairs_df.sparkSession) // len(orders))
    partition_id = col("_case") * partitions_per_order + pmod(
        F.hash(*series.keys, "length"), lit(partitions_per_order)
    )
    partitioned_df = pairs_df.repartitionById(
        len(orders) * partitions_per_order, partition_id
    ).sortWithinPartitions("_case", "length")
    passthrough_cols = [*series.keys, "length", "last_period", *ORDER_COLUMNS]
    return map_chunks(
        partitioned_df,
        partial(_fit, horizon, period),
        [*ORDER_COLUMNS, "values"],
        _CANDIDATE_SCHEMA,
        passthrough_cols,
        _SERIES_BATCH_SIZE,
    )


def best_arma(candidates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the best candidate per series, ranking by adequacy, then convergence, then lowest AICc."""
    sort_order = [
        descending("adequate"),
        descending("converged"),
        "aicc",
        *ORDER_COLUMNS,
        "with_mean",
    ]
    return get_first_row_per_group(
        candidates_df.where("aicc IS NOT NULL"), sort_order, keys
    )


def refit_arma(
    series: RegularSeries,
    selected_df: DataFrame,
    horizon: int = YEAR,
    period: int = YEAR,
) -> DataFrame:
    """Refit each series' model from `selected_df`, typically on more data than was used for model selection."""
    keys = list(series.keys)
    orders_df = selected_df.select(
        *keys, *ORDER_COLUMNS, col("with_mean").alias("_with_mean")
    )
    pairs_df = join_summary(series.unbroken(_max_lag(period) + 2), orders_df, keys)
    partitioned_df = pairs_df.repartition(
        get_parallelism(pairs_df.sparkSession), *keys
    ).sortWithinPartitions(*ORDER_COLUMNS, "length")
    passthrough_cols = [*orders_df.columns, "length", "last_period"]
    models_df = map_chunks(
        partitioned_df,
        partial(_fit, horizon, period),
        [*ORDER_COLUMNS, "values"],
        _CANDIDATE_SCHEMA,
        passthrough_cols,
    )
    return models_df.where("with_mean = _with_mean").drop("_with_mean")
