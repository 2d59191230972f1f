"""Regression on a polynomial trend plus month-of-year effects, with the degree selected on a holdout set."""

import datetime
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, posexplode

from tablestats.functions.significance import t_critical
from tablestats.operators.forecasting.regular import (
    YEAR,
    RegularSeries,
    forecast_accuracy,
    explode_forecasts,
)
from tablestats.operators.joins import join_summary
from tablestats.operators.ranking import get_first_row_per_group
from tablestats.operators.tasks import map_rows
from tablestats.session import checkpoint

MIN_TRAINING_MONTHS = 36

# Relative tolerance below which errors are treated as floating-point noise.
_EPSILON = 1e-11

_FORECAST_SCHEMA = "residual_df int, forecasts array<double>, std_errors array<double>"


def _fit_nested_models(
    months: np.ndarray, values: np.ndarray, max_degree: int, period: int = YEAR
) -> tuple[np.ndarray, np.ndarray]:
    """Return fitted values and leverages at all `months`, with one row per degree from 1 to `max_degree`.

    The models are trained on the first `len(values)` months. Raw powers of time are ill-conditioned, so each
    polynomial term is orthogonalized against the lower-degree terms as it is built.
    """
    n, season = len(values), months % period
    time = (months - months[:n].mean()) / months[:n].std()
    powers = np.full((len(months), max_degree + 1), n**-0.5)
    for degree in range(1, max_degree + 1):
        power = time * powers[:, degree - 1]
        for _ in range(2):
            power -= powers[:, :degree] @ (power[:n] @ powers[:n, :degree])
        powers[:, degree] = power / np.linalg.norm(power[:n])
    season_mask = season[:n] == np.arange(period)[:, None]
    counts = season_mask.sum(axis=1)
    season_weights = season_mask / counts[:, None]
    deseasonalized = powers[:, 1:] - (season_weights @ powers[:n, 1:])[season]
    basis = deseasonalized @ np.linalg.inv(np.linalg.qr(deseasonalized[:n], mode="r"))
    season_means = (season_weights @ values)[season]
    fitted = (
        season_means
        + np.cumsum(basis * ((values - season_means[:n]) @ basis[:n]), axis=1).T
    )
    return fitted, 1 / counts[season] + np.cumsum(np.square(basis), axis=1).T


def _train(
    last_month: int, max_degree: int, months: np.ndarray, values: np.ndarray
) -> Iterable[tuple]:
    n = int(np.searchsorted(months, last_month, side="right"))
    if (
        n < max(MIN_TRAINING_MONTHS, max_degree + YEAR + 1)
        or len(np.unique(months[:n] % YEAR)) < YEAR
    ):
        return
    tolerance = _EPSILON * np.abs(values[:n]).max()
    for degree, fitted in enumerate(
        _fit_nested_models(months, values[:n], max_degree)[0], 1
    ):
        residuals = values[:n] - fitted[:n]
        yield degree, n, tolerance, (
            residuals if residuals.std() > tolerance else None
        ), values[n:], fitted[n:]


def _forecast(
    horizon: int,
    degree: int,
    months: np.ndarray,
    values: np.ndarray,
    period: int = YEAR,
) -> Iterable[tuple]:
    n = len(values)
    future = months[-1] + np.arange(1, horizon + 1)
    fitted, leverage = (
        arr[-1]
        for arr in _fit_nested_models(
            np.concatenate([months, future]), values, degree, period
        )
    )
    residual_dof = n - degree - period
    variance = np.sum(np.square(values - fitted[:n])) / residual_dof
    yield residual_dof, fitted[n:], np.sqrt(variance * (1 + leverage[n:]))


def seasonal_trend(
    series: RegularSeries, degree: int, horizon: int = YEAR, period: int = YEAR
) -> DataFrame:
    """Forecast each gap-free series of sufficient length with a polynomial trend plus `period` seasonal effects."""
    forecast_fn = partial(_forecast, horizon, degree, period=period)
    keep = [*series.keys, "last_period"]
    return map_rows(
        series.unbroken(degree + period + 1),
        forecast_fn,
        ["period_numbers", "values"],
        _FORECAST_SCHEMA,
        keep,
    )


def explode_trend_forecasts(
    models: DataFrame, keep_cols: Sequence[str], unit: str = "month"
) -> DataFrame:
    """Apply `explode_forecasts` with regression prediction intervals based on Student's t distribution."""
    return explode_forecasts(
        models, keep_cols, lambda level: t_critical(level, "residual_df"), unit
    )


class TrendModels:
    """Trend models of degree 1 to `max_degree` for every series, trained through the month of `train_until`.

    Later months through `holdout_until` form the holdout set. Missing months remain as gaps in the time index.
    A series needs at least 36 training values that cover all twelve calendar months.
    """

    def __init__(
        self,
        series: RegularSeries,
        train_until: datetime.date,
        holdout_until: datetime.date,
        max_degree: int = 10,
    ):
        if series.unit != "month":
            raise ValueError(
                "trend models have an effect for each month, and so need monthly series"
            )
        self.series, self.keys = series, list(series.keys)
        train_fn = partial(
            _train, train_until.year * YEAR + train_until.month - 1, max_degree
        )
        schema = """degree int, n int, noise double, residuals array<double>, actual array<double>,
            predicted array<double>"""
        packed = series.until(holdout_until).packed()
        self._fits = checkpoint(
            map_rows(packed, train_fn, ["period_numbers", "values"], schema, self.keys)
        )

    def residuals(self) -> DataFrame:
        """Return each training `residual` and its index (`place`) per series and `degree`, excluding perfect fits."""
        return self._fits.select(
            *self.keys, "degree", posexplode("residuals").alias("place", "residual")
        )

    def _scored(self) -> DataFrame:
        model_cols = [*self.keys, "degree", "n", "noise"]
        holdout = self._fits.select(
            *model_cols, inline(arrays_zip("actual", "predicted"))
        )
        return forecast_accuracy(holdout, "actual", "predicted", model_cols)

    def accuracy(self) -> DataFrame:
        """Return `forecast_accuracy` metrics per series and degree, for series with at least one holdout value."""
        return self._scored().drop("noise")

    def forecast(self, horizon: int = YEAR) -> DataFrame:
        """Refit each series' best model on its full history and forecast with prediction intervals.

        The best model has the lowest holdout RMSE, with ties going to the lower degree.
        """
        scored = self._scored().withColumn(
            "_least", F.min("rmse").over(Window.partitionBy(*self.keys))
        )
        best = scored.where("rmse <= _least + noise").select(
            *self.keys, "degree", col("rmse").alias("holdout_rmse")
        )
        selected = join_summary(
            self.series.packed(),
            get_first_row_per_group(best, ["degree"], self.keys),
            self.keys,
        )
        inputs = ["degree", "period_numbers", "values"]
        refits = map_rows(
            selected,
            partial(_forecast, horizon),
            inputs,
            _FORECAST_SCHEMA,
            [*best.columns, "last_period"],
        )
        return explode_trend_forecasts(refits, best.columns)
