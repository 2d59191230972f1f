import datetime

import numpy as np
import pytest

from tablestats.plans.rentals.forecasts import (
    FORECAST_METHODS,
    store_daily_rental_forecast,
)
from tablestats.sources.store import Store
from tests.brute_force import DenseArma, ReferenceFit
from tests.helpers import assert_rows_equal, write_tables

START_TIME = datetime.datetime(2005, 3, 1, 23, 30)


def run_holt_winters_model(model, values):
    """Return the in-sample mean squared error and 14-day forecast for a row's Holt-Winters parameters."""
    level, trend, season, errors = model.level0, model.trend0, list(model.season0), []
    for t, value in enumerate(values):
        errors.append(value - level - trend - season[t % 7])
        level, trend = (
            level + trend + model.alpha * errors[-1],
            trend + model.beta * errors[-1],
        )
        season[t % 7] += model.gamma * errors[-1]
    return np.mean(np.square(errors)), [
        level + (h + 1) * trend + season[(len(values) + h) % 7] for h in range(14)
    ]


def test_compares_forecast_methods_on_two_week_holdout_per_store(spark, tmp_path):
    t, rng = np.arange(84), np.random.default_rng(0)
    means = [
        np.full(84, 6),
        3 + t / 4 + 6 * (t % 7 == 2),
        5 + (t / 20) ** 3,
        1 + 8 * (t[:70] % 7 > 4),
    ]
    counts = [
        np.array([1, *rng.poisson(mean[1:-1]), round(mean[-1])]) for mean in means
    ]
    short_series = counts[1][:69]
    constant_series = [2] * 70 + [5] * 14
    rentals = [
        {
            "store_id": store_id,
            "rental_date": START_TIME + datetime.timedelta(store_id + day),
        }
        for store_id, daily_counts in enumerate(
            [*counts, short_series, constant_series]
        )
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    store = Store(spark, str(tmp_path / "out"))
    rows = store_daily_rental_forecast(
        spark, write_tables(tmp_path, rentals=rentals), store.folder
    ).collect()
    candidates = store.read("candidates").where("aicc IS NOT NULL").collect()

    assert sorted(row.store_id for row in rows) == [0, 1, 2, 3]
    for row in rows:
        training, holdout = np.split(counts[row.store_id], [-14])
        n = len(training)
        x = np.column_stack([np.eye(7)[t % 7], t, t**2, t**3])
        mse, hw_forecasts = run_holt_winters_model(row, training)
        forecasts = [
            hw_forecasts,
            DenseArma(row, training, 14, 7).forecasts,
            x[n : n + 14] @ ReferenceFit(x[:n], training).beta,
        ]
        rmses = np.sqrt(np.mean(np.square(forecasts - holdout), axis=1))
        assert np.allclose(
            [row[f"{method}_forecasts"] for method in FORECAST_METHODS],
            forecasts,
            atol=1e-6,
        )
        assert np.allclose(
            [row[f"{method}_rmse"] for method in FORECAST_METHODS], rmses
        )
        assert (row.train_days, row.hw_mse, row.best) == (
            n,
            pytest.approx(mse),
            FORECAST_METHODS[rmses.argmin()],
        )
        assert mse <= ReferenceFit(x[:n, :8], training).rss / n + 1e-9
        best_arma = min(
            (model for model in candidates if model.store_id == row.store_id),
            key=lambda model: model.aicc,
        )
        assert row.arma_forecasts == best_arma.forecasts

    assert_rows_equal(store.read("skipped_stores").select("store_id"), [(4,), (5,)])
    forecasts_df = store.read("forecasts").where(
        "lo95 < lo80 AND lo80 < forecast AND forecast < hi80 AND hi80 < hi95"
    )
    expected_periods = [
        (
            row.store_id,
            row.best,
            START_TIME.date()
            + datetime.timedelta(row.store_id + row.train_days + 14 + step),
        )
        for row in rows
        for step in range(14)
    ]
    assert_rows_equal(
        forecasts_df.select("store_id", "method", "period"), expected_periods
    )
