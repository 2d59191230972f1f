import datetime
import math

import numpy as np
import pandas as pd
import pytest

from tablestats.functions import tails
from tablestats.operators.forecasting.arma import arma_candidates, best_arma
from tablestats.operators.forecasting.holt_winters import holt_winters
from tablestats.operators.forecasting.regular import RegularSeries
from tablestats.plans.employment import forecasts, patterns
from tablestats.sources.store import Store
from tests.brute_force import (
    DenseArma,
    ReferenceFit,
    autocorrelation,
    design,
    f_test,
    lag_polynomial,
)
from tests.helpers import assert_rows_equal, create_df, load

LAST_TRAINING_MONTH_INDEX = 2018 * 12 + 3
DEGREES = range(1, 11)


def read_employment(data_dir):
    rows = load(data_dir, "employment").drop_duplicates()
    return rows.assign(month=[day.year * 12 + day.month - 1 for day in rows.mes])


def employed(data_dir) -> dict[int, pd.Series]:
    return {
        area: rows.groupby("month").employed.mean().dropna()
        for area, rows in read_employment(data_dir).groupby("area_id")
    }


def month_start_date(month_index):
    return datetime.date(month_index // 12, month_index % 12 + 1, 1)


def gap_free(series):
    return len(series) and series.index[-1] - series.index[0] + 1 == len(series)


class ReferenceTrend:
    def __init__(self, series, degree):
        self.degree = degree
        self.first = series.index[0]
        self.last = series.index[-1]
        self.fit = ReferenceFit(self.design(series.index), series)

    def design(self, months):
        months = np.asarray(months)
        time = 2 * (months - self.first) / (self.last - self.first) - 1
        return np.column_stack(
            [
                np.polynomial.legendre.legvander(time, self.degree),
                np.eye(12)[months % 12][:, 1:],
            ]
        )

    def errors(self, holdout):
        return holdout.to_numpy() - self.design(holdout.index) @ self.fit.beta


def fit_area_trends(data_dir):
    """Yield (area ID, full series, holdout, trend models by degree) for each area with enough training months."""
    for area, series in employed(data_dir).items():
        training = series.loc[:LAST_TRAINING_MONTH_INDEX]
        if len(training) >= 36 and len(set(training.index % 12)) == 12:
            holdout = series.loc[
                LAST_TRAINING_MONTH_INDEX + 1 : LAST_TRAINING_MONTH_INDEX + 12
            ]
            yield area, series, holdout, {
                degree: ReferenceTrend(training, degree) for degree in DEGREES
            }


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors))) if len(errors) else None


def test_unemployment_change_regression(spark, data_dir):
    expected = []
    for area, rows in read_employment(data_dir).groupby("area_id"):
        quarterly_means = rows.groupby(rows.month // 3)[
            ["unemployment_rate", "employed"]
        ].mean()
        lagged_means = quarterly_means.set_axis(quarterly_means.index + 1).replace(
            0, np.nan
        )
        pct_changes = (100 * (quarterly_means / lagged_means - 1)).dropna()
        if len(pct_changes) >= 3:
            fit = ReferenceFit(
                design(pct_changes, ["employed"]), pct_changes.unemployment_rate
            )
            _, slope, std_error, _, p_value = fit.table()[1]
            expected.append(
                (area, fit.n, fit.beta[0], slope, std_error, p_value, fit.r_squared)
            )
    assert_rows_equal(
        patterns.unemployment_change_regression(spark, data_dir),
        expected,
        abs_tol=1e-300,
    )


def test_trend_breaks(spark, data_dir):
    expected = []
    for area, series in employed(data_dir).items():
        time = series.index.to_numpy() / 12 - 2009
        pooled_fit = ReferenceFit(
            np.column_stack([np.ones(len(time)), time]), np.log(series)
        )
        for regime, in_regime in {
            "from": time >= 0,
            "during": (time >= 0) & (time < 4),
        }.items():
            break_fit = ReferenceFit(
                np.hstack([pooled_fit.x, pooled_fit.x * in_regime[:, None]]),
                pooled_fit.y,
            )
            stats = (
                [None] * 4
                if break_fit.singular
                else [*break_fit.beta[2:], *f_test(pooled_fit, break_fit)]
            )
            expected.append((area, pooled_fit.n, regime, in_regime.sum(), *stats))
    assert_rows_equal(
        patterns.employment_trend_breaks(spark, data_dir), expected, rel=1e-6
    )


def test_holdout_accuracy(spark, data_dir):
    expected = []
    for area, _, holdout, models in fit_area_trends(data_dir):
        for degree, model in models.items() if len(holdout) else ():
            errors = model.errors(holdout)
            pct_errors = 100 * errors / holdout.to_numpy()
            metrics = (
                errors.mean(),
                rmse(errors),
                np.abs(errors).mean(),
                pct_errors.mean(),
                np.abs(pct_errors).mean(),
            )
            expected.append((area, degree, model.fit.n, len(errors), *metrics))
    assert_rows_equal(
        forecasts.trend_holdout_accuracy(spark, data_dir), expected, rel=1e-7
    )


def test_portmanteau(spark, data_dir):
    expected, lags = [], np.arange(1, 21)
    for area, _, _, models in fit_area_trends(data_dir):
        for degree, model in models.items():
            residuals, n = model.fit.e, model.fit.n
            box_pierce = n * np.cumsum(
                [autocorrelation(residuals, lag) ** 2 for lag in lags]
            )
            ljung_box = (
                n
                * (n + 2)
                * np.cumsum(
                    [
                        autocorrelation(residuals**2, lag) ** 2 / (n - lag)
                        for lag in lags
                    ]
                )
            )
            lag_stats = zip(
                lags,
                box_pierce,
                tails.chi_square_upper(box_pierce, lags),
                ljung_box,
                tails.chi_square_upper(ljung_box, lags),
            )
            expected += [(area, degree, *stats) for stats in lag_stats]
    assert_rows_equal(
        forecasts.trend_residual_portmanteau(spark, data_dir), expected, rel=1e-6
    )


def test_jarque_bera(spark, data_dir):
    expected = []
    for area, _, _, models in fit_area_trends(data_dir):
        for degree, model in models.items():
            m2, m3, m4 = (np.mean(model.fit.e**power) for power in (2, 3, 4))
            skewness = m3 / m2**1.5
            excess_kurtosis = m4 / m2**2 - 3
            statistic = model.fit.n * (skewness**2 / 6 + excess_kurtosis**2 / 24)
            expected.append(
                (
                    area,
                    degree,
                    model.fit.n,
                    skewness,
                    excess_kurtosis,
                    statistic,
                    math.exp(-statistic / 2),
                )
            )
    assert_rows_equal(
        forecasts.trend_residual_jarque_bera(spark, data_dir), expected, rel=1e-6
    )


def test_trend_forecast_refits_with_best_degree(spark, data_dir, tmp_path):
    expected = []
    for area, series, holdout, models in fit_area_trends(data_dir):
        if len(holdout):
            holdout_rmse, degree = min(
                (rmse(model.errors(holdout)), degree)
                for degree, model in models.items()
            )
            model, dof = ReferenceTrend(series, degree), len(series) - degree - 12
            t_crit = [tails.t_critical(level, [dof])[0] for level in (0.8, 0.95)]
            for horizon in range(1, 13):
                x = model.design([model.last + horizon])[0]
                std_error = math.sqrt(
                    model.fit.rss / dof * (1 + x @ model.fit.bread @ x)
                )
                values = [
                    x @ model.fit.beta + t * std_error
                    for t in (0, -t_crit[0], t_crit[0], -t_crit[1], t_crit[1])
                ]
                expected.append(
                    (
                        area,
                        horizon,
                        month_start_date(model.last + horizon),
                        degree,
                        holdout_rmse,
                        *values,
                    )
                )
    assert_rows_equal(
        forecasts.employment_trend_forecast(spark, data_dir, str(tmp_path)),
        expected,
        rel=1e-7,
    )
    store = Store(spark, str(tmp_path))
    forecast_areas = {row[0] for row in expected}
    assert {row.area_id for row in store.read("skipped_areas").collect()} == set(
        employed(data_dir)
    ) - forecast_areas
    assert store.read("holdout_errors").count() == 10 * len(forecast_areas)
    assert (
        store.read("portmanteau_tests").count()
        == 20 * store.read("normality_tests").count()
        > 0
    )


def run_holt_winters(values, alpha, beta, gamma, level, trend, season):
    season, errors = list(season), []
    for t, value in enumerate(values):
        errors.append(value - level - trend - season[t % len(season)])
        level, trend = level + trend + alpha * errors[-1], trend + beta * errors[-1]
        season[t % len(season)] += gamma * errors[-1]
    predictions = [
        level + h * trend + season[(len(values) + h - 1) % len(season)]
        for h in range(1, len(season) + 1)
    ]
    return np.mean(np.square(errors)), predictions


def test_holt_winters_matches_reference_and_meets_fixed_parameter_baseline(
    spark, data_dir, tmp_path
):
    eligible_areas = {
        area: series
        for area, series in employed(data_dir).items()
        if len(series) >= 36 and gap_free(series)
    }
    rows = forecasts.holt_winters_forecast(spark, data_dir, str(tmp_path)).collect()
    assert eligible_areas and sorted(row.area_id for row in rows) == sorted(
        eligible_areas
    )
    for row in rows:
        values = eligible_areas[row.area_id].to_numpy()
        assert (row.months, row.last_period) == (
            len(values),
            month_start_date(eligible_areas[row.area_id].index[-1]),
        )
        assert 0 <= row.beta <= row.alpha <= 1 and 0 <= row.gamma <= 1 - row.alpha
        mse, predictions = run_holt_winters(
            values, row.alpha, row.beta, row.gamma, row.level0, row.trend0, row.season0
        )
        assert [row.mse, *row.forecasts] == pytest.approx([mse, *predictions], rel=1e-9)
        assert (
            mse
            <= run_holt_winters(
                values,
                0.3,
                0.03,
                0.1,
                values[:12].mean(),
                0,
                values[:12] - values[:12].mean(),
            )[0]
        )
    monthly_forecasts = Store(spark, str(tmp_path)).read("forecasts").collect()
    assert len(monthly_forecasts) == 12 * len(rows)
    assert all(
        row.lo95 < row.lo80 < row.forecast < row.hi80 < row.hi95
        for row in monthly_forecasts
    )


def compute_arma_errors(model, values, start):
    """Return the one-step-ahead ARMA forecast errors, with errors before index `start` set to 0."""
    ar = lag_polynomial(model.ar, model.sar, -1)
    ma = lag_polynomial(model.ma, model.sma, 1)
    z = list(values - model.mean)
    errors = [0.0] * start
    for t in range(start, len(values)):
        errors.append(
            z[t]
            - ma[1 : t + 1] @ errors[::-1][: len(ma) - 1]
            + ar[1 : t + 1] @ z[:t][::-1][: len(ar) - 1]
        )
    return np.array(errors)


def test_arima_models_are_stationary_and_within_tolerance_of_ar1_baseline(
    spark, data_dir, tmp_path
):
    eligible_areas = {
        area: (series.loc[:LAST_TRAINING_MONTH_INDEX], holdout, models[3])
        for area, series, holdout, models in fit_area_trends(data_dir)
        if models[3].fit.n >= 48
        and gap_free(series.loc[:LAST_TRAINING_MONTH_INDEX])
        and LAST_TRAINING_MONTH_INDEX in series.index
    }
    rows = forecasts.employment_arima_study(spark, data_dir, str(tmp_path)).collect()
    assert eligible_areas and sorted(row.area_id for row in rows) == sorted(
        eligible_areas
    )
    for row in rows:
        training, holdout, cubic_trend = eligible_areas[row.area_id]
        values = training.to_numpy()
        assert (row.train_months, row.holdout_months) == (len(values), len(holdout))
        assert (
            len(row.ar + row.ma + row.sar + row.sma) <= 5
            and len(row.sar) <= 2
            and len(row.sma) <= 2
        )
        for coefficients in (
            lag_polynomial(row.ar, row.sar, -1),
            lag_polynomial(row.ma, row.sma, 1),
        ):
            assert (np.abs(np.roots(coefficients)) < 1 - 1e-6).all()
        baseline_rss = ReferenceFit(
            np.column_stack([np.ones(len(values) - 29), values[28:-1]]), values[29:]
        ).rss
        for start in (0, 29, len(row.ar) + 12 * len(row.sar)):
            assert (
                np.sum(compute_arma_errors(row, values, start)[29:] ** 2)
                <= 1.1 * baseline_rss
            )
        predictions = DenseArma(row, values, 12).forecasts
        assert row.forecasts == pytest.approx(predictions, rel=1e-8)
        assert row.arima_rmse == pytest.approx(
            rmse(
                holdout.to_numpy()
                - predictions[holdout.index - LAST_TRAINING_MONTH_INDEX - 1]
            )
        )
        assert row.regression_rmse == pytest.approx(rmse(cubic_trend.errors(holdout)))
    candidates = Store(spark, str(tmp_path)).read("candidates")
    assert candidates.where("aicc IS NOT NULL AND converged").count() == 192 * len(rows)
    min_aicc = candidates.where("adequate").groupBy("area_id").min("aicc")
    assert_rows_equal(
        Store(spark, str(tmp_path)).read("models").select("area_id", "aicc"), min_aicc
    )


def test_arima_forecasts_from_end_of_full_series(spark, sample_dir):
    eligible_areas = {
        area: series
        for area, series in employed(sample_dir).items()
        if len(series) >= 48 and gap_free(series)
    }
    rows = forecasts.employment_arima_forecast(spark, sample_dir).collect()
    expected = [
        (area, month_start_date(series.index[-1] + h))
        for area, series in eligible_areas.items()
        for h in range(1, 7)
    ]
    assert sorted((row.area_id, row.period) for row in rows) == expected
    for row in rows:
        assert row.lo95 < row.lo80 < row.forecast < row.hi80 < row.hi95
        assert row.forecast == pytest.approx(
            eligible_areas[row.area_id].iloc[row.horizon - 13], rel=0.1
        )
    area = min(eligible_areas)
    reference = DenseArma(
        best_arma(
            arma_candidates(make_single_series(spark, eligible_areas[area])), []
        ).first(),
        eligible_areas[area].to_numpy(),
        6,
    )
    bounds = [
        reference.forecasts + z * reference.std_errors
        for z in (0, -1.2815516, 1.2815516, -1.959964, 1.959964)
    ]
    assert_rows_equal(
        [(row.horizon, *row[-5:]) for row in rows if row.area_id == area],
        zip(range(1, 7), *bounds),
        rel=1e-5,
    )


def make_single_series(spark, series, unit="month"):
    df = create_df(
        spark,
        [(1, month_start_date(month), value) for month, value in series.items()],
        "k int, day date, x double",
    )
    return RegularSeries.of(df, ["k"], "day", "x", unit=unit)


def test_quarterly_forecasts_use_seasonal_period_of_four(spark, sample_dir):
    rows = forecasts.quarterly_employment_forecast(spark, sample_dir).collect()
    monthly_series = employed(sample_dir)[rows[0].area_id]
    quarterly_means = (
        monthly_series.groupby(monthly_series.index // 3 * 3).sum(min_count=3) / 3
    ).dropna()
    series = make_single_series(spark, quarterly_means, "quarter")
    values = quarterly_means.to_numpy()
    hw_params = holt_winters(series, 4, 24, period=4).select(
        "alpha", "beta", "gamma", "level0", "trend0", "season0"
    )
    arma = best_arma(arma_candidates(series, 4, 24, period=4), []).first()
    predictions = {
        "holt_winters": run_holt_winters(values, *hw_params.first())[1],
        "arma": DenseArma(arma, values, 4, 4).forecasts,
    }
    dates = [month_start_date(quarterly_means.index[-1] + 3 * h) for h in range(1, 5)]
    expected = [
        (method, *point)
        for method, forecast in predictions.items()
        for point in zip(dates, forecast, strict=True)
    ]
    assert_rows_equal(
        [
            (r.method, r.period, r.forecast)
            for r in rows
            if r.area_id == rows[0].area_id
        ],
        expected,
        rel=1e-5,
    )
