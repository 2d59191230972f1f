import datetime
from types import SimpleNamespace

import numpy as np
import pytest

from tablestats.operators.forecasting import holt_winters as smoothing
from tablestats.operators.forecasting.arma import arma_candidates, best_arma
from tablestats.operators.forecasting.arma_process import ArmaProcess
from tablestats.operators.forecasting.holt_winters import holt_winters
from tablestats.operators.forecasting.lanes import minimize_squares, pad_and_stack
from tablestats.operators.forecasting.regular import RegularSeries, forecast_accuracy
from tablestats.operators.forecasting.trend import TrendModels
from tests.brute_force import DenseArma
from tests.helpers import assert_rows_equal, create_df


def monthly(spark, **series) -> RegularSeries:
    rows = [
        (name, datetime.date(2000 + t // 12, t % 12 + 1, 15), float(value))
        for name, values in series.items()
        for t, value in enumerate(values)
    ]
    return RegularSeries.of(
        create_df(spark, rows, "name string, day date, x double"), ["name"], "day", "x"
    )


def noiseless_series(t):
    return 100 + 0.5 * t + 4 * np.sin(t * np.pi / 6)


def test_arma_search_recovers_simulated_seasonal_model(spark):
    shocks = np.random.default_rng(1).normal(size=700)
    z = np.zeros(700)
    for t in range(13, 700):
        z[t] = (
            0.6 * z[t - 1]
            + 0.5 * z[t - 12]
            - 0.3 * z[t - 13]
            + shocks[t]
            + 0.4 * shocks[t - 1]
        )
    candidates = arma_candidates(
        monthly(spark, planted=50 + z[100:], flat=[7] * 60, short=z[100:140]),
        max_order=3,
    )
    models = {row.name: row for row in best_arma(candidates, ["name"]).collect()}
    fitted = models.pop("planted")
    assert [*fitted.ar, *fitted.ma, *fitted.sar, *fitted.sma] == pytest.approx(
        [0.6, 0.4, 0.5], abs=0.08
    )
    assert (fitted.mean, fitted.std_errors[0]) == pytest.approx((50, 1), rel=0.1)
    assert list(models) == ["flat"] and models["flat"].forecasts == pytest.approx(
        [7] * 12
    )


def test_arma_candidates_match_exact_likelihood_of_full_series(spark):
    values = noiseless_series(np.arange(48)) + np.random.default_rng(0).normal(size=48)
    candidates = arma_candidates(
        monthly(spark, a=values), horizon=3, max_order=3
    ).collect()
    assert len(candidates) == 66 and all(row.converged for row in candidates)
    for row in candidates:
        reference = DenseArma(row, values, 3)
        k = row.p + row.q + row.seasonal_p + row.seasonal_q + row.with_mean + 1
        aicc = 2 * k + 2 * k * (k + 1) / (48 - k - 1) - 2 * reference.log_likelihood
        expected = [
            reference.log_likelihood,
            aicc,
            reference.variance,
            *reference.forecasts,
        ]
        assert [
            row.log_likelihood,
            row.aicc,
            row.variance,
            *row.forecasts,
        ] == pytest.approx(expected, rel=1e-5)


def test_nonstationary_process_does_not_affect_rest_of_batch():
    process = ArmaProcess.from_partials(np.array([[1.0, 0.5]]), (1, 0, 0, 0), 12)
    predicted, variances = process.predictions(np.full((2, 2), 4.0), np.ones((2, 2)))
    assert np.isnan(variances[:, 0]).all()
    assert [*predicted[:, 1], *variances[:, 1]] == pytest.approx([0, 2, 4 / 3, 1])


def test_optimizer_reports_nonconvergence_at_iteration_limit():
    def rosenbrock_residuals(params, problem_indices):
        return np.array(
            [10 * (params[1] - params[0] ** 2), 1 - params[0], 0.1 + 0 * params[0]]
        )

    problem = (
        rosenbrock_residuals,
        np.array([[-1.2, 1.0]]),
        np.full((1, 2), -5.0),
        np.full((1, 2), 5.0),
    )
    assert not minimize_squares(*problem, iterations=5)[2]
    solutions, _, converged = minimize_squares(*problem)
    assert converged and solutions[0] == pytest.approx([1, 1], abs=1e-3)


def test_overflowing_series_does_not_affect_other_series(spark):
    series = monthly(
        spark,
        huge=1e300 * noiseless_series(np.arange(60)),
        fine=noiseless_series(np.arange(60)),
    )
    assert [
        row.name
        for row in best_arma(arma_candidates(series, max_order=1), ["name"]).collect()
    ] == ["fine"]


def test_holt_winters_extrapolates_noiseless_series(spark):
    models = {
        row.name: row
        for row in holt_winters(
            monthly(spark, a=noiseless_series(np.arange(53)), flat=[3] * 36)
        ).collect()
    }
    assert models["a"].forecasts == pytest.approx(
        noiseless_series(np.arange(53, 65)), abs=1e-3
    )
    assert models["flat"].forecasts == [3] * 12 and models["flat"].mse == 0


def test_exact_trend_fit_selects_lowest_degree_and_has_no_residuals(spark):
    series = monthly(
        spark, a=noiseless_series(np.arange(60)), short=noiseless_series(np.arange(35))
    )
    models = TrendModels(series, datetime.date(2003, 12, 1), datetime.date(2004, 12, 1))
    assert_rows_equal(
        models.forecast(2).select("name", "degree", "horizon", "hi95"),
        [("a", 1, h, noiseless_series(59 + h)) for h in (1, 2)],
    )
    assert models.residuals().collect() == []


def test_percent_errors_skip_zero_actuals(spark):
    predictions_df = create_df(
        spark, [(0, 3), (10, 14), (None, 1)], "actual double, predicted double"
    )
    assert_rows_equal(
        forecast_accuracy(predictions_df, "actual", "predicted"),
        [(2, -3.5, 12.5**0.5, 3.5, -40.0, 40.0)],
    )


@pytest.mark.parametrize("period", [4, 12])
@pytest.mark.parametrize(
    "order",
    [
        (0, 0, 0, 0),
        (3, 0, 2, 0),
        (2, 1, 0, 0),
        (1, 1, 2, 1),
        (0, 3, 0, 2),
        (2, 0, 1, 2),
    ],
)
def test_batched_predictions_match_reference_for_unequal_length_series(order, period):
    rng = np.random.default_rng(3)
    batch = [rng.normal(size=length) for length in (70, 41)]
    values, observed = (
        np.pad(matrix, ((0, 3), (0, 0))) for matrix in pad_and_stack(batch)
    )
    process = ArmaProcess.from_partials(
        rng.uniform(-0.9, 0.9, (sum(order), 2)), order, period
    )
    predicted, variances = process.predictions(values, observed)
    for i, series in enumerate(batch):
        ar, ma, sar, sma = (coefficients[:, i].tolist() for coefficients in process[:4])
        reference = DenseArma(
            SimpleNamespace(ar=ar, ma=ma, sar=sar, sma=sma, mean=0), series, 3, period
        )
        n = len(series)
        variance = np.mean(np.square(series - predicted[:n, i]) / variances[:n, i])
        log_likelihood = (
            -(np.log(2 * np.pi * variance * variances[:n, i]).sum() + n) / 2
        )
        expected = [reference.variance, reference.log_likelihood, *reference.forecasts]
        assert [variance, log_likelihood, *predicted[n : n + 3, i]] == pytest.approx(
            expected, rel=1e-7
        )


def test_batched_optimizer_matches_single_run_with_fewer_evaluations_and_bounded_batch_size():
    batch_sizes = []

    def rosenbrock_residuals(params, problem_indices):
        batch_sizes.append(params[0].size)
        return np.array(
            [10 * (params[1] - params[0] ** 2), 1 - params[0], 0.1 + params[2]]
        )

    def run_optimizer(num_problems):
        batch_sizes.clear()
        start, lower, upper = (
            np.tile(row, (num_problems, 1))
            for row in ([-1.2, 1, 0], [-5.0, -5, 0], [5.0, 5, 0])
        )
        solutions, _, converged = minimize_squares(
            rosenbrock_residuals, start, lower, upper
        )
        assert converged.all()
        return solutions, sum(batch_sizes) / num_problems

    (single_solution, single_evals), (batched_solutions, evals_per_problem) = (
        run_optimizer(1),
        run_optimizer(3000),
    )
    assert np.allclose(batched_solutions, single_solution, rtol=1e-9, atol=0)
    assert evals_per_problem < 0.7 * single_evals and max(batch_sizes) <= 2048


def test_arma_orders_get_separate_partitions_with_slowest_first(spark):
    values = noiseless_series(np.arange(48)) + np.random.default_rng(0).normal(size=48)
    candidates = arma_candidates(monthly(spark, a=values, b=values[::-1]), max_order=2)
    tasks = sorted(
        set(
            candidates.selectExpr(
                "spark_partition_id()", "p", "q", "seasonal_p", "seasonal_q"
            ).collect()
        )
    )
    assert len(tasks) == len({task[0] for task in tasks}) >= 15
    assert (tasks[0][1:], tasks[-1][1:]) == ((0, 0, 0, 2), (0, 0, 0, 0))


def test_batched_quarterly_holt_winters_matches_single_fits_with_bounded_batch_size(
    monkeypatch,
):
    batch_sizes = []
    original_predictions = smoothing._predictions

    def predictions_spy(parameters, values, observed):
        batch_sizes.append(parameters[0].size)
        return original_predictions(parameters, values, observed)

    monkeypatch.setattr(smoothing, "_predictions", predictions_spy)
    random_walks = np.random.default_rng(4).normal(size=(400, 40)).cumsum(axis=1)
    rows = [(noiseless_series(3 * np.arange(40)) + walk,) for walk in random_walks]
    batched_fits = list(smoothing._fit(4, 4, rows))
    assert len(batched_fits) == 400 and max(batch_sizes) <= 8192
    for i in (0, 199, 399):
        [[(*_, mse, forecasts, _, _)]] = smoothing._fit(4, 4, [rows[i]])
        assert [batched_fits[i][0][6], *batched_fits[i][0][7]] == pytest.approx(
            [mse, *forecasts], rel=1e-6
        )
