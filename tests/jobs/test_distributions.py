"""Tests for univariate and bivariate distribution jobs that have no SQL equivalent."""

import numpy as np
import pytest

from tablestats.functions import tails
from tablestats.plans.exams import scores
from tablestats.plans.houses import learning, profile
from tablestats.plans.trips import durations
from tablestats.sources.store import Store
from tests import brute_force
from tests.helpers import assert_rows_equal, load, to_pandas


def assert_density(result, values, num_points):
    grid, bandwidth, density = brute_force.kernel_density(values, num_points)
    result = result.sort_values("point")
    assert result.point.tolist() == list(range(1, num_points + 1))
    assert result.x.to_numpy() == pytest.approx(
        grid
    ) and result.bandwidth.to_numpy() == pytest.approx(bandwidth)
    assert (result.density >= 0).all() and np.abs(
        result.density - density
    ).max() <= 2e-4 * density.max()


def test_price_density(spark, data_dir):
    prices = load(data_dir, "houses").saleprice
    assert_density(
        to_pandas(profile.price_density(spark, data_dir)),
        np.log10(prices[prices > 0].to_numpy()),
        512,
    )


def test_score_density_by_gender(spark, data_dir):
    exam_results = load(data_dir, "exam_results")
    groups = to_pandas(scores.score_density_by_gender(spark, data_dir)).groupby(
        ["module", "gender"]
    )
    assert len(groups) == 6
    for (module, gender), curve in groups:
        assert_density(
            curve,
            exam_results[exam_results.estu_genero == gender][module]
            .dropna()
            .to_numpy(),
            128,
        )


def test_local_smooth(spark, data_dir):
    houses = load(data_dir, "houses").dropna(subset=["grlivarea", "saleprice"])
    expected = brute_force.local_smooth(
        houses.grlivarea.to_numpy(float), houses.saleprice.to_numpy(float)
    )
    assert_rows_equal(learning.price_local_smooth(spark, data_dir), expected)


def test_smoothing_spline(spark, data_dir):
    houses = load(data_dir, "houses").dropna(subset=["yearbuilt"])
    train = houses.dropna(subset=["saleprice"])
    fitted = brute_force.smoothing_spline(
        train.yearbuilt.to_numpy(), train.saleprice.to_numpy(), 12
    )(houses.yearbuilt)
    residuals = [
        None if np.isnan(value) else value for value in houses.saleprice - fitted
    ]
    expected = zip(houses.id, houses.yearbuilt.astype(int), fitted, residuals)
    assert_rows_equal(
        learning.price_smoothing_spline(spark, data_dir), expected, abs_tol=0.5
    )


def test_complexity_curve(spark, data_dir):
    houses = load(data_dir, "houses").dropna(
        subset=["yearbuilt", "saleprice", "yrsold"]
    )
    train = houses[houses.yrsold <= 2008]
    test = houses[houses.yrsold > 2008]
    expected = []
    for dof in range(2, 52):
        spline = brute_force.smoothing_spline(
            train.yearbuilt.to_numpy(), train.saleprice.to_numpy(), dof
        )
        mse_values = [
            np.mean((rows.saleprice - spline(rows.yearbuilt)) ** 2)
            for rows in (train, test)
        ]
        expected.append((dof, len(train), len(test), *mse_values))
    assert_rows_equal(
        learning.spline_complexity_curve(spark, data_dir), expected, rel=1e-5
    )


def test_approximate_quantiles_are_within_rank_error_bound(spark, data_dir):
    trips = load(data_dir, "trips").query("duration >= 0")
    groups = {None: trips} | dict(list(trips.groupby("strt_statn")))
    rows = durations.approximate_duration_quantiles(spark, data_dir).collect()
    assert len(rows) == 4 * len(groups)
    for row in rows:
        values = np.sort(groups[row.station_id].duration)
        ranks = np.flatnonzero(values == row.quantile) + 1
        assert row.n == len(values) and (row.scope == "all") == (row.station_id is None)
        assert np.abs(ranks - row.probability * row.n).min() <= 0.001 * row.n + 1


def test_approximate_cardinality_is_within_tolerance(spark, data_dir):
    houses = load(data_dir, "houses")
    rows = profile.approximate_column_cardinality(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(houses.columns)
    for row in rows:
        column = houses[row.column_name]
        assert (row.non_null, row.is_constant) == (
            column.count(),
            column.nunique() <= 1,
        )
        assert abs(row.distinct_estimate - column.nunique()) <= 0.03 * column.nunique()
        assert row.id_like == (row.distinct_estimate >= 0.9 * row.non_null)


def test_one_sample_t_tests(spark, data_dir):
    exam_results = load(data_dir, "exam_results").dropna(
        subset=["mod_lectura_critica_punt"]
    )
    expected = []
    critical_values = [
        tails.t_critical(level, np.arange(len(exam_results))) for level in (0.95, 0.99)
    ]
    for institution, values in exam_results.groupby(
        "inst_nombre_institucion"
    ).mod_lectura_critica_punt:
        n, mean, stats = len(values), values.mean(), [None] * 7
        if values.nunique() > 1:
            t = (mean - 100) / values.sem()
            t_bounds = [
                sign * critical_by_dof[n - 1]
                for critical_by_dof in critical_values
                for sign in (-1, 1)
            ]
            stats = [
                values.sem(),
                t,
                tails.t_two_sided(t, n - 1),
                *(mean + bound * values.sem() for bound in t_bounds),
            ]
        expected.append((institution, n, mean, *stats))
    assert_rows_equal(scores.score_mean_tests(spark, data_dir), expected)


def test_anova(spark, data_dir, tmp_path):
    factors = ["estu_genero", "inst_nombre_institucion"]
    unpivoted = (
        load(data_dir, "exam_results")
        .melt(factors, scores.MODULE_SCORE_COLUMNS, "module", "score")
        .dropna(subset=["score"])
    )
    expected = []
    for factor in ["module", *factors]:
        rows = unpivoted.dropna(subset=[factor])
        n = len(rows)
        n_levels = rows[factor].nunique()
        means = rows.groupby(factor).score.transform("mean")
        ss_between = ((means - rows.score.mean()) ** 2).sum()
        ss_within = ((rows.score - means) ** 2).sum()
        f_stat = ss_between / (n_levels - 1) / (ss_within / (n - n_levels))
        expected.append(
            (
                factor,
                n,
                n_levels,
                ss_between,
                ss_within,
                f_stat,
                tails.f_upper(f_stat, n_levels - 1, n - n_levels),
            )
        )
    assert_rows_equal(
        scores.score_comparison_anova(spark, data_dir, str(tmp_path)),
        expected,
        abs_tol=1e-300,
    )
    means = (
        Store(spark, str(tmp_path)).read("module_means").select("module", "n", "mean")
    )
    assert_rows_equal(
        means, unpivoted.groupby("module").score.agg(["count", "mean"]).itertuples()
    )
