import itertools
import math
from statistics import NormalDist

import numpy as np
import pytest

from tablestats.plans.bikes import demand, residuals
from tablestats.sources.store import Store
from tests import brute_force
from tests.brute_force import ReferenceFit, design
from tests.helpers import assert_rows_equal, load, to_pandas

CATEGORICAL_COLUMNS = [
    "season",
    "yr",
    "mnth",
    "holiday",
    "weekday",
    "workingday",
    "weathersit",
]
TERMS = [
    "season",
    "yr",
    "mnth",
    "holiday",
    "weekday",
    "weathersit",
    "temp",
    "atemp",
    "hum",
    "windspeed",
]
WEATHER_COLUMNS = ["temp", "hum", "windspeed"]

# Refitting 1,023 models is slow, so only check one system with two years of data and one that opened late.
SEARCHED_SYSTEM_IDS = (1, 5)


def read_days_by_system(data_dir, required_columns, natural=False):
    days = (
        load(data_dir, "bike_days")
        .dropna(subset=["cnt", *required_columns])
        .sort_values("dteday")
    )
    if natural:
        days = days.assign(temp=47 * days.temp - 8, atemp=66 * days.atemp - 16)
        days = days.assign(hum=100 * days.hum, windspeed=67 * days.windspeed)
    return {
        system: rows for system, rows in days.groupby("system_id") if len(rows) >= 60
    }


def fit_demand_reference(days, terms, categorical_columns=CATEGORICAL_COLUMNS):
    return ReferenceFit(design(days, terms, categorical_columns), days.cnt)


def fit_growth_models(data_dir):
    fits = {
        system: fit_demand_reference(days, ["yr", *WEATHER_COLUMNS], [])
        for system, days in read_days_by_system(
            data_dir, ["yr", *WEATHER_COLUMNS]
        ).items()
    }
    assert any(fit.singular for fit in fits.values())
    return {system: fit for system, fit in fits.items() if not fit.singular}


def fit_all_subsets(days):
    x = design(days, TERMS, CATEGORICAL_COLUMNS)
    for size in range(1, len(TERMS) + 1):
        for terms in itertools.combinations(TERMS, size):
            yield terms, ReferenceFit(
                x[[name for name in x if name.split("=")[0] in ("intercept", *terms)]],
                days.cnt,
            )


def test_aliased_terms(spark, data_dir):
    columns = [
        *CATEGORICAL_COLUMNS,
        "temp",
        "atemp",
        "hum",
        "windspeed",
        "casual",
        "registered",
        "cnt",
    ]
    expected = [
        (system, term, position, is_aliased)
        for system, days in read_days_by_system(data_dir, columns).items()
        for position, (term, is_aliased) in enumerate(
            brute_force.aliased(design(days, columns, CATEGORICAL_COLUMNS)).items(), 1
        )
    ]
    assert_rows_equal(demand.aliased_terms(spark, data_dir), expected)


def test_all_subsets_search(spark, data_dir, tmp_path):
    days_by_system = read_days_by_system(data_dir, TERMS)
    expected = []
    for system in SEARCHED_SYSTEM_IDS:
        for terms, fit in fit_all_subsets(days_by_system[system]):
            predicted_r_squared = (
                None
                if fit.leverage.max() > 1 - 1e-8
                else 1 - np.sum((fit.e / (1 - fit.leverage)) ** 2) / fit.tss
            )
            scores = (
                fit.criterion("aic"),
                fit.criterion("bic"),
                fit.adj_r_squared,
                predicted_r_squared,
            )
            expected.append((system, " ".join(terms), fit.n, fit.k, *scores))
    result = demand.all_subsets_search(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        result.groupBy("system_id").count(),
        [(system, 1023) for system in days_by_system],
    )
    assert_rows_equal(result.where(f"system_id IN {SEARCHED_SYSTEM_IDS}"), expected)
    best_subsets = Store(spark, str(tmp_path)).read("best_subsets")
    for criterion, agg_func in [
        ("aic", "min"),
        ("bic", "min"),
        ("predicted_r_squared", "max"),
    ]:
        best_scores = best_subsets.where(best_subsets.criterion == criterion).select(
            "system_id", criterion
        )
        assert_rows_equal(
            best_scores, result.groupBy("system_id").agg({criterion: agg_func})
        )


def test_collinearity(spark, data_dir):
    terms = [term for term in TERMS if term != "atemp"]
    expected = []
    for system, days in read_days_by_system(data_dir, terms, natural=True).items():
        for model, model_terms in [
            ("with_month", terms),
            ("without_month", [term for term in terms if term != "mnth"]),
        ]:
            fit = fit_demand_reference(days, model_terms)
            corr = np.corrcoef(fit.x[:, 1:].T)
            column_terms = np.array([name.split("=")[0] for name in fit.names[1:]])
            for term in () if fit.singular else set(column_terms):
                mask = column_terms == term
                gvif = (
                    np.linalg.det(corr[mask][:, mask])
                    * np.linalg.det(corr[~mask][:, ~mask])
                    / np.linalg.det(corr)
                )
                expected.append(
                    (system, model, term, mask.sum(), gvif, np.linalg.cond(fit.x))
                )
    assert_rows_equal(demand.collinearity_report(spark, data_dir), expected)


def test_study_ranks_standardized_coefficients_of_final_model(
    spark, data_dir, tmp_path
):
    days_by_system = read_days_by_system(data_dir, TERMS, natural=True)
    effects = []
    diagnostics = []
    for system in SEARCHED_SYSTEM_IDS:
        days = days_by_system[system]
        _, terms = min(
            (fit.criterion("aic"), terms)
            for terms, fit in fit_all_subsets(days)
            if not fit.singular
        )
        fit = fit_demand_reference(
            days, [term for term in terms if term != "mnth" or "season" not in terms]
        )
        std_beta = fit.beta * fit.x.std(axis=0) / fit.y.std()
        ranking = sorted(range(1, fit.k), key=lambda j: -abs(std_beta[j]))
        effects += [
            (system, fit.names[j], fit.n, fit.beta[j], std_beta[j], rank)
            for rank, j in enumerate(ranking, 1)
        ]
        diagnostics += [
            (system, fit.n, name, *stats)
            for name, stats in brute_force.diagnostics(fit).items()
        ]
    result = demand.bike_demand_study(spark, data_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert {row.system_id for row in result.collect()} == set(days_by_system)
    assert_rows_equal(result.where(f"system_id IN {SEARCHED_SYSTEM_IDS}"), effects)
    assert_rows_equal(
        store.read("diagnostics").where(f"system_id IN {SEARCHED_SYSTEM_IDS}"),
        diagnostics,
        rel=1e-6,
    )
    assert {row.term for row in store.read("aliased").collect()} == {"workingday=1"}
    assert {row.stage for row in store.read("collinearity").collect()} == {
        "selected",
        "final",
    }
    assert store.read("days").agg({"temp": "max"}).first()[0] > 25


def test_robust_model_selection(spark, data_dir):
    days_by_system = read_days_by_system(data_dir, TERMS, natural=True)
    rows = demand.bike_demand_robust_model_choice(spark, data_dir).collect()
    num_comparisons = 0
    assert {(row.system_id, row.method) for row in rows} == set(
        itertools.product(days_by_system, brute_force.AUTOMATIC)
    )
    for row in rows:
        aic_terms, bic_terms = set(row.aic_terms.split()), set(row.bic_terms.split())
        assert (row.choice == "same") == (aic_terms == bic_terms)
        fit = fit_demand_reference(
            days_by_system[row.system_id],
            [term for term in TERMS if term in aic_terms | bic_terms],
        )
        assert not row.degenerate or row.choice in ("same", None)
        if (
            aic_terms != bic_terms
            and row.choice is not None
            and fit.leverage.max() < 1 - 1e-8
        ):
            covariance = brute_force.AUTOMATIC[row.method](fit)[1]
            significant = []
            for prefix, terms in {
                "": aic_terms - bic_terms,
                "reverse_": bic_terms - aic_terms,
            }.items():
                tested_columns = [
                    name for name in fit.names if name.split("=")[0] in terms
                ]
                statistic, p_value = (
                    fit.wald(tested_columns, covariance)
                    if tested_columns
                    else (None, None)
                )
                actual = [
                    row[prefix + name] for name in ("q", "f_statistic", "p_value")
                ]
                assert_rows_equal(
                    [actual],
                    [(len(tested_columns), statistic, p_value)],
                    rel=1e-6,
                    abs_tol=1e-12,
                )
                significant.append(bool(tested_columns) and p_value < 0.01)
            assert row.choice == (
                "both" if all(significant) else "aic" if significant[0] else "bic"
            )
            num_comparisons += 1
    assert num_comparisons >= 6


@pytest.mark.parametrize(
    ("job", "estimator"),
    [
        (residuals.newey_west_automatic, brute_force.newey_west),
        (residuals.andrews_hac_errors, brute_force.andrews),
        (residuals.lumley_heagerty_hac_errors, brute_force.lumley_heagerty),
    ],
)
def test_hac_standard_errors(spark, data_dir, job, estimator):
    expected = []
    for system, fit in fit_growth_models(data_dir).items():
        bandwidth, covariance = estimator(fit)
        for name, beta, std_error in zip(fit.names, fit.beta, fit.errors(covariance)):
            expected.append((system, name, fit.n, bandwidth, beta, std_error))
    assert_rows_equal(job(spark, data_dir), expected)


def test_robust_wald_test(spark, data_dir):
    expected = []
    for system, days in read_days_by_system(
        data_dir, [*WEATHER_COLUMNS, "weekday"]
    ).items():
        fit = fit_demand_reference(days, [*WEATHER_COLUMNS, "weekday"])
        lag, covariance = brute_force.fixed_lag(fit)
        expected.append(
            (system, fit.n, fit.k - 4, lag, *fit.wald(fit.names[4:], covariance))
        )
    assert_rows_equal(
        residuals.robust_wald_test(spark, data_dir), expected, abs_tol=1e-300
    )


def test_diagnostic_report(spark, data_dir):
    expected = [
        (system, model, name, len(days), *stats)
        for system, days in read_days_by_system(
            data_dir, [*WEATHER_COLUMNS, "weekday"]
        ).items()
        for model, terms in [
            ("weather", WEATHER_COLUMNS),
            ("weekday", [*WEATHER_COLUMNS, "weekday"]),
        ]
        for name, stats in brute_force.diagnostics(
            fit_demand_reference(days, terms)
        ).items()
    ]
    assert_rows_equal(
        residuals.residual_diagnostic_report(spark, data_dir),
        expected,
        rel=1e-7,
        abs_tol=1e-300,
    )


def shapiro_wilk(sorted_values):
    n = len(sorted_values)
    m = np.array(
        [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    u = n**-0.5
    a_n = m[-1] / math.hypot(*m) + np.polyval(
        [-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0], u
    )
    a_n1 = m[-2] / math.hypot(*m) + np.polyval(
        [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], u
    )
    a_inner = m[2:-2] / math.sqrt(
        (m @ m - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * a_n**2 - 2 * a_n1**2)
    )
    return (np.array([-a_n, -a_n1, *a_inner, a_n1, a_n]) @ sorted_values) ** 2 / (
        n * sorted_values.var()
    )


def test_residual_normality(spark, data_dir):
    expected = []
    for system, fit in fit_growth_models(data_dir).items():
        n, z, i = fit.n, np.sort(fit.e) / fit.e.std(ddof=1), np.arange(1, fit.n + 1)
        cdf, survival = (
            np.array([brute_force.normal_cdf(sign * value) for value in z])
            for sign in (1, -1)
        )
        statistics = {
            "kolmogorov_smirnov": max((i / n - cdf).max(), (cdf - (i - 1) / n).max()),
            "cramer_von_mises": 1 / (12 * n)
            + np.sum((cdf - (2 * i - 1) / (2 * n)) ** 2),
            "anderson_darling": -n
            - np.sum((2 * i - 1) * (np.log(cdf) + np.log(survival[::-1]))) / n,
            "shapiro_wilk": shapiro_wilk(z),
        }
        expected += [(system, name, n, value) for name, value in statistics.items()]
    result = to_pandas(residuals.residual_normality_tests(spark, data_dir))
    assert_rows_equal(result.drop(columns="p_value").itertuples(index=False), expected)
    assert result.p_value.between(0, 1).all()


def test_hac_error_sensitivity_to_prewhitening_and_bandwidth(spark, data_dir):
    expected = []
    for (system, fit), kernel in itertools.product(
        fit_growth_models(data_dir).items(), ["newey_west", "andrews"]
    ):
        for suffix, options in {
            "": (),
            "_unwhitened": (None, False),
            "_fixed": (7,),
        }.items():
            bandwidth, covariance = brute_force.AUTOMATIC[kernel](fit, *options)
            term_errors = zip(fit.names, fit.errors(covariance))
            expected += [
                (system, kernel + suffix, float(bandwidth), *term_error)
                for term_error in term_errors
            ]
    result = residuals.hac_error_sensitivity(spark, data_dir)
    assert_rows_equal(
        result.select("system_id", "method", "bandwidth", "term", "std_error"), expected
    )
