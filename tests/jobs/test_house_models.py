import math

import numpy as np
import pytest

from tablestats.functions import tails
from tablestats.plans.houses import models, residuals
from tablestats.sources.store import Store
from tablestats.sources.tables import SCHEMAS
from tests import brute_force
from tests.brute_force import ReferenceFit, design, f_test
from tests.helpers import assert_rows_equal, load, write_tables

NUMERIC_COLUMNS = [
    field.split()[0]
    for field in SCHEMAS["houses"].split(",")
    if field.split()[1] == "int"
]
SIZE_PREDICTORS = ["lotarea", "grlivarea", "totalbsmtsf", "garagearea"]
QUALITY_PREDICTORS = ["overallqual", "overallcond", "yearbuilt", "fireplaces"]
EXTENDED_PREDICTORS = [
    *SIZE_PREDICTORS,
    *QUALITY_PREDICTORS,
    "mosold",
    "miscval",
    "openporchsf",
]
PREDICTORS = ["grlivarea", "totalbsmtsf", "overallqual", "yearbuilt"]


def complete(data_dir, columns):
    return (
        load(data_dir, "houses")
        .dropna(subset=["saleprice", *columns])
        .sort_values("id")
    )


def fit_price_reference(houses, terms, categories=()):
    return ReferenceFit(design(houses, terms, categories), houses.saleprice)


def fit_candidate_models(data_dir):
    houses = complete(data_dir, EXTENDED_PREDICTORS)
    terms = {
        "size": SIZE_PREDICTORS,
        "quality": QUALITY_PREDICTORS,
        "both": SIZE_PREDICTORS + QUALITY_PREDICTORS,
        "extended": EXTENDED_PREDICTORS,
    }
    return {
        name: fit_price_reference(houses, columns) for name, columns in terms.items()
    }


def test_log_price_model_with_dummies_and_interactions(spark, data_dir):
    houses = complete(data_dir, ["grlivarea", "yrsold", "yearbuilt", "bldgtype"])
    houses = houses[(houses.saleprice > 0) & houses.centralair.isin(["Y", "N"])]
    age = houses.yrsold - houses.yearbuilt
    air = 1.0 * (houses.centralair == "Y")
    derived = {"age": age, "age2": age**2, "air": air}
    derived |= {
        "air:grlivarea": air * houses.grlivarea,
        "air:age": air * age,
        "air:age2": air * age**2,
    }
    x = design(
        houses.assign(**derived), ["grlivarea", *derived, "bldgtype"], ["bldgtype"]
    )
    expected = [
        (name, len(x), *stats)
        for name, *stats in ReferenceFit(x, np.log(houses.saleprice)).table()
    ]
    assert_rows_equal(
        models.house_price_regression(spark, data_dir),
        expected,
        rel=1e-6,
        abs_tol=1e-300,
    )
    vif_df = (
        models.house_price_collinearity(spark, data_dir)
        .where("term != 'bldgtype'")
        .select("term", "gvif")
    )
    auxiliary_fits = {
        name: ReferenceFit(x.drop(columns=name), x[name])
        for name in ["grlivarea", *derived]
    }
    assert_rows_equal(
        vif_df,
        [(name, fit.tss / fit.rss) for name, fit in auxiliary_fits.items()],
        rel=1e-6,
    )


def test_wide_regression_marks_total_columns_as_aliased(spark, data_dir):
    houses = complete(data_dir, NUMERIC_COLUMNS)
    x = design(houses, NUMERIC_COLUMNS[:-1])
    aliased = [
        name for name, is_aliased in brute_force.aliased(x).items() if is_aliased
    ]
    assert "totalbsmtsf" in aliased
    expected = [
        (name, len(x), False, *stats)
        for name, *stats in ReferenceFit(
            x.drop(columns=aliased), houses.saleprice
        ).table()
    ]
    expected += [(name, len(x), True, None, None, None, None) for name in aliased]
    assert_rows_equal(
        models.house_wide_regression(spark, data_dir),
        expected,
        rel=1e-6,
        abs_tol=1e-300,
    )


def test_model_comparison_metrics_and_stored_coefficients(spark, data_dir, tmp_path):
    fits = fit_candidate_models(data_dir)
    expected = []
    for name, fit in fits.items():
        variance = fit.rss / (fit.n - fit.k)
        criteria = [fit.criterion(c) for c in ("aic", "bic")]
        ranks = [
            1 + sum(other.criterion(c) < fit.criterion(c) for other in fits.values())
            for c in ("aic", "bic")
        ]
        f_statistic = (fit.tss - fit.rss) / (fit.k - 1) / variance
        expected.append(
            (
                name,
                fit.n,
                fit.k,
                fit.r_squared,
                fit.adj_r_squared,
                variance**0.5,
                f_statistic,
                *criteria,
                *ranks,
            )
        )
    assert_rows_equal(
        models.house_model_comparison(spark, data_dir, str(tmp_path)), expected
    )
    coefficients = [
        (fit.n, name, *row) for name, fit in fits.items() for row in fit.table()
    ]
    assert_rows_equal(
        Store(spark, str(tmp_path)).read("coefficients"), coefficients, rel=1e-6
    )


def test_nested_f_tests(spark, data_dir):
    fits = fit_candidate_models(data_dir)
    expected = [
        (
            a,
            b,
            fits[a].rss,
            fits[b].rss,
            fits[b].k - fits[a].k,
            fits[b].n - fits[b].k,
            *f_test(fits[a], fits[b]),
        )
        for a, b in [("size", "both"), ("quality", "both"), ("both", "extended")]
    ]
    assert_rows_equal(
        models.nested_model_f_tests(spark, data_dir), expected, abs_tol=1e-300
    )


def test_non_nested_j_and_cox_tests(spark, data_dir):
    houses = complete(data_dir, SIZE_PREDICTORS + QUALITY_PREDICTORS)
    size_fit = fit_price_reference(houses, SIZE_PREDICTORS)
    quality_fit = fit_price_reference(houses, QUALITY_PREDICTORS)
    expected = []
    for name, model, alternative in [
        ("size", size_fit, quality_fit),
        ("quality", quality_fit, size_fit),
    ]:
        n = model.n
        augmented_fit = ReferenceFit(
            np.column_stack([model.x, alternative.fitted]), model.y
        )
        t = augmented_fit.beta[-1] / augmented_fit.errors()[-1]
        u = ReferenceFit(alternative.x, model.fitted).e
        c = model.rss / n + np.mean(u**2)
        cox = n / 2 * math.log(alternative.rss / n / c)
        std_error = math.sqrt(model.rss / n * ReferenceFit(model.x, u).rss) / c
        cox_p = brute_force.normal_tails(cox / std_error)[2]
        expected.append(
            (
                name,
                n,
                augmented_fit.beta[-1],
                t,
                tails.t_two_sided(t, n - 6),
                cox,
                std_error,
                cox_p,
            )
        )
    assert_rows_equal(
        models.non_nested_model_tests(spark, data_dir), expected, abs_tol=1e-300
    )


def test_structural_breaks(spark, data_dir):
    houses = complete(data_dir, ["grlivarea", "overallqual", "yearbuilt", "centralair"])
    pooled = fit_price_reference(houses, ["grlivarea", "overallqual"])
    expected = []
    regimes = {
        "after_1990": houses.yearbuilt > 1990,
        "1991_to_2000": houses.yearbuilt.between(1991, 2000),
        "central_air": houses.centralair == "Y",
    }
    for name, in_regime in regimes.items():
        unrestricted = ReferenceFit(
            np.hstack([pooled.x, pooled.x * in_regime.to_numpy()[:, None]]), pooled.y
        )
        expected.append(
            (
                name,
                unrestricted.n,
                in_regime.sum(),
                *unrestricted.beta[3:],
                *f_test(pooled, unrestricted),
            )
        )
    assert_rows_equal(
        models.structural_break_tests(spark, data_dir), expected, abs_tol=1e-300
    )


def test_stepwise_paths_and_final_models(spark, data_dir, tmp_path):
    excluded_columns = {
        "saleprice",
        "mssubclass",
        "lotfrontage",
        "garageyrblt",
        "bsmtunfsf",
        "x2ndflrsf",
    }
    candidates = sorted({"neighborhood", *NUMERIC_COLUMNS} - excluded_columns)
    houses = complete(data_dir, candidates)
    x = design(houses, candidates, ["neighborhood"])
    n = len(houses)
    # The QR factor R gives the same least-squares fits as the full data and keeps about a thousand refits fast.
    r_factor = np.linalg.qr(np.column_stack([x, houses.saleprice]), mode="r")

    def score_model(terms):
        fit = ReferenceFit(
            r_factor[
                :,
                [
                    j
                    for j, name in enumerate(x)
                    if j == 0 or name.split("=")[0] in terms
                ],
            ],
            r_factor[:, -1],
        )
        return (
            n * (math.log(2 * math.pi * fit.rss / n) + 1) + math.log(n) * (fit.k + 1),
            fit.k,
        )

    expected, expected_final = [], []
    for direction, terms in [("forward", set()), ("backward", set(candidates))]:
        step, term, (bic, k) = 0, None, score_model(terms)
        while True:
            expected.append((direction, step, term, n, k, bic))
            eligible_terms = [
                name
                for name in candidates
                if (name in terms) == (direction == "backward")
            ]
            (best_bic, k), term = min(
                (score_model(terms ^ {name}), name) for name in eligible_terms
            )
            if best_bic >= bic:
                break
            step, terms, bic = step + 1, terms ^ {term}, best_bic
        expected_final.append(
            (direction, fit_price_reference(houses, terms, ["neighborhood"]).r_squared)
        )
    assert len(candidates) == 32
    assert_rows_equal(
        models.stepwise_selection(spark, data_dir, str(tmp_path)), expected
    )
    assert_rows_equal(
        Store(spark, str(tmp_path)).read("fit").select("direction", "r_squared"),
        expected_final,
    )


def test_every_house_is_scored(spark, data_dir):
    houses = load(data_dir, "houses")
    fit = fit_price_reference(complete(data_dir, PREDICTORS), PREDICTORS)
    fitted = design(houses, PREDICTORS).to_numpy() @ fit.beta
    scored = houses[["id", "saleprice"]].assign(
        fitted=fitted, residual=houses.saleprice - fitted
    )
    expected = scored.astype(object).where(scored.notna(), None).itertuples(index=False)
    assert_rows_equal(
        residuals.house_price_residuals(spark, data_dir), expected, abs_tol=1e-5
    )


def test_breusch_pagan_variants(spark, data_dir):
    fit = fit_price_reference(complete(data_dir, PREDICTORS), PREDICTORS)
    full_aux_fit, year_aux_fit = (
        ReferenceFit(x, fit.e**2 / np.mean(fit.e**2)) for x in (fit.x, fit.x[:, [0, 4]])
    )
    variants = [
        ("studentized", fit.n * full_aux_fit.r_squared, 4),
        ("classic", fit.n * full_aux_fit.fitted.var() / 2, 4),
        ("classic_yearbuilt", fit.n * year_aux_fit.fitted.var() / 2, 1),
    ]
    expected = [
        (name, fit.n, statistic, dof, tails.chi_square_upper(statistic, dof))
        for name, statistic, dof in variants
    ]
    assert_rows_equal(
        residuals.breusch_pagan_tests(spark, data_dir), expected, abs_tol=1e-300
    )


def test_serial_correlation_tests_use_global_row_order(spark, data_dir):
    fit = fit_price_reference(complete(data_dir, PREDICTORS), PREDICTORS)
    row = (
        fit.n,
        *brute_force.runs_test(fit.e),
        *brute_force.durbin_watson(fit),
        *np.polyfit(fit.e[:-1], fit.e[1:], 1),
    )
    assert_rows_equal(residuals.residual_serial_tests(spark, data_dir), [row], rel=1e-6)


def test_newey_west_fixed_lag_on_full_table(spark, data_dir):
    fit = fit_price_reference(complete(data_dir, PREDICTORS), PREDICTORS)
    lag, covariance = brute_force.fixed_lag(fit)
    expected = [(name, fit.n, lag, *stats) for name, *stats in fit.table(covariance)]
    assert_rows_equal(
        residuals.newey_west_fixed_lag(spark, data_dir),
        expected,
        rel=1e-6,
        abs_tol=1e-300,
    )


@pytest.mark.parametrize("flaw", ["singular", "perfect"])
def test_degenerate_price_models_return_no_test_statistics(spark, tmp_path, flaw):
    rng = np.random.default_rng(0)
    rows = [
        {"id": i, "centralair": "Y"}
        | {name: int(rng.integers(1, 99)) for name in NUMERIC_COLUMNS}
        for i in range(80)
    ]
    for row in rows:
        row.update(
            {"totalbsmtsf": 2 * row["grlivarea"]}
            if flaw == "singular"
            else {"saleprice": 7 * row["grlivarea"]}
        )
    data_dir = write_tables(tmp_path, houses=rows)
    for job in (
        residuals.breusch_pagan_tests,
        residuals.residual_serial_tests,
        residuals.newey_west_fixed_lag,
    ):
        assert job(spark, data_dir).collect() == []
    for job in (models.nested_model_f_tests, models.non_nested_model_tests):
        assert job(spark, data_dir).collect() == []
    assert [
        row.model for row in models.house_model_comparison(spark, data_dir).collect()
    ] == ["quality"]
    assert {
        row.f_statistic
        for row in models.structural_break_tests(spark, data_dir).collect()
    } == {None}
    scored = residuals.house_price_residuals(spark, data_dir).collect()
    assert len(scored) == 80 and {row.fitted is None for row in scored} == {
        flaw == "singular"
    }
