"""Test collinearity pruning, interactions, robust effects and splines against dense-matrix reference fits."""

import numpy as np
import pandas as pd
import pytest

from tablestats.plans.exams.interactions import score_interaction_study
from tablestats.plans.exams.scores import READING, REASONING, WRITING
from tablestats.plans.houses.learning import neighborhood_price_curves
from tablestats.plans.houses.models import collinearity_pruning
from tablestats.plans.trips.subscriptions import rider_duration_robust_effects
from tablestats.sources.store import Store
from tests.brute_force import (
    ReferenceFit,
    aliased,
    andrews,
    design,
    f_test,
    newey_west,
    smoothing_spline,
)
from tests.helpers import assert_rows_equal, load, write_tables


def test_pruning_drops_highest_vif_predictor_at_each_step(spark, sample_dir, tmp_path):
    houses = load(sample_dir, "houses").select_dtypes("number").dropna()
    x = design(houses, houses.columns.drop(["id", "saleprice"]))
    aliased_terms = [name for name, is_aliased in aliased(x).items() if is_aliased]
    x, expected, fits = x.drop(columns=aliased_terms), [], []
    while True:
        vifs = {
            name: 1 / (1 - ReferenceFit(x.drop(columns=name), x[name]).r_squared)
            for name in x.columns[1:]
        }
        term_to_drop = max(vifs, key=vifs.get) if max(vifs.values()) > 4 else None
        fit = ReferenceFit(x, houses.saleprice)
        model_stats = fit.r_squared, np.linalg.cond(x)
        expected += [
            (len(fits), name, fit.n, vif, name == term_to_drop, *model_stats)
            for name, vif in vifs.items()
        ]
        fits.append(fit)
        if term_to_drop is None:
            break
        x = x.drop(columns=term_to_drop)

    store = Store(spark, str(tmp_path))
    assert_rows_equal(
        collinearity_pruning(spark, sample_dir, store.folder), expected, rel=1e-6
    )
    assert_rows_equal(store.read("aliased_columns").select("term"), zip(aliased_terms))
    expected_coefficients = [
        (step, *row) for step in (0, len(fits) - 1) for row in fits[step].table()
    ]
    assert_rows_equal(
        store.read("coefficients").drop("last", "n"), expected_coefficients, rel=1e-6
    )


@pytest.mark.parametrize(
    "kinds", [["a"] * 30 + ["B"] * 30 + ["É"] * 30 + ["a "] * 2, ["only"] * 30]
)
def test_interactions_with_rare_or_single_category(spark, tmp_path, kinds):
    scores = np.random.default_rng(0).integers(200, size=(len(kinds), 3)).astype(float)
    results = pd.DataFrame(scores, columns=[READING, REASONING, WRITING]).assign(
        inst_caracter_academico=kinds
    )
    incomplete = [
        {"inst_caracter_academico": "A", WRITING: 1.0},
        dict.fromkeys([READING, REASONING, WRITING], 1.0),
    ]
    data_dir = write_tables(
        tmp_path, exam_results=results.to_dict("records") + incomplete
    )
    predictors = {
        "reading": scores[:, 0],
        "reasoning": scores[:, 1],
        "reasoning2": scores[:, 1] ** 2,
    }
    x = pd.DataFrame({"intercept": 1.0, **predictors})
    for kind in sorted(set(kinds))[1:]:
        dummy = 1.0 * (np.array(kinds) == kind)
        x = x.assign(
            **{f"kind={kind}": dummy},
            **{
                f"kind={kind}:{name}": dummy * values
                for name, values in predictors.items()
            },
        )
    aliased_terms = [name for name, is_aliased in aliased(x).items() if is_aliased]
    full_fit = ReferenceFit(x.drop(columns=aliased_terms), results[WRITING])
    f_test_result = (
        f_test(ReferenceFit(x.iloc[:, :4], full_fit.y), full_fit)
        if full_fit.k > 4
        else (None, None)
    )
    expected = [
        (name, full_fit.n, False, *stats, *f_test_result)
        for name, *stats in full_fit.table()
    ]
    expected += [
        (name, full_fit.n, True, None, None, None, None, *f_test_result)
        for name in aliased_terms
    ]

    store = Store(spark, str(tmp_path / "out"))
    assert_rows_equal(
        score_interaction_study(spark, data_dir, store.folder), expected, rel=1e-6
    )
    assert store.read("variance_inflation").count() == full_fit.k - 1
    auxiliary_fits = {
        "all": ReferenceFit(full_fit.x, full_fit.e**2),
        "reasoning": ReferenceFit(x[["intercept", "reasoning"]], full_fit.e**2),
    }
    expected_statistics = [
        (name, (fit.tss - fit.rss) / fit.y.mean() ** 2 / 2)
        for name, fit in auxiliary_fits.items()
    ]
    breusch_pagan_df = store.read("breusch_pagan").where(
        "regressors IN ('all', 'reasoning')"
    )
    assert_rows_equal(
        breusch_pagan_df.select("regressors", "statistic"),
        expected_statistics,
        rel=1e-6,
    )


def test_robust_effects_across_multiple_blocks(
    spark, sample_dir, tmp_path, tiny_ranges
):
    spark.read.parquet(f"{sample_dir}/trips.parquet").limit(900).write.parquet(
        str(tmp_path / "trips.parquet")
    )
    trips = load(str(tmp_path), "trips").query("duration > 0")
    trips = trips.assign(
        clock=pd.to_datetime(
            trips.start_date, format="%m/%d/%Y %H:%M:%S", errors="coerce"
        )
    )
    trips = trips.dropna(subset=["clock", "strt_statn", "end_statn"]).sort_values(
        ["clock", "seq_id"]
    )
    effects = {
        "weekend": trips.clock.dt.dayofweek >= 5,
        "rush": trips.clock.dt.hour.isin([6, 7, 8, 9, 16, 17, 18, 19]),
        "round_trip": trips.strt_statn == trips.end_statn,
    }
    expected = []
    for subscription_type, group in trips.assign(**effects).groupby("subsc_type"):
        if len(group) >= 60:
            fit = ReferenceFit(design(group, effects), np.log(group.duration))
            lag, covariance = newey_west(fit, prewhite=False)
            columns = (
                fit.names,
                fit.beta,
                fit.errors(covariance),
                fit.errors(andrews(fit, 10, prewhite=False)[1]),
            )
            expected += [
                (subscription_type, term, fit.n, lag, *stats)
                for term, *stats in zip(*columns)
            ]
    assert len(expected) == 8
    assert_rows_equal(
        rider_duration_robust_effects(spark, str(tmp_path)), expected, rel=1e-6
    )


def test_fits_spline_per_neighborhood_and_reports_skipped_groups(spark, tmp_path):
    areas = [5, 7, 7, 9, 12, 13, 17, 22, 30]
    prices = [3, 8, 6, 9, 7, 15, 14, 30, 26]
    rows = [("a", *pair) for pair in zip(areas, prices)] + [
        ("a", 40, None),
        ("a", None, 5),
    ]
    rows += [(name, area, 4) for name in ("flat", None) for area in areas] + [
        ("A", area, area) for area in areas[:7]
    ]
    houses = [
        dict(zip(["id", "neighborhood", "grlivarea", "saleprice"], (i, *row)))
        for i, row in enumerate(rows)
    ]
    store = Store(spark, str(tmp_path / "out"))
    curves_df = neighborhood_price_curves(
        spark, write_tables(tmp_path, houses=houses), store.folder
    )

    fitted = smoothing_spline(areas, prices, 6)([*areas, 40])
    r = np.corrcoef(areas, prices)[0, 1]
    expected = [
        ("a", area, 9, r, prediction, price and price - prediction)
        for (_, area, price), prediction in zip(rows, fitted)
    ]
    expected += [("flat", area, 9, None, 4.0, 0.0) for area in areas]
    assert_rows_equal(curves_df.drop("id"), expected, abs_tol=1e-4)
    assert_rows_equal(
        store.read("skipped_groups").select("neighborhood", "n"), [("A", 7)]
    )
