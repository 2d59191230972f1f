import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext

from tablestats.operators import tasks
from tablestats.operators.autocorrelation import autocorrelations
from tablestats.operators.normality import normality_tests
from tablestats.operators.regression.blocks import Blocks
from tablestats.operators.regression.design import category, number, interaction_term
from tablestats.operators.regression.diagnostics import (
    diagnostic_report,
    residual_tests,
)
from tablestats.operators.regression.hypotheses import (
    Restriction,
    linear_hypotheses,
    nested_f_tests,
)
from tablestats.operators.regression.model import Regression
from tablestats.operators.regression.robust import (
    AUTOMATIC_ESTIMATORS,
    FixedLag,
    NeweyWest,
    with_robust_covariance,
)
from tablestats.operators.regression.selection import (
    evaluate_all_subsets,
    select_stepwise,
)
from tests import brute_force
from tests.brute_force import ReferenceFit, design
from tests.helpers import assert_rows_equal, create_df, from_pandas, settings

TERMS = ["a", "b", category("kind")]


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Data with skewed group sizes, a null-key group and errors that are autocorrelated across many blocks."""
    rng, group_pdfs = np.random.default_rng(5), []
    for group_key, n in [("hot", 700), (None, 50), ("edge", 26), ("short", 24)]:
        a = 1e4 + rng.normal(size=n)
        b = rng.normal(size=n)
        kind = rng.permutation(np.resize([2, 10, 33], n))
        noise = 3 * np.sin(np.arange(n) / 40) + rng.normal(size=n)
        group_pdfs.append(
            pd.DataFrame(
                {
                    "g": group_key,
                    "t": np.arange(n),
                    "a": a,
                    "b": b,
                    "kind": kind,
                    "y": 2 * a - b + kind + noise,
                }
            )
        )
    return pd.concat(group_pdfs)


@pytest.fixture
def table(spark, rows):
    incomplete_pdf = rows.head(3).assign(
        t=[-1, -2, -3], a=[np.nan, np.inf, 1.0], y=[1.0, 1.0, np.nan]
    )
    return from_pandas(
        spark, pd.concat([rows, incomplete_pdf]).sample(frac=1, random_state=0)
    )


@pytest.fixture
def regression(table, tiny_ranges, monkeypatch):
    monkeypatch.setattr(tasks, "FAN_IN", 4)
    return Regression.fit(table, "y", TERMS, by=["g"], order_by=["t"])


@pytest.fixture(scope="module")
def fits(rows):
    groups = (group for _, group in rows.groupby("g", dropna=False))
    return {
        group.g.iloc[0]: ReferenceFit(
            design(group, ["a", "b", "kind"], ["kind"]), group.y
        )
        for group in groups
    }


def test_coefficients_of_split_groups_match_reference(regression, fits):
    expected = [(g, fit.n, *row) for g, fit in fits.items() for row in fit.table()]
    assert_rows_equal(regression.coefficients(), expected, rel=1e-6)


def test_unordered_groups_with_duplicate_rows_are_split(spark, rows, fits, tiny_ranges):
    duplicated_df = from_pandas(spark, pd.concat([rows[rows.g == "short"]] * 40))
    regression = Regression.fit(duplicated_df, "y", TERMS, by=["g"])
    assert regression.design.ordering.is_split
    assert_rows_equal(
        regression.coefficients().select("term", "estimate"),
        zip(fits["short"].names, fits["short"].beta),
        rel=1e-6,
    )
    press = 40 * np.sum((fits["short"].e / (1 - fits["short"].leverage / 40)) ** 2)
    full_model = (
        evaluate_all_subsets(regression, predictive=True)
        .where("bit_count(members) = 3")
        .first()
    )
    assert full_model.predicted_r_squared == pytest.approx(
        1 - press / (40 * fits["short"].tss), rel=1e-9
    )


def test_hot_key_blocks_are_distributed_across_tasks(spark, regression):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, shuffle_join_conf):
        blocks = Blocks.of(regression.design, look_back=3)
        block_stats_df = blocks.map(
            regression,
            lambda block: [(TaskContext.get().partitionId(), len(block.index))],
            "task int, rows int",
        )
        hot_blocks = block_stats_df.where("g = 'hot'").collect()
    assert (
        len(hot_blocks) == 28
        and max(row.rows for row in hot_blocks) == 25 + 3
        and len({row.task for row in hot_blocks}) >= 6
    )


def test_robust_covariances_sum_over_lags_longer_than_a_block(regression, fits):
    estimators = brute_force.AUTOMATIC | {
        "fixed_lag": lambda fit: brute_force.fixed_lag(fit, 9)
    }
    expected = []
    for g, fit in fits.items():
        for method, estimator in estimators.items():
            bandwidth, covariance = estimator(fit)
            expected += [
                (g, method, float(bandwidth), *pair)
                for pair in zip(fit.names, fit.errors(covariance))
            ]
    assert brute_force.lumley_heagerty(fits["hot"])[0] > 25
    robust_df = with_robust_covariance(
        regression, FixedLag(9), *AUTOMATIC_ESTIMATORS
    ).coefficients()
    assert_rows_equal(
        robust_df.select("g", "method", "bandwidth", "term", "std_error"),
        expected,
        rel=1e-5,
    )


def test_diagnostics_with_several_lags_across_blocks(regression, fits):
    expected = [
        (g, fit.n, name, *test)
        for g, fit in fits.items()
        for name, test in brute_force.diagnostics(fit, 4).items()
    ]
    assert_rows_equal(diagnostic_report(regression, order=4), expected, rel=1e-6)


def test_singleton_level_has_zero_residual_and_makes_prewhitening_degenerate(
    spark, rows
):
    pdf = rows[rows.g == "hot"].assign(
        kind=lambda group: np.where(group.t == 5, 99, group.kind)
    )
    regression = Regression.fit(from_pandas(spark, pdf), "y", TERMS, order_by=["t"])
    coefficients = (
        with_robust_covariance(regression, NeweyWest()).coefficients().collect()
    )
    assert (
        all(row.degenerate and row.std_error > 0 for row in coefficients)
        and len(coefficients) == 6
    )
    residuals = np.where(
        pdf.t == 5, 0, ReferenceFit(design(pdf, ["a", "b", "kind"], ["kind"]), pdf.y).e
    )
    for sign in (1, -1):
        signed_regression = Regression.fit(
            from_pandas(spark, pdf.assign(y=sign * pdf.y)), "y", TERMS, order_by=["t"]
        )
        runs_df = residual_tests(signed_regression).select("runs", "runs_z")
        assert_rows_equal(runs_df, [brute_force.runs_test(sign * residuals)[:2]])


def test_prediction_is_null_for_unseen_group_or_level_or_missing_feature(
    spark, table, fits
):
    new_rows = [
        (None, 1e4, 0.0, 10, 0.0),
        (None, 1e4, 0.0, 11, 0.0),
        ("new", 1e4, 0.0, 10, 0.0),
        ("hot", None, 0.0, 2, 0.0),
    ]
    scored_df = Regression.fit(table, "y", TERMS, ["g"]).predict(
        create_df(spark, new_rows, "g string, a double, b double, kind int, y double")
    )
    expected = [fits[None].beta @ [1, 1e4, 0, 1, 0], None, None, None]
    assert_rows_equal(
        scored_df.select("g", "kind", "fitted"),
        [(row[0], row[3], value) for row, value in zip(new_rows, expected)],
    )


def test_stepwise_skips_terms_collinear_with_selected_terms(table):
    regression = Regression.fit(
        table.selectExpr("*", "3 * a AS a_again"), "y", ["a_again", "a", "b", "kind"]
    )
    steps = select_stepwise(regression, ["forward"], "aic").orderBy("step").collect()
    assert [step.term for step in steps] == [None, "kind", "a", "b"]


@pytest.mark.parametrize("terms", [["a"], TERMS])
def test_empty_input_returns_empty_reports(table, terms):
    regression = Regression.fit(table.limit(0), "y", terms, order_by=["t"])
    assert (
        regression.coefficients().collect()
        == diagnostic_report(regression).collect()
        == []
    )


def test_invalid_arguments_fail_fast(table):
    regression = Regression.fit(table, "y", ["a", "b"])
    with pytest.raises(ValueError, match="order_by"):
        diagnostic_report(regression)
    with pytest.raises(ValueError, match="not nested"):
        nested_f_tests(regression, {"one": ["a"], "other": ["b"]}, [("one", "other")])
    with pytest.raises(ValueError, match="unknown"):
        linear_hypotheses(regression, {"typo": [Restriction({"c": 1})]})


def test_autocorrelations_of_one_long_series(spark, rows, tiny_ranges):
    series_pdf = rows[rows.g == "hot"]
    expected = [
        (700, lag, brute_force.autocorrelation(series_pdf.y.to_numpy(), lag))
        for lag in range(1, 31)
    ]
    assert_rows_equal(
        autocorrelations(from_pandas(spark, series_pdf), "y", ["t"], max_lag=30),
        expected,
    )


def test_normality_p_values_are_calibrated_and_detect_skew(spark):
    rng = np.random.default_rng(2)
    samples = [
        (f"normal {n}", replicate, rng.normal(size=n))
        for n in (3, 5, 9, 40)
        for replicate in range(300)
    ]
    samples += [
        ("skewed", 0, rng.exponential(size=300)),
        ("outlier", 0, np.append(rng.normal(size=5000), 1e9)),
    ]
    samples_pdf = pd.concat(
        pd.DataFrame({"kind": kind, "copy": replicate, "x": x, "i": range(len(x))})
        for kind, replicate, x in samples
    )
    result = (
        normality_tests(from_pandas(spark, samples_pdf), "x", "i", ["kind", "copy"])
        .toArrow()
        .to_pandas()
    )
    for (kind, test_name), group in result.groupby(["kind", "test"]):
        if not kind.startswith("normal"):
            assert np.isfinite(group.statistic).all() and (group.p_value < 1e-4).all()
        elif test_name == "shapiro_wilk" or (
            kind == "normal 40" and test_name != "kolmogorov_smirnov"
        ):
            assert np.abs(np.sort(group.p_value) - np.linspace(0, 1, 300)).max() < 0.1
    assert "shapiro_wilk" not in set(result[result.kind == "outlier"].test)


def test_interaction_terms_support_predictions_and_robust_standard_errors(
    table, rows, tiny_ranges
):
    terms = ["b", category("kind"), interaction_term(number("b"), category("kind"))]
    regression = Regression.fit(
        table.where("g = 'hot' AND t >= 0"), "y", terms, ["g"], ["t"]
    )
    hot_pdf = rows[rows.g == "hot"]
    x = design(hot_pdf, ["b", "kind"], ["kind"])
    fit = ReferenceFit(
        x.assign(**{f"b:kind={level}": x.b * x[f"kind={level}"] for level in (10, 33)}),
        hot_pdf.y,
    )
    assert_rows_equal(
        regression.predict().select("t", "fitted"), zip(hot_pdf.t, fit.fitted)
    )
    robust_df = (
        with_robust_covariance(regression, NeweyWest())
        .coefficients()
        .select("term", "estimate", "std_error")
    )
    assert_rows_equal(
        robust_df,
        zip(fit.names, fit.beta, fit.errors(brute_force.newey_west(fit)[1])),
        rel=1e-6,
    )
