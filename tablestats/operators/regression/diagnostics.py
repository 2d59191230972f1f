"""Residual diagnostics for heteroskedasticity and serial correlation."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestats.functions import tails
from tablestats.operators.regression.blocks import Block, Blocks, Sums
from tablestats.operators.regression.model import Regression
from tablestats.operators.regression.solution import Solution


def breusch_pagan(
    regression: Regression, regressors: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Test for heteroskedasticity by regressing the squared residuals on each named list of model terms.

    Returns one row per `regressors` list and `form`: Koenker's `studentized` form and the `classic` form, which
    assumes normal errors. The regression must have one model per group.
    """
    design = regression.design
    auxiliary = Regression.fit(
        regression.predict(regular_only=True),
        F.pow("residual", 2),
        design.terms,
        design.by,
    )

    def build_rows(fit: Solution) -> Iterable[tuple]:
        studentized = fit.n * fit.ess / fit.tss if fit.tss > 0 else np.nan
        for form, statistic in (
            ("studentized", studentized),
            ("classic", fit.ess / fit.moments.mean[-1] ** 2 / 2),
        ):
            yield form, statistic, fit.k - 1, tails.chi_square_upper(
                statistic, fit.k - 1
            )

    schema = "form string, statistic double, df int, p_value double"
    return auxiliary.submodels(regressors, "regressors").tabulate(
        build_rows, schema, regular_only=False
    )


def _compute_residual_test_sums(order: int, block: Block) -> Sums:
    """Return partial sums for Breusch-Pagan, Breusch-Godfrey, runs, Durbin-Watson and the lag-1 fit, in that order."""
    residuals = block.own(block.residuals)
    basis = block.own(block.basis)
    lagged_residuals = np.column_stack(
        [block.own(block.residuals, lag) for lag in range(1, order + 1)]
    )
    has_lag = block.own(block.index) > 0
    lag1 = lagged_residuals[:, 0]
    variance = block.fit.rss / block.fit.n
    centred_squares = np.square(residuals) - variance
    # A level with a single row has a residual of exactly 0, which must not count as positive due to rounding error.
    tolerance = 1e-9 * np.sqrt(variance)
    basis_diffs = np.diff(block.basis, axis=0, prepend=block.basis[:1])
    block_diffs = block.own(basis_diffs)
    return (
        [*(centred_squares @ basis), centred_squares @ centred_squares],
        np.column_stack([basis, lagged_residuals, residuals]).T @ lagged_residuals,
        [
            np.sum(residuals > tolerance),
            np.sum(has_lag & ((residuals > tolerance) != (lag1 > tolerance))),
        ],
        [
            np.square(residuals - lag1) @ has_lag,
            np.sum(block_diffs * block.own(basis_diffs, 1)),
            *(block_diffs.T @ block_diffs).ravel(),
        ],
        [residuals @ has_lag, lag1.sum(), lag1 @ lag1, residuals @ lag1],
    )


def _chi_square_test(statistic: float, dof: int) -> tuple[float, float]:
    return statistic, tails.chi_square_upper(statistic, dof)


def _normal_p_values(z: float) -> tuple[float, float, float]:
    lower, upper = tails.normal_upper([-z, z])
    return lower, upper, 2 * np.minimum(lower, upper)


def _breusch_godfrey(
    fit: Solution, cross_products: np.ndarray, order: int
) -> tuple[float, float]:
    cross_products = cross_products.reshape(-1, order)
    design_cross = cross_products[: fit.k]
    lag_gram = cross_products[fit.k : -1]
    residual_cross = cross_products[-1]
    auxiliary_ess = (
        residual_cross
        @ np.linalg.pinv(lag_gram - design_cross.T @ design_cross)
        @ residual_cross
    )
    return _chi_square_test(fit.n * auxiliary_ess / fit.rss, order)


def _runs_test(n: int, num_positive: float, num_sign_changes: float) -> tuple:
    expected_runs = 1 + 2 * num_positive * (n - num_positive) / n
    z = (num_sign_changes + 1 - expected_runs) / np.sqrt(
        (expected_runs - 1) * (expected_runs - 2) / (n - 1)
    )
    return int(num_sign_changes) + 1, z, *_normal_p_values(z)


def _durbin_watson(fit: Solution, sums: np.ndarray) -> tuple:
    """Run the Durbin-Watson test using a normal approximation with the exact mean and variance for this design."""
    statistic = sums[0] / fit.rss
    diff_lag_product = sums[1]
    diff_gram = sums[2:].reshape(fit.k, fit.k)
    trace = 2 * (fit.n - 1) - np.trace(diff_gram)
    trace_of_square = (
        2 * (3 * fit.n - 4)
        - 4 * (np.trace(diff_gram) - diff_lag_product)
        + np.sum(np.square(diff_gram))
    )
    mean = trace / fit.residual_df
    variance = (
        2 * (trace_of_square - trace * mean) / fit.residual_df / (fit.residual_df + 2)
    )
    return statistic, *_normal_p_values((statistic - mean) / np.sqrt(variance))


def _compute_residual_test_statistics(
    order: int, fit: Solution, sums: Sums
) -> Iterable[tuple]:
    (
        bp_sums,
        bg_sums,
        runs_sums,
        dw_sums,
        (residual_sum, lag_sum, lag_sum_squares, lag_product),
    ) = sums
    num_pairs = fit.n - 1
    with np.errstate(all="ignore"):
        slope = (lag_product - residual_sum * lag_sum / num_pairs) / (
            lag_sum_squares - lag_sum**2 / num_pairs
        )
        row = (
            *_chi_square_test(
                fit.n * (bp_sums[:-1] @ bp_sums[:-1]) / bp_sums[-1], fit.k - 1
            ),
            *_breusch_godfrey(fit, bg_sums, order),
            *_chi_square_test(fit.n * (lag_product / fit.rss) ** 2, 1),
            *_runs_test(fit.n, *runs_sums),
            *_durbin_watson(fit, dw_sums),
            slope,
            (residual_sum - slope * lag_sum) / num_pairs,
        )
    return [row]


def residual_tests(regression: Regression, order: int = 1) -> DataFrame:
    """Run five tests on the ordered residuals in a single pass, returning one wide row per model.

    The tests are studentized Breusch-Pagan, Breusch-Godfrey with `order` lags, Box-Pierce at lag 1, the runs test on
    residual signs and Durbin-Watson. `dw_p_greater` tests for positive autocorrelation. `lag_slope` and
    `lag_intercept` come from regressing each residual on the previous one.
    """
    schema = """breusch_pagan double, breusch_pagan_p double, breusch_godfrey double, breusch_godfrey_p double,
        box_pierce double, box_pierce_p double,
        runs bigint, runs_z double, runs_p_less double, runs_p_greater double, runs_p_two_sided double,
        durbin_watson double, dw_p_greater double, dw_p_less double, dw_p_two_sided double,
        lag_slope double, lag_intercept double"""
    blocks = Blocks.of(regression.design, look_back=max(order, 2))
    return blocks.aggregate(
        regression,
        partial(_compute_residual_test_sums, order),
        partial(_compute_residual_test_statistics, order),
        schema,
    )


def diagnostic_report(regression: Regression, order: int = 1) -> DataFrame:
    """Unpivot `residual_tests` to one row per model and `test`, with its `statistic` and conventional `p_value`."""
    unpivot_expr = """stack(5,
        'breusch_pagan', breusch_pagan, breusch_pagan_p,
        'breusch_godfrey', breusch_godfrey, breusch_godfrey_p,
        'box_pierce', box_pierce, box_pierce_p,
        'runs', runs_z, runs_p_two_sided,
        'durbin_watson', durbin_watson, dw_p_greater
    ) AS (test, statistic, p_value)"""
    return residual_tests(regression, order).selectExpr(
        *regression.labels, unpivot_expr
    )
