"""Hypothesis tests for coefficient restrictions and model comparison."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from tablestats.functions import ColumnOrName, tails
from tablestats.functions.arithmetic import indicator
from tablestats.operators.columns import require_columns
from tablestats.operators.regression.design import (
    Term,
    as_terms,
    number,
    interaction_term,
)
from tablestats.operators.regression.model import Regression
from tablestats.operators.regression.solution import (
    ALIAS_TOLERANCE,
    PERFECT_FIT_TOLERANCE,
    Solution,
)


class Restriction(NamedTuple):
    """A linear restriction: the weighted sum of the named coefficients equals `value`."""

    weights: Mapping[str, float]
    value: float = 0.0


def _f_test(restricted: Solution, full: Solution) -> tuple[float, float]:
    num_dropped = full.k - restricted.k
    statistic = (
        max(full.ess - restricted.ess, 0.0)
        / num_dropped
        / (full.rss / full.residual_df)
        if num_dropped
        else np.nan
    )
    return statistic, tails.f_upper(statistic, num_dropped, full.residual_df)


def _quadratic_form(deviations: np.ndarray, covariance: np.ndarray) -> float:
    """Return the squared Mahalanobis norm of `deviations`, or NaN if `covariance` is not positive definite."""
    variances = np.diag(covariance)
    if not (variances > 0).all():
        return np.nan
    scale = np.sqrt(variances)
    eigvals, eigvecs = np.linalg.eigh(covariance / np.outer(scale, scale))
    return (
        np.sum(np.square(deviations / scale @ eigvecs) / eigvals)
        if eigvals[0] > PERFECT_FIT_TOLERANCE
        else np.nan
    )


def nested_f_tests(
    regression: Regression,
    models: Mapping[str, Sequence[str]],
    pairs: Sequence[tuple[str, str]],
) -> DataFrame:
    """For each (restricted, full) pair of named models, run an F test that the additional coefficients are all 0."""
    for restricted, full in pairs:
        require_columns(regression.design.layout.terms, models[full])
        if not set(models[restricted]) < set(models[full]):
            raise ValueError(f"model {restricted} is not nested in {full}")

    def build_rows(fit: Solution) -> Iterable[tuple]:
        for pair in pairs:
            restricted, full = (fit.refit(models[name]) for name in pair)
            if full.regular:
                yield *pair, restricted.rss, full.rss, full.k - restricted.k, full.residual_df, *_f_test(
                    restricted, full
                )

    schema = """small_model string, large_model string, small_rss double, large_rss double, dropped int,
        residual_df bigint, f_statistic double, p_value double"""
    return regression.tabulate(build_rows, schema, regular_only=False)


def added_terms_test(regression: Regression, base_terms: Sequence[str]) -> DataFrame:
    """Run a joint F test on the terms not in `base_terms`. The result is null if all their columns are aliased.

    No row is returned for a singular base model or a perfect fit.
    """
    require_columns(regression.design.layout.terms, base_terms)

    def build_rows(fit: Solution) -> Iterable[tuple]:
        restricted = fit.refit(base_terms)
        if not (restricted.singular or fit.perfect):
            yield _f_test(restricted, fit)

    return regression.tabulate(
        build_rows, "f_statistic double, p_value double", regular_only=False
    )


def linear_hypotheses(
    regression: Regression, hypotheses: Mapping[str, Sequence[Restriction]]
) -> DataFrame:
    """Run a joint F test for each named list of restrictions, using the model's covariance.

    `restricted_rss` is the minimum RSS subject to the restrictions. A group missing a referenced level produces no row.
    """
    coef_names = [
        name
        for restrictions in hypotheses.values()
        for restriction in restrictions
        for name in restriction.weights
    ]
    require_columns(
        ["intercept", *regression.design.layout.terms],
        [name.split("=")[0] for name in coef_names],
    )

    def build_rows(fit: Solution) -> Iterable[tuple]:
        for hypothesis, restrictions in hypotheses.items():
            if all(
                restriction.weights.keys() <= set(fit.names)
                for restriction in restrictions
            ):
                weights = np.array(
                    [
                        [restriction.weights.get(name, 0.0) for name in fit.names]
                        for restriction in restrictions
                    ]
                )
                deviations = weights @ fit.estimates - [
                    restriction.value for restriction in restrictions
                ]
                basis_weights = weights @ fit.to_basis
                statistic = _quadratic_form(
                    deviations, weights @ fit.covariance @ weights.T
                ) / len(restrictions)
                p_value = tails.f_upper(statistic, len(restrictions), fit.residual_df)
                yield hypothesis, fit.rss, fit.rss + _quadratic_form(
                    deviations, basis_weights @ basis_weights.T
                ), statistic, p_value

    schema = "hypothesis string, rss double, restricted_rss double, f_statistic double, p_value double"
    return regression.tabulate(build_rows, schema)


def wald_test(
    regression: Regression, terms: Sequence[str] = (), terms_in: str | None = None
) -> DataFrame:
    """Run a Wald F test that the `q` coefficients of the given terms are all 0, using the model's covariance.

    `terms_in` names a label column containing the terms to test for each model. The result is null if q is 0
    or the covariance is not positive definite.
    """
    require_columns(regression.design.layout.terms, terms)

    def build_rows(
        fit: Solution, tested_terms: Sequence[str] = tuple(terms)
    ) -> Iterable[tuple]:
        indices = fit.places(tested_terms)
        q = len(indices)
        statistic = (
            _quadratic_form(
                fit.estimates[indices], fit.covariance[np.ix_(indices, indices)]
            )
            / q
            if q
            else np.nan
        )
        yield q, statistic, tails.f_upper(statistic, q, fit.residual_df)

    schema = "q int, f_statistic double, p_value double"
    return regression.tabulate(build_rows, schema, using=[terms_in] if terms_in else [])


def structural_breaks(
    df: DataFrame,
    response: ColumnOrName,
    terms: Sequence[Term | str],
    regimes: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a Chow test that the intercept and slopes are the same inside and outside each named regime.

    Computes `regime_rows`, `intercept_shift`, a `<term>_shift` per term and the F test in a single pass.
    """
    pooled_terms = as_terms(terms)
    dummies = [
        number(name, indicator(condition)) for name, condition in regimes.items()
    ]
    shifts = {
        dummy.name: [dummy, *(interaction_term(dummy, term) for term in pooled_terms)]
        for dummy in dummies
    }
    regression = Regression.fit(
        df,
        response,
        [
            *pooled_terms,
            *(term for shift_terms in shifts.values() for term in shift_terms),
        ],
        by,
    )
    pooled_names = [term.name for term in pooled_terms]
    shift_names = {
        regime: [term.name for term in shift_terms]
        for regime, shift_terms in shifts.items()
    }

    def build_rows(fit: Solution) -> Iterable[tuple]:
        for regime, shift_terms in shift_names.items():
            regime_rows = round(
                fit.n * fit.moments.mean[fit.layout.terms.index(regime)]
            )
            full = fit.refit([*pooled_names, *shift_terms])
            if full.regular:
                yield regime, regime_rows, *full.slopes[-len(shift_terms) :], *_f_test(
                    fit.refit(pooled_names), full
                )
            else:
                yield regime, regime_rows, *[None] * (len(shift_terms) + 2)

    shift_columns = ", ".join(
        f"`{name}_shift` double" for name in ["intercept", *pooled_names]
    )
    schema = f"regime string, regime_rows bigint, {shift_columns}, f_statistic double, p_value double"
    return regression.tabulate(build_rows, schema, regular_only=False)


def _residualize(weights: np.ndarray, model: Solution) -> np.ndarray:
    """Regress a linear combination of columns on the model's design and return the residual as column weights."""
    residual = weights.copy()
    residual[model.columns] -= model.whitener @ (
        weights @ model.moments.scatter[:, model.columns] @ model.whitener
    )
    return residual


def _fitted_combination(model: Solution) -> np.ndarray:
    weights = np.zeros(len(model.moments.columns))
    weights[model.columns] = model.slopes
    return weights


def _j_and_cox_tests(model: Solution, alternative: Solution) -> tuple | None:
    """Return the J and Cox test results, or None if the alternative's fit is redundant or makes the joint fit perfect."""
    scatter, n = model.moments.scatter, model.n
    j_regressor = _residualize(_fitted_combination(alternative), model)
    j_sum_squares = j_regressor @ scatter @ j_regressor
    if j_sum_squares <= ALIAS_TOLERANCE * alternative.ess or model.residual_df < 2:
        return None
    j_estimate = j_regressor @ scatter[:, -1] / j_sum_squares
    joint_rss = model.rss - j_estimate**2 * j_sum_squares
    u = _residualize(_fitted_combination(model), alternative)
    v = _residualize(u, model)
    if joint_rss <= PERFECT_FIT_TOLERANCE * model.tss or v @ scatter @ v <= 0:
        return None
    j_t = j_estimate * np.sqrt(j_sum_squares * (model.residual_df - 1) / joint_rss)
    expected_variance = (model.rss + u @ scatter @ u) / n
    cox_estimate = n / 2 * np.log(alternative.rss / n / expected_variance)
    cox_std_error = np.sqrt(model.rss / n * (v @ scatter @ v)) / expected_variance
    cox_p = 2 * tails.normal_upper(abs(cox_estimate / cox_std_error))
    return (
        j_estimate,
        j_t,
        tails.t_two_sided(j_t, model.residual_df - 1),
        cox_estimate,
        cox_std_error,
        cox_p,
    )


def non_nested_tests(
    regression: Regression, models: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Run the Davidson-MacKinnon J test and the Cox test for each of two named models against the other."""
    if len(models) != 2:
        raise ValueError(f"exactly two models can be compared, not {list(models)}")
    require_columns(
        regression.design.layout.terms,
        [term for terms in models.values() for term in terms],
    )

    def build_rows(fit: Solution) -> Iterable[tuple]:
        first_fit, second_fit = map(fit.refit, models.values())
        if not (first_fit.regular and second_fit.regular):
            return []
        results = [
            _j_and_cox_tests(first_fit, second_fit),
            _j_and_cox_tests(second_fit, first_fit),
        ]
        return (
            [(name, *result) for name, result in zip(models, results)]
            if all(results)
            else []
        )

    schema = """model string, j_estimate double, j_t double, j_p double,
        cox_estimate double, cox_std_error double, cox_p double"""
    return regression.tabulate(build_rows, schema, regular_only=False)
