"""Diagnostics for exact and near collinearity between a model's columns."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from tablestats.operators.regression.model import Regression
from tablestats.operators.regression.solution import Solution

_TIE_TOLERANCE = 1e-9


def aliased_columns(regression: Regression) -> DataFrame:
    """Report whether each non-intercept design column is aliased, i.e. a linear combination of earlier columns."""

    def build_rows(fit: Solution) -> Iterable[tuple]:
        for position, (index, is_independent) in enumerate(
            zip(fit.candidates, fit.independent), 1
        ):
            yield fit.layout.name(
                fit.moments.columns[index]
            ), position, not is_independent

    return regression.tabulate(
        build_rows, "term string, position int, aliased boolean", regular_only=False
    )


def _get_unaliased_terms(fit: Solution) -> list[str]:
    return [term for term in fit.terms if fit.places([term])]


def drop_aliased_terms(regression: Regression) -> Regression:
    """Drop terms that are linear combinations of earlier terms. Expects one model per group."""
    unaliased_df = regression.tabulate(
        lambda fit: [(_get_unaliased_terms(fit),)],
        "terms array<string>",
        regular_only=False,
    )
    return regression.with_terms(
        unaliased_df.select(*regression.design.by, "terms")
    ).checkpointed()


def _compute_vifs(fit: Solution) -> Iterable[tuple[str, int, float]]:
    """Yield each term with its column count and generalised variance inflation factor (GVIF)."""
    scatter = fit.moments.scatter[np.ix_(fit.columns, fit.columns)]
    inverse_scatter = fit.whitener @ fit.whitener.T
    for term in fit.terms:
        term_indices = np.array(fit.places([term]), dtype=int) - 1
        if len(term_indices):
            submatrix_index = np.ix_(term_indices, term_indices)
            yield term, len(term_indices), np.linalg.det(
                scatter[submatrix_index] @ inverse_scatter[submatrix_index]
            )


def variance_inflation(regression: Regression) -> DataFrame:
    """Compute Fox and Monette's generalised variance inflation factor per term (the standard VIF for a single column).

    `condition_number` is computed on the full design matrix, including the intercept, without centring or scaling.
    Singular models produce no rows.
    """

    def build_rows(fit: Solution) -> Iterable[tuple]:
        if fit.singular:
            return
        condition_number = np.linalg.cond(fit.to_basis)
        for vif_row in _compute_vifs(fit):
            yield *vif_row, condition_number

    schema = "term string, term_columns int, gvif double, condition_number double"
    return regression.tabulate(build_rows, schema, regular_only=False)


def prune_collinear(regression: Regression, vif_threshold: float) -> DataFrame:
    """Repeatedly drop the term with the highest VIF and refit until no VIF exceeds `vif_threshold`.

    Returns one row per 0-based `step` and remaining term. Aliased terms are excluded up front, ties drop the last term,
    and a perfect fit produces no rows. Every step reuses the same moments, so the data is not rescanned.
    """

    def build_rows(full_fit: Solution) -> Iterable[tuple]:
        terms = [] if full_fit.perfect else _get_unaliased_terms(full_fit)
        for step in range(len(terms)):
            fit = full_fit.refit(terms)
            vifs = {term: vif for term, _, vif in _compute_vifs(fit)}
            max_vif, condition_number = max(vifs.values()), np.linalg.cond(fit.to_basis)
            tied_terms = [
                term
                for term, vif in vifs.items()
                if vif >= max_vif * (1 - _TIE_TOLERANCE)
            ]
            dropped_term = tied_terms[-1] if max_vif > vif_threshold else None
            for term, vif in vifs.items():
                yield step, term, vif, term == dropped_term, fit.ess / fit.tss, condition_number
            if dropped_term is None:
                return
            terms.remove(dropped_term)

    schema = "step int, term string, vif double, dropped boolean, r_squared double, condition_number double"
    return regression.tabulate(build_rows, schema, regular_only=False)


def correlations(regression: Regression, response_name: str) -> DataFrame:
    """Compute Pearson correlations for all ordered pairs of a model's columns and response, over the fitted rows."""

    def build_rows(fit: Solution) -> Iterable[tuple]:
        names = {
            index: fit.layout.name(fit.moments.columns[index])
            for index in fit.candidates
        } | {-1: response_name}
        column_norms = np.sqrt(np.diag(fit.moments.scatter))
        with np.errstate(invalid="ignore"):
            corr_matrix = np.clip(
                fit.moments.scatter / np.outer(column_norms, column_norms), -1, 1
            )
        return [(names[a], names[b], corr_matrix[a, b]) for a in names for b in names]

    return regression.tabulate(
        build_rows,
        "column_a string, column_b string, correlation double",
        regular_only=False,
    )
