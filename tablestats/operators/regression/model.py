"""Fitted linear models stored in a Spark DataFrame, with standard summary reports."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, lit, try_element_at, when

from tablestats.functions import ColumnOrName, tails
from tablestats.operators.columns import require_columns
from tablestats.operators.joins import join_summary
from tablestats.operators.regression.design import Design, Term
from tablestats.operators.regression.moments import DesignLayout, Moments
from tablestats.operators.regression.solution import Solution
from tablestats.operators.tasks import map_rows
from tablestats.session import checkpoint, materialize
from tablestats.sources.tables import literal_rows

STATE_COLUMNS = ["_moments", "_terms", "_covariance"]


def solve(
    layout: DesignLayout,
    moments: dict,
    terms: Sequence[str],
    covariance: np.ndarray | None,
) -> Solution:
    """Build a model's `Solution` from its `STATE_COLUMNS` values."""
    return Solution(layout, Moments.from_cell(moments), terms, covariance)


def model_selection_criteria() -> dict[str, Column]:
    """Return adjusted R-squared, AIC and BIC expressions over the columns `n`, `k`, `rss` and `tss`."""
    deviance = f"n * (ln({2 * math.pi!r}D * rss / n) + 1)"
    return {
        "adj_r_squared": expr("1 - try_divide(rss * (n - 1), tss * (n - k))"),
        "aic": expr(f"{deviance} + 2 * (k + 1)"),
        "bic": expr(f"{deviance} + ln(n) * (k + 1)"),
    }


@dataclass(frozen=True)
class Regression:
    """Linear models with an intercept, stored in `table` as one row per group and model.

    Every report starts with the model's `labels` columns: the grouping keys, the row count `n`, and any labels
    added later. All models in a group are fitted on the same rows.
    """

    design: Design
    table: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        response: ColumnOrName,
        terms: Iterable[Term | str],
        by: Sequence[str] = (),
        order_by: Sequence[str] = (),
        min_rows: int = 1,
        keep_rows: bool = False,
    ) -> "Regression":
        """Aggregate `df` into moments and fit all terms in each group with at least `min_rows` complete rows."""
        design = Design(df, response, terms, by, order_by, keep_rows)
        models_df = design.moments().select(
            *by,
            col("_moments.n").alias("n"),
            "_moments",
            lit(list(design.layout.terms)).cast("array<string>").alias("_terms"),
            lit(None).cast("array<double>").alias("_covariance"),
        )
        return cls(design, checkpoint(models_df.where(col("n") >= min_rows)))

    @property
    def labels(self) -> list[str]:
        return [name for name in self.table.columns if not name.startswith("_")]

    def where(self, condition: Column | str) -> "Regression":
        return replace(self, table=self.table.where(condition))

    def checkpointed(self) -> "Regression":
        """Return a checkpointed copy to avoid recomputing the models for each report."""
        return replace(self, table=checkpoint(self.table))

    def submodels(
        self, models: Mapping[str, Sequence[str]], label: str = "model"
    ) -> "Regression":
        """Create a model for each named subset of terms in every group, without rescanning the data."""
        require_columns(
            self.design.layout.terms,
            [term for terms in models.values() for term in terms],
        )
        model_specs = literal_rows(
            models.items(), f"{label} string, _terms array<string>"
        )
        return replace(
            self, table=self.table.drop("_terms").select("*", inline(model_specs))
        )

    def with_terms(self, terms_df: DataFrame) -> "Regression":
        """Create group-specific models. `terms_df` contains the grouping keys, a `terms` array and any labels."""
        models_df = join_summary(
            terms_df.withColumnRenamed("terms", "_terms"),
            self.table.drop("_terms"),
            self.design.by,
        )
        return replace(self, table=models_df)

    def tabulate(
        self,
        report_func: Callable[..., Iterable[tuple]],
        schema: str,
        regular_only: bool = True,
        using: Sequence[str] = (),
    ) -> DataFrame:
        """Run `report_func` on the executors, passing each model's `Solution` and the label columns in `using`.

        By default, singular designs and perfect fits produce no rows.
        """
        layout = self.design.layout

        def solve_and_report(moments, terms, covariance, *labels) -> Iterable[tuple]:
            fit = solve(layout, moments, terms, covariance)
            return report_func(fit, *labels) if fit.regular or not regular_only else ()

        return map_rows(
            self.table, solve_and_report, [*STATE_COLUMNS, *using], schema, self.labels
        )

    def coefficients(self, allow_aliased: bool = False) -> DataFrame:
        """Return each `term`'s estimate, standard error, t value and two-sided p-value, using the model's covariance.

        With `allow_aliased`, a singular model is fitted without its `aliased` columns, whose statistics are null.
        """

        def build_rows(fit: Solution) -> Iterable[tuple]:
            if fit.perfect:
                return
            variances = np.diag(fit.covariance)
            std_errors = np.sqrt(np.where(variances > 0, variances, np.nan))
            t_values = fit.estimates / std_errors
            p_values = tails.t_two_sided(t_values, fit.residual_df)
            yield from zip(
                fit.names,
                [False] * fit.k,
                fit.estimates,
                std_errors,
                t_values,
                p_values,
            )
            for index in fit.candidates[~fit.independent]:
                yield fit.layout.name(
                    fit.moments.columns[index]
                ), True, None, None, None, None

        schema = "term string, aliased boolean, estimate double, std_error double, t_value double, p_value double"
        coefficients_df = self.tabulate(
            build_rows, schema, regular_only=not allow_aliased
        )
        return coefficients_df if allow_aliased else coefficients_df.drop("aliased")

    def statistics(self, allow_aliased: bool = False) -> DataFrame:
        """Return each model's rank `k`, sums of squares, R-squared, residual error, overall F test, AIC and BIC."""

        def build_rows(fit: Solution) -> Iterable[tuple]:
            if fit.perfect:
                return
            variance = fit.rss / fit.residual_df
            f_statistic = fit.ess / (fit.k - 1) / variance if fit.k > 1 else np.nan
            p_value = tails.f_upper(f_statistic, fit.k - 1, fit.residual_df)
            yield fit.k, fit.rss, fit.tss, fit.ess / fit.tss, np.sqrt(
                variance
            ), f_statistic, p_value

        schema = "k int, rss double, tss double, r_squared double, sigma double, f_statistic double, p_value double"
        return self.tabulate(
            build_rows, schema, regular_only=not allow_aliased
        ).withColumns(model_selection_criteria())

    def standardized(self) -> DataFrame:
        """Return the standardized coefficients, slope * sd(predictor) / sd(response), ranked by absolute value."""

        def build_rows(fit: Solution) -> Iterable[tuple]:
            if fit.singular or fit.tss == 0:
                return []
            scaled_slopes = fit.slopes * np.sqrt(
                np.diag(fit.moments.scatter)[fit.columns] / fit.tss
            )
            rows = sorted(
                zip(fit.names[1:], fit.slopes, scaled_slopes),
                key=lambda row: (-abs(row[2]), row[0]),
            )
            return [(*row, importance) for importance, row in enumerate(rows, 1)]

        schema = "term string, estimate double, standardized double, importance int"
        return self.tabulate(build_rows, schema, regular_only=False)

    def predict(
        self, df: DataFrame | None = None, regular_only: bool = False
    ) -> DataFrame:
        """Add `fitted` and `residual` columns to `df` (default: the training data). Requires one model per group.

        Both are null for missing predictors, unseen factor levels and groups without a full-rank model.
        With `regular_only` they are also null for a perfect fit, whose residuals are only rounding error.
        """

        def extract_coefficients(fit: Solution) -> Iterable[tuple]:
            if fit.singular:
                return
            slope_by_column = dict(zip(fit.columns.tolist(), fit.slopes))
            slopes = [None] * len(fit.layout.terms)
            effects = [None] * len(fit.layout.terms)
            for index, (term, level) in enumerate(fit.moments.columns[:-1]):
                if fit.layout.terms[term] not in fit.terms:
                    continue
                if level is None:
                    slopes[term] = slope_by_column[index]
                else:
                    effects[term] = [
                        *(effects[term] or ()),
                        (level, slope_by_column.get(index, 0.0)),
                    ]
            yield fit.estimates[0], slopes, effects

        group_keys = self.design.by
        coefficient_columns = ["_intercept", "_slopes", "_effects"]
        schema = "_intercept double, _slopes array<double>, _effects array<map<string, double>>"
        coefficients_df = materialize(
            self.tabulate(extract_coefficients, schema, regular_only).select(
                *group_keys, *coefficient_columns
            )
        )
        fitted = col("_intercept")
        for index, term in enumerate(self.design.terms):
            term_params = col("_effects" if term.factors else "_slopes")[index]
            coefficient = (
                try_element_at(term_params, term.level) if term.factors else term_params
            )
            fitted += when(term_params.isNull(), 0.0).otherwise(
                coefficient * term.value if term.numbers else coefficient
            )
        scored_df = join_summary(
            self.design.source if df is None else df,
            coefficients_df,
            group_keys,
            "left",
        ).withColumn("fitted", fitted)
        return scored_df.withColumn(
            "residual", self.design.response - col("fitted")
        ).drop(*coefficient_columns)
