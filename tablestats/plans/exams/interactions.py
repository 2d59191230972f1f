"""Interaction models that test whether relationships between module scores differ across candidate groups."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tablestats.operators.joins import join_summary
from tablestats.operators.regression.collinearity import (
    variance_inflation,
    drop_aliased_terms,
)
from tablestats.operators.regression.design import (
    category,
    expand_factor_interactions,
    number,
)
from tablestats.operators.regression.diagnostics import breusch_pagan
from tablestats.operators.regression.hypotheses import added_terms_test
from tablestats.operators.regression.model import Regression
from tablestats.plans import job
from tablestats.plans.exams.scores import READING, REASONING, WRITING
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table

PREDICTORS = {
    "reading": READING,
    "reasoning": REASONING,
    "reasoning2": f"{REASONING} * {REASONING}",
}


@job
def score_interaction_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    kind: str = "inst_caracter_academico",
    numbers: Mapping[str, str] = PREDICTORS,
) -> DataFrame:
    """Fit writing scores with an intercept and slopes per level of `kind`, and test against the pooled model.

    `numbers` maps numeric predictor names to SQL expressions. Terms that cannot be estimated for a rare level are
    marked `aliased`. Writes the `coefficients`, the `variance_inflation` of the non-aliased terms, and
    `breusch_pagan` heteroskedasticity tests on all terms and on each numeric predictor separately.
    Returns no coefficients if the pooled model is singular or the fit is perfect.
    """
    pooled_terms = [
        number(name, expr(expression)) for name, expression in numbers.items()
    ]
    results = read_table(spark, data_dir, "exam_results").dropna(subset=[kind, WRITING])
    for term in pooled_terms:
        results = results.where(term.value.isNotNull())
    fit = Regression.fit(
        results,
        WRITING,
        [
            *pooled_terms,
            *expand_factor_interactions(
                results, category("kind", col(kind)), pooled_terms
            ),
        ],
    )

    f_test = added_terms_test(fit, list(numbers)).selectExpr(
        "f_statistic", "p_value AS f_p_value"
    )
    output_columns = [
        "term",
        "n",
        "aliased",
        "estimate",
        "std_error",
        "t_value",
        "p_value",
    ]
    full_rank_fit = drop_aliased_terms(fit)
    regressors = {"all": fit.design.layout.terms} | {name: [name] for name in numbers}
    return Store(spark, output).replace_all(
        coefficients=join_summary(
            fit.coefficients(allow_aliased=True).select(output_columns), f_test
        ),
        variance_inflation=variance_inflation(full_rank_fit),
        breusch_pagan=breusch_pagan(full_rank_fit, regressors).where(
            "form = 'classic'"
        ),
    )["coefficients"]
