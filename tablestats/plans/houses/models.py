"""Fitting, comparison and selection of linear sale price models on the full table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, collect_list, log, max_by

from tablestats.functions.arithmetic import indicator
from tablestats.operators.columns import numeric_columns
from tablestats.operators.regression.collinearity import (
    aliased_columns,
    prune_collinear,
    variance_inflation,
)
from tablestats.operators.regression.design import category, number, interaction_term
from tablestats.operators.regression.hypotheses import (
    nested_f_tests,
    non_nested_tests,
    structural_breaks,
)
from tablestats.operators.regression.model import Regression
from tablestats.operators.regression.selection import compare_models, select_stepwise
from tablestats.plans import job
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table

SIZE_PREDICTORS = ["lotarea", "grlivarea", "totalbsmtsf", "garagearea"]
QUALITY_PREDICTORS = ["overallqual", "overallcond", "yearbuilt", "fireplaces"]
CANDIDATE_MODELS = {
    "size": SIZE_PREDICTORS,
    "quality": QUALITY_PREDICTORS,
    "both": [*SIZE_PREDICTORS, *QUALITY_PREDICTORS],
    "extended": [
        *SIZE_PREDICTORS,
        *QUALITY_PREDICTORS,
        "mosold",
        "miscval",
        "openporchsf",
    ],
}

# Excluded from stepwise selection: a categorical code, two often-null columns and two perfectly collinear columns.
EXCLUDED_PREDICTORS = [
    "mssubclass",
    "lotfrontage",
    "garageyrblt",
    "bsmtunfsf",
    "x2ndflrsf",
]


def _fit_log_price_model(spark: SparkSession, data_dir: str) -> Regression:
    houses = read_table(spark, data_dir, "houses").where(
        "saleprice > 0 AND centralair IN ('Y', 'N')"
    )
    age = col("yrsold").cast("double") - col("yearbuilt")
    numeric_terms = [number("grlivarea"), number("age", age), number("age2", age * age)]
    central_air = number("air", indicator(col("centralair") == "Y"))
    terms = [
        *numeric_terms,
        central_air,
        *(interaction_term(central_air, term) for term in numeric_terms),
        category("bldgtype"),
    ]
    return Regression.fit(houses, log("saleprice"), terms)


@job
def house_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log price on living area, age, building type and central air with its interactions."""
    coefficients = _fit_log_price_model(spark, data_dir).coefficients()
    return coefficients.select(
        "term", "n", "estimate", "std_error", "t_value", "p_value"
    )


@job
def house_price_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variance inflation factors (VIF) for the log-price model with its quadratic and interaction terms."""
    return variance_inflation(_fit_log_price_model(spark, data_dir))


@job
def house_price_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how the effects of living area and central air on log price vary by building type."""
    houses = read_table(spark, data_dir, "houses").where("centralair IN ('Y', 'N')")
    living_area = number("grlivarea")
    central_air = category("centralair")
    building_type = category("bldgtype")
    fit = Regression.fit(
        houses,
        log("saleprice"),
        [
            living_area,
            central_air,
            building_type,
            interaction_term(living_area, building_type),
            interaction_term(central_air, building_type),
        ],
    )
    coefficients = fit.coefficients(allow_aliased=True)
    return coefficients.select(
        "term", "n", "aliased", "estimate", "std_error", "t_value", "p_value"
    )


@job
def house_wide_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on all numeric predictors, marking linear combinations of earlier columns as aliased."""
    houses = read_table(spark, data_dir, "houses")
    fit = Regression.fit(
        houses, "saleprice", numeric_columns(houses.drop("id", "saleprice"))
    )
    coefficients = fit.coefficients(allow_aliased=True)
    return coefficients.select(
        "term", "n", "aliased", "estimate", "std_error", "t_value", "p_value"
    )


@job
def house_model_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare four candidate models on the same rows by fit, AIC and BIC; write the comparison and coefficients."""
    fit = Regression.fit(
        read_table(spark, data_dir, "houses"), "saleprice", CANDIDATE_MODELS["extended"]
    )
    metric_columns = [
        "r_squared",
        "adj_r_squared",
        "sigma",
        "f_statistic",
        "aic",
        "bic",
        "aic_rank",
        "bic_rank",
    ]
    return Store(spark, output).replace_all(
        comparison=compare_models(fit, CANDIDATE_MODELS).select(
            "model", "n", "k", *metric_columns
        ),
        coefficients=fit.submodels(CANDIDATE_MODELS).coefficients(),
    )["comparison"]


@job
def nested_model_f_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nested F-tests for adding quality predictors to size, size to quality, and three more predictors to both."""
    fit = Regression.fit(
        read_table(spark, data_dir, "houses"), "saleprice", CANDIDATE_MODELS["extended"]
    )
    return nested_f_tests(
        fit,
        CANDIDATE_MODELS,
        [("size", "both"), ("quality", "both"), ("both", "extended")],
    ).drop("n")


@job
def non_nested_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the J-test and Cox test between the size and quality models, in both directions."""
    fit = Regression.fit(
        read_table(spark, data_dir, "houses"), "saleprice", CANDIDATE_MODELS["both"]
    )
    tests = non_nested_tests(
        fit, {"size": SIZE_PREDICTORS, "quality": QUALITY_PREDICTORS}
    )
    return tests.select(
        "model",
        "n",
        "j_estimate",
        "j_t",
        "j_p",
        "cox_estimate",
        "cox_std_error",
        "cox_p",
    )


@job
def structural_break_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for structural breaks in the regression of price on living area and quality.

    The regimes are houses built after 1990, houses built from 1991 to 2000, and houses with central air.
    """
    regimes = {
        "after_1990": col("yearbuilt") > 1990,
        "1991_to_2000": col("yearbuilt").between(1991, 2000),
        "central_air": col("centralair") == "Y",
    }
    tests = structural_breaks(
        read_table(spark, data_dir, "houses"),
        "saleprice",
        ["grlivarea", "overallqual"],
        regimes,
    )
    return tests.select("regime", *tests.drop("regime").columns)


@job
def stepwise_selection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the forward and backward BIC selection paths; write both final models' coefficients and fit statistics."""
    houses = read_table(spark, data_dir, "houses")
    numeric_predictors = numeric_columns(
        houses.drop("id", "saleprice", *EXCLUDED_PREDICTORS)
    )
    fit = Regression.fit(
        houses, "saleprice", [*numeric_predictors, category("neighborhood")]
    )
    store = Store(spark, output)
    paths = store.replace("paths", select_stepwise(fit))
    final_models = fit.with_terms(
        paths.groupBy("direction").agg(max_by("terms", "step").alias("terms"))
    )
    store.replace_all(
        coefficients=final_models.coefficients(allow_aliased=True),
        fit=final_models.statistics(allow_aliased=True),
    )
    return paths.select("direction", "step", "term", "n", "k", "bic")


@job
def collinearity_pruning(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    response: str = "saleprice",
    predictors: Sequence[str] | None = None,
    limit: float = 4.0,
) -> DataFrame:
    """Iteratively drop the predictor with the highest VIF until no VIF exceeds `limit`.

    `predictors` defaults to all numeric columns except the id and `response`. Writes the `steps`, the perfectly
    collinear `aliased_columns`, and the `coefficients` of the initial and final models.
    """
    houses = read_table(spark, data_dir, "houses")
    store = Store(spark, output)
    fit = Regression.fit(
        houses, response, predictors or numeric_columns(houses.drop("id", response))
    )
    output_columns = [
        "step",
        "term",
        "n",
        "vif",
        "dropped",
        "r_squared",
        "condition_number",
    ]
    steps = store.replace("steps", prune_collinear(fit, limit).select(output_columns))
    models = steps.groupBy("step").agg(
        collect_list("term").alias("terms"), (~bool_or("dropped")).alias("last")
    )
    store.replace_all(
        aliased_columns=aliased_columns(fit)
        .where("aliased")
        .select("term", "position"),
        coefficients=fit.with_terms(models.where("step = 0 OR last")).coefficients(),
    )
    return steps
