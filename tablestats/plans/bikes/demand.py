"""Model selection for each bike-share system's daily rentals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, expr, when

from tablestats.functions.arithmetic import inverse_min_max_scale
from tablestats.operators.joins import join_summary
from tablestats.operators.regression.collinearity import (
    aliased_columns,
    variance_inflation,
)
from tablestats.operators.regression.design import category, number
from tablestats.operators.regression.diagnostics import diagnostic_report
from tablestats.operators.regression.hypotheses import wald_test
from tablestats.operators.regression.model import Regression
from tablestats.operators.regression.robust import (
    AUTOMATIC_ESTIMATORS,
    with_robust_covariance,
)
from tablestats.operators.regression.selection import (
    evaluate_all_subsets,
    best_subsets,
    decode_subset_terms,
)
from tablestats.operators.reshape import pivot_levels
from tablestats.plans import job
from tablestats.session import checkpoint
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table

SYSTEM_KEYS = ["system_id"]
MIN_DAYS = 60

CATEGORICAL_COLUMNS = [
    "season",
    "yr",
    "mnth",
    "holiday",
    "weekday",
    "workingday",
    "weathersit",
]

# Original ranges of the weather readings before min-max scaling to [0, 1].
WEATHER_RANGES = {
    "temp": (-8, 39),
    "atemp": (-16, 50),
    "hum": (0, 100),
    "windspeed": (0, 67),
}

# workingday is excluded because it is derived from weekday and holiday.
CANDIDATE_PREDICTORS = [
    "season",
    "yr",
    "mnth",
    "holiday",
    "weekday",
    "weathersit",
    *WEATHER_RANGES,
]


def rescale_weather_columns(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumns(
        {
            name: inverse_min_max_scale(name, *bounds)
            for name, bounds in WEATHER_RANGES.items()
        }
    )


def fit_demand_model(
    daily_df: DataFrame,
    predictors: Sequence[str],
    categories: Sequence[str] = CATEGORICAL_COLUMNS,
    keep_rows: bool = False,
) -> Regression:
    """Regress rentals on `predictors`, in date order, for each system with at least `MIN_DAYS` complete days."""
    terms = [
        category(name) if name in categories else number(name) for name in predictors
    ]
    return Regression.fit(
        daily_df, "cnt", terms, SYSTEM_KEYS, ["dteday", "instant"], MIN_DAYS, keep_rows
    )


@job
def aliased_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the columns that are exact linear combinations of earlier columns in each system."""
    columns = [*CATEGORICAL_COLUMNS, *WEATHER_RANGES, "casual", "registered", "cnt"]
    return aliased_columns(
        fit_demand_model(read_table(spark, data_dir, "bike_days"), columns)
    ).drop("n")


@job
def all_subsets_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all 1,023 subsets of the ten candidate terms per system, and store the best by each criterion."""
    model = fit_demand_model(
        read_table(spark, data_dir, "bike_days"), CANDIDATE_PREDICTORS, keep_rows=True
    )
    store = Store(spark, output)
    scores_df = store.replace(
        "subsets", evaluate_all_subsets(model, predictive=True).where("rss > 0")
    )
    store.replace(
        "best_subsets",
        best_subsets(model, scores_df, ["aic", "bic", "predicted_r_squared"]),
    )
    terms = concat_ws(" ", *decode_subset_terms(model)).alias("terms")
    return scores_df.select(
        *SYSTEM_KEYS,
        terms,
        "n",
        "k",
        "aic",
        "bic",
        "adj_r_squared",
        "predicted_r_squared",
    )


@job
def collinearity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each system's variance inflation factors and condition number, with and without the month term."""
    terms = [name for name in CANDIDATE_PREDICTORS if name != "atemp"]
    model = fit_demand_model(
        rescale_weather_columns(read_table(spark, data_dir, "bike_days")), terms
    )
    submodel_terms = {
        "with_month": terms,
        "without_month": [name for name in terms if name != "mnth"],
    }
    return variance_inflation(model.submodels(submodel_terms)).drop("n")


@job
def bike_demand_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the predictors in each system's best model by AIC, dropping month if the model includes season.

    Every stage is stored: the prepared `days`, `aliased` columns, `best_subsets`, `collinearity` before and
    after the month is dropped, the final model's residual `diagnostics`, and its standardized `effects`.
    """
    store = Store(spark, output)
    raw_df = read_table(spark, data_dir, "bike_days").drop("casual", "registered")
    daily_df = store.replace(
        "days",
        rescale_weather_columns(raw_df).dropna(subset=["cnt", *CANDIDATE_PREDICTORS]),
    )
    model = fit_demand_model(daily_df, CANDIDATE_PREDICTORS, keep_rows=True)
    best_subsets_df = store.replace_all(
        best_subsets=best_subsets(model, evaluate_all_subsets(model), ["aic", "bic"]),
        aliased=aliased_columns(
            fit_demand_model(daily_df, [*CATEGORICAL_COLUMNS, *WEATHER_RANGES])
        ).where("aliased"),
    )["best_subsets"]

    reduced_terms_sql = (
        "IF(array_contains(terms, 'season'), array_remove(terms, 'mnth'), terms)"
    )
    stages_sql = (
        f"stack(2, 'selected', terms, 'final', {reduced_terms_sql}) AS (stage, terms)"
    )
    stage_models = model.with_terms(
        best_subsets_df.where("criterion = 'aic'").selectExpr(*SYSTEM_KEYS, stages_sql)
    ).checkpointed()
    final_model = stage_models.where("stage = 'final'")
    return store.replace_all(
        effects=final_model.standardized().select(
            *SYSTEM_KEYS, "term", "n", "estimate", "standardized", "importance"
        ),
        collinearity=variance_inflation(stage_models),
        diagnostics=diagnostic_report(final_model).drop("stage"),
    )["effects"]


@job
def bike_demand_robust_model_choice(
    spark: SparkSession, data_dir: str, significance: float = 0.01
) -> DataFrame:
    """Choose between each system's best AIC and BIC models, once per robust covariance estimator.

    On a model combining both sets of terms, one Wald test covers the AIC-only terms and a `reverse` test covers the
    BIC-only terms. `choice` is "aic" if only the first test is significant, "both" if both are, and "bic" otherwise.
    It is "same" if the two models are identical, and null if a test is undefined or the covariance is `degenerate`
    because its prewhitening filter is singular.
    """
    model = fit_demand_model(
        rescale_weather_columns(read_table(spark, data_dir, "bike_days")),
        CANDIDATE_PREDICTORS,
        keep_rows=True,
    )
    best_subsets_df = best_subsets(model, evaluate_all_subsets(model), ["aic", "bic"])
    candidates_df = pivot_levels(
        best_subsets_df, SYSTEM_KEYS, "criterion", "terms", ["aic", "bic"]
    ).selectExpr(
        "*",
        "array_union(aic, bic) AS terms",
        "array_except(aic, bic) AS tested",
        "array_except(bic, aic) AS reverse",
    )
    robust_model = with_robust_covariance(
        model.with_terms(checkpoint(candidates_df)), *AUTOMATIC_ESTIMATORS
    ).checkpointed()
    join_keys = [*SYSTEM_KEYS, "method"]
    stat_cols = ["q", "f_statistic", "p_value"]
    reverse_test_df = wald_test(robust_model, terms_in="reverse").selectExpr(
        *join_keys, *(f"{name} AS reverse_{name}" for name in stat_cols)
    )
    is_undefined = expr(
        "degenerate OR q > 0 AND p_value IS NULL OR reverse_q > 0 AND reverse_p_value IS NULL"
    )
    choice = (
        when(col("aic") == col("bic"), "same")
        .when(is_undefined, None)
        .when(
            (col("p_value") < significance) & (col("reverse_p_value") < significance),
            "both",
        )
        .when(col("p_value") < significance, "aic")
        .otherwise("bic")
    )
    return join_summary(
        wald_test(robust_model, terms_in="tested"), reverse_test_df, join_keys
    ).select(
        *join_keys,
        "n",
        *(
            array_join(name, " ").alias(f"{name}_terms")
            for name in ("aic", "bic", "tested", "reverse")
        ),
        *stat_cols,
        *(f"reverse_{name}" for name in stat_cols),
        "degenerate",
        choice.alias("choice"),
    )
