"""Residual diagnostics and autocorrelation-robust inference for each system's demand model."""

from pyspark.sql import DataFrame, SparkSession

from tablestats.operators.normality import normality_tests
from tablestats.operators.regression.diagnostics import diagnostic_report
from tablestats.operators.regression.hypotheses import wald_test
from tablestats.operators.regression.model import Regression
from tablestats.operators.regression.robust import (
    Andrews,
    Estimator,
    FixedLag,
    LumleyHeagerty,
    NeweyWest,
    with_robust_covariance,
)
from tablestats.plans import job
from tablestats.plans.bikes.demand import SYSTEM_KEYS, fit_demand_model
from tablestats.sources.tables import read_table

WEATHER_COLUMNS = ["temp", "hum", "windspeed"]


def _fit_growth_model(spark: SparkSession, data_dir: str) -> Regression:
    return fit_demand_model(
        read_table(spark, data_dir, "bike_days"),
        ["yr", *WEATHER_COLUMNS],
        categories=[],
    )


def _fit_weekday_model(spark: SparkSession, data_dir: str) -> Regression:
    return fit_demand_model(
        read_table(spark, data_dir, "bike_days"),
        [*WEATHER_COLUMNS, "weekday"],
        keep_rows=True,
    )


def _compute_robust_std_errors(
    spark: SparkSession, data_dir: str, estimator: Estimator, bandwidth_sql: str
) -> DataFrame:
    robust_model = with_robust_covariance(
        _fit_growth_model(spark, data_dir), estimator
    ).where("NOT degenerate")
    return robust_model.coefficients().selectExpr(
        *SYSTEM_KEYS, "term", "n", bandwidth_sql, "estimate", "std_error"
    )


@job
def newey_west_automatic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Newey-West standard errors per system, with prewhitening and automatic lag selection."""
    return _compute_robust_std_errors(
        spark, data_dir, NeweyWest(), "int(bandwidth) AS lag"
    )


@job
def andrews_hac_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Andrews standard errors per system, with a quadratic-spectral kernel and plug-in bandwidth."""
    return _compute_robust_std_errors(spark, data_dir, Andrews(), "bandwidth")


@job
def lumley_heagerty_hac_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Lumley-Heagerty standard errors per system, with the lag estimated from the residuals."""
    return _compute_robust_std_errors(
        spark, data_dir, LumleyHeagerty(), "int(bandwidth) AS lag"
    )


@job
def hac_error_sensitivity(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compare each system's default HAC standard errors with no prewhitening and with a fixed bandwidth of `days`."""
    estimators = [
        NeweyWest(),
        NeweyWest(prewhite=False, name="newey_west_unwhitened"),
        NeweyWest(lag=days, name="newey_west_fixed"),
        Andrews(),
        Andrews(prewhite=False, name="andrews_unwhitened"),
        Andrews(bandwidth=days, name="andrews_fixed"),
    ]
    robust_model = with_robust_covariance(
        _fit_growth_model(spark, data_dir), *estimators
    ).where("NOT degenerate")
    return robust_model.coefficients().select(
        *SYSTEM_KEYS, "method", "term", "n", "bandwidth", "estimate", "std_error"
    )


@job
def robust_wald_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each system for a day-of-week effect, controlling for weather and using a Newey-West covariance."""
    tests_df = wald_test(
        with_robust_covariance(_fit_weekday_model(spark, data_dir), FixedLag()),
        ["weekday"],
    )
    valid_df = tests_df.where("f_statistic IS NOT NULL")
    return valid_df.selectExpr(
        *SYSTEM_KEYS, "n", "q", "int(bandwidth) AS lag", "f_statistic", "p_value"
    )


@job
def residual_diagnostic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five heteroskedasticity and autocorrelation tests on each system's weather and weekday models."""
    models = _fit_weekday_model(spark, data_dir).submodels(
        {"weather": WEATHER_COLUMNS, "weekday": [*WEATHER_COLUMNS, "weekday"]}
    )
    return diagnostic_report(models).select(
        *SYSTEM_KEYS, "model", "test", "n", "statistic", "p_value"
    )


@job
def residual_normality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four normality tests on each system's residuals."""
    residuals_df = _fit_growth_model(spark, data_dir).predict(regular_only=True)
    tests_df = normality_tests(residuals_df, "residual", "instant", SYSTEM_KEYS)
    return tests_df.select(*SYSTEM_KEYS, "test", "n", "statistic", "p_value")
