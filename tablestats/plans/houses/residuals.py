"""Residual diagnostics for a price model fitted on the full table, with rows in record order (by `id`)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablestats.operators.regression.diagnostics import breusch_pagan, residual_tests
from tablestats.operators.regression.model import Regression
from tablestats.operators.regression.robust import FixedLag, with_robust_covariance
from tablestats.plans import job
from tablestats.sources.tables import read_table

PREDICTORS = ["grlivarea", "totalbsmtsf", "overallqual", "yearbuilt"]


def _fit_price_model(spark: SparkSession, data_dir: str) -> Regression:
    houses = read_table(spark, data_dir, "houses").select(
        "id", "saleprice", *PREDICTORS
    )
    return Regression.fit(houses, "saleprice", PREDICTORS, order_by=["id"])


@job
def house_price_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each house's predicted price and residual. Houses with a null price still get a prediction."""
    return (
        _fit_price_model(spark, data_dir)
        .predict()
        .select("id", "saleprice", "fitted", "residual")
    )


@job
def breusch_pagan_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for heteroskedasticity with both Breusch-Pagan forms on all predictors and the classic on year built."""
    tests = breusch_pagan(
        _fit_price_model(spark, data_dir),
        {"all": PREDICTORS, "yearbuilt": ["yearbuilt"]},
    )
    variant = expr("IF(regressors = 'all', form, form || '_' || regressors) AS variant")
    return tests.where("regressors = 'all' OR form = 'classic'").select(
        variant, "n", "statistic", "df", "p_value"
    )


@job
def residual_serial_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check residuals for serial correlation with the runs test, the Durbin-Watson test and a lag-1 regression."""
    return residual_tests(_fit_price_model(spark, data_dir)).select(
        "n",
        "runs",
        "runs_z",
        "runs_p_less",
        "runs_p_greater",
        "runs_p_two_sided",
        "durbin_watson",
        "dw_p_greater",
        "dw_p_less",
        "dw_p_two_sided",
        "lag_slope",
        "lag_intercept",
    )


@job
def newey_west_fixed_lag(
    spark: SparkSession, data_dir: str, lag: int | None = None
) -> DataFrame:
    """Run coefficient t-tests with Newey-West standard errors. `lag` defaults to a sample-size rule of thumb."""
    coefficients = with_robust_covariance(
        _fit_price_model(spark, data_dir), FixedLag(lag)
    ).coefficients()
    return coefficients.selectExpr(
        "term",
        "n",
        "int(bandwidth) AS lag",
        "estimate",
        "std_error",
        "t_value",
        "p_value",
    )
