"""Employment forecasts per area and diagnostics for the underlying models."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from tablestats.operators.autocorrelation import portmanteau
from tablestats.operators.forecasting.arma import (
    ORDER_COLUMNS,
    arma_candidates,
    best_arma,
)
from tablestats.operators.forecasting.holt_winters import holt_winters
from tablestats.operators.forecasting.regular import (
    RegularSeries,
    forecast_accuracy,
    explode_forecasts,
)
from tablestats.operators.forecasting.trend import TrendModels
from tablestats.operators.normality import jarque_bera
from tablestats.operators.reshape import union_with_labels, unpivot_columns
from tablestats.plans import job
from tablestats.plans.employment.patterns import AREA_KEYS, read_deduplicated_employment
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table

LAST_TRAINING_MONTH = datetime.date(2018, 4, 1)
LAST_HOLDOUT_MONTH = datetime.date(2019, 4, 1)

TREND_MODEL_KEYS = [*AREA_KEYS, "degree"]


def _read_employment_series(spark: SparkSession, data_dir: str) -> RegularSeries:
    return RegularSeries.of(
        read_deduplicated_employment(spark, data_dir, "employed"),
        AREA_KEYS,
        "mes",
        "employed",
    )


def _build_trend_models(series: RegularSeries, max_degree: int = 10) -> TrendModels:
    return TrendModels(series, LAST_TRAINING_MONTH, LAST_HOLDOUT_MONTH, max_degree)


def _find_skipped_areas(
    spark: SparkSession, data_dir: str, result: DataFrame
) -> DataFrame:
    grouped_by_area = read_table(spark, data_dir, "employment").groupBy(*AREA_KEYS)
    date_ranges = grouped_by_area.agg(
        F.min("mes").alias("first_month"), F.max("mes").alias("last_month")
    )
    return date_ranges.join(
        result.select(*AREA_KEYS).distinct(), AREA_KEYS, "left_anti"
    )


def _portmanteau_tests(residuals: DataFrame) -> DataFrame:
    unpivoted = unpivot_columns(
        residuals.withColumn("square", expr("residual * residual")),
        ["residual", "square"],
        [*TREND_MODEL_KEYS, "place"],
    )
    tests = portmanteau(
        unpivoted, "value", ["place"], [*TREND_MODEL_KEYS, "column_name"]
    )
    return tests.groupBy(*TREND_MODEL_KEYS, col("lag").alias("max_lag")).agg(
        expr("max(box_pierce) FILTER (WHERE column_name = 'residual') AS box_pierce"),
        expr(
            "max(box_pierce_p) FILTER (WHERE column_name = 'residual') AS box_pierce_p"
        ),
        expr(
            "max(ljung_box) FILTER (WHERE column_name = 'square') AS ljung_box_squared"
        ),
        expr(
            "max(ljung_box_p) FILTER (WHERE column_name = 'square') AS ljung_box_squared_p"
        ),
    )


@job
def trend_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout-year forecast errors for trend models of degree 1 to 10 with monthly effects."""
    return (
        _build_trend_models(_read_employment_series(spark, data_dir))
        .accuracy()
        .withColumnRenamed("compared", "holdout_months")
    )


@job
def trend_residual_portmanteau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each trend model's residuals for autocorrelation and heteroskedasticity at maximum lags 1 to 20."""
    return _portmanteau_tests(
        _build_trend_models(_read_employment_series(spark, data_dir)).residuals()
    )


@job
def trend_residual_jarque_bera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Jarque-Bera normality test on each trend model's residuals."""
    tests = jarque_bera(
        _build_trend_models(_read_employment_series(spark, data_dir)).residuals(),
        "residual",
        TREND_MODEL_KEYS,
    )
    return tests.withColumn("n", col("n").cast("int"))


@job
def employment_trend_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast 12 months with prediction intervals, using the trend degree with the lowest holdout error.

    Also writes each degree's `holdout_errors`, the tests on the training residuals and the `skipped_areas`.
    """
    models = _build_trend_models(
        _read_employment_series(spark, data_dir).checkpointed()
    )
    output_columns = [
        "horizon",
        "period",
        "degree",
        "holdout_rmse",
        "forecast",
        "lo80",
        "hi80",
        "lo95",
        "hi95",
    ]
    return Store(spark, output).replace_all(
        forecasts=models.forecast().select(*AREA_KEYS, *output_columns),
        holdout_errors=models.accuracy(),
        portmanteau_tests=_portmanteau_tests(models.residuals()),
        normality_tests=jarque_bera(models.residuals(), "residual", TREND_MODEL_KEYS),
        skipped_areas=_find_skipped_areas(spark, data_dir, models.accuracy()),
    )["forecasts"]


@job
def holt_winters_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit additive Holt-Winters smoothing per area; write the `models`, monthly `forecasts` and `skipped_areas`."""
    store = Store(spark, output)
    models = store.replace(
        "models", holt_winters(_read_employment_series(spark, data_dir))
    )
    store.replace_all(
        forecasts=explode_forecasts(models, AREA_KEYS),
        skipped_areas=_find_skipped_areas(spark, data_dir, models),
    )
    return models.drop("std_errors", "converged").withColumnRenamed("length", "months")


@job
def employment_arima_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the holdout RMSE of each area's best seasonal ARMA model with that of a cubic trend.

    Models are selected on the training months. Writes all `candidates` with their AICc, the selected `models`,
    their `forecasts` and the `skipped_areas`.
    """
    series = _read_employment_series(spark, data_dir).checkpointed()
    store = Store(spark, output)
    candidates = arma_candidates(series.until(LAST_TRAINING_MONTH)).where(
        col("last_period") == LAST_TRAINING_MONTH
    )
    models = store.replace(
        "models", best_arma(store.replace("candidates", candidates), AREA_KEYS)
    )
    forecasts = store.replace_all(
        forecasts=explode_forecasts(models, AREA_KEYS),
        skipped_areas=_find_skipped_areas(spark, data_dir, models),
    )["forecasts"]

    arma_errors = forecast_accuracy(
        forecasts.join(series.rows, [*AREA_KEYS, "period"], "left"),
        "value",
        "forecast",
        AREA_KEYS,
    )
    trend_errors = (
        _build_trend_models(series, max_degree=3).accuracy().where("degree = 3")
    )
    return (
        models.join(
            arma_errors.selectExpr(
                *AREA_KEYS, "compared AS holdout_months", "rmse AS arima_rmse"
            ),
            AREA_KEYS,
        )
        .join(
            trend_errors.selectExpr(*AREA_KEYS, "rmse AS regression_rmse"),
            AREA_KEYS,
            "left",
        )
        .selectExpr(
            *AREA_KEYS,
            "length AS train_months",
            "holdout_months",
            *("ar", "ma", "sar", "sma", "mean", "forecasts"),
            "arima_rmse",
            "regression_rmse",
        )
    )


@job
def employment_arima_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 6
) -> DataFrame:
    """Select each area's ARMA model on its full history and forecast `horizon` months with prediction intervals."""
    return explode_forecasts(
        best_arma(
            arma_candidates(_read_employment_series(spark, data_dir), horizon),
            AREA_KEYS,
        ),
        [*AREA_KEYS, *ORDER_COLUMNS],
    )


@job
def quarterly_employment_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 4
) -> DataFrame:
    """Forecast each area's mean quarterly employment with Holt-Winters smoothing and with its best ARMA model.

    Incomplete quarters are excluded, and each area needs six years of consecutive complete quarters.
    """

    def complete_quarter_mean(column_name: str) -> Column:
        return when(count(column_name) == 3, avg(column_name))

    monthly_rows = _read_employment_series(spark, data_dir).rows
    quarterly_series = RegularSeries.of(
        monthly_rows, AREA_KEYS, "period", "value", complete_quarter_mean, "quarter"
    ).checkpointed()
    models_by_method = {
        "holt_winters": holt_winters(
            quarterly_series, horizon, min_length=24, period=4
        ),
        "arma": best_arma(
            arma_candidates(quarterly_series, horizon, min_length=24, period=4),
            AREA_KEYS,
        ),
    }
    return union_with_labels(
        "method",
        {
            method: explode_forecasts(models, AREA_KEYS, unit="quarter")
            for method, models in models_by_method.items()
        },
    )
