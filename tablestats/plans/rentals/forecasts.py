"""Forecasts of each store's daily rentals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    least,
    lit,
    size,
    sqrt,
    when,
    zip_with,
)

from tablestats.functions.dates import period_start
from tablestats.operators.forecasting.arma import (
    ORDER_COLUMNS,
    arma_candidates,
    refit_arma,
)
from tablestats.operators.forecasting.holt_winters import holt_winters
from tablestats.operators.forecasting.regular import RegularSeries, explode_forecasts
from tablestats.operators.forecasting.trend import (
    seasonal_trend,
    explode_trend_forecasts,
)
from tablestats.operators.ranking import get_first_row_per_group
from tablestats.operators.reshape import union_with_labels
from tablestats.operators.series import TimeSeriesSpec
from tablestats.plans import job
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table

STORE_KEYS = ["store_id"]
FORECAST_METHODS = ("hw", "arma", "regression")
MIN_TRAINING_DAYS = 56
TREND_DEGREE = 3


def _compare_forecast_methods(
    hw_fits: DataFrame,
    arma_fits: DataFrame,
    trend_fits: DataFrame,
    holdout: RegularSeries,
) -> DataFrame:
    """Compare the three models by holdout RMSE. Ties for `best` are broken by the order of `FORECAST_METHODS`."""

    def rmse(method: str) -> Column:
        errors = zip_with(
            "actual", f"{method}_forecasts", lambda actual, forecast: actual - forecast
        )
        return sqrt(
            aggregate(errors, lit(0.0), lambda acc, error: acc + error * error)
            / size("actual")
        )

    hw_params = ["alpha", "beta", "gamma", "level0", "trend0", "season0"]
    arma_params = ["ar", "ma", "sar", "sma", "mean"]
    models = (
        hw_fits.withColumnsRenamed(
            {"length": "train_days", "mse": "hw_mse", "forecasts": "hw_forecasts"}
        )
        .join(
            arma_fits.selectExpr(
                *STORE_KEYS, *arma_params, "forecasts AS arma_forecasts"
            ),
            STORE_KEYS,
            "left",
        )
        .join(
            trend_fits.selectExpr(*STORE_KEYS, "forecasts AS regression_forecasts"),
            STORE_KEYS,
            "left",
        )
        .join(holdout.packed().selectExpr(*STORE_KEYS, "values AS actual"), STORE_KEYS)
    )
    forecast_cols = [f"{method}_forecasts" for method in FORECAST_METHODS]
    rmse_exprs = [rmse(method).alias(f"{method}_rmse") for method in FORECAST_METHODS]
    scored = models.select(
        *STORE_KEYS,
        "train_days",
        *hw_params,
        "hw_mse",
        *arma_params,
        *forecast_cols,
        *rmse_exprs,
    )
    min_rmse = least(*(f"{method}_rmse" for method in FORECAST_METHODS))
    return scored.withColumn(
        "best",
        coalesce(
            *(when(col(f"{name}_rmse") == min_rmse, name) for name in FORECAST_METHODS)
        ),
    )


def _forecast_with_best_method(
    series: RegularSeries,
    comparison: DataFrame,
    arma_fits: DataFrame,
    horizon: int,
    period: int,
) -> DataFrame:
    """Refit each series' best method on its full history and forecast the next `horizon` days."""
    series_by_method = {
        method: series.only(comparison.where(col("best") == method))
        for method in FORECAST_METHODS
    }
    trend_fits = seasonal_trend(
        series_by_method["regression"], TREND_DEGREE, horizon, period
    )
    forecasts = {
        "hw": explode_forecasts(
            holt_winters(series_by_method["hw"], horizon, period=period),
            STORE_KEYS,
            unit="day",
        ),
        "arma": explode_forecasts(
            refit_arma(series_by_method["arma"], arma_fits, horizon, period),
            STORE_KEYS,
            unit="day",
        ),
        "regression": explode_trend_forecasts(trend_fits, STORE_KEYS, "day"),
    }
    return union_with_labels("method", forecasts)


@job
def store_daily_rental_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: int = 7,
    horizon: int = 14,
) -> DataFrame:
    """Evaluate Holt-Winters, seasonal ARMA and a cubic trend on each store's last `horizon` days and select the best.

    The holdout days are excluded from the compared fits, and days without a rental count as 0. Writes `daily_rentals`,
    all ARMA `candidates`, the `comparison`, the best method's `forecasts` for the following days with intervals, and
    `skipped_stores`, whose training series are too short or constant.
    """
    store = Store(spark, output)
    rentals = read_table(spark, data_dir, "rentals")
    counts = rentals.groupBy(
        *STORE_KEYS, period_start("rental_date", "day").alias("day")
    ).agg(count("*").alias("rentals"))
    daily = store.replace(
        "daily_rentals",
        TimeSeriesSpec(STORE_KEYS, "day").complete(counts, "day").fillna(0, "rentals"),
    )
    series = RegularSeries(
        daily.selectExpr(*STORE_KEYS, "day AS period", "double(rentals) AS value"),
        STORE_KEYS,
        "day",
    )
    history, holdout = series.split_last(horizon)
    eligible_stores = history.unbroken(MIN_TRAINING_DAYS).where(
        "array_min(values) < array_max(values)"
    )
    training = history.only(eligible_stores).checkpointed()

    candidates = store.replace(
        "candidates",
        arma_candidates(training, horizon, MIN_TRAINING_DAYS, period=period),
    )
    arma_fits = get_first_row_per_group(
        candidates.where("aicc IS NOT NULL"),
        ["aicc", *ORDER_COLUMNS, "with_mean"],
        STORE_KEYS,
    )
    hw_fits = holt_winters(training, horizon, period=period)
    trend_fits = seasonal_trend(training, TREND_DEGREE, horizon, period)
    comparison = store.replace(
        "comparison", _compare_forecast_methods(hw_fits, arma_fits, trend_fits, holdout)
    )
    store.replace_all(
        forecasts=_forecast_with_best_method(
            series, comparison, arma_fits, horizon, period
        ),
        skipped_stores=daily.groupBy(*STORE_KEYS)
        .agg(count("*").alias("days"))
        .join(comparison, STORE_KEYS, "left_anti"),
    )
    return comparison
