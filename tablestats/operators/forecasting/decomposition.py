"""Classical decomposition into trend, seasonality and remainder, using window functions over a single shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, when

from tablestats.functions import ColumnOrName, as_column
from tablestats.operators.forecasting.regular import YEAR
from tablestats.operators.series import TimeSeriesSpec


def decompose(
    df: DataFrame,
    series_spec: TimeSeriesSpec,
    value: str,
    multiplicative: bool | Column = False,
    unit: str = "month",
    period: int = YEAR,
    fill: float | None = None,
) -> DataFrame:
    """Decompose each series into `trend`, `seasonal` and `remainder`, with one row per `unit`, including gaps.

    The seasonal period is `period` units. The trend is a centered moving average over one period, with half-weighted
    endpoints for even periods, and is null if the window has missing values. Seasonal effects average 0 (1 if
    `multiplicative`) and are null for the whole series if any effect is missing. Gaps are filled with `fill`, such
    as 0 for counts.
    """

    def remove_component(total: ColumnOrName, component: ColumnOrName) -> Column:
        return when(lit(multiplicative), try_divide(total, component)).otherwise(
            as_column(total) - as_column(component)
        )

    time_window = series_spec.window()
    series_window = Window.partitionBy(*series_spec.keys)
    outer_window, inner_window = (
        time_window.rowsBetween(-radius, radius)
        for radius in (period // 2, (period - 1) // 2)
    )
    trend = (F.sum(value).over(outer_window) + F.sum(value).over(inner_window)) / (
        2 * period
    )
    season_window = Window.partitionBy(*series_spec.keys, col("t") % period)
    # The first cycle of a gap-free series contains each season exactly once.
    first_cycle_effect = when(col("t") <= period, col("_effect"))
    mean_effect = when(
        count(first_cycle_effect).over(series_window) == period,
        avg(first_cycle_effect).over(series_window),
    )
    return (
        series_spec.complete(df, unit)
        .withColumn(value, coalesce(value, lit(fill)))
        .withColumn(
            "trend", when(count(value).over(outer_window) == period // 2 * 2 + 1, trend)
        )
        .withColumn(
            "_effect", avg(remove_component(value, "trend")).over(season_window)
        )
        .withColumn("seasonal", remove_component("_effect", mean_effect))
        .withColumn(
            "remainder", remove_component(remove_component(value, "trend"), "seasonal")
        )
        .drop("_effect", "t", "season")
    )
