"""Regular time series input for the forecasting operators, and shared forecast utilities."""

import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from tablestats.functions import ColumnOrName, as_column
from tablestats.functions.dates import add_periods, period_number, period_start
from tablestats.operators.joins import join_summary
from tablestats.session import checkpoint

YEAR = 12
INTERVAL_LEVELS = (80, 95)


@dataclass(frozen=True)
class RegularSeries:
    """A collection of time series at a fixed calendar frequency.

    `rows` contains the `keys` columns, `period` (the first day of each calendar `unit`) and a non-null `value`.
    """

    rows: DataFrame
    keys: Sequence[str]
    unit: str = "month"

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        time: str,
        value: str,
        aggregate: Callable[[str], Column] = avg,
        unit: str = "month",
    ) -> "RegularSeries":
        grouped = df.groupBy(*keys, period_start(time, unit).alias("period"))
        aggregated_df = grouped.agg(aggregate(value).cast("double").alias("value"))
        return cls(aggregated_df.dropna(subset=["period", "value"]), keys, unit)

    def checkpointed(self) -> "RegularSeries":
        return replace(self, rows=checkpoint(self.rows))

    def until(self, end_date: datetime.date) -> "RegularSeries":
        """Filter to the periods up to and including the one containing `end_date`."""
        return replace(self, rows=self.rows.where(col("period") <= end_date))

    def split_last(self, num_periods: int) -> tuple["RegularSeries", "RegularSeries"]:
        """Split into training and holdout sets, holding out each series' own last `num_periods` periods."""
        period_index = period_number("period", self.unit)
        flagged_df = self.rows.withColumn(
            "_late",
            F.max(period_index).over(Window.partitionBy(*self.keys)) - period_index
            < num_periods,
        )
        train, holdout = (
            replace(self, rows=flagged_df.where(condition).drop("_late"))
            for condition in ("NOT _late", "_late")
        )
        return train, holdout

    def only(self, keys_df: DataFrame) -> "RegularSeries":
        """Filter to the series whose keys appear in `keys_df`."""
        return replace(
            self,
            rows=join_summary(
                self.rows, keys_df.select(*self.keys).distinct(), self.keys
            ),
        )

    def packed(self) -> DataFrame:
        """Return one row per series with time-ordered `period_numbers` and `values`, `last_period` and `gap_free`."""
        points = sort_array(
            collect_list(
                struct(period_number("period", self.unit).alias("number"), "value")
            )
        )
        series_df = self.rows.groupBy(*self.keys).agg(
            points.alias("points"), F.max("period").alias("last_period")
        )
        return series_df.where("last_period IS NOT NULL").selectExpr(
            *self.keys,
            "points.number AS period_numbers",
            "points.value AS values",
            "last_period",
            "array_max(points.number) - array_min(points.number) + 1 = size(points) AS gap_free",
        )

    def unbroken(self, min_length: int) -> DataFrame:
        """Return the `packed` rows of gap-free series with at least `min_length` observations, adding `length`."""
        return (
            self.packed()
            .withColumn("length", size("values"))
            .where(f"gap_free AND length >= {min_length}")
        )


def forecast_accuracy(
    df: DataFrame, actual: ColumnOrName, predicted: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ME, RMSE, MAE, MPE and MAPE per group, with error defined as actual minus predicted.

    `compared` counts the rows where both values are non-null. Percentage errors exclude zero actuals.
    """
    error = as_column(actual) - as_column(predicted)
    percent_error = 100 * try_divide(error, actual)
    return df.groupBy(*by).agg(
        count(error).cast("int").alias("compared"),
        avg(error).alias("me"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        avg(percent_error).alias("mpe"),
        avg(F.abs(percent_error)).alias("mape"),
    )


def _normal_critical(level: float) -> Column:
    return lit(NormalDist().inv_cdf((1 + level) / 2))


def explode_forecasts(
    models_df: DataFrame,
    passthrough_cols: Sequence[str],
    critical_value: Callable[[float], Column] = _normal_critical,
    unit: str = "month",
) -> DataFrame:
    """Explode `forecasts` into one row per `unit` after `last_period`, with prediction intervals from `std_errors`."""
    critical_values_df = models_df.withColumns(
        {f"_width{level}": critical_value(level / 100) for level in INTERVAL_LEVELS}
    )
    exploded_df = critical_values_df.select(
        "*", posexplode("forecasts").alias("_step", "forecast")
    )
    bounds = (
        f"forecast {sign} _width{level} * std_errors[_step] AS {side}{level}"
        for level in INTERVAL_LEVELS
        for side, sign in (("lo", "-"), ("hi", "+"))
    )
    forecasts_df = exploded_df.withColumn(
        "period", add_periods("last_period", col("_step") + 1, unit)
    )
    return forecasts_df.selectExpr(
        *passthrough_cols, "_step + 1 AS horizon", "period", "forecast", *bounds
    )
