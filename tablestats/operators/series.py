"""Align, fill and trim multiple time series stored in one DataFrame.

A series must have one row per key and date, as produced by `get_latest_records` or an aggregation. Its length
is then bounded by its date range regardless of the raw row count, so partitioning a window by series is safe.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    dayofyear,
    dense_rank,
    desc,
    explode,
    expm1,
    expr,
    hour,
    lag,
    last,
    lead,
    lit,
    log,
    max_by,
    median,
    min_by,
    quarter,
    row_number,
    struct,
    unix_date,
    weekofyear,
    when,
)

from tablestats.functions import as_column
from tablestats.functions.aggregates import geometric_mean
from tablestats.functions.arithmetic import log_change, percent_change, safe_divide
from tablestats.functions.dates import add_periods, period_number, period_start
from tablestats.operators.joins import join_summary


def _hour_of_year(time: Column) -> Column:
    return (dayofyear(time) - 1) * 24 + hour(time) + 1


_PERIOD_OF_YEAR_FUNCTIONS = {
    "hour": _hour_of_year,
    "day": dayofyear,
    "week": weekofyear,
    "month": F.month,
    "quarter": quarter,
    "year": F.month,
}

# Maximum median gap, in days, for each sampling frequency.
TIME_SCALE_DAYS = {"daily": 1, "weekly": 7, "monthly": 31, "quarterly": 92}


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest `version_col` per key. Partial aggregation deduplicates before the shuffle."""
    agg_exprs = [
        max_by(name, version_col).alias(name)
        for name in df.columns
        if name not in (*keys, version_col)
    ]
    return df.groupBy(*keys).agg(F.max(version_col).alias(version_col), *agg_exprs)


def in_month_range(
    time: str, first_month: tuple[int, int], last_month: tuple[int, int] | None = None
) -> Column:
    """Check whether `time` falls in an inclusive (year, month) range. Supports predicate pushdown."""
    year, month = last_month or first_month
    end_date = datetime.date(year + month // 12, month % 12 + 1, 1)
    return (as_column(time) >= datetime.date(*first_month, 1)) & (
        as_column(time) < end_date
    )


@dataclass(frozen=True)
class TimeSeriesSpec:
    """The key columns that identify each series in a DataFrame and the date column that orders it."""

    keys: Sequence[str]
    date: str

    def window(self, backward: bool = False) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(
            desc(self.date) if backward else self.date
        )

    def last_known(self, value: Column, backward: bool = False) -> Column:
        """Return the nearest non-null value at or before the current row, or at or after it if `backward`."""
        frame = self.window(backward).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return last(value, ignorenulls=True).over(frame)

    def period_rank(self, unit: str | None = None, from_end: bool = False) -> Column:
        """Rank each series' observed weeks, months, quarters or years from 1, or its rows if `unit` is omitted."""
        period = period_start(self.date, unit) if unit else as_column(self.date)
        return dense_rank().over(
            Window.partitionBy(*self.keys).orderBy(
                period.desc() if from_end else period
            )
        )

    def complete(self, df: DataFrame, unit: str = "month") -> DataFrame:
        """Insert a row of nulls for each missing period within a series. Dates must be period start dates.

        Also adds `t`, the 1-based period index, and `season`, the period's position within its year.
        """
        period_index = period_number(self.date, unit)
        spans_df = df.withColumns(
            {
                "_first": F.min(period_index).over(self.window()),
                "_until": lead(period_index).over(self.window()) - period_index,
            }
        )
        expanded_df = spans_df.withColumn(
            "_ahead", expr("explode(sequence(0, coalesce(_until - 1, 0), 1))")
        )
        value_cols = [
            name for name in df.columns if name not in (*self.keys, self.date)
        ]
        date = add_periods(self.date, col("_ahead"), unit)
        return expanded_df.select(
            *self.keys,
            date.alias(self.date),
            (period_index + col("_ahead") - col("_first") + 1).alias("t"),
            _PERIOD_OF_YEAR_FUNCTIONS[unit](date).alias("season"),
            *(
                when(col("_ahead") == 0, as_column(name)).alias(name)
                for name in value_cols
            ),
        )

    def on_shared_calendar(self, df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        """Reindex each series to the union of dates across all series with the same `group_keys`."""
        series_dates_df = df.groupBy(*self.keys).agg(
            collect_list(self.date).alias("_own")
        )
        calendars_df = df.groupBy(*group_keys).agg(collect_set(self.date).alias("_all"))
        # Repartition by series to avoid skew when many series share one calendar.
        series_df = join_summary(series_dates_df, calendars_df, group_keys).repartition(
            *self.keys
        )
        missing_dates_df = series_df.select(
            *self.keys, explode(array_except("_all", "_own")).alias(self.date)
        )
        return df.unionByName(missing_dates_df, allowMissingColumns=True)

    def merge(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        how: str = "outer",
        fill: float | None = None,
    ) -> DataFrame:
        """Join two DataFrames on key and date, with `in_left` and `in_right` flagging which sides had the row.

        `fill` supplies the values for a side with no matching row. Nulls already in the inputs are preserved.
        """
        join_keys = [*self.keys, self.date]
        merged_df = left_df.withColumn("in_left", lit(True)).join(
            right_df.withColumn("in_right", lit(True)), join_keys, how
        )
        merged_df = merged_df.fillna(False, ["in_left", "in_right"])
        if fill is None:
            return merged_df
        for flag, side_df in (("in_left", left_df), ("in_right", right_df)):
            value_cols = side_df.drop(*join_keys).columns
            merged_df = merged_df.withColumns(
                {
                    name: when(col(flag), as_column(name)).otherwise(fill)
                    for name in value_cols
                }
            )
        return merged_df

    def join_as_of(
        self, left_df: DataFrame, right_df: DataFrame, value_col: str
    ) -> DataFrame:
        """Join each left row to the right side's same-date `value_col` and its latest non-null value as of that date.

        `<value_col>_as_of` considers all right-side dates, and `<value_col>_date` holds its publication date.
        `<value_col>_carried` considers only dates present on both sides, like a forward fill after a left join.
        """
        value = as_column(value_col)
        merged_df = self.merge(left_df, right_df).withColumns(
            {
                f"{value_col}_carried": self.last_known(when(col("in_left"), value)),
                f"{value_col}_as_of": self.last_known(value),
                f"{value_col}_date": self.last_known(
                    when(value.isNotNull(), as_column(self.date))
                ),
            }
        )
        return merged_df.where("in_left").drop("in_left", "in_right")

    def fill_gaps(self, df: DataFrame, value_col: str, max_gap: int) -> DataFrame:
        """Add four columns that impute the nulls in `value_col`.

        `forward_fill` and `backward_fill` propagate the nearest non-null value. `limited_fill` forward-fills only
        runs of at most `max_gap` nulls. `interpolated` is linear in days and keeps leading and trailing nulls.
        """
        day = unix_date(self.date)
        indexed_df = df.withColumns(
            {
                "_row": row_number().over(self.window()),
                "_rows": count("*").over(Window.partitionBy(*self.keys)),
            }
        )
        point = struct(as_column(value_col).alias("value"), day.alias("day"), "_row")
        valid_point = when(as_column(value_col).isNotNull(), point)
        indexed_df = indexed_df.withColumns(
            {
                "_before": self.last_known(valid_point),
                "_after": self.last_known(valid_point, backward=True),
            }
        )
        gap_length = expr("coalesce(_after._row, _rows + 1) - _before._row - 1")
        slope = expr(
            "try_divide(_after.value - _before.value, _after.day - _before.day)"
        )
        return indexed_df.select(
            *df.columns,
            col("_before.value").alias("forward_fill"),
            col("_after.value").alias("backward_fill"),
            when(gap_length <= max_gap, col("_before.value")).alias("limited_fill"),
            coalesce(
                value_col, col("_before.value") + slope * (day - col("_before.day"))
            ).alias("interpolated"),
        )

    def trim(self, df: DataFrame, is_complete: Column) -> DataFrame:
        """Drop leading and trailing incomplete rows from each series, preserving interior gaps."""
        complete_date = when(is_complete, as_column(self.date))
        series_window = Window.partitionBy(*self.keys)
        in_range = as_column(self.date).between(
            F.min(complete_date).over(series_window),
            F.max(complete_date).over(series_window),
        )
        return df.withColumn("_inside", in_range).where("_inside").drop("_inside")

    def returns(self, df: DataFrame, value_col: str) -> DataFrame:
        """Add `gap_days`, `log_return` and `simple_return` relative to the previous row. Returns are in percent."""
        previous_value = lag(value_col).over(self.window())
        return df.withColumns(
            {
                "gap_days": datediff(self.date, lag(self.date).over(self.window())),
                "log_return": log_change(value_col, previous_value),
                "simple_return": percent_change(value_col, previous_value),
            }
        )

    def growth(self, df: DataFrame, value_col: str) -> DataFrame:
        """Compute each series' means and compound `growth_rate` per step. Values must be positive."""
        summary_df = df.groupBy(*self.keys).agg(
            count("*").alias("n"),
            avg(value_col).alias("arithmetic_mean"),
            geometric_mean(value_col).alias("geometric_mean"),
            min_by(value_col, self.date).alias(f"first_{value_col}"),
            max_by(value_col, self.date).alias(f"last_{value_col}"),
        )
        log_growth = log(safe_divide(f"last_{value_col}", f"first_{value_col}"))
        return summary_df.withColumn(
            "growth_rate", expm1(safe_divide(log_growth, col("n") - 1))
        )

    def periodicity(self, df: DataFrame) -> DataFrame:
        """Return each series' date range and sampling `scale`, inferred from the median gap between distinct dates."""
        dates_df = df.select(*self.keys, self.date).distinct()
        gaps_df = dates_df.withColumn(
            "_gap", datediff(self.date, lag(self.date).over(self.window()))
        )
        summary_df = gaps_df.groupBy(*self.keys).agg(
            count("*").alias("observations"),
            F.min(self.date).alias("first_date"),
            F.max(self.date).alias("last_date"),
            median("_gap").alias("median_gap_days"),
        )
        median_gap = col("median_gap_days")
        scale_exprs = [
            when(median_gap <= max_days, scale)
            for scale, max_days in TIME_SCALE_DAYS.items()
        ]
        return summary_df.withColumn(
            "scale", coalesce(*scale_exprs, when(median_gap.isNotNull(), "yearly"))
        )
