"""Exact quantiles and box plots for groups of any size, and a fast approximate alternative.

Spark's exact `percentile` holds a whole group in one task's memory. This module aggregates the rows to counts
per value and looks up order statistics in the cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    when,
)

from tablestats.functions import ColumnOrName, as_column
from tablestats.functions.aggregates import sum_where
from tablestats.operators.cleaning import exclude_rows
from tablestats.operators.joins import join_summary
from tablestats.operators.ordering import GroupOrdering, group_sum, running_sum
from tablestats.session import checkpoint, materialize

TUKEY_IQR_MULTIPLIER = 1.5
_HINGE_DEPTH = "((n + 3) DIV 2) / 2"


def value_at_depth(depth: str) -> Column:
    """Build a `Distribution.summarize` aggregate for the interpolated value at rank `depth`, a SQL expression in `n`."""
    lower, upper = (
        f"double(min(IF(through >= {round_func}({depth}), value, NULL)))"
        for round_func in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * (({depth}) - floor({depth}))")


def quantile(probability: float) -> Column:
    """Build a `Distribution.summarize` aggregate for the linearly interpolated value at rank 1 + (n - 1)p."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability lies between 0 and 1, not at {probability}")
    return value_at_depth(f"1 + (n - 1) * {float(probability)!r}D")


class Distribution:
    """The exact distribution of a column's non-null values in each group.

    `weight` names a column of row counts, for pre-aggregated input. The input is read once.
    """

    def __init__(
        self,
        df: DataFrame,
        value: ColumnOrName,
        by: Sequence[str] = (),
        weight: str | None = None,
    ):
        self.by = list(by)
        frequency = F.sum(weight) if weight else count("*")
        non_null_df = df.where(as_column(value).isNotNull())
        counts_df = non_null_df.groupBy(*by, as_column(value).alias("value")).agg(
            frequency.alias("frequency")
        )
        self.counts = checkpoint(counts_df)
        ordering = GroupOrdering(self.counts, ["value"], by)
        self._ranked = ordering.add(
            through=running_sum("frequency"), n=group_sum("frequency")
        )

    def summarize(self, **statistics: Column) -> DataFrame:
        """Return one row per non-empty group, with its size `n` and the given aggregates.

        Aggregates can reference each distinct `value`, its `frequency` and its cumulative frequency, `through`.
        """
        return self._ranked.groupBy(*self.by, "n").agg(
            *(column.alias(name) for name, column in statistics.items())
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return one row per group and `probability`, with `n` and the `quantile`."""
        return _explode_quantiles(
            self.summarize(quantile=array(*map(quantile, probabilities))),
            probabilities,
            self.by,
        )

    def fences(self, iqr_multiplier: float = TUKEY_IQR_MULTIPLIER) -> DataFrame:
        """Return Tukey's hinges, the median, and fences `iqr_multiplier` times the hinge spread beyond the hinges."""
        hinges_df = self.summarize(
            lower_hinge=value_at_depth(_HINGE_DEPTH),
            median=quantile(0.5),
            upper_hinge=value_at_depth(f"n + 1 - {_HINGE_DEPTH}"),
        )
        lower = col("lower_hinge")
        upper = col("upper_hinge")
        margin = (upper - lower) * iqr_multiplier
        return hinges_df.withColumns(
            {"lower_fence": lower - margin, "upper_fence": upper + margin}
        )

    def boxplot(self, iqr_multiplier: float = TUKEY_IQR_MULTIPLIER) -> DataFrame:
        """Return each group's `n`, whiskers, hinges, median, and the count and percentage of values outside the fences."""
        within_fences = expr("value BETWEEN lower_fence AND upper_fence")
        box_cols = ["lower_hinge", "median", "upper_hinge"]
        box_stats = join_summary(
            self.counts, self.fences(iqr_multiplier), self.by
        ).groupBy(*self.by, "n", *box_cols)
        box_stats = box_stats.agg(
            F.min(when(within_fences, col("value"))).alias("lower_whisker"),
            F.max(when(within_fences, col("value"))).alias("upper_whisker"),
            sum_where(~within_fences, "frequency").alias("outliers"),
        )
        outlier_pct = expr("100 * outliers / n AS outlier_pct")
        return box_stats.select(
            *self.by,
            "n",
            "lower_whisker",
            *box_cols,
            "upper_whisker",
            "outliers",
            outlier_pct,
        )


def remove_outliers(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    iqr_multiplier: float = TUKEY_IQR_MULTIPLIER,
) -> DataFrame:
    """Drop rows outside their group's box plot fences. Rows with a null value are kept."""
    fences_df = materialize(
        Distribution(df, value, by)
        .fences(iqr_multiplier)
        .select(*by, "lower_fence", "upper_fence")
    )
    is_outlier = ~as_column(value).between(col("lower_fence"), col("upper_fence"))
    return exclude_rows(join_summary(df, fences_df, by, "left"), is_outlier).drop(
        "lower_fence", "upper_fence"
    )


def approximate_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate `Distribution.quantiles` in one pass. Each result is an observed value within `rank_error` * n of the target rank."""
    # Merging sketches from many tasks loses accuracy, so use four times the requested accuracy.
    sketch = percentile_approx(
        value, [float(p) for p in probabilities], round(4 / rank_error)
    )
    quantiles_df = df.groupBy(*by).agg(
        count(value).alias("n"), sketch.alias("quantile")
    )
    return _explode_quantiles(quantiles_df.where("n > 0"), probabilities, by)


def _explode_quantiles(
    quantiles_df: DataFrame, probabilities: Sequence[float], by: Sequence[str]
) -> DataFrame:
    arrays_df = quantiles_df.withColumn(
        "probability", lit([float(p) for p in probabilities])
    )
    exploded_df = arrays_df.select(
        *by, "n", inline(arrays_zip("probability", "quantile"))
    )
    return exploded_df.select(*by, "probability", "n", "quantile")
