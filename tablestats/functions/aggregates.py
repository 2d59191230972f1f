"""Aggregates that Spark lacks. All use built-in aggregates, so partial aggregation runs before the shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, exp, lit, log, try_divide, when

from tablestats.functions import ColumnOrName, as_column


def aggregate_strict(
    agg_func: Callable[[ColumnOrName], Column], value: ColumnOrName
) -> Column:
    """Apply the aggregate, returning null if any value is null instead of skipping nulls as Spark does."""
    return when(count(value) == count("*"), agg_func(value))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean of rows with a non-null value and weight, or null if their weights sum to 0."""
    value = as_column(value)
    weight = as_column(weight).cast("double")
    return try_divide(F.sum(weight * value), F.sum(when(value.isNotNull(), weight)))


def geometric_mean(value: ColumnOrName) -> Column:
    """Return the geometric mean of the positive values, computed in log space to avoid overflow."""
    return exp(avg(log(value)))


def varies(value: ColumnOrName) -> Column:
    """Return whether the group has at least two distinct non-null values."""
    return coalesce(F.min(value) < F.max(value), lit(False))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows that match the condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))
