"""Tests on means, and straight-line fits. All are single native aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    sqrt,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from tablestats.functions import as_column
from tablestats.functions.aggregates import varies, weighted_mean
from tablestats.functions.significance import f_p_value, t_critical, t_p_value
from tablestats.operators.joins import join_summary
from tablestats.session import checkpoint


def mean_test(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    expected: float = 0.0,
    levels: Sequence[int] = (95, 99),
) -> DataFrame:
    """One-sample t test of each group's mean, with intervals `lo<level>` to `hi<level>` for levels in percent.

    A group without two distinct values has only `n` and `mean`.
    """
    groups = (
        df.where(as_column(value).isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            avg(value).alias("mean"),
            when(varies(value), sqrt(try_divide(var_samp(value), count("*")))).alias(
                "std_error"
            ),
        )
    )
    mean, df_residual = col("mean"), expr("n - 1")
    t_value = try_divide(mean - expected, "std_error")
    columns = {"t_value": t_value, "p_value": t_p_value(t_value, df_residual)}
    for level in levels:
        margin = t_critical(level / 100, df_residual) * col("std_error")
        columns |= {f"lo{level}": mean - margin, f"hi{level}": mean + margin}
    return groups.withColumns(columns)


def one_way_anova(
    df: DataFrame, value: str, factor: str, by: Sequence[str] = ()
) -> DataFrame:
    """F test that the mean is the same at every non-null level of the factor, with both sums of squares."""
    levels = (
        df.dropna(subset=[value, factor])
        .groupBy(*by, factor)
        .agg(
            count("*").alias("_n"),
            avg(value).alias("_mean"),
            var_pop(value).alias("_variance"),
        )
    )
    levels = checkpoint(levels)
    grand = levels.groupBy(*by).agg(weighted_mean("_mean", "_n").alias("_grand"))
    sums = (
        join_summary(levels, grand, by)
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(_n), 0) AS n"),
            expr("count(*) AS levels"),
            expr("IF(count(*) = 1, 0, sum(_n * pow(_mean - _grand, 2))) AS ss_between"),
            expr("sum(_n * _variance) AS ss_within"),
        )
    )
    mean_squares = expr("try_divide(ss_between, levels - 1)"), expr(
        "try_divide(ss_within, n - levels)"
    )
    tested = sums.withColumn("f_statistic", try_divide(*mean_squares))
    return tested.withColumn(
        "p_value", f_p_value("f_statistic", expr("levels - 1"), expr("n - levels"))
    )


def fit_line(
    df: DataFrame, y: str, x: str, by: Sequence[str] = (), resolution: float = 0.0
) -> DataFrame:
    """The least-squares line of `y` on `x` in each group. It also works on a stream.

    Gives `n`, `intercept`, `slope`, the slope's `std_error`, `correlation` and `r_squared`. A variable whose
    range is at most `resolution` is constant: for `x` all of these but `n` are null, for `y` the last two.
    """
    both = as_column(x).isNotNull() & as_column(y).isNotNull()
    pairs = df.select(
        *by, *(when(both, as_column(name).cast("double")) for name in (x, y))
    ).toDF(*by, "_x", "_y")
    sums = pairs.groupBy(*by).agg(
        expr("count(_x) AS n"),
        expr("avg(_x) AS mean_x"),
        expr("avg(_y) AS mean_y"),
        expr(f"IF(max(_x) - min(_x) > {resolution!r}D, var_pop(_x), NULL) AS xx"),
        expr(f"IF(max(_y) - min(_y) > {resolution!r}D, var_pop(_y), 0) AS yy"),
        expr("covar_pop(_x, _y) AS xy"),
    )
    return sums.selectExpr(
        *by,
        "n",
        "mean_y - try_divide(xy, xx) * mean_x AS intercept",
        "try_divide(xy, xx) AS slope",
        "sqrt(try_divide(greatest(yy - slope * xy, 0), (n - 2) * xx)) AS std_error",
        "try_divide(xy, IF(xx * yy > 0, greatest(sqrt(xx * yy), abs(xy)), NULL)) AS correlation",
        "correlation * correlation AS r_squared",
    )
