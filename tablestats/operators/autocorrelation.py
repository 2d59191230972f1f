"""Autocorrelations of an ordered column and the portmanteau tests built on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, posexplode, try_divide

from tablestats.functions import as_column
from tablestats.functions.significance import chi_square_p_value
from tablestats.operators.joins import join_summary
from tablestats.operators.ordering import with_lags


def autocorrelations(
    df: DataFrame,
    value: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    max_lag: int = 20,
) -> DataFrame:
    """Return the count `n` and `autocorrelation` of the non-null values per group and `lag`, starting at lag 1."""
    values_df = df.select(*by, *order_by, as_column(value).alias("_value")).where(
        "_value IS NOT NULL"
    )
    means_df = values_df.groupBy(*by).agg(avg("_value").alias("_mean"))
    lags = range(1, max_lag + 1)
    products_sql = ", ".join(
        f"sum((_value - _mean) * (lag_{lag} - _mean))" for lag in lags
    )
    sums_df = (
        join_summary(with_lags(values_df, "_value", lags, order_by, by), means_df, by)
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            expr("sum((_value - _mean) * (_value - _mean)) AS _squares"),
            expr(f"array({products_sql}) AS _products"),
        )
    )
    lags_df = sums_df.select("*", posexplode("_products")).where("pos + 1 < n")
    return lags_df.select(
        *by,
        "n",
        expr("pos + 1 AS lag"),
        try_divide("col", "_squares").alias("autocorrelation"),
    )


def portmanteau(
    df: DataFrame,
    value: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    max_lag: int = 20,
) -> DataFrame:
    """Run the Box-Pierce and Ljung-Box tests of the null hypothesis that all autocorrelations up to each `lag` are 0.

    When applied to squared residuals, they test for conditional heteroskedasticity instead.
    """
    cumulative_window = Window.partitionBy(*by, "n").orderBy("lag")
    box_pierce_term = expr("n * pow(autocorrelation, 2)")
    terms = {
        "box_pierce": box_pierce_term,
        "ljung_box": box_pierce_term * expr("(n + 2) / (n - lag)"),
    }
    result_df = autocorrelations(df, value, order_by, by, max_lag)
    result_df = result_df.withColumns(
        {test: F.sum(term).over(cumulative_window) for test, term in terms.items()}
    )
    return result_df.withColumns(
        {f"{test}_p": chi_square_p_value(test, "lag") for test in terms}
    )
