"""Descriptive statistics for a single column: frequencies, central tendency, dispersion and shape."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from tablestats.functions import as_column
from tablestats.functions.aggregates import varies, weighted_mean
from tablestats.operators.joins import join_summary, with_share
from tablestats.operators.ordering import descending
from tablestats.operators.quantiles import Distribution, quantile
from tablestats.operators.ranking import get_first_row_per_group
from tablestats.session import checkpoint, materialize

# Scales the median absolute deviation to estimate the standard deviation of normally distributed data.
MAD_SCALE = 1.4826

# Conventionally rounded proportion of a normal distribution within 1, 2 and 3 standard deviations of the mean.
EMPIRICAL_RULE = {1: 0.68, 2: 0.95, 3: 0.997}


def frequency_table(
    df: DataFrame, level: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return the `frequency` and `share` of each level within its group. Null counts as a separate level."""
    counts_df = df.groupBy(*by, level).agg(
        (F.sum(weight) if weight else count("*")).alias("frequency")
    )
    return with_share(checkpoint(counts_df), "frequency", by)


def cross_table(df: DataFrame, row: str, column: str, levels: Sequence) -> DataFrame:
    """Cross-tabulate `row` by `column`: a count per level, `unlisted` for other values and nulls, and `total`."""
    value = as_column(column)
    return df.groupBy(row).agg(
        *(count_if(value == level).alias(str(level)) for level in levels),
        count_if(value.isNull() | ~value.isin(*levels)).alias("unlisted"),
        count("*").alias("total"),
    )


def most_frequent(
    df: DataFrame,
    value: str,
    seen_at: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return each group's non-null `mode` and its `frequency`, breaking ties by the earliest `seen_at`."""
    counts_df = df.groupBy(*by, as_column(value).alias("mode")).agg(
        (F.sum(weight) if weight else count("*")).alias("frequency"),
        F.min(seen_at).alias("_first"),
    )
    return get_first_row_per_group(
        counts_df.where("mode IS NOT NULL"), [descending("frequency"), "_first"], by
    ).drop("_first")


def describe(
    df: DataFrame, value: str, by: Sequence[str] = (), trim_percent: int = 10
) -> DataFrame:
    """Return classical and robust summary statistics for each group with at least one non-null value.

    Skewness and kurtosis are standardized by the sample standard deviation.
    """
    distribution = Distribution(df, as_column(value).cast("double"), by)
    trim_count = f"(n * {trim_percent} DIV 100)"
    retained_frequency = expr(
        f"greatest(least(through, n - {trim_count}) - greatest(through - frequency, {trim_count}), 0)"
    )
    summary_df = distribution.summarize(
        mean=weighted_mean("value", "frequency"),
        median=quantile(0.5),
        trimmed_mean=weighted_mean("value", retained_frequency),
        min=F.min("value"),
        max=F.max("value"),
    )
    joined_df = join_summary(distribution.counts, materialize(summary_df), by)
    abs_deviations = Distribution(
        joined_df, expr("abs(value - median)"), by, "frequency"
    )
    mad_df = abs_deviations.summarize(mad=quantile(0.5) * MAD_SCALE).drop("n")
    moments_df = joined_df.groupBy(*summary_df.columns).agg(
        *(
            expr(
                f"sum(IF(min < max, frequency * pow(value - mean, {power}), 0)) AS m{power}"
            )
            for power in (2, 3, 4)
        )
    )
    return join_summary(moments_df, mad_df, by).selectExpr(
        *by,
        "n",
        "mean",
        "sqrt(try_divide(m2, n - 1)) AS sd",
        "median",
        "trimmed_mean",
        "mad",
        "min",
        "max",
        "max - min AS range",
        "try_divide(m3 / n, pow(sd, 3)) AS skew",
        "try_divide(m4 / n, pow(sd, 4)) - 3 AS kurtosis",
        "sd / sqrt(n) AS std_error",
    )


def dispersion(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return dispersion statistics and the share of values within `k` = 1, 2 and 3 standard deviations of the mean.

    The result has one row per `k` and non-constant group, with Chebyshev's bound and the empirical rule for comparison.
    """
    values_df = df.select(*by, as_column(value).cast("double").alias("_value")).where(
        "_value IS NOT NULL"
    )
    stats_df = values_df.groupBy(*by).agg(
        count("*").alias("n"),
        avg("_value").alias("mean"),
        (F.max("_value") - F.min("_value")).alias("range"),
        var_pop("_value").alias("var_population"),
        var_samp("_value").alias("var_sample"),
        when(varies("_value"), stddev_samp("_value")).alias("sd"),
    )
    abs_deviation = expr("abs(_value - mean)")
    # The tolerance includes values exactly k standard deviations from the mean despite floating-point error.
    coverage = [
        struct(
            lit(k).alias("k"),
            avg((abs_deviation <= col("sd") * (k + 1e-12)).cast("int")).alias(
                "share_within"
            ),
            lit(1 - 1 / k**2).alias("chebyshev_bound"),
            lit(expected_share).alias("empirical_rule"),
        )
        for k, expected_share in EMPIRICAL_RULE.items()
    ]
    non_constant_df = materialize(stats_df.where("sd IS NOT NULL"))
    deviation_stats = join_summary(
        values_df, non_constant_df.select(*by, "mean", "sd"), by
    ).groupBy(*by)
    deviation_stats = deviation_stats.agg(
        avg(abs_deviation).alias("mean_abs_deviation"),
        array(*coverage).alias("_coverage"),
    )
    dispersion_df = join_summary(non_constant_df, deviation_stats, by).withColumn(
        "variation", try_divide("sd", "mean")
    )
    return dispersion_df.select("*", inline("_coverage")).drop("_coverage")
