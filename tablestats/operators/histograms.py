"""Histograms, frequency classes and kernel density estimates."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    length,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
)

from tablestats.functions import ColumnOrName, as_column
from tablestats.functions.aggregates import weighted_mean
from tablestats.operators.joins import join_summary
from tablestats.operators.quantiles import Distribution, quantile
from tablestats.session import materialize

# Values are binned into cells 1/256 of a bandwidth wide, and kernels are truncated at 10 bandwidths.
# The combined approximation error is less than 0.02% of the peak density.
CELLS_PER_BANDWIDTH = 256
KERNEL_RADIUS = 10


def histogram(
    df: DataFrame, value: ColumnOrName, bins: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count values in equal-width, right-closed bins spanning each group's range, including empty bins.

    `bins` is an integer or an expression over the group size `n`. Returns `n`, `bin` (1-based), `lower_bound`,
    `upper_bound`, `frequency` and `density`. Groups with fewer than two distinct values are omitted.
    """
    values = df.select(*by, as_column(value).cast("double").alias("_value"))
    ranges = values.groupBy(*by).agg(
        count("_value").alias("n"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    ranges = materialize(
        ranges.where("_low < _high").withColumn("_bins", lit(bins).cast("int"))
    )
    # Multiply before dividing so that rounding error cannot move an integer across a bin edge.
    bin_number = expr(
        "int(least(greatest(ceil((_value - _low) * _bins / (_high - _low)), 1), _bins)) AS bin"
    )
    counts = (
        join_summary(values, ranges, by)
        .groupBy(*by, bin_number)
        .agg(count("_value").alias("_rows"))
    )
    grid = ranges.withColumn("bin", expr("explode(sequence(1, _bins))"))
    return join_summary(grid, counts, [*by, "bin"], "left").selectExpr(
        *by,
        "n",
        "bin",
        "_low + (_high - _low) * (bin - 1) / _bins AS lower_bound",
        "IF(bin = _bins, _high, _low + (_high - _low) * bin / _bins) AS upper_bound",
        "coalesce(_rows, 0) AS frequency",
        "coalesce(_rows, 0) / (n * (_high - _low) / _bins) AS density",
    )


def histogram_with_breaks(
    df: DataFrame,
    value: ColumnOrName,
    breaks: Sequence[float],
    by: Sequence[str] = (),
    all_bins: bool = False,
) -> DataFrame:
    """Compute a `histogram` in one pass, using the same strictly increasing `breaks` so that groups are comparable.

    The first bin includes the lowest break. Out-of-range values go into an underflow bin (0) or an overflow bin, whose
    outer bound and density are null. These two bins are omitted when empty unless `all_bins` is set.
    """
    edges = [float(edge) for edge in breaks]
    if len(edges) < 2 or edges != sorted(set(edges)):
        raise ValueError(
            "a histogram needs at least two breaks, each above the one before"
        )
    # Bucketizer's buckets are left-closed, so shift the splits to the next float to make them right-closed.
    splits = [
        -math.inf,
        edges[0],
        *(math.nextafter(edge, math.inf) for edge in edges[1:]),
        math.inf,
    ]
    values = df.select(
        *by, (as_column(value).cast("double") + 0.0).alias("_value")
    ).dropna(subset=["_value"])
    binned = Bucketizer(splits=splits, inputCol="_value", outputCol="bin").transform(
        values
    )
    counts = binned.groupBy(*by, col("bin").cast("int").alias("bin")).agg(
        count("*").alias("_rows")
    )
    groups = counts.groupBy(*by).agg(
        F.sum("_rows").alias("n"),
        map_from_entries(collect_list(struct("bin", "_rows"))).alias("_counts"),
    )
    bins = groups.select(
        *by, "n", "_counts", explode(sequence(lit(0), lit(len(edges)))).alias("bin")
    )
    lower, upper = (get(lit(edges), col("bin") - offset) for offset in (1, 0))
    bins = bins.withColumns(
        {
            "lower_bound": lower,
            "upper_bound": upper,
            "frequency": expr("nvl(_counts[bin], 0)"),
        }
    )
    result = bins.withColumn(
        "density", expr("frequency / (n * (upper_bound - lower_bound))")
    ).drop("_counts")
    return result if all_bins else result.where("density IS NOT NULL OR frequency > 0")


def frequency_classes(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a histogram with the fewest bins k such that 2^k > n, adding `midpoint` and `relative_frequency`."""
    classes = histogram(df, value, length(F.bin("n")), by)
    return classes.selectExpr(
        "*",
        "(lower_bound + upper_bound) / 2 AS midpoint",
        "frequency / n AS relative_frequency",
    )


def weighted_moments(
    df: DataFrame, value: str, frequency: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `mean` and sample `sd` from a frequency table, such as class midpoints and their counts."""
    means = df.groupBy(*by).agg(weighted_mean(value, frequency).alias("mean"))
    sum_of_squares = F.sum(
        as_column(frequency) * F.pow(as_column(value) - col("mean"), 2)
    )
    joined = join_summary(
        df.select(*by, value, frequency).dropna(subset=[value]), means, by
    )
    return joined.groupBy(*by, "mean").agg(
        sqrt(try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("sd")
    )


def kernel_density(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    points: int = 512,
    adjust: float = 1.0,
) -> DataFrame:
    """Estimate the Gaussian kernel `density` at `points` evenly spaced `x` values across each group's range.

    The `bandwidth` is `adjust` times Silverman's rule of thumb. Groups with a constant value are omitted.
    """
    dist = Distribution(df, as_column(value).cast("double"), by)
    stats = dist.summarize(
        iqr=quantile(0.75) - quantile(0.25), low=F.min("value"), high=F.max("value")
    )
    stats = join_summary(
        stats.where("low < high"),
        weighted_moments(dist.counts, "value", "frequency", by),
        by,
    )
    bandwidth = (
        expr("0.9D * IF(iqr > 0, least(sd, iqr / 1.34D), sd) * pow(n, -0.2D)") * adjust
    )
    step = expr("high - low") / (points - 1)
    grid_params = materialize(
        stats.select(*by, "n", "low", step.alias("step"), bandwidth.alias("bandwidth"))
    )

    cell_index = floor(expr("(value - low) / bandwidth") * CELLS_PER_BANDWIDTH)
    centroid = weighted_mean(expr("value - low"), "frequency")
    cells = join_summary(dist.counts, grid_params, by).groupBy(
        *grid_params.columns, cell_index
    )
    cells = cells.agg(F.sum("frequency").alias("mass"), centroid.alias("centre"))
    first_point = (
        f"int(greatest(floor((centre - {KERNEL_RADIUS} * bandwidth) / step), 0)) + 1"
    )
    last_point = f"int(least(ceil((centre + {KERNEL_RADIUS} * bandwidth) / step), {points - 1})) + 1"
    contribution = expr(
        "mass / n * exp(-pow(((point - 1) * step - centre) / bandwidth, 2) / 2) / bandwidth"
    )
    exploded = cells.withColumn(
        "point", expr(f"explode(sequence({first_point}, {last_point}))")
    )
    densities = exploded.groupBy(*by, "point").agg(
        (F.sum(contribution) / math.sqrt(2 * math.pi)).alias("density")
    )

    grid = grid_params.withColumn("point", expr(f"explode(sequence(1, {points}))"))
    return join_summary(grid, densities, [*by, "point"], "left").selectExpr(
        *by,
        "point",
        "low + (point - 1) * step AS x",
        "bandwidth",
        "coalesce(density, 0) AS density",
    )
