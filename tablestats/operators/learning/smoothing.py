"""Univariate smoothing with cubic smoothing splines and local regression (LOESS)."""

import itertools
from collections.abc import Iterable, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    inline,
    lit,
    pmod,
    rint,
    struct,
    var_pop,
    when,
)

from tablestats.functions import ColumnOrName, as_column
from tablestats.functions.aggregates import sum_where, weighted_mean
from tablestats.operators.joins import join_summary
from tablestats.operators.learning.splines import Spline, fit_splines
from tablestats.operators.ordering import GroupOrdering, get_min_range_rows, running_sum
from tablestats.operators.reshape import union_with_labels
from tablestats.operators.tasks import map_rows
from tablestats.session import checkpoint, materialize, get_parallelism

# Maximum knots per curve, and maximum knots times curves that a task solves at once. Each takes about 300 MB of memory.
MAX_KNOTS = 100_000
_KNOTS_PER_SOLVE = 2_000_000


def _aggregate_by_x(
    df: DataFrame, x: ColumnOrName, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute sufficient statistics for a least-squares fit: the count, mean and variance of y at each distinct x."""
    pairs = df.select(
        *by,
        as_column(x).cast("double").alias("_x"),
        as_column(y).cast("double").alias("_y"),
    )
    return (
        pairs.dropna(subset=["_x", "_y"])
        .groupBy(*by, "_x")
        .agg(
            count("*").alias("_rows"),
            avg("_y").alias("_mean"),
            var_pop("_y").alias("_variance"),
        )
    )


class SmoothingSpline:
    """Exact cubic smoothing splines of `y` on `x`, one per group of `by`, for any effective degrees of freedom.

    Rows are aggregated by distinct x, and each x becomes a knot. A group with more than `MAX_KNOTS` knots raises
    `ValueError`; set `resolution` to reduce the count by rounding x to its nearest multiple for fitting. Degrees of
    freedom must be at least 2 (a straight line) and below the group's knot count; other values yield no rows for it.
    """

    def __init__(
        self,
        df: DataFrame,
        x: str,
        y: str,
        by: Sequence[str] = (),
        resolution: float | None = None,
    ):
        self.x, self.y, self.by = x, y, list(by)
        knot = rint(as_column(x) / resolution) * resolution if resolution else x
        self._points = checkpoint(_aggregate_by_x(df, knot, y, by))
        n_knots = (
            self._points.groupBy(*by)
            .agg(count("*").alias("_knots"))
            .agg(F.max("_knots"))
            .first()[0]
            or 0
        )
        if n_knots > MAX_KNOTS:
            raise ValueError(
                f"{x} has {n_knots} distinct values, but a task holds {MAX_KNOTS} knots; set a resolution"
            )

    def _curves(self, dofs: Sequence[float]) -> DataFrame:
        """Fit the splines and return one row per group with its `_knots` and `_splines`."""

        def fit_group(points: pa.RecordBatch) -> Iterable[tuple]:
            knots, weights, means = (
                column.to_numpy() for column in points.sort_by("_x").columns
            )
            valid_dofs = [float(dof) for dof in dofs if 2 <= dof < len(knots)]
            splines = []
            for batch in itertools.batched(
                valid_dofs, _KNOTS_PER_SOLVE // max(1, len(knots))
            ):
                splines += [
                    (dof, *spline[1:])
                    for dof, spline in zip(
                        batch, fit_splines(knots, weights, means, batch)
                    )
                ]
            yield knots, splines

        packed = self._points.groupBy(*self.by).agg(
            collect_list(struct("_x", "_rows", "_mean")).alias("_points")
        )
        schema = "_knots array<double>, _splines array<struct<dof: double, ys: array<double>, slopes: array<double>>>"
        return materialize(map_rows(packed, fit_group, ["_points"], schema, self.by))

    def _evaluated(self, points: DataFrame, dofs: Sequence[float]) -> DataFrame:
        """Evaluate the splines, returning one `fitted` value per group, distinct `_x` and `dof`.

        Each group's x values are hashed into as many buckets as there are tasks, then joined to the group's splines.
        """

        def evaluate_splines(
            x: np.ndarray, knots: np.ndarray, splines: pa.RecordBatch
        ) -> Iterable[tuple]:
            for dof, values, slopes in zip(*splines.columns):
                yield dof.as_py(), Spline(
                    knots, values.values.to_numpy(), slopes.values.to_numpy()
                ).at(x)

        bucket_id = pmod(F.hash("_x"), lit(get_parallelism(points.sparkSession)))
        buckets = points.groupBy(*self.by, bucket_id).agg(collect_set("_x").alias("_x"))
        joined = join_summary(buckets, self._curves(dofs), self.by)
        schema = "dof double, fitted array<double>"
        fits = map_rows(
            joined,
            evaluate_splines,
            ["_x", "_knots", "_splines"],
            schema,
            [*self.by, "_x"],
        )
        return materialize(
            fits.select(*self.by, "dof", inline(arrays_zip("_x", "fitted")))
        )

    def predict(self, df: DataFrame, dof: float) -> DataFrame:
        """Add `fitted` and `residual` columns, dropping rows with a missing x or no spline for their group."""
        # Adding zero normalizes -0.0 to 0.0; `collect_set` would otherwise treat them as distinct.
        valid_df = df.withColumn("_x", as_column(self.x).cast("double") + 0.0).dropna(
            subset=["_x"]
        )
        fitted = join_summary(
            valid_df, self._evaluated(valid_df, [dof]), [*self.by, "_x"]
        )
        return fitted.select(
            *df.columns, "fitted", (as_column(self.y) - col("fitted")).alias("residual")
        )

    def complexity_curve(self, test: DataFrame, dofs: Sequence[float]) -> DataFrame:
        """Return row counts and mean squared errors per group and `dof`, for both the training data and `test`."""
        test_points = checkpoint(_aggregate_by_x(test, self.x, self.y, self.by))
        points = union_with_labels("_set", {"train": self._points, "test": test_points})
        point_mse = expr("_variance + pow(_mean - fitted, 2)")
        splits = {name: col("_set") == name for name in ("train", "test")}
        return (
            join_summary(points, self._evaluated(points, dofs), [*self.by, "_x"])
            .groupBy(*self.by, "dof")
            .agg(
                *(
                    sum_where(mask, "_rows").alias(f"{name}_rows")
                    for name, mask in splits.items()
                ),
                *(
                    weighted_mean(when(mask, point_mse), "_rows").alias(f"{name}_mse")
                    for name, mask in splits.items()
                ),
            )
        )


def _find_window_ends(
    values: DataFrame, grid_params: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Find the last x value (`_far`) in the window of `_near` sorted rows that starts at each distinct `_x`.

    Incomplete windows are dropped. The lookup is partitioned into blocks of row numbers to avoid sorting an entire
    group in one task.
    """
    block_size = get_min_range_rows(values)
    ranked = checkpoint(
        GroupOrdering(values, ["_x"], by).add(_through=running_sum("_rows"))
    )
    candidates = ranked.selectExpr(
        *by,
        "_x AS _far",
        "_through AS _row",
        f"explode(sequence((_through - _rows + 1) DIV {block_size}, _through DIV {block_size})) AS _block",
    )
    targets = join_summary(ranked, grid_params, by).selectExpr(
        *by, "_x", "_through - _rows + _near AS _row"
    )
    combined = candidates.unionByName(
        targets.withColumn("_block", expr(f"_row DIV {block_size}")),
        allowMissingColumns=True,
    )
    desc_window = Window.partitionBy(*by, "_block").orderBy(desc("_row"))
    return combined.withColumn("_far", F.min("_far").over(desc_window)).dropna(
        subset=["_x", "_far"]
    )


def local_smooth(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    span: float = 0.75,
    points: int = 80,
) -> DataFrame:
    """Fit Cleveland's local quadratic regression (LOESS) at `points` evenly spaced `x` across each group's range.

    Rows closer than `radius`, the distance covering the nearest `span` fraction of rows, get tricube weights.
    `fitted` is null where fewer than three distinct x values have a nonzero weight. Values are paired with grid
    points within each task, so only the partial sums per point are shuffled.
    """
    values = checkpoint(_aggregate_by_x(df, x, y, by))
    grid_keys = [*by, "point"]
    numerator, denominator = Fraction(str(span)).as_integer_ratio()
    window_size = expr(
        f"greatest(sum(_rows) * {numerator} DIV {denominator}, 1) AS _near"
    )
    ranges = values.groupBy(*by).agg(
        F.min("_x").alias("_low"), F.max("_x").alias("_high"), window_size
    )
    grid_params = materialize(ranges.where("_low < _high"))
    # A point's nearest neighbours are contiguous in x order, so its radius is the smallest that covers a full window.
    fits = (
        join_summary(_find_window_ends(values, grid_params, by), grid_params, by)
        .withColumn("point", expr(f"explode(sequence(1, {points}))"))
        .withColumn(
            "x",
            expr(
                f"IF(point = {points}, _high, _low + (point - 1) * (_high - _low) / {points - 1})"
            ),
        )
        .groupBy(*grid_keys, "x")
        .agg(expr("min(greatest(abs(_x - x), abs(_far - x))) AS radius"))
    )

    # Fit Forsythe's orthogonal polynomials, one degree per pass. Unlike the normal equations, they stay accurate when
    # a distant outlier dominates the weights. The tolerance excludes rows exactly at the radius despite rounding error.
    weight = "IF(abs(_x - x) < radius * (1 - 1e-12), _rows * pow(1 - pow(abs(_x - x) / radius, 3), 3), 0)"
    linear = "({x} - _centre)"
    quadratic = "(({x} - _pivot) * ({x} - _centre) - _spread)"
    p1 = linear.format(x="_x")
    p2 = quadratic.format(x="_x")
    passes = [
        {"_centre": ("_x", "1"), "_level": ("_mean", "1")},
        {
            "_spread": (f"{p1} * {p1}", "1"),
            "_pivot": (f"{p1} * {p1} * _x", f"{p1} * {p1}"),
            "_slope": (f"{p1} * (_mean - _level)", f"{p1} * {p1}"),
        },
        {"_bend": (f"{p2} * (_mean - _level - _slope * {p1})", f"{p2} * {p2}")},
    ]
    for ratios in passes:
        fit_cols = fits.drop(*by, "_support").columns
        packed = materialize(
            fits.groupBy(*by).agg(collect_list(struct(*fit_cols)).alias("_known"))
        )
        pairs = join_summary(values, packed, by).select(
            *values.columns, inline("_known")
        )
        fits = (
            pairs.withColumn("_w", expr(weight))
            .groupBy(*by, *fit_cols)
            .agg(
                expr("count_if(_w > 0) AS _support"),
                *(
                    expr(f"try_divide(sum(_w * {a}), sum(_w * {b})) AS {name}")
                    for name, (a, b) in ratios.items()
                ),
            )
        )
    fitted = (
        f"_level + _slope * {linear.format(x='x')} + _bend * {quadratic.format(x='x')}"
    )
    return fits.selectExpr(
        *grid_keys, "x", "radius", f"IF(_support >= 3, {fitted}, NULL) AS fitted"
    )
