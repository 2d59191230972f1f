"""Pearson correlations between all pairs of many columns."""

import itertools
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, sqrt, try_divide, when, xxhash64
from pyspark.sql.types import StructType

from tablestats.functions import quoted

# Relative tolerance below which variation is treated as floating-point noise in a constant column.
_EPSILON = 1e-13


class _PairMoments(NamedTuple):
    """Pairwise moment matrices. Entry (a, b) describes column a over the rows where both a and b are finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_PairMoments":
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite = np.isfinite(values)
        shift = np.nan_to_num(
            values[is_finite.argmax(axis=0), np.arange(values.shape[1])],
            posinf=0,
            neginf=0,
        )
        shifted = np.where(is_finite, values - shift, 0)
        mask = is_finite.astype(float)
        n = mask.T @ mask
        sums = shifted.T @ mask
        raw_squares = np.square(shifted).T @ mask
        offset = sums / np.maximum(n, 1)
        squares = raw_squares - sums * offset
        squares[squares <= _EPSILON * raw_squares] = 0
        return cls(
            n, shift[:, None] + offset, squares, shifted.T @ shifted - sums * offset.T
        )

    def merge(self, other: "_PairMoments") -> "_PairMoments":
        n = self.n + other.n
        delta = other.mean - self.mean
        mean_shift = delta * other.n / np.maximum(n, 1)
        squares = self.squares + other.squares + self.n * mean_shift * delta
        return _PairMoments(
            n,
            self.mean + mean_shift,
            squares,
            self.products + other.products + self.n * mean_shift * delta.T,
        )


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["_group"]).run_ends.to_pylist()
        yield from (
            batch.slice(start, end - start)
            for start, end in itertools.pairwise([0, *run_ends])
        )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `n` and `correlation` for each group and ordered column pair, using pairwise-complete rows.

    Each task computes partial moments with a few matrix products, and Spark merges them by column pair. Grouped
    input is first rebalanced on the group keys; a large group may span several partitions to avoid skew.
    """
    names = np.array(columns)
    value_cols = [f"c{i}" for i in range(len(columns))]
    key_cols = [f"k{i}" for i in range(len(by))]
    moments_ddl = "column_a string, column_b string, n bigint, a double, b double, aa double, bb double, ab double"
    numeric_df = df.selectExpr(
        *map(quoted, by), *(f"double({quoted(name)})" for name in columns)
    ).toDF(*key_cols, *value_cols)
    schema = StructType(
        [*numeric_df.select(*key_cols).schema, *StructType.fromDDL(moments_ddl)]
    )

    def compute_moments(
        batches: Iterator[pa.RecordBatch], key: Sequence[pa.Scalar] = ()
    ) -> Iterator[pa.RecordBatch]:
        empty = _PairMoments(*np.zeros((4, len(names), len(names))))
        batch_moments = (_PairMoments.of(batch.select(value_cols)) for batch in batches)
        n, mean, squares, products = reduce(_PairMoments.merge, batch_moments, empty)
        a, b = np.triu_indices(len(names))
        moments = [
            matrix[a, b]
            for matrix in (
                n.astype(np.int64),
                mean,
                mean.T,
                squares,
                squares.T,
                products,
            )
        ]
        yield pa.record_batch(
            [
                *(pa.repeat(value, len(a)) for value in key),
                names[a],
                names[b],
                *moments,
            ],
            schema.names,
        )

    def compute_group_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, group_batches in itertools.groupby(
            _split_batches_by_group(batches),
            key=lambda batch: [batch[name][0] for name in key_cols],
        ):
            yield from compute_moments(group_batches, key)

    if by:
        group_hash = xxhash64(*key_cols, *map(isnull, key_cols))
        numeric_df = (
            numeric_df.hint("rebalance", *key_cols)
            .withColumn("_group", group_hash)
            .sortWithinPartitions(*key_cols)
        )
    partial_moments_df = numeric_df.mapInArrow(
        compute_group_moments if by else compute_moments, schema
    )
    pair_keys = [*key_cols, "column_a", "column_b"]
    pair_window = Window.partitionBy(*pair_keys)

    def mean_offset(side: str) -> Column:
        """Return the partition mean minus the overall mean for the same group and column pair."""
        return col(side) - try_divide(
            F.sum(expr(f"n * {side}")).over(pair_window), F.sum("n").over(pair_window)
        )

    def centered_norm(side: str) -> Column:
        squares = F.sum(expr(f"{side}{side} + n * d{side} * d{side}"))
        return when(
            squares > _EPSILON**2 * F.sum(expr(f"n * {side} * {side}")), sqrt(squares)
        )

    correlations_df = (
        partial_moments_df.withColumns({"da": mean_offset("a"), "db": mean_offset("b")})
        .groupBy(*pair_keys)
        .agg(
            F.sum("n").alias("n"),
            (
                expr("sum(ab + n * da * db)")
                / (centered_norm("a") * centered_norm("b"))
            ).alias("r"),
        )
    )
    symmetric_pairs = "array(struct(column_a, column_b), struct(column_b AS column_a, column_a AS column_b))"
    return correlations_df.selectExpr(
        *(f"{key} AS {quoted(name)}" for key, name in zip(key_cols, by)),
        f"inline(array_distinct({symmetric_pairs}))",
        "n",
        "IF(abs(r) > 1 OR column_a = column_b, sign(r), r) AS correlation",
    )
