"""Ranking, top-N selection and positional slicing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from tablestats.functions import as_column
from tablestats.operators.joins import join_summary
from tablestats.operators.ordering import (
    OrderBy,
    GroupOrdering,
    descending,
    position,
    running_sum,
    build_composite_sort_key,
    to_sort_keys,
)
from tablestats.session import checkpoint


def with_rank(
    df: DataFrame, value_col: str, by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Add a descending rank column: 1 plus the number of rows in the group with a higher value."""
    df = checkpoint(df)
    value_counts = df.groupBy(*by, value_col).agg(count("*").alias("_ties"))
    ranks = GroupOrdering(value_counts, [descending(value_col)], by).add(
        _through=running_sum("_ties")
    )
    return join_summary(
        df,
        ranks.select(*by, value_col, expr("_through - _ties + 1").alias(name)),
        [*by, value_col],
    )


def first_rows(
    df: DataFrame, order_by: OrderBy, n: int, name: str = "position"
) -> DataFrame:
    """Return the first `n` rows, numbered from 1, without extending for ties. Each task emits only its local top `n`."""
    top_df = df.orderBy(*(key.sort_order() for key in to_sort_keys(order_by))).limit(n)
    keyed_row = struct(
        build_composite_sort_key(df, order_by).alias("key"), struct("*").alias("row")
    )
    indexed_df = top_df.agg(
        sort_array(collect_list(keyed_row)).alias("entries")
    ).select(posexplode("entries.row"))
    return indexed_df.select("col.*", expr("bigint(pos + 1)").alias(name))


def top_n_with_ties(
    df: DataFrame, value_col: str, n: int, by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Return the `n` rows with the highest non-null value in each group, including ties at the cutoff.

    The top values are computed first and joined back, so a large set of tied rows is never collected in one task.
    """
    non_null_df = df.select(*by, value_col).where(as_column(value_col).isNotNull())
    if by:
        # Spark limits each partition to n rows per group before the shuffle for this window.
        row_number = F.row_number().over(
            Window.partitionBy(*by).orderBy(desc(value_col))
        )
        top_df = non_null_df.withColumn(name, row_number).where(col(name) <= n)
    else:
        top_df = first_rows(non_null_df, [descending(value_col)], n, name)
    ranks = top_df.groupBy(*by, value_col).agg(F.min(name).cast("long").alias(name))
    return join_summary(df, ranks if by else broadcast(ranks), [*by, value_col])


def get_extreme_rows(df: DataFrame, value_col: str, largest: bool = True) -> DataFrame:
    """Return all rows with the maximum value, or the minimum if `largest` is false."""
    return df.where(
        as_column(value_col)
        == df.agg(F.max(value_col) if largest else F.min(value_col)).scalar()
    )


def get_first_row_per_group(
    df: DataFrame, order_by: OrderBy, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row of each group in the given order, using an aggregation instead of a sort."""
    first_row_df = df.groupBy(*by).agg(
        min_by(struct(*df.columns), build_composite_sort_key(df, order_by)).alias(
            "_best"
        )
    )
    return first_row_df.where("_best IS NOT NULL").select("_best.*")


@dataclass(frozen=True)
class RowPositions:
    """1-based row positions to select or exclude, given as integers and inclusive (first, last) ranges."""

    items: Sequence[int | tuple[int, int]]
    exclude: bool = False

    def _spans(self) -> list[tuple[int, int]]:
        """Normalize the positions into sorted, non-overlapping ranges."""
        spans, previous_end = [], 0
        for start, end in sorted(
            (item, item) if isinstance(item, int) else item for item in self.items
        ):
            if end >= max(start, previous_end + 1):
                spans.append((max(start, previous_end + 1), end))
                previous_end = end
        return spans

    def place(self, row_position: Column) -> Column:
        """Return the 1-based index of `row_position` within the selection, or null if it is not selected."""
        is_listed, listed_count = lit(False), lit(0)
        for start, end in self._spans():
            is_listed |= row_position.between(start, end)
            listed_count += greatest(
                least(row_position, lit(end)) - (start - 1), lit(0)
            )
        return (
            when(~is_listed, row_position - listed_count)
            if self.exclude
            else when(is_listed, listed_count)
        )


def slice_rows(
    df: DataFrame, order_by: OrderBy, slices: Mapping[str, RowPositions]
) -> DataFrame:
    """Return the rows of each named `slice`, with their `position` in the table and their `slice_position`."""
    numbered_df = GroupOrdering(df, order_by).add(position=position())
    slice_positions = [
        struct(
            lit(name).alias("slice"),
            positions.place(col("position")).cast("long").alias("slice_position"),
        )
        for name, positions in slices.items()
    ]
    return numbered_df.select("*", inline(array(*slice_positions))).where(
        "slice_position IS NOT NULL"
    )
