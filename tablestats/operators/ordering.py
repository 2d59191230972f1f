"""Row numbers, running totals and lags over groups of any size, including the whole table.

A standard window sends each group to one task. `GroupOrdering` instead range-partitions large groups by sort key,
evaluates the window within each range, and combines the result with a carry from the other ranges. Range
boundaries are fixed before the job starts, so a retried task assigns every row to the same range.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablestats.functions import ColumnOrName, as_column, quoted
from tablestats.operators.joins import join_summary
from tablestats.session import checkpoint, materialize, get_parallelism

MIN_RANGE_ROWS_CONF = "spark.tablestats.minRangeRows"
DEFAULT_MIN_RANGE_ROWS = 32_768
RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 20


@dataclass(frozen=True)
class SortKey:
    """A column to sort on. Nulls come last in either direction unless `nulls_first` is set."""

    name: str
    descending: bool = False
    nulls_first: bool = False

    def sort_order(self) -> Column:
        column = as_column(self.name)
        if self.descending:
            return (
                column.desc_nulls_first()
                if self.nulls_first
                else column.desc_nulls_last()
            )
        return column.asc_nulls_first() if self.nulls_first else column.asc_nulls_last()

    def ascending_sql(self, data_type: DataType) -> str:
        """Return SQL for a null flag and a value that reproduce this key's order when sorted ascending."""
        name = quoted(self.name)
        return f"{name} IS {'NOT ' if self.nulls_first else ''}NULL, " + (
            _descending_key_sql(name, data_type) if self.descending else name
        )


def _descending_key_sql(name: str, data_type: DataType) -> str:
    match data_type:
        case IntegralType():
            return f"~{name}"
        case FloatType() | DoubleType():
            return f"struct(NOT isnan({name}), -{name})"
        case DecimalType():
            return f"-{name}"
        case BooleanType():
            return f"NOT {name}"
        case TimestampType():
            return f"-unix_micros({name})"
        case DateType() | TimestampNTZType():
            return f"DATE '1970-01-01' - {name}"
        case StringType():
            # Complement the bytes, then append a terminator greater than any hex digit so that a prefix sorts last.
            return (
                f"translate(hex({name}), '0123456789ABCDEF', 'FEDCBA9876543210') || 'G'"
            )
    raise TypeError(
        f"cannot sort {name} of type {data_type.simpleString()} in descending order"
    )


OrderBy = Sequence[str | SortKey]


def descending(name: str, nulls_first: bool = False) -> SortKey:
    return SortKey(name, descending=True, nulls_first=nulls_first)


def to_sort_keys(order_by: OrderBy) -> list[SortKey]:
    return [key if isinstance(key, SortKey) else SortKey(key) for key in order_by]


def build_composite_sort_key(
    df: DataFrame, order_by: OrderBy, by: Sequence[str] = ()
) -> Column:
    """Build a struct that, sorted ascending, orders rows by group and then by `order_by`."""
    fields = [
        key.ascending_sql(df.schema[key.name].dataType)
        for key in to_sort_keys(order_by)
    ]
    return F.expr(f"struct({', '.join([*map(quoted, by), *fields])})")


@dataclass(frozen=True)
class WindowExpression:
    """A window function, decomposed so that it can be computed one range at a time."""

    inside: Callable[[WindowSpec], Column]
    """Computes the partial result within the row's own range."""
    summary: Callable[[Column], Column]
    """Aggregates a range into the value that other ranges need, given the sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a range, using a window over its group's range summaries."""
    combine: Callable[[Column, Column], Column]
    """Merges the partial result with the carry, which is null if there is nothing to carry."""


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def position() -> WindowExpression:
    """Return the consecutive, 1-based row number within the group."""
    return WindowExpression(
        inside=lambda window: row_number().over(window).cast("long"),
        summary=lambda key: F.count("*"),
        carry=lambda count, window: F.sum(count).over(_preceding_frame(window)),
        combine=lambda partial, carry: coalesce(partial + carry, partial),
    )


def running_sum(value: ColumnOrName) -> WindowExpression:
    """Return the group's cumulative sum through the current row, ignoring nulls."""
    return WindowExpression(
        inside=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda key: F.sum(value),
        carry=lambda total, window: F.sum(total).over(_preceding_frame(window)),
        combine=lambda partial, carry: coalesce(partial + carry, partial, carry),
    )


def group_sum(value: ColumnOrName) -> WindowExpression:
    """Return the sum over the row's entire group."""
    return WindowExpression(
        inside=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda key: F.sum(value),
        carry=lambda total, window: F.sum(total).over(_unbounded_frame(window)),
        combine=lambda partial, carry: coalesce(carry, partial),
    )


def previous_value(value: ColumnOrName) -> WindowExpression:
    """Return the previous row's value, or null for the group's first row."""
    value_struct = struct(as_column(value).alias("value"))
    return WindowExpression(
        inside=lambda window: F.lag(value_struct).over(window),
        summary=lambda key: max_by(value_struct, key),
        carry=lambda last_value, window: F.lag(last_value).over(window),
        combine=lambda partial, carry: coalesce(partial, carry)["value"],
    )


def get_min_range_rows(df: DataFrame) -> int:
    """Return the configured minimum range size. Groups up to this size are never split."""
    return int(
        df.sparkSession.conf.get(MIN_RANGE_ROWS_CONF, str(DEFAULT_MIN_RANGE_ROWS))
    )


def count_rows_by_group(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's row count as `_rows`."""
    return df.groupBy(*by).agg(F.count("*").alias("_rows"))


class GroupOrdering:
    """The sort order of a table's rows within each `by` group. `order_by` must be unique within a group.

    The constructor counts the rows per group, unless `sizes_df` from `count_rows_by_group` is given, and samples the
    table if any group is too large for one task. `add` reads the table again, so checkpoint it first if it is
    expensive to compute.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: OrderBy,
        by: Sequence[str] = (),
        sizes_df: DataFrame | None = None,
    ):
        self.df = df
        self.by = list(by)
        self.keys = to_sort_keys(order_by)
        self._key = build_composite_sort_key(df, order_by, by)
        sizes_df = count_rows_by_group(df, by) if sizes_df is None else sizes_df
        total_rows, self.largest_group = (
            size or 0
            for size in sizes_df.agg(F.sum("_rows"), F.max("_rows")).collect()[0]
        )
        rows_per_range = max(
            get_min_range_rows(df),
            total_rows // (RANGES_PER_TASK * get_parallelism(df.sparkSession)),
        )
        self._cuts = (
            self._sample_cuts(rows_per_range)
            if self.largest_group > rows_per_range
            else []
        )

    @property
    def is_split(self) -> bool:
        """Whether any group spans multiple ranges."""
        return bool(self._cuts)

    def _sample_cuts(self, rows_per_range: int) -> list[str]:
        """Sample range boundaries for large groups as JSON sort keys, about `rows_per_range` rows apart (a few per task)."""
        stride = min(SAMPLES_PER_RANGE, rows_per_range)
        sample_df = self.df.select(*self.by, self._key.alias("_key")).sample(
            stride / rows_per_range, seed=0
        )
        keys_df = sample_df.groupBy(*self.by).agg(
            sort_array(collect_list("_key")).alias("_keys")
        )
        boundaries_df = keys_df.select(
            posexplode("_keys").alias("_index", "_key")
        ).where(f"(_index + 1) % {stride} = 0")
        return boundaries_df.agg(
            transform(sort_array(collect_list("_key")), lambda key: to_json(key))
        ).collect()[0][0]

    @cached_property
    def _cut_array(self) -> Column:
        key_type = self.df.select(self._key).schema[0].dataType
        return from_json(lit(f"[{','.join(self._cuts)}]"), ArrayType(key_type))

    def with_range(self, rows: DataFrame) -> DataFrame:
        """Add `_range`, the number of boundaries before the row. It is non-decreasing in each group's sort order.

        The binary search is unrolled into one projection per step, which keeps it eligible for codegen.
        """
        low = col("_range")
        rows = rows.withColumns({"_key": self._key, "_range": lit(0)})
        for bit in reversed(range(max(1, len(self._cuts).bit_length()))):
            exceeds_boundary = col("_key") > get(self._cut_array, low + (2**bit - 1))
            rows = rows.withColumn(
                "_range", low + when(exceeds_boundary, 2**bit).otherwise(0)
            )
        return rows.drop("_key")

    def add(
        self, rows: DataFrame | None = None, /, **columns: WindowExpression
    ) -> DataFrame:
        """Add window columns to the table, or to `rows`, which must hold the same rows but may have extra columns."""
        rows = self.df if rows is None else rows
        partition_cols = self.by
        if self.is_split or not self.by:
            rows = self.with_range(rows)
            partition_cols = [*self.by, "_range"]
        window = Window.partitionBy(*partition_cols).orderBy(
            *(key.sort_order() for key in self.keys)
        )
        rows = rows.withColumns(
            {name: expr.inside(window) for name, expr in columns.items()}
        )
        carries = dict.fromkeys(columns, lit(None))
        if self.is_split:
            rows = join_summary(rows, self._carries(columns), partition_cols, "left")
            carries = {name: as_column(f"_carry_{name}") for name in columns}
        combined = {
            name: expr.combine(as_column(name), carries[name])
            for name, expr in columns.items()
        }
        return rows.withColumns(combined).drop(
            "_range", *(f"_carry_{name}" for name in columns)
        )

    def _carries(self, columns: dict[str, WindowExpression]) -> DataFrame:
        """Return one row of carry values per range of each split group.

        There are at most two rows per boundary, so the result is safe to broadcast. Without grouping columns, Spark
        warns that the window below is unpartitioned, but it only processes these few rows.
        """
        df = self.df
        if self.by:
            boundaries_df = df.sparkSession.range(0, 1, 1, 1).select(
                inline(self._cut_array)
            )
            df = join_summary(
                df, broadcast(boundaries_df.select(*self.by).distinct()), self.by
            )
        grouped_by_range = self.with_range(df).groupBy(*self.by, "_range")
        summaries_df = grouped_by_range.agg(
            *(expr.summary(self._key).alias(name) for name, expr in columns.items())
        )
        window = Window.partitionBy(*self.by).orderBy("_range")
        carries = [
            expr.carry(as_column(name), window).alias(f"_carry_{name}")
            for name, expr in columns.items()
        ]
        return broadcast(summaries_df.select(*self.by, "_range", *carries))


def with_row_number(
    df: DataFrame, order_by: OrderBy, by: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add a 1-based row number to a derived table, such as a report. The input is checkpointed to avoid recomputation."""
    return GroupOrdering(checkpoint(df), order_by, by).add(**{name: position()})


def with_row_numbers_by_group_order(
    df: DataFrame, order_by: OrderBy, by: Sequence[str], /, **group_orders: OrderBy
) -> DataFrame:
    """Add a global, 1-based row number column for each named ordering of the groups.

    Each of `group_orders` must sort on all `by` columns; within a group, rows follow `order_by`. The rows are sorted
    once, and each ordering only adds an offset: the total size of the preceding groups.
    """
    end_offsets_df = sizes_df = materialize(count_rows_by_group(df, by))
    for name, order in group_orders.items():
        end_offsets_df = GroupOrdering(sizes_df, order).add(
            end_offsets_df, **{name: running_sum("_rows")}
        )
    numbered_df = GroupOrdering(df.drop(*group_orders), order_by, by, sizes_df).add(
        _place=position()
    )
    row_numbers = {
        name: as_column(name) - col("_rows") + col("_place") for name in group_orders
    }
    return (
        join_summary(numbered_df, materialize(end_offsets_df), by)
        .withColumns(row_numbers)
        .drop("_rows", "_place")
    )


def split_into_blocks(rows: DataFrame, block_size: int, overlap: int) -> DataFrame:
    """Assign rows to consecutive `_block`s of `block_size` rows by `_position`.

    Each block also gets a copy of the preceding `overlap` rows, so lookbacks up to that length stay within the block.
    """
    block_ids = F.expr(
        f"sequence((_position - 1) DIV {block_size}, (_position - 1 + {overlap}) DIV {block_size})"
    )
    return rows.withColumn("_block", explode(block_ids))


def with_lags(
    df: DataFrame,
    value: str,
    lags: Sequence[int],
    order_by: OrderBy,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `lag_<k>` for each k in `lags`: the value k rows earlier in the group, or null if there is no such row."""
    ordering = GroupOrdering(df, order_by, by)
    if by and not ordering.is_split:
        window = Window.partitionBy(*by).orderBy(
            *(key.sort_order() for key in ordering.keys)
        )
        return df.withColumns(
            {f"lag_{lag}": F.lag(value, lag).over(window) for lag in lags}
        )
    block_size = max(get_min_range_rows(df), *lags)
    blocks_df = split_into_blocks(
        ordering.add(_position=position()), block_size, max(lags)
    )
    window = Window.partitionBy(*by, "_block").orderBy("_position")
    lagged_df = blocks_df.withColumns(
        {f"lag_{lag}": F.lag(value, lag).over(window) for lag in lags}
    )
    return lagged_df.where(f"(_position - 1) DIV {block_size} = _block").drop(
        "_position", "_block"
    )
