"""Model terms and the distributed aggregation that computes their moments."""

import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    collect_list,
    concat,
    expr,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType, NumericType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tablestats.functions import ColumnOrName, as_column
from tablestats.operators.ordering import (
    GroupOrdering,
    split_into_blocks,
    get_min_range_rows,
    position,
)
from tablestats.operators.regression.moments import (
    LEVEL_SEPARATOR,
    MAX_COLUMNS,
    MOMENTS_TYPE,
    DesignLayout,
    Moments,
)
from tablestats.operators.tasks import map_rows, unpack
from tablestats.session import checkpoint, get_parallelism

# Native aggregates outperform Arrow up to this many numeric columns; beyond that, their generated code is too large.
MAX_NATIVE_COLUMNS = 5

# Lookback rows per checkpointed block. Enough for the usual lag selection rules with up to ten billion rows per group.
STORED_LOOKBACK_ROWS = 256

_MomentsFunction = Callable[[pa.RecordBatch], Iterable[Moments]]


@dataclass(frozen=True, eq=False)
class Term:
    """A model term: a product of `numbers`, one or more categorical `factors`, or the interaction of both."""

    name: str
    numbers: tuple[ColumnOrName, ...] = ()
    factors: tuple[ColumnOrName, ...] = ()

    @property
    def value(self) -> Column:
        return reduce(
            operator.mul, (as_column(column).cast("double") for column in self.numbers)
        )

    @property
    def level(self) -> Column:
        """The factor levels concatenated into one string, or null if any level is null."""
        levels = (as_column(factor).cast("string") for factor in self.factors)
        return reduce(
            lambda left, right: concat(left, lit(LEVEL_SEPARATOR), right), levels
        )


def number(name: str, column: Column | None = None) -> Term:
    """Create a numeric predictor from the named column, or from an expression such as a square or an indicator."""
    return Term(name, numbers=(name if column is None else column,))


def category(name: str, column: Column | None = None) -> Term:
    """Create a categorical predictor, dummy-encoded over each group's observed levels with the lowest as reference."""
    return Term(name, factors=(name if column is None else column,))


def interaction_term(left: Term, right: Term) -> Term:
    """Create the interaction `left:right` for a model that also includes both main effects.

    A numeric-by-categorical interaction gives each level's slope difference from the reference (lowest) level.
    Two categorical terms give one column per observed pair of non-reference levels.
    """
    return Term(
        f"{left.name}:{right.name}",
        left.numbers + right.numbers,
        left.factors + right.factors,
    )


def expand_factor_interactions(
    df: DataFrame, factor: Term, numeric_terms: Sequence[Term]
) -> list[Term]:
    """Build a dummy and its interactions with `numeric_terms` for each level in `df` except the first by code point.

    Unlike `interaction_term`, this makes each column a separate term that can be tested or dropped individually.
    """
    max_levels = MAX_COLUMNS // (len(numeric_terms) + 1)
    levels = sorted(
        level
        for (level,) in df.select(factor.level)
        .dropna()
        .distinct()
        .limit(max_levels + 1)
        .collect()
    )
    if len(levels) > max_levels:
        raise ValueError(
            f"{factor.name} has more than the {max_levels} levels that a model can cross"
        )
    dummies = [
        number(f"{factor.name}={level}", factor.level == level) for level in levels[1:]
    ]
    return [
        term
        for dummy in dummies
        for term in (
            dummy,
            *(interaction_term(dummy, numeric) for numeric in numeric_terms),
        )
    ]


def as_terms(terms: Iterable[Term | str]) -> list[Term]:
    return [number(term) if isinstance(term, str) else term for term in terms]


class Design:
    """Regression input, restricted to rows whose response and terms are all non-null and finite.

    `order_by` must uniquely order the rows within a group and is only required for serial statistics. Set `keep_rows`
    when the residuals will be analysed: the rows are shuffled into blocks once and checkpointed, then reused for the
    moments and all later passes.
    """

    def __init__(
        self,
        df: DataFrame,
        response: ColumnOrName,
        terms: Iterable[Term | str],
        by: Sequence[str] = (),
        order_by: Sequence[str] = (),
        keep_rows: bool = False,
    ):
        self.source = df
        self.by = list(by)
        self.order_by = list(order_by)
        self.keep_rows = keep_rows
        self.terms = as_terms(terms)
        self.response = as_column(response).cast("double")
        self.fields = [f"_x{i}" for i in range(len(self.terms) + 1)]
        term_exprs, predicates, categories = [], [], {}
        for index, (field, term) in enumerate(
            zip(self.fields, [*self.terms, number("response", self.response)])
        ):
            factor_types = (
                [f.dataType for f in df.select(*map(as_column, term.factors)).schema]
                if term.factors
                else []
            )
            if factor_types:
                categories[index] = tuple(
                    isinstance(data_type, NumericType) for data_type in factor_types
                )
            if not factor_types:
                term_exprs.append(term.value)
                predicates.append(f"abs({field}) < double('inf')")
            elif term.numbers:
                term_exprs.append(
                    struct(term.level.alias("level"), term.value.alias("value"))
                )
                predicates.append(
                    f"{field}.level IS NOT NULL AND abs({field}.value) < double('inf')"
                )
            else:
                is_integral = len(factor_types) == 1 and isinstance(
                    factor_types[0], IntegralType
                )
                term_exprs.append(
                    as_column(term.factors[0]).cast("long")
                    if is_integral
                    else term.level
                )
                predicates.append(f"{field} IS NOT NULL")
        self.layout = DesignLayout(tuple(term.name for term in self.terms), categories)
        valid_row_filter = " AND ".join(predicates)
        self.rows = (
            df.select(*by, *order_by, *term_exprs)
            .toDF(*by, *order_by, *self.fields)
            .where(valid_row_filter)
        )

    @cached_property
    def ordering(self) -> GroupOrdering:
        """The ordering used to range-partition large groups. Without `order_by`, it only needs to distribute duplicates."""
        if self.order_by:
            return GroupOrdering(self.rows, self.order_by, self.by)
        synthetic_keys = {
            "_hash": xxhash64(*self.fields),
            "_source": spark_partition_id(),
        }
        return GroupOrdering(
            self.rows.withColumns(synthetic_keys), list(synthetic_keys), self.by
        )

    def _pack(self, block_size: int, look_back: int) -> DataFrame:
        ordering = self.ordering
        if ordering.is_split and not self.order_by:
            # The synthetic sort keys depend on partition IDs, so checkpoint them before they are read twice.
            ordering = GroupOrdering(checkpoint(ordering.df), ordering.keys, self.by)
        rows_df = split_into_blocks(
            ordering.add(_position=position()), block_size, look_back
        )
        row_list = collect_list(struct(*self.fields, "_position"))
        blocks_df = rows_df.groupBy(*self.by, "_block").agg(row_list.alias("_rows"))
        return blocks_df.where(f"array_max(_rows._position) > _block * {block_size}")

    @cached_property
    def _kept(self) -> tuple[DataFrame, int, int]:
        block_size = get_min_range_rows(self.rows)
        look_back = min(STORED_LOOKBACK_ROWS, block_size // 2)
        return checkpoint(self._pack(block_size, look_back)), block_size, look_back

    def blocks(self, look_back: int) -> tuple[DataFrame, int]:
        """Return one row per group and `_block`, along with the block size. `_rows` includes `look_back` preceding rows."""
        if self.keep_rows:
            stored_df, block_size, stored_look_back = self._kept
            if look_back <= stored_look_back:
                trim_expr = f"IF(_block = 0, _rows, filter(_rows, row -> row._position > _block * {block_size} - {look_back}))"
                return stored_df.withColumn("_rows", expr(trim_expr)), block_size
        block_size = max(get_min_range_rows(self.rows), look_back)
        return self._pack(block_size, look_back), block_size

    def _block_moments(self) -> DataFrame:
        (blocks_df, block_size), layout, fields = (
            self.blocks(0),
            self.layout,
            self.fields,
        )

        def compute_block_moments(
            block_number: int, rows: pa.RecordBatch
        ) -> Iterable[tuple]:
            block_rows = rows.filter(
                rows["_position"].to_numpy() > block_number * block_size
            )
            return [(Moments.of(block_rows.select(fields), layout).to_cell(),)]

        return map_rows(
            blocks_df,
            compute_block_moments,
            ["_block", "_rows"],
            f"_moments {MOMENTS_TYPE}",
            self.by,
        )

    def moments(self) -> DataFrame:
        """Return one row per non-empty group with its `_moments`."""
        if (
            not self.keep_rows
            and not self.layout.categories
            and len(self.fields) <= MAX_NATIVE_COLUMNS
        ):
            return self._native_moments()
        layout, fields = self.layout, self.fields
        branch_id = spark_partition_id() % round(
            get_parallelism(self.rows.sparkSession) ** 0.5
        )

        def compute_moments(batch: pa.RecordBatch) -> Iterable[Moments]:
            return [Moments.of(batch.select(fields), layout)]

        def decode_partials(batch: pa.RecordBatch) -> Iterable[Moments]:
            return map(Moments.from_cell, map(unpack, batch["_moments"]))

        if self.keep_rows:
            block_moments = self._block_moments()
            if self.ordering.largest_group <= self.blocks(0)[1]:
                return block_moments
            branch_groups = block_moments.withColumn("_branch", branch_id).groupBy(
                *self.by, "_branch"
            )
            return self._fold(
                self._fold(branch_groups, decode_partials).groupBy(*self.by),
                decode_partials,
            )
        if not self.by:
            partition_moments = self.rows.mapInArrow(
                partial(self._folder(compute_moments), ()), self._schema
            )
            branch_moments = self._fold(
                partition_moments.withColumn("_branch", branch_id).groupBy("_branch"),
                decode_partials,
            )
            return self._fold(branch_moments.groupBy(), decode_partials)
        if not self.ordering.is_split:
            return self._fold(self.rows.groupBy(*self.by), compute_moments)
        ranges_df = self.ordering.with_range(self.ordering.df)
        return self._fold(
            self._fold(ranges_df.groupBy(*self.by, "_range"), compute_moments).groupBy(
                *self.by
            ),
            decode_partials,
        )

    def _native_moments(self) -> DataFrame:
        fields = self.fields
        scatter_exprs = (
            f"count(*) * covar_pop({min(a, b)}, {max(a, b)})"
            for a in fields
            for b in fields
        )
        moments_expr = f"""CAST(struct(
            count(*),
            sequence(0, {len(fields) - 1}),
            array_repeat(string(NULL), {len(fields)}),
            array({", ".join(f"avg({field})" for field in fields)}),
            array({", ".join(scatter_exprs)})
        ) AS {MOMENTS_TYPE}) AS _moments"""
        return (
            self.rows.groupBy(*self.by).agg(expr(moments_expr)).where("_moments.n > 0")
        )

    @cached_property
    def _schema(self) -> StructType:
        key_fields = [self.rows.schema[key] for key in self.by]
        return StructType(
            [*key_fields, *StructType.fromDDL(f"_moments {MOMENTS_TYPE}")]
        )

    def _folder(self, summarize: _MomentsFunction) -> Callable:
        """Build a task function that merges moments across a stream of batches, holding one batch in memory at a time."""
        layout = self.layout
        by = self.by
        schema = to_arrow_schema(self._schema)

        def merge_moments(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            partial_moments = (
                moments
                for batch in batches
                if batch.num_rows
                for moments in summarize(batch)
            )
            first = next(partial_moments, None)
            if first is not None:
                merged = reduce(
                    lambda left, right: left.merge(right, layout),
                    partial_moments,
                    first,
                )
                row = {name: value.as_py() for name, value in zip(by, key)} | {
                    "_moments": merged.to_cell()
                }
                yield pa.RecordBatch.from_pylist([row], schema)

        return merge_moments

    def _fold(self, groups: GroupedData, summarize: _MomentsFunction) -> DataFrame:
        return groups.applyInArrow(self._folder(summarize), self._schema)
