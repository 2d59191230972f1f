"""A second pass over the rows of fitted models, in consecutive blocks of bounded size.

Each statistic is expressed as partial sums, computed independently per block and aggregated per model.
Large groups are distributed across many tasks, while a small group is finalized within a single task.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, inline, struct

from tablestats.operators.joins import join_summary
from tablestats.operators.regression.design import Design
from tablestats.operators.regression.model import STATE_COLUMNS, Regression, solve
from tablestats.operators.regression.solution import Solution
from tablestats.operators.tasks import PARTIAL_SUMS_SCHEMA, map_rows, sum_partials
from tablestats.session import checkpoint, materialize, get_parallelism

SALTS_PER_TASK = 8

Sums = Sequence[np.ndarray]
"""A block's partial sums for a statistic. The aggregated arrays are flattened."""


class Block:
    """Consecutive rows of one model. The first `lead` rows are lookback rows copied from before the block.

    `index` is each row's 0-based position in its group. `basis` holds the design matrix rows in coordinates that are
    orthonormal over the whole group.
    """

    def __init__(
        self, fit: Solution, block_number: int, size: int, rows: pa.RecordBatch
    ):
        self.fit = fit
        self.number = block_number
        self.size = size
        rows = rows.sort_by("_position")
        self.index = rows["_position"].to_numpy() - 1
        self.lead = int(block_number * size - self.index[0])
        self.centred = (
            fit.layout.expand(rows, fit.moments.columns)[1] - fit.moments.mean
        )
        predictors = self.centred[:, fit.columns]
        self.residuals = self.centred[:, -1] - predictors @ fit.slopes
        self.basis = np.column_stack(
            [np.full(len(predictors), fit.n**-0.5), predictors @ fit.whitener]
        )

    def own(self, values: np.ndarray, lag: int = 0) -> np.ndarray:
        """Lag `values` by `lag` rows and drop the lookback rows. Values before the start of the group are 0."""
        padded = np.concatenate([np.zeros((lag, *values.shape[1:])), values])
        return padded[self.lead : len(values)]


@dataclass(frozen=True)
class Blocks:
    """A design's rows, packed into one DataFrame row per block."""

    table: DataFrame
    size: int
    most: int
    """The number of blocks in the largest group."""

    @classmethod
    def of(cls, design: Design, look_back: int = 0) -> "Blocks":
        if look_back and not design.order_by:
            raise ValueError(
                "serial statistics need a model that was fitted with order_by"
            )
        blocks_df, block_size = design.blocks(look_back)
        return cls(
            blocks_df, block_size, -(-design.ordering.largest_group // block_size)
        )

    def checkpointed(self) -> "Blocks":
        return replace(self, table=checkpoint(self.table))

    def without_short_groups(self) -> "Blocks":
        """Filter out groups smaller than one block, for operations that only apply to large groups."""
        return replace(
            self, table=self.table.where(f"_block > 0 OR size(_rows) = {self.size}")
        )

    def map(
        self,
        regression: Regression,
        func: Callable[..., Iterable[tuple]],
        schema: str,
        *,
        using: Sequence[str] = (),
        keep: Sequence[str] | None = None,
        regular_only: bool = True,
    ) -> DataFrame:
        """Apply `func` to each `Block` of each model, passing the model's `using` columns as extra arguments.

        Output rows also include the model's `keep` columns, which default to the labels.
        """
        layout = regression.design.layout
        block_size = self.size

        def process_block(
            block_number, rows, moments, terms, covariance, *extra_args
        ) -> Iterable[tuple]:
            fit = solve(layout, moments, terms, covariance)
            return (
                func(Block(fit, block_number, block_size, rows), *extra_args)
                if fit.regular or not regular_only
                else ()
            )

        input_cols = ["_block", "_rows", *STATE_COLUMNS, *using]
        return map_rows(
            self._with_models(regression),
            process_block,
            input_cols,
            schema,
            keep or regression.labels,
        )

    def _with_models(self, regression: Regression) -> DataFrame:
        """Join each block to every model of its group, salting the join key of large groups to avoid skew.

        Spark knows the size of the materialized models, so it broadcasts them when small and avoids shuffling the blocks.
        """
        blocks_df = self.table
        join_keys = regression.design.by
        model_list = collect_list(struct(*regression.table.columns)).alias("_models")
        models_df = regression.table.groupBy(*join_keys).agg(
            model_list, F.max("n").alias("_n")
        )
        if join_keys and self.most > 1:
            num_salts = SALTS_PER_TASK * get_parallelism(blocks_df.sparkSession)
            join_keys = [*join_keys, "_salt"]
            blocks_df = blocks_df.withColumn("_salt", col("_block") % num_salts)
            max_salt = f"least((_n - 1) DIV {self.size}, {num_salts - 1})"
            models_df = models_df.withColumn(
                "_salt", expr(f"explode(sequence(0, {max_salt}))")
            )
        joined_df = join_summary(
            blocks_df, materialize(models_df) if join_keys else models_df, join_keys
        )
        return joined_df.select("_block", "_rows", inline("_models"))

    def aggregate(
        self,
        regression: Regression,
        summarize: Callable[[Block], Sums],
        finalize: Callable[[Solution, Sums], Iterable[tuple]],
        schema: str,
        *,
        keep: Sequence[str] | None = None,
        regular_only: bool = True,
    ) -> DataFrame:
        """Sum the results of `summarize` over each model's blocks and apply `finalize` to produce the output rows."""

        def compute_flat_sums(block: Block) -> Sums:
            return [np.ravel(component).astype(float) for component in summarize(block)]

        def finalize_single_block(block: Block) -> Iterable[tuple]:
            return finalize(block.fit, compute_flat_sums(block))

        def emit_partial_sums(block: Block) -> Iterable[tuple]:
            return [(block.number, compute_flat_sums(block))]

        if self.most <= 1:
            return self.map(
                regression,
                finalize_single_block,
                schema,
                keep=keep,
                regular_only=regular_only,
            )
        partials_df = self.map(
            regression,
            emit_partial_sums,
            PARTIAL_SUMS_SCHEMA,
            regular_only=regular_only,
        )
        return self.finish(regression, partials_df, finalize, schema, keep=keep)

    def finish(
        self,
        regression: Regression,
        partials_df: DataFrame,
        finalize: Callable[..., Iterable[tuple]],
        schema: str,
        *,
        using: Sequence[str] = (),
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Sum each model's `PARTIAL_SUMS_SCHEMA` rows (at most one per block); pass its solution and totals to `finalize`."""
        layout = regression.design.layout
        labels = regression.labels

        def finalize_model(
            sums, moments, terms, covariance, *extra_args
        ) -> Iterable[tuple]:
            return finalize(
                solve(layout, moments, terms, covariance), sums, *extra_args
            )

        totals_df = join_summary(
            regression.table, sum_partials(partials_df, labels, self.most), labels
        )
        return map_rows(
            totals_df,
            finalize_model,
            ["_sums", *STATE_COLUMNS, *using],
            schema,
            keep or labels,
        )
