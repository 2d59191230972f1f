"""Model selection by named model comparison, stepwise search and best subsets, all scored from the same moments."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    expr,
    inline,
    min_by,
    try_divide,
    when,
)

from tablestats.operators.regression.blocks import Block, Blocks, Sums
from tablestats.operators.regression.model import Regression, model_selection_criteria
from tablestats.operators.regression.solution import (
    PERFECT_FIT_TOLERANCE,
    Solution,
    alias_thresholds,
)

# The number of subsets doubles with every term; beyond this, use the stepwise search.
MAX_SUBSET_TERMS = 16

# Above this leverage a row determines its own fitted value, so its leave-one-out prediction is undefined.
MAX_LEVERAGE = 1 - 1e-8

# Number of (row, subset) pairs per leverage batch, sized to fit in the CPU cache.
_PAIRS_PER_BATCH = 1 << 16


def compare_models(
    regression: Regression, models: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return fit statistics for the named models, with `aic_rank` and `bic_rank` within each group (1 is best)."""
    window = Window.partitionBy(*regression.labels)
    ranks = {
        f"{criterion}_rank": F.rank().over(window.orderBy(criterion))
        for criterion in ("aic", "bic")
    }
    return regression.submodels(models).statistics().withColumns(ranks)


def select_stepwise(
    regression: Regression,
    directions: Sequence[str] = ("forward", "backward"),
    criterion: str = "bic",
) -> DataFrame:
    """Run stepwise selection by `aic` or `bic`: `forward` from the intercept only, `backward` from the full model.

    Returns one row per direction and `step`, with the `term` added or removed (null at step 0), `k`, the
    criterion and the resulting `terms`. A categorical term is added or removed as a whole. No rows are
    returned if the full model is a perfect fit.
    """
    if criterion not in ("aic", "bic") or not set(directions) <= {
        "forward",
        "backward",
    }:
        raise ValueError(f"cannot search {directions} by {criterion}")

    def run_search(full_fit: Solution) -> Iterable[tuple]:
        if full_fit.perfect:
            return
        penalty = np.log(full_fit.n) if criterion == "bic" else 2
        # Treat scores within this tolerance as ties: they differ only by rounding, e.g. when a term is aliased.
        tolerance = 1e-12 * full_fit.n

        def score(fit: Solution) -> float:
            return fit.n * np.log(fit.rss / fit.tss) + penalty * fit.k

        for direction in directions:
            current_fit = full_fit.refit(
                [] if direction == "forward" else full_fit.terms
            )
            selected_term, remaining_terms = None, sorted(full_fit.terms)
            for step in range(len(full_fit.terms) + 1):
                yield direction, step, selected_term, current_fit.k, current_fit.rss, [
                    t for t in full_fit.terms if t in current_fit.terms
                ]
                candidates = {
                    term: full_fit.refit(set(current_fit.terms) ^ {term})
                    for term in remaining_terms
                }
                best_score = min(map(score, candidates.values()), default=np.inf)
                if best_score >= score(current_fit) - tolerance:
                    break
                selected_term = next(
                    term
                    for term in remaining_terms
                    if score(candidates[term]) <= best_score + tolerance
                )
                remaining_terms.remove(selected_term)
                current_fit = candidates[selected_term]

    schema = "direction string, step int, term string, k int, rss double, terms array<string>"
    return regression.tabulate(run_search, schema, regular_only=False).withColumn(
        criterion, model_selection_criteria()[criterion]
    )


class _Subsets(NamedTuple):
    """Fits for all term subsets. Each added term doubles the arrays: subsets without it, then subsets with it."""

    members: np.ndarray
    """A bitmask per subset, with one bit per design term."""
    k: np.ndarray
    full_rank: np.ndarray
    rss: np.ndarray
    additions: list[tuple[np.ndarray, np.ndarray]]
    """Per added term, for each of its columns and each earlier subset: the linear combination of centred columns
    that is orthonormal to the subset, and the response's coefficient on it."""

    @classmethod
    def of(cls, fit: Solution) -> "_Subsets":
        """Fit all subsets by Gram-Schmidt on the moments, reusing work across subsets with a common prefix."""
        moments = fit.moments
        thresholds = alias_thresholds(fit.moments)
        columns_by_term = {
            term: [
                index for index in fit.candidates if moments.columns[index][0] == term
            ]
            for term, name in enumerate(fit.layout.terms)
            if name in fit.terms
        }
        # Process the terms with the most columns first, while there are still few subsets.
        term_order = sorted(
            columns_by_term, key=lambda term: -len(columns_by_term[term])
        )
        column_order = [
            *(index for term in term_order for index in columns_by_term[term]),
            -1,
        ]
        scatter = moments.scatter[np.ix_(column_order, column_order)][None]
        residual_basis = np.eye(len(thresholds))[column_order][None]
        members = np.zeros(1, dtype=np.int64)
        k = np.ones(1, dtype=np.int32)
        full_rank = np.ones(1, dtype=bool)
        additions = []
        for term in term_order:
            num_columns = len(columns_by_term[term])
            without_term = (
                scatter[:, num_columns:, num_columns:],
                residual_basis[:, num_columns:],
            )
            directions = np.empty((num_columns, len(k), len(thresholds)))
            effects = np.empty((num_columns, len(k)))
            rank = k
            for direction, effect, index in zip(
                directions, effects, columns_by_term[term]
            ):
                independent = scatter[:, 0, 0] > thresholds[index]
                scale = np.where(independent, scatter[:, 0, 0], np.inf)[:, None] ** -0.5
                direction[:], loadings = (
                    residual_basis[:, 0] * scale,
                    scatter[:, 0, 1:] * scale,
                )
                scatter = scatter[:, 1:, 1:] - loadings[:, :, None] * loadings[:, None]
                residual_basis = (
                    residual_basis[:, 1:] - loadings[:, :, None] * direction[:, None]
                )
                effect[:], rank = loadings[:, -1], rank + independent
            additions.append((directions, effects))
            scatter = np.concatenate([without_term[0], scatter])
            residual_basis = np.concatenate([without_term[1], residual_basis])
            full_rank = np.concatenate(
                [full_rank, full_rank & (rank - k == num_columns) & (num_columns > 0)]
            )
            members = np.concatenate([members, members | 1 << term])
            k = np.concatenate([k, rank])
        return cls(members, k, full_rank, scatter[:, 0, 0], additions)


def _compute_press_sums(block: Block) -> Sums:
    """Return, per subset, the block's leave-one-out squared error (PRESS) and whether a row exceeds `MAX_LEVERAGE`."""
    subsets = _Subsets.of(block.fit)
    press, high_leverage = np.zeros((2, len(subsets.k)))
    batch_size = max(16, _PAIRS_PER_BATCH // len(press))
    buffers = np.empty((2, len(press), batch_size))
    for start in range(0, len(block.centred), batch_size):
        batch = np.ascontiguousarray(block.centred[start : start + batch_size].T)
        one_minus_leverage, residuals = buffers[:, :, : batch.shape[1]]
        one_minus_leverage[0], residuals[0] = 1 - 1 / block.fit.n, batch[-1]
        for directions, effects in subsets.additions:
            count = directions.shape[1]
            projections = directions @ batch
            np.subtract(
                one_minus_leverage[:count],
                np.einsum("csr,csr->sr", projections, projections),
                out=one_minus_leverage[count : 2 * count],
            )
            np.subtract(
                residuals[:count],
                np.einsum("cs,csr->sr", effects, projections),
                out=residuals[count : 2 * count],
            )
        # The last subset is the full model, so its leverages are an upper bound for all other subsets.
        if one_minus_leverage[-1].min() < 1 - MAX_LEVERAGE:
            high_leverage += one_minus_leverage.min(axis=1) < 1 - MAX_LEVERAGE
            np.maximum(one_minus_leverage, 1 - MAX_LEVERAGE, out=one_minus_leverage)
        residuals /= one_minus_leverage
        press += np.einsum("sr,sr->s", residuals, residuals)
    return press, high_leverage


def _score_subsets(fit: Solution, sums: Sums | None = None) -> Iterable[tuple]:
    subsets = _Subsets.of(fit)
    rss = np.where(
        (subsets.rss > PERFECT_FIT_TOLERANCE * fit.tss) & (subsets.k < fit.n),
        subsets.rss,
        0,
    )
    press = (
        np.full(len(rss), np.nan)
        if sums is None
        else np.where(sums[1] > 0, np.nan, sums[0])
    )
    yield fit.tss, subsets.members, subsets.k, subsets.full_rank, rss, press


def evaluate_all_subsets(regression: Regression, predictive: bool = False) -> DataFrame:
    """Return one row per group and non-empty subset, with its `members` bitmask, rank `k`, `rss` and criteria.

    `full_rank` is false if the subset has an aliased column or a single-level factor. A perfect fit has
    `rss` 0 and null AIC and BIC. `predictive` rescans the data to compute the leave-one-out `predicted_r_squared`.
    """
    term_names = regression.design.layout.terms
    if len(term_names) > MAX_SUBSET_TERMS:
        raise ValueError(
            f"{len(term_names)} terms have too many subsets; at most {MAX_SUBSET_TERMS} can be searched"
        )
    schema = """tss double, members array<bigint>, k array<int>, full_rank array<boolean>, rss array<double>,
        press array<double>"""
    if predictive:
        blocks = Blocks.of(regression.design)
        score_arrays_df = blocks.aggregate(
            regression, _compute_press_sums, _score_subsets, schema, regular_only=False
        )
    else:
        score_arrays_df = regression.tabulate(
            _score_subsets, schema, regular_only=False
        )
    subsets = inline(arrays_zip("members", "k", "full_rank", "rss", "press"))
    criteria = model_selection_criteria()
    if predictive:
        criteria["predicted_r_squared"] = 1 - try_divide("press", "tss")
    return (
        score_arrays_df.select(*regression.labels, "tss", subsets)
        .where("members > 0")
        .withColumns(criteria)
        .drop("press")
    )


def decode_subset_terms(regression: Regression) -> list[Column]:
    """Return one column per design term: the term name if its bit is set in `members`, otherwise null."""
    term_names = regression.design.layout.terms
    return [
        when(expr(f"bit_get(members, {bit}) = 1"), name)
        for bit, name in enumerate(term_names)
    ]


def best_subsets(
    regression: Regression, scores_df: DataFrame, criteria: Sequence[str]
) -> DataFrame:
    """Select each group's best full-rank subset and its `terms` per `criterion` from `evaluate_all_subsets` output.

    Perfect fits rank first, with ties broken by the fewest coefficients.
    """
    losses = {
        name: f"IF(rss = 0, -1e300 / k, {'-' if name.endswith('r_squared') else ''}{name})"
        for name in criteria
    }
    stack_args = ", ".join(f"'{name}', {loss}" for name, loss in losses.items())
    best_df = (
        scores_df.where("full_rank AND k < n AND tss > 0")
        .selectExpr("*", f"stack({len(losses)}, {stack_args}) AS (criterion, _loss)")
        .where("_loss IS NOT NULL")
        .groupBy(*regression.labels, "criterion")
        .agg(
            *(min_by(name, "_loss").alias(name) for name in ["members", "k", *criteria])
        )
    )
    return best_df.withColumn(
        "terms", array_compact(array(*decode_subset_terms(regression)))
    ).drop("members")
