"""Heteroscedasticity and autocorrelation consistent (HAC) covariance estimators.

Each estimator sums cross-products of the row scores, weighted by lag. Time gaps are ignored, and every lag
with a nonzero kernel weight is included without truncation.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tablestats.operators.joins import join_summary
from tablestats.operators.regression.blocks import Block, Blocks, Sums
from tablestats.operators.regression.long_lags import (
    compute_kernel_products,
    find_peak_lag,
)
from tablestats.operators.regression.model import Regression
from tablestats.operators.regression.solution import ALIAS_TOLERANCE, Solution

_TUNING_SCHEMA = "_bandwidth double, _degenerate boolean, _filter array<double>"
_ESTIMATE_SCHEMA = (
    "method string, bandwidth double, degenerate boolean, _robust array<double>"
)


class KernelTuning(NamedTuple):
    bandwidth: float
    """The kernel bandwidth, or the maximum lag for a kernel with finite support."""
    degenerate: bool = False
    """Whether prewhitening required a pseudoinverse because the scores were linearly dependent."""
    filter: np.ndarray | None = None
    """The flattened VAR(1) coefficient matrix of the scores, or None without prewhitening."""


def _newey_west_lag(factor: int, n: int) -> int:
    """Return the Newey-West (1994) lag count for n rows."""
    return int(factor * (n / 100) ** (2 / 9) + 1e-9)


def _scores(block: Block, tuning: KernelTuning) -> np.ndarray:
    """Return design rows times residuals. Prewhitening subtracts the VAR(1) prediction and zeroes the first row."""
    if tuning.filter is None:
        return block.basis * block.residuals[:, None]
    return _stack_lagged_scores(block) @ _whitening_matrix(tuning.filter, block.fit.k)


def _stack_lagged_scores(block: Block, prewhite: bool = True) -> np.ndarray:
    """Concatenate each row's scores with its lag-1 scores. The first row has no predecessor and is all zeros.

    Without prewhitening the lagged scores are unused and set to zero, so the first row keeps its scores.
    """
    scores = block.basis * block.residuals[:, None]
    if not prewhite:
        return np.hstack([scores, np.zeros_like(scores)])
    return np.vstack([np.zeros(2 * block.fit.k), np.hstack([scores[1:], scores[:-1]])])


def _whitening_matrix(flat_filter: np.ndarray, k: int) -> np.ndarray:
    return np.vstack([np.eye(k), -flat_filter.reshape(k, k)])


def _fit_prewhitening_filter(
    fit: Solution, pair_products: np.ndarray, prewhite: bool
) -> tuple[KernelTuning, np.ndarray]:
    """Return the VAR(1) filter and the map from `_stack_lagged_scores` to its residuals for the original slopes."""
    k = fit.k
    to_slopes = np.linalg.inv(fit.to_basis)[:, 1:]
    if not prewhite:
        return KernelTuning(np.nan), np.eye(2 * k, k) @ to_slopes
    products = pair_products.reshape(2 * k, 2 * k)
    ar_matrix, _, rank, _ = np.linalg.lstsq(
        products[k:, k:], products[k:, :k], rcond=ALIAS_TOLERANCE
    )
    degenerate = (
        rank < k
        or np.linalg.matrix_rank(np.eye(k) - ar_matrix, tol=ALIAS_TOLERANCE) < k
    )
    return (
        KernelTuning(np.nan, bool(degenerate), ar_matrix.ravel()),
        _whitening_matrix(ar_matrix, k) @ to_slopes,
    )


def _bartlett_weights(lags: np.ndarray, last_lag: float) -> np.ndarray:
    return np.maximum(0, 1 - lags / (last_lag + 1))


def _padded_fft_size(length: int) -> int:
    """Return a power-of-two FFT size large enough to avoid circular convolution wraparound."""
    return 1 << (2 * length - 1).bit_length()


@dataclass(frozen=True)
class FixedLag:
    """Newey-West (1987) estimator with Bartlett weights up to `lag`, by default floor(4(n/100)^(2/9))."""

    lag: int | None = None
    name = "fixed_lag"
    weights = staticmethod(_bartlett_weights)

    def look_back(self, n: int) -> int:
        return _newey_west_lag(4, n) if self.lag is None else self.lag


@dataclass(frozen=True)
class NeweyWest:
    """Bartlett kernel estimator. `lag` defaults to Newey-West (1994) automatic selection; `name` labels the results."""

    lag: int | None = None
    prewhite: bool = True
    name: str = "newey_west"
    weights = staticmethod(_bartlett_weights)

    def look_back(self, n: int) -> int:
        return _newey_west_lag(3 if self.prewhite else 4, n) + 1

    def summarize(self, block: Block) -> Sums:
        score_pairs = _stack_lagged_scores(block, self.prewhite)
        return [
            block.own(score_pairs).T @ block.own(score_pairs, lag)
            for lag in range(self.look_back(block.fit.n))
        ]

    def tune(self, fit: Solution, sums: Sums) -> KernelTuning:
        tuning, to_slopes = _fit_prewhitening_filter(fit, sums[0], self.prewhite)
        projection = to_slopes.sum(axis=1)
        autocovariances = np.array(
            [
                np.outer(projection, projection).ravel() @ np.ravel(products)
                for products in sums
            ]
        )
        long_run_variance = 2 * autocovariances.sum() - autocovariances[0]
        ratio = (
            2 * (np.arange(len(sums)) @ autocovariances) / long_run_variance
            if long_run_variance
            else 0.0
        )
        auto_bandwidth = np.floor(1.1447 * (fit.n * ratio**2) ** (1 / 3))
        return tuning._replace(
            bandwidth=auto_bandwidth if self.lag is None else float(self.lag)
        )


@dataclass(frozen=True)
class Andrews:
    """Andrews (1991) quadratic-spectral kernel estimator. `bandwidth` defaults to the AR(1) plug-in estimate.

    This is the only estimator that applies the small-sample correction n / (n - k).
    """

    bandwidth: float | None = None
    prewhite: bool = True
    name: str = "andrews"

    @staticmethod
    def weights(lags: np.ndarray, bandwidth: float) -> np.ndarray:
        z = 6 * np.pi * lags / (5 * max(bandwidth, 1e-12))
        safe_z = np.maximum(z, 0.01)
        return np.where(
            z < 0.01,
            1 - z**2 / 10 + z**4 / 280,
            3 * (np.sin(safe_z) / safe_z - np.cos(safe_z)) / safe_z**2,
        )

    def look_back(self, n: int) -> int:
        return 2

    def summarize(self, block: Block) -> Sums:
        score_pairs = _stack_lagged_scores(block, self.prewhite)
        block_pairs = block.own(score_pairs)
        row_indices = block.own(block.index)
        augmented = np.column_stack(
            [np.ones(len(block_pairs)), block_pairs, block.own(score_pairs, 1)]
        )[row_indices >= 1 + self.prewhite]
        return block_pairs.T @ block_pairs, augmented.T @ augmented

    def tune(self, fit: Solution, sums: Sums) -> KernelTuning:
        tuning, to_slopes = _fit_prewhitening_filter(fit, sums[0], self.prewhite)
        gram = np.reshape(sums[1], (4 * fit.k + 1, -1))
        scatter = gram[1:, 1:] - np.outer(gram[0, 1:], gram[0, 1:]) / max(gram[0, 0], 1)
        current = np.vstack([to_slopes, 0 * to_slopes])
        lagged = np.vstack([0 * to_slopes, to_slopes])
        yy, xy, xx = (
            np.sum(a * (scatter @ b), axis=0)
            for a, b in ((current, current), (current, lagged), (lagged, lagged))
        )
        with np.errstate(all="ignore"):
            rho = np.nan_to_num(xy / xx)
            spectral_weights = np.square(yy - rho * xy) / (1 - rho) ** 4
            alpha2 = np.nan_to_num(
                np.sum(4 * rho**2 * spectral_weights / (1 - rho) ** 4)
                / spectral_weights.sum()
            )
        auto_bandwidth = 1.3221 * ((fit.n - self.prewhite) * alpha2) ** 0.2
        return tuning._replace(
            bandwidth=(
                auto_bandwidth if self.bandwidth is None else float(self.bandwidth)
            )
        )


class LumleyHeagerty:
    """Lumley-Heagerty (1999) estimator with uniform weights up to the last significant residual autocorrelation.

    The cutoff is the last lag at which a non-increasing isotonic fit to the autocorrelations exceeds 2/sqrt(n).
    Equivalently, it maximizes the cumulative sum of (autocorrelation - 2/sqrt(n)), so no fit is needed.
    """

    name = "lumley_heagerty"

    @staticmethod
    def weights(lags: np.ndarray, last_lag: float) -> np.ndarray:
        return (lags <= last_lag).astype(float)

    @staticmethod
    def gain(lags: np.ndarray, autocorrelations: np.ndarray, n: int) -> np.ndarray:
        return np.where(
            lags == 0, 0, np.where(lags <= n - 2, autocorrelations, 0) - 2 / np.sqrt(n)
        )

    def look_back(self, n: int) -> int:
        return 0

    def summarize(self, full_series: Block) -> Sums:
        n = full_series.fit.n
        products = np.fft.irfft(
            np.square(np.abs(np.fft.rfft(full_series.residuals, _padded_fft_size(n))))
        )[:n]
        return [np.cumsum(self.gain(np.arange(n), products / full_series.fit.rss, n))]

    def tune(self, fit: Solution, sums: Sums) -> KernelTuning:
        return KernelTuning(float(np.argmax(sums[0])))


Estimator = FixedLag | NeweyWest | Andrews | LumleyHeagerty
AUTOMATIC_ESTIMATORS = (NeweyWest(), Andrews(), LumleyHeagerty())


def _one_sided_weights(
    estimator: Estimator, lags: np.ndarray, tuning: KernelTuning
) -> np.ndarray:
    """Return weights for non-negative lags. Lag 0 is halved because the sum is later added to its transpose."""
    return np.where(lags == 0, 0.5, estimator.weights(lags, tuning.bandwidth))


def _block_score_products(
    estimator: Estimator, block: Block, tuning: KernelTuning
) -> np.ndarray:
    """Sum the weighted cross-products of the block's scores with their lags, including lags in the look-back rows."""
    scores = _scores(block, tuning)
    fft_size = _padded_fft_size(len(scores))
    kernel_fft = np.fft.rfft(
        _one_sided_weights(estimator, np.arange(len(scores)), tuning), fft_size
    )
    filtered = np.fft.irfft(
        np.fft.rfft(scores, fft_size, axis=0) * kernel_fft[:, None], axis=0
    )[: len(scores)]
    return block.own(scores).T @ block.own(filtered)


def _estimate_covariance(
    estimator: Estimator, fit: Solution, products: np.ndarray, tuning: KernelTuning
) -> tuple:
    products = products.reshape(fit.k, fit.k)
    transform = fit.to_basis
    if tuning.filter is not None:
        transform = (
            transform
            @ np.linalg.pinv(np.eye(fit.k) - tuning.filter.reshape(fit.k, fit.k)).T
        )
    correction = fit.n / fit.residual_df if isinstance(estimator, Andrews) else 1
    covariance = transform @ (products + products.T) @ transform.T * correction
    return (
        estimator.name,
        float(tuning.bandwidth),
        tuning.degenerate,
        covariance.ravel(),
    )


def _estimate_single_block(
    blocks: Blocks, regression: Regression, estimators: Sequence[Estimator]
) -> DataFrame:
    """Tune the kernel and estimate the covariance within one task for each single-block series."""

    def estimate(block: Block) -> Iterable[tuple]:
        for estimator in estimators:
            tuning = estimator.tune(block.fit, estimator.summarize(block))
            yield _estimate_covariance(
                estimator,
                block.fit,
                _block_score_products(estimator, block, tuning),
                tuning,
            )

    return blocks.map(
        regression, estimate, _ESTIMATE_SCHEMA, keep=regression.table.columns
    )


def _estimate_fixed_lag(
    blocks: Blocks, regression: Regression, estimator: FixedLag
) -> DataFrame:
    """Estimate the covariance in one pass for any series length, since each block's look-back covers the lag."""
    return blocks.aggregate(
        regression,
        lambda block: [
            _block_score_products(
                estimator, block, KernelTuning(estimator.look_back(block.fit.n))
            )
        ],
        lambda fit, sums: [
            _estimate_covariance(
                estimator, fit, sums[0], KernelTuning(estimator.look_back(fit.n))
            )
        ],
        _ESTIMATE_SCHEMA,
        keep=regression.table.columns,
    )


def _estimate_multi_block(
    blocks: Blocks, regression: Regression, estimator: Estimator
) -> DataFrame:
    """Estimate the covariance for multi-block series in two passes: tune the kernel, then sum over all lags."""
    model_columns = regression.table.columns
    tuning_columns = [f"_{name}" for name in KernelTuning._fields]
    if isinstance(estimator, LumleyHeagerty):
        tuning_df = join_summary(
            regression.table,
            find_peak_lag(blocks, regression, estimator.gain),
            regression.labels,
        )
        tuning_df = tuning_df.selectExpr(
            *model_columns, "double(_lag)", "false", "CAST(NULL AS array<double>)"
        )
    else:
        tuning_df = blocks.aggregate(
            regression,
            estimator.summarize,
            lambda fit, sums: [estimator.tune(fit, sums)],
            _TUNING_SCHEMA,
            keep=model_columns,
        )
    tuned_models = replace(
        regression, table=tuning_df.toDF(*model_columns, *tuning_columns)
    ).checkpointed()
    partial_sums_df = compute_kernel_products(
        blocks,
        tuned_models,
        scores=lambda block, *tuning: _scores(block, KernelTuning(*tuning)),
        weights=lambda lags, *tuning: _one_sided_weights(
            estimator, lags, KernelTuning(*tuning)
        ),
        using=tuning_columns,
    )
    return blocks.finish(
        tuned_models,
        partial_sums_df,
        lambda fit, sums, *tuning: [
            _estimate_covariance(estimator, fit, sums[0], KernelTuning(*tuning))
        ],
        _ESTIMATE_SCHEMA,
        using=tuning_columns,
        keep=model_columns,
    )


def with_robust_covariance(
    regression: Regression, *estimators: Estimator
) -> Regression:
    """Return a copy of each model per estimator, using that estimator's covariance for coefficient and Wald tests.

    Adds the labels `method`, `bandwidth` and `degenerate`; see `KernelTuning`. Singular designs and perfect
    fits are excluded.
    """
    design = regression.design
    look_back = max(
        1,
        *(
            estimator.look_back(design.ordering.largest_group)
            for estimator in estimators
        ),
    )
    blocks = Blocks.of(design, look_back)
    fixed_estimators = [
        estimator for estimator in estimators if isinstance(estimator, FixedLag)
    ]
    auto_estimators = [
        estimator for estimator in estimators if estimator not in fixed_estimators
    ]
    estimate_dfs = []
    if auto_estimators and blocks.most > 1:
        blocks = blocks.checkpointed()
        multi_block_models = regression.where(f"n > {blocks.size}")
        estimate_dfs += [
            _estimate_multi_block(
                blocks.without_short_groups(), multi_block_models, estimator
            )
            for estimator in auto_estimators
        ]
    if auto_estimators:
        estimate_dfs.append(
            _estimate_single_block(
                blocks, regression.where(f"n <= {blocks.size}"), auto_estimators
            )
        )
    estimate_dfs += [
        _estimate_fixed_lag(blocks, regression, estimator)
        for estimator in fixed_estimators
    ]
    models_df = (
        reduce(DataFrame.unionByName, estimate_dfs)
        .drop("_covariance")
        .withColumnRenamed("_robust", "_covariance")
    )
    return replace(regression, table=models_df)
