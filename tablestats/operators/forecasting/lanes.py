"""Vectorized fitting of a recursive model to a batch of series.

A recursion cannot be vectorized along the time axis, so each task vectorizes across series instead. Each
independent fit occupies one position in the batch, called a lane.
"""

from collections.abc import Callable, Sequence

import numpy as np

_STEP = 1e-6

# A fit converges when the relative reduction in its sum of squared errors (SSE) falls below this tolerance, or
# when even small steps bring no improvement.
_TOLERANCE = 1e-5

# Only reached by fits that improve indefinitely, such as on a noise-free series.
MAX_ITERATIONS = 1000

# NumPy copies data to pad its loops to the buffer size, which is pure overhead with this many lanes or more.
_BUFFER_SIZE = 512

# After freeing a block of this size, the C allocator reuses memory for smaller arrays instead of mapping new pages.
_REUSED_BYTES = 30 * 2**20

ResidualFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def pad_and_stack(series: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Stack the series into a zero-padded (time, lane) matrix and return it with a mask of the observed values."""
    lengths = np.array([len(values) for values in series])
    observed = np.arange(lengths.max())[:, None] < lengths
    matrix = np.zeros(observed.shape)
    matrix.T[observed.T] = np.concatenate(series)
    return matrix, observed


def _split_into_batches(indices: np.ndarray, max_size: int) -> list[np.ndarray]:
    return (
        np.array_split(indices, -(-len(indices) // max(max_size, 1)))
        if len(indices)
        else []
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return per-lane inner products over time between every trial in `left` and every trial in `right`."""
    return np.einsum("til,tjl->ijl", left, right).transpose(2, 0, 1)


def _cross_products(
    residual_fn: ResidualFunction,
    params: np.ndarray,
    lanes: np.ndarray,
    is_free: np.ndarray,
    best_sse: np.ndarray,
    trials_at_once: int,
) -> np.ndarray:
    """Return per-lane cross products of the residuals at `params` and their finite differences for each parameter.

    Finite differences dominate the cost, so they are left at 0 for fixed parameters and for lanes that improve too
    little on `best_sse` to continue. Small batches compute all of them, since a second pass would cost more.
    """
    num_lanes, num_params = params.shape
    perturbations = _STEP * np.eye(num_params, num_params + 1, 1)[:, :, None]

    def evaluate_residuals(indices: np.ndarray, trials: Sequence[int]) -> np.ndarray:
        return residual_fn(
            np.ascontiguousarray(params[indices].T[:, None] + perturbations[:, trials]),
            lanes[indices],
        )

    if 4 * num_lanes * num_params <= trials_at_once:
        residuals = evaluate_residuals(np.arange(num_lanes), range(num_params + 1))
        residuals[:, 1:] -= residuals[:, :1].copy()
        return _inner_products(residuals, residuals)
    products = np.zeros((num_lanes, num_params + 1, num_params + 1))
    for batch in _split_into_batches(np.arange(num_lanes), trials_at_once):
        residuals = evaluate_residuals(batch, [0])
        products[batch, :1, :1] = _inner_products(residuals, residuals)
        improved_indices = np.flatnonzero(
            1 - products[batch, 0, 0] / best_sse[batch] > _TOLERANCE
        )
        for sub_batch in _split_into_batches(
            improved_indices, trials_at_once // num_params
        ):
            perturbed_trials = 1 + np.flatnonzero(is_free[batch[sub_batch]].any(axis=0))
            differences = evaluate_residuals(batch[sub_batch], perturbed_trials)
            base_residuals = residuals.take(sub_batch, axis=2)
            differences -= base_residuals
            products[np.ix_(batch[sub_batch], [0], perturbed_trials)] = _inner_products(
                base_residuals, differences
            )
            products[np.ix_(batch[sub_batch], perturbed_trials, perturbed_trials)] = (
                _inner_products(differences, differences)
            )
    return products


def minimize_squares(
    residual_fn: ResidualFunction,
    initial_params: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    iterations: int = MAX_ITERATIONS,
    trials_at_once: int = 2048,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run bounded Levenberg-Marquardt independently for each lane. The result is never worse than the initial guess.

    `initial_params`, `lower` and `upper` have shape (lane, parameter). `residual_fn(trials, lanes)` maps
    (parameter, trial, lane) values to (time, trial, lane) residuals. Each call receives at most `trials_at_once`
    trials across all lanes, which should be large enough to amortize call overhead and small enough to fit in the
    CPU cache. Returns each lane's fitted parameters, SSE (infinite on failure) and convergence flag.
    """
    num_lanes, num_params = initial_params.shape
    best_params = initial_params.copy()
    trial_params = initial_params.copy()
    active_lanes = np.arange(num_lanes)
    products = np.full((num_lanes, num_params + 1, num_params + 1), np.inf)
    damping = np.full(num_lanes, 1e-2)
    is_free = lower < upper
    identity = np.eye(num_params)
    np.empty(_REUSED_BYTES, np.uint8)
    with np.errstate(all="ignore"):
        np.setbufsize(_BUFFER_SIZE)
        for _ in range(iterations):
            trial_products = _cross_products(
                residual_fn,
                trial_params,
                active_lanes,
                is_free[active_lanes],
                products[active_lanes, 0, 0],
                trials_at_once,
            )
            improvement = 1 - trial_products[:, 0, 0] / products[active_lanes, 0, 0]
            accepted = (improvement > 0) & np.isfinite(trial_products).all(axis=(1, 2))
            best_params[active_lanes[accepted]], products[active_lanes[accepted]] = (
                trial_params[accepted],
                trial_products[accepted],
            )
            damping[active_lanes] *= np.where(accepted, 0.3, 8)
            should_continue = np.where(
                accepted,
                improvement > _TOLERANCE,
                (improvement != 0) & (damping[active_lanes] < 1e3),
            )
            active_lanes = active_lanes[
                should_continue & np.isfinite(products[active_lanes, 0, 0])
            ]
            if not len(active_lanes):
                break
            params, gradient, hessian = (
                best_params[active_lanes],
                products[active_lanes, 0, 1:],
                products[active_lanes, 1:, 1:],
            )
            is_bound_active = ((params <= lower[active_lanes]) & (gradient > 0)) | (
                (params >= upper[active_lanes]) & (gradient < 0)
            )
            scale = np.sqrt(np.diagonal(hessian, axis1=1, axis2=2))
            scale = np.where(is_bound_active | (scale == 0), 0, 1 / scale)
            damped_hessian = hessian * scale[:, :, None] * scale[:, None] + identity * (
                damping[active_lanes, None, None] + 1e-10
            )
            step = (
                np.linalg.solve(damped_hessian, (gradient * scale)[:, :, None])[:, :, 0]
                * scale
                * _STEP
            )
            trial_params = np.clip(
                params - step, lower[active_lanes], upper[active_lanes]
            )
    converged = np.isfinite(products[:, 0, 0])
    converged[active_lanes] = False
    return best_params, products[:, 0, 0], converged
