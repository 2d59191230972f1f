"""Least-squares solution for a single model, computed from moments."""

from collections.abc import Collection

import numpy as np

from tablestats.operators.regression.moments import DesignLayout, Moments

# A column is aliased (collinear) if its RSS on earlier columns is at most this fraction of its uncentred sum of squares.
ALIAS_TOLERANCE = 1e-10

# A fit is perfect if its RSS is at most this fraction of the total sum of squares.
PERFECT_FIT_TOLERANCE = 1e-12


def alias_thresholds(moments: Moments) -> np.ndarray:
    """Return, for each column, the residual sum of squares at or below which it is considered aliased."""
    return ALIAS_TOLERANCE * (
        np.diag(moments.scatter) + moments.n * np.square(moments.mean)
    )


def _cholesky(
    scatter: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the columns that are linearly independent of earlier ones, and their Cholesky factor."""
    try:
        factor = np.linalg.cholesky(scatter)
        if (np.square(np.diag(factor)) > thresholds).all():
            return np.ones(len(thresholds), dtype=bool), factor
    except np.linalg.LinAlgError:
        pass
    factor = np.zeros_like(scatter)
    for j, threshold in enumerate(thresholds):
        residual = scatter[j:, j] - factor[j:, :j] @ factor[j, :j]
        if residual[0] > threshold:
            factor[j:, j] = residual / np.sqrt(residual[0])
    independent = np.diag(factor) > 0
    return independent, factor[np.ix_(independent, independent)]


class Solution:
    """Least-squares fit of the response on an intercept and a subset of design terms. Aliased columns are dropped.

    `candidates` holds the indices of the terms' columns in the moments; `columns` holds the non-aliased ones.
    """

    def __init__(
        self,
        layout: DesignLayout,
        moments: Moments,
        terms: Collection[str],
        covariance: np.ndarray | None = None,
    ):
        self.layout = layout
        self.moments = moments
        self.terms = terms
        self._robust_covariance = covariance
        baselines = layout.baselines(moments.columns)
        candidates = [
            index
            for index, column in enumerate(moments.columns[:-1])
            if layout.terms[column[0]] in terms and column not in baselines
        ]
        self.candidates = np.array(candidates, dtype=int)
        self.independent, factor = _cholesky(
            moments.scatter[np.ix_(self.candidates, self.candidates)],
            alias_thresholds(moments)[self.candidates],
        )
        self.columns = self.candidates[self.independent]
        self.whitener = np.linalg.inv(factor).T
        effects = moments.scatter[-1, self.columns] @ self.whitener
        self.slopes = self.whitener @ effects
        self.n, self.k = moments.n, len(self.columns) + 1
        self.tss = moments.scatter[-1, -1]
        self.ess = effects @ effects
        self.rss = max(self.tss - self.ess, 0.0)

    def refit(self, terms: Collection[str]) -> "Solution":
        """Fit a model with the given terms on the same rows."""
        return Solution(self.layout, self.moments, terms)

    @property
    def singular(self) -> bool:
        return not self.independent.all()

    @property
    def perfect(self) -> bool:
        return self.n <= self.k or self.rss <= PERFECT_FIT_TOLERANCE * self.tss

    @property
    def regular(self) -> bool:
        """Whether standard errors and tests are defined."""
        return not (self.singular or self.perfect)

    @property
    def residual_df(self) -> int:
        return self.n - self.k

    @property
    def names(self) -> list[str]:
        """The coefficient names, starting with the intercept."""
        return [
            "intercept",
            *(self.layout.name(self.moments.columns[index]) for index in self.columns),
        ]

    @property
    def estimates(self) -> np.ndarray:
        mean = self.moments.mean
        return np.concatenate(
            [[mean[-1] - mean[self.columns] @ self.slopes], self.slopes]
        )

    def places(self, terms: Collection[str]) -> list[int]:
        """Return the indices of the given terms' coefficients in `estimates`."""
        column_terms = (
            self.layout.terms[self.moments.columns[index][0]] for index in self.columns
        )
        return [
            position for position, term in enumerate(column_terms, 1) if term in terms
        ]

    @property
    def to_basis(self) -> np.ndarray:
        """The matrix W that orthonormalizes the design matrix X, including the intercept, so W W' = inv(X'X)."""
        matrix = np.zeros((self.k, self.k))
        matrix[0] = [self.n**-0.5, *(-self.moments.mean[self.columns] @ self.whitener)]
        matrix[1:, 1:] = self.whitener
        return matrix

    @property
    def covariance(self) -> np.ndarray:
        """The covariance matrix of the estimates: robust if provided, otherwise the classical OLS covariance."""
        if self._robust_covariance is not None:
            return self._robust_covariance.reshape(self.k, self.k)
        transform = self.to_basis
        return transform @ transform.T * (self.rss / self.residual_df)
