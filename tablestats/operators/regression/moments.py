"""Mergeable sufficient statistics for a design matrix: row count, means and centred cross-products."""

import itertools
import operator
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The scatter matrix grows quadratically with the column count and takes 32 MB at this limit.
MAX_COLUMNS = 2000

MOMENTS_TYPE = "struct<n: bigint, owners: array<int>, levels: array<string>, mean: array<double>, scatter: array<double>>"

# Delimits the factor levels in an interaction term.
LEVEL_SEPARATOR = "\x1f"

ColumnId = tuple[int, str | None]
"""A design matrix column, identified by (term index, factor level). The level is None for numeric terms."""


class DesignLayout(NamedTuple):
    """Design metadata sent to executor tasks. Input rows have one field per term, followed by the response."""

    terms: tuple[str, ...]
    categories: dict[int, tuple[bool, ...]]
    """For each categorical term, whether each factor's levels sort numerically rather than by code point."""

    def _parts(self, column: ColumnId) -> list[str]:
        term, level = column
        return (
            []
            if level is None
            else level.split(LEVEL_SEPARATOR, len(self.categories[term]) - 1)
        )

    def _rank(self, column: ColumnId) -> list[tuple[float, str]]:
        numeric_flags = self.categories.get(column[0], ())
        return [
            (float(level) if is_numeric else 0, level)
            for level, is_numeric in zip(self._parts(column), numeric_flags)
        ]

    def in_order(self, columns: set[ColumnId]) -> list[ColumnId]:
        if len(columns) > MAX_COLUMNS:
            raise ValueError(
                f"the terms {self.terms} expand to more than {MAX_COLUMNS} columns"
            )
        return sorted(columns, key=lambda column: (column[0], self._rank(column)))

    def baselines(self, columns: Sequence[ColumnId]) -> set[ColumnId]:
        """Return the reference columns that models omit: those where any factor is at its lowest level.

        `columns` must already be sorted by `in_order`.
        """
        baseline_columns = set()
        for term, group in itertools.groupby(columns, key=lambda column: column[0]):
            num_factors = len(self.categories.get(term, ()))
            if num_factors == 1:
                baseline_columns.add(next(group))
            elif num_factors:
                sort_keys = {column: self._rank(column) for column in group}
                min_keys = list(map(min, zip(*sort_keys.values())))
                baseline_columns.update(
                    column
                    for column, key in sort_keys.items()
                    if any(map(operator.eq, key, min_keys))
                )
        return baseline_columns

    def name(self, column: ColumnId) -> str:
        term, level = column
        return (
            self.terms[term]
            if level is None
            else f"{self.terms[term]}={':'.join(self._parts(column))}"
        )

    def expand(
        self, batch: pa.RecordBatch, columns: Sequence[ColumnId] | None = None
    ) -> tuple[Sequence[ColumnId], np.ndarray]:
        """Convert a batch to a matrix with one-hot encoded factors, using `columns` or else all observed levels."""
        numeric_terms = [
            term for term in range(len(self.terms) + 1) if term not in self.categories
        ]
        encoded = {}
        multipliers = dict.fromkeys(self.categories, 1)
        for term in self.categories:
            field = batch.column(term)
            if pa.types.is_struct(field.type):
                field, multipliers[term] = (
                    field.field("level"),
                    field.field("value").to_numpy(),
                )
            encoded[term] = field.dictionary_encode()
        levels = {
            term: [(term, str(level)) for level in encoded[term].dictionary.to_pylist()]
            for term in encoded
        }
        if columns is None:
            columns = self.in_order(
                {(term, None) for term in numeric_terms}.union(*levels.values())
            )
        column_to_index = {column: index for index, column in enumerate(columns)}
        matrix = np.zeros((batch.num_rows, len(columns)), order="F")
        row_indices = np.arange(batch.num_rows)
        for term in numeric_terms:
            matrix[:, column_to_index[term, None]] = batch.column(term).to_numpy()
        for term, codes in encoded.items():
            column_indices = np.array(
                [column_to_index[level] for level in levels[term]]
            )
            matrix[row_indices, column_indices[codes.indices.to_numpy()]] = multipliers[
                term
            ]
        return columns, matrix


class Moments(NamedTuple):
    """Design matrix moments. The response is the last column; factors have a column per level, baseline included."""

    n: int
    columns: Sequence[ColumnId]
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, layout: DesignLayout) -> "Moments":
        columns, matrix = layout.expand(batch)
        # Subtract the first row so that constant columns have exactly zero variance.
        origin = matrix[0].copy()
        matrix -= origin
        offset = matrix.mean(axis=0)
        matrix -= offset
        return cls(len(matrix), columns, origin + offset, matrix.T @ matrix)

    def merge(self, other: "Moments", layout: DesignLayout) -> "Moments":
        """Merge using the Chan-Golub-LeVeque update. Levels missing from one side are treated as zero columns."""
        columns = layout.in_order({*self.columns, *other.columns})
        column_to_index = {column: index for index, column in enumerate(columns)}
        means = np.zeros((2, len(columns)))
        scatter = np.zeros((len(columns), len(columns)))
        for mean, moments in zip(means, (self, other)):
            indices = [column_to_index[column] for column in moments.columns]
            mean[indices] = moments.mean
            scatter[np.ix_(indices, indices)] += moments.scatter
        n, delta = self.n + other.n, means[1] - means[0]
        mean_shift = delta * (other.n / n)
        return Moments(
            n,
            columns,
            means[0] + mean_shift,
            scatter + np.outer(delta, delta) * (self.n * other.n / n),
        )

    def to_cell(self) -> dict:
        term_indices, levels = zip(*self.columns)
        return {
            "n": self.n,
            "owners": term_indices,
            "levels": levels,
            "mean": self.mean,
            "scatter": self.scatter.ravel(),
        }

    @classmethod
    def from_cell(cls, cell: dict) -> "Moments":
        columns = list(zip(cell["owners"].tolist(), cell["levels"]))
        return cls(
            cell["n"], columns, cell["mean"], cell["scatter"].reshape(len(columns), -1)
        )
