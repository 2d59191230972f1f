"""AdaBoost.M1 with decision trees, and hyperparameter tuning by cross-validation.

Each ensemble is trained in its own task, on a random sample of at most `max_rows` labelled rows. Scoring and
validation use all rows: models compile to native expressions, and held-out rows are aggregated into score histograms.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    create_map,
    expr,
    forall,
    isnan,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tablestats.functions import as_column, quoted
from tablestats.operators.learning.trees import Tree, TreeLimits, fit_boosted_trees
from tablestats.operators.reshape import expand_grid

MAX_FITTED_ROWS = 200_000

# Validation quantizes scores into bins of width 1 / SCORE_LEVELS. Scores in the same bin count as ties.
SCORE_LEVELS = 4096

_TREE_SCHEMA = "features array<long>, thresholds array<double>, leaves array<boolean>, error double, weight double"
_METRICS = ["roc_area", "sensitivity", "specificity"]
_SAVED_MODEL_SCHEMA = """round int, error double, weight double, features array<string>, thresholds array<double>,
    leaves array<boolean>"""


def _sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced binary tree, to keep the expression shallow even for large ensembles."""
    mid = len(terms) // 2
    return f"({_sum_sql(terms[:mid])} + {_sum_sql(terms[mid:])})" if mid else terms[0]


@dataclass(frozen=True)
class BoostedTrees:
    """A trained ensemble, with split thresholds in the original feature units."""

    features: Sequence[str]
    trees: Sequence[Tree]

    def _vote_sql(self, tree: Tree, node: int = 0) -> str:
        if node >= len(tree.features):
            return (
                f"{tree.weight!r}D" if tree.leaves[node - len(tree.features)] else "0D"
            )
        left, right = (self._vote_sql(tree, 2 * node + offset) for offset in (1, 2))
        if left == right or np.isinf(tree.thresholds[node]):
            return left
        return f"IF({quoted(self.features[tree.features[node]])} >= {tree.thresholds[node]}D, {right}, {left})"

    def score(self) -> Column:
        """Return the weighted fraction of positive votes; null if a feature is missing, 0.5 if there are no trees."""
        if not self.trees:
            return lit(0.5)
        votes = _sum_sql([self._vote_sql(tree) for tree in self.trees])
        total_weight = _sum_sql([f"{tree.weight!r}D" for tree in self.trees])
        # The lambda also excludes the trees from whole-stage codegen, which would generate one method too large for the
        # JVM to optimize. Spark compiles them into many small methods instead.
        values = array(*(as_column(name).cast("double") for name in self.features))
        return when(
            forall(values, lambda x: x.isNotNull() & ~isnan(x)),
            expr(f"{votes} / {total_weight}"),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to one row per boosting round with its error, weight and tree. The inverse of `from_table`."""
        schema = StructType.fromDDL(_SAVED_MODEL_SCHEMA)
        rows = [
            (
                index,
                tree.error,
                tree.weight,
                [self.features[i] for i in tree.features],
                tree.thresholds,
                tree.leaves,
            )
            for index, tree in enumerate(self.trees, 1)
        ]
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        )
        return spark.createDataFrame(table, schema).coalesce(1)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "BoostedTrees":
        rows = sorted(model_df.collect(), key=lambda row: row["round"])
        feature_names = sorted({name for row in rows for name in row.features})
        trees = [
            Tree(
                np.searchsorted(feature_names, features),
                np.array(thresholds),
                np.array(leaves),
                error,
                weight,
            )
            for _, error, weight, features, thresholds, leaves in rows
        ]
        return cls(feature_names, trees)


def _to_features_and_labels(
    batch: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert Arrow data to a feature matrix of shape (features, rows) and a label vector."""
    values = [
        batch[name].to_numpy()
        for name in batch.schema.names
        if name.startswith("feature_")
    ]
    return np.array(values), batch["positive"].to_numpy(zero_copy_only=False)


def _update_score_counts(
    counts: np.ndarray, trees: Sequence[Tree], features: np.ndarray, labels: np.ndarray
) -> None:
    """Update `counts` in place by round, score bin and label. Rounds after an early stop reuse the last model."""
    votes, total_weight = np.zeros(len(labels)), 0.0
    for i, round_counts in enumerate(counts):
        if i < len(trees):
            votes += trees[i].weight * trees[i].votes(features)
            total_weight += trees[i].weight
        score_bins = np.ceil(
            SCORE_LEVELS * (votes / total_weight if total_weight else votes + 0.5)
        ).astype(int)
        np.add.at(round_counts.reshape(-1), 2 * score_bins + labels, np.int32(1))


def _compute_metrics(counts: np.ndarray) -> list[np.ndarray]:
    """Compute `_METRICS` for each round, using the same definitions as `binary_metrics`."""
    with np.errstate(invalid="ignore"):
        neg, pos = (counts / counts.sum(axis=1, keepdims=True)).transpose(2, 0, 1)
    above_threshold = np.arange(SCORE_LEVELS + 1) > SCORE_LEVELS / 2
    return [
        (pos * (neg.cumsum(axis=1) - neg / 2)).sum(axis=1),
        pos @ above_threshold,
        neg @ ~above_threshold,
    ]


class CrossValidation(NamedTuple):
    scores: DataFrame
    """Mean held-out `roc_area`, `sensitivity` and `specificity` per `max_depth` and number of `rounds`."""
    models: dict[int, BoostedTrees]
    """For each depth, the ensemble trained on all folds."""

    def refit(self, depth: int, rounds: int) -> BoostedTrees:
        return BoostedTrees(
            self.models[depth].features, self.models[depth].trees[:rounds]
        )


class TrainingSet:
    """Labelled rows with no missing features. `fold` names a column of 1-based cross-validation fold numbers.

    Models are trained on at most `max_rows` rows, sampled by a hash of `row_id` with an equal quota per fold.
    """

    def __init__(
        self,
        df: DataFrame,
        label: Column,
        features: Sequence[str],
        row_id: str,
        fold: str | None = None,
        max_rows: int = MAX_FITTED_ROWS,
        limits: TreeLimits = TreeLimits(),
    ):
        self.features = list(features)
        self.max_rows = max_rows
        self.limits = limits
        # Avoid `dropna`: it builds one predicate over all columns, whose optimization cost doubles with each feature.
        not_missing = [
            f"feature_{i} IS NOT NULL AND NOT isnan(feature_{i})"
            for i in range(len(features))
        ]
        self.rows = df.select(
            *(
                as_column(name).cast("double").alias(f"feature_{i}")
                for i, name in enumerate(features)
            ),
            label.alias("positive"),
            (col(fold) if fold else lit(1)).cast("int").alias("fold"),
            (pmod(xxhash64(lit("fit"), row_id), 2**53) / 2**53).alias("draw"),
        ).where(
            " AND ".join([*not_missing, "positive IS NOT NULL", "fold IS NOT NULL"])
        )
        self.fold_sizes = dict(sorted(self.rows.groupBy("fold").count().collect()))

    def sample(self) -> DataFrame:
        """Return the rows with the lowest `draw` in each fold.

        `draw` is uniformly distributed, so rows can be prefiltered to a small candidate set before sorting.
        """
        quota = self.max_rows // len(self.fold_sizes)
        fold_size = create_map(
            *(lit(x) for entry in self.fold_sizes.items() for x in entry)
        )[col("fold")]
        row_number = F.row_number().over(
            Window.partitionBy("fold").orderBy("draw", *self.rows.columns)
        )
        candidates = self.rows.where(col("draw") * fold_size < 2 * quota + 100)
        return (
            candidates.withColumn("place", row_number)
            .where(col("place") <= quota)
            .drop("place", "draw")
        )

    def _train(
        self, configs: Sequence[tuple[int, int]], rounds: int
    ) -> list[list[Tree]]:
        """Train one ensemble per (depth, held-out fold) pair, where fold 0 means no holdout.

        Held-out rows are filtered out before they reach the model's training task.
        """
        limits = self.limits
        schema = StructType.fromDDL(f"model int, round int, {_TREE_SCHEMA}")
        arrow_schema = to_arrow_schema(schema)

        def train_ensemble(table: pa.Table) -> pa.Table:
            model_id = table["model"][0].as_py()
            trees = fit_boosted_trees(
                *_to_features_and_labels(table), configs[model_id][0], rounds, limits
            )
            records = [
                {"model": model_id, "round": i, **tree._asdict()}
                for i, tree in enumerate(trees)
            ]
            return pa.Table.from_pylist(records, arrow_schema)

        ensembles = [[] for _ in configs]
        if self.fold_sizes:
            replicated = expand_grid(self.sample(), model=range(len(configs)))
            train_df = replicated.where(
                col("fold") != lit([fold for _, fold in configs])[col("model")]
            )
            fits = (
                train_df.repartitionById(len(configs), "model")
                .groupBy("model")
                .applyInArrow(train_ensemble, schema)
            )
            for model_id, _, *arrays, error, weight in sorted(fits.collect()):
                ensembles[model_id].append(Tree(*map(np.array, arrays), error, weight))
        return ensembles

    def fit(self, depth: int, rounds: int) -> BoostedTrees:
        """Train up to `rounds` trees of at most `depth` levels."""
        return BoostedTrees(self.features, *self._train([(depth, 0)], rounds))

    def cross_validate(self, depths: Sequence[int], rounds: int) -> CrossValidation:
        """Evaluate every depth and round count on all held-out rows, and also train the final models on all folds.

        One ensemble per depth and fold is enough, since its first k trees are the model for k rounds.
        """
        configs = [
            (depth, fold)
            for depth in sorted(depths, reverse=True)
            for fold in [0, *self.fold_sizes]
        ]
        ensembles = self._train(configs, rounds)
        # Round away floating-point differences due to summation order, so equivalent settings tie on every run.
        means = (F.round(avg(name), 12).alias(name) for name in _METRICS)
        return CrossValidation(
            self._held_out_metrics(configs, ensembles, rounds)
            .groupBy("max_depth", "rounds")
            .agg(*means),
            {
                depth: BoostedTrees(self.features, trees)
                for (depth, fold), trees in zip(configs, ensembles)
                if not fold
            },
        )

    def _held_out_metrics(
        self, configs: list[tuple[int, int]], ensembles: list[list[Tree]], rounds: int
    ) -> DataFrame:
        """Compute per-fold metrics. Tasks emit only score histograms, whose size is bounded regardless of row count."""
        shape = (rounds, SCORE_LEVELS + 1, 2)

        def count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            histograms = {
                model_id: np.zeros(shape, np.int32)
                for model_id, (_, fold) in enumerate(configs)
                if fold
            }
            for batch in batches:
                for model_id, counts in histograms.items():
                    held_out = batch.filter(
                        batch["fold"].to_numpy() == configs[model_id][1]
                    )
                    _update_score_counts(
                        counts, ensembles[model_id], *_to_features_and_labels(held_out)
                    )
            for model_id, counts in histograms.items():
                indices = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "model": [model_id],
                        "slots": [indices],
                        "counts": [counts.take(indices)],
                    }
                )

        def evaluate_fold(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(shape)
            for batch in batches:
                np.add.at(
                    counts.reshape(-1),
                    *(batch[name].flatten().to_numpy() for name in ("slots", "counts")),
                )
            metrics = (
                pa.array(values, from_pandas=True)
                for values in _compute_metrics(counts)
            )
            params = {
                "max_depth": [configs[key[0].as_py()][0]] * rounds,
                "rounds": range(1, rounds + 1),
            }
            yield pa.record_batch(params | dict(zip(_METRICS, metrics)))

        partial_counts = self.rows.mapInArrow(
            count_scores, "model bigint, slots array<bigint>, counts array<int>"
        )
        schema = f"max_depth bigint, rounds bigint, {', '.join(f'{name} double' for name in _METRICS)}"
        fold_metrics = partial_counts.groupBy("model").applyInArrow(
            evaluate_fold, schema
        )
        return fold_metrics.selectExpr("int(max_depth)", "int(rounds)", *_METRICS)
