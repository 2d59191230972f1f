"""Boosted tree classifier for tabular data with numeric features, categorical features and missing values."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    from_json,
    lit,
    nanvl,
    struct,
    try_element_at,
    when,
)

from tablestats.functions import as_column
from tablestats.operators.columns import numeric_columns
from tablestats.operators.learning.boosting import (
    MAX_FITTED_ROWS,
    BoostedTrees,
    TrainingSet,
)
from tablestats.operators.reshape import unpivot_columns
from tablestats.sources.store import Store
from tablestats.sources.tables import literal_table

_FEATURE_SCHEMA = (
    "name string, levels map<string, double>, missing double, other double"
)


class Feature(NamedTuple):
    """A numeric feature, or a categorical feature whose `levels` are target-encoded as their training positive rate.

    This encoding lets a single threshold split the levels into low-rate and high-rate groups at any cutoff.
    Missing numeric values are encoded as negative infinity.
    """

    name: str
    levels: dict[str, float] | None = None
    missing: float | None = None
    other: float | None = None

    def coded(self) -> Column:
        value = as_column(self.name)
        if self.levels is None:
            return coalesce(nanvl(value.cast("double"), lit(None)), lit(-math.inf))
        rates = from_json(lit(json.dumps(self.levels)), "map<string, double>")
        encoded = when(value.isNull(), self.missing).otherwise(
            try_element_at(rates, value.cast("string"))
        )
        return coalesce(encoded, lit(self.other))


def _fit_features(
    df: DataFrame, names: Sequence[str], min_level_share: float
) -> list[Feature]:
    """Fit encodings on all rows, collecting at most 1 / `min_level_share` levels per feature to the driver."""
    numeric_cols = numeric_columns(df)
    rates = {name: {} for name in names if name not in numeric_cols}
    agg_exprs = [count("*").alias("rows"), avg(col("_positive").cast("int"))]
    row_count, base_rate = df.agg(*agg_exprs).first()
    if rates:
        levels = unpivot_columns(
            df, list(rates), ["_positive"], "name", "level", as_type="string"
        )
        frequent = (
            levels.groupBy("name", "level")
            .agg(*agg_exprs)
            .where(col("rows") >= min_level_share * row_count)
        )
        for name, level, _, rate in frequent.collect():
            rates[name][level] = rate
    missing = {name: levels.pop(None, base_rate) for name, levels in rates.items()}
    return [
        (
            Feature(name, rates[name], missing[name], base_rate)
            if name in rates
            else Feature(name)
        )
        for name in names
    ]


@dataclass(frozen=True)
class TableClassifier:
    features: Sequence[Feature]
    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: Column,
        row_id: str,
        exclude_cols: Sequence[str] = (),
        depth: int = 3,
        rounds: int = 100,
        max_rows: int = MAX_FITTED_ROWS,
        min_level_share: float = 0.001,
    ) -> "TableClassifier":
        """Train a classifier to predict the boolean `label` from all columns except `row_id` and `exclude_cols`.

        Trees are fitted on at most `max_rows` rows. Levels that occur in less than `min_level_share` of the labelled
        rows are treated as unseen and encoded as the overall positive rate.
        """
        names = df.drop(row_id, *exclude_cols).columns
        labelled = df.withColumn("_positive", label).dropna(subset=["_positive"])
        features = _fit_features(labelled, names, min_level_share)
        encoded = labelled.withColumns(
            {feature.name: feature.coded() for feature in features}
        )
        return cls(
            features,
            TrainingSet(encoded, col("_positive"), names, row_id, None, max_rows).fit(
                depth, rounds
            ),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `score` column with the weighted fraction of positive votes, computed entirely in the JVM."""
        feature_cols = [
            feat.coded().alias(feat.name)
            for feat in self.features
            if feat.name in self.trees.features
        ]
        return df.select(struct("*").alias("_row"), *feature_cols).select(
            "_row.*", self.trees.score().alias("score")
        )

    def save(self, store: Store) -> None:
        """Write features and trees to one `model` table, so that an interrupted run cannot leave them inconsistent."""
        features = literal_table(store.spark, self.features, _FEATURE_SCHEMA)
        store.replace(
            "model",
            features.unionByName(
                self.trees.to_table(store.spark), allowMissingColumns=True
            ),
        )

    @classmethod
    def load(cls, store: Store) -> "TableClassifier":
        model_df = store.read("model")
        features = [
            Feature(*row)
            for row in model_df.where("round IS NULL")
            .select(*Feature._fields)
            .collect()
        ]
        return cls(
            features,
            BoostedTrees.from_table(
                model_df.where("round IS NOT NULL").drop(*Feature._fields)
            ),
        )
