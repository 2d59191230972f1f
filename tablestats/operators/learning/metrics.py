"""Exact evaluation metrics for binary classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tablestats.functions import ColumnOrName, as_column
from tablestats.functions.aggregates import sum_where
from tablestats.operators.ordering import GroupOrdering, running_sum
from tablestats.session import checkpoint


def binary_metrics(
    df: DataFrame,
    label: ColumnOrName,
    score: ColumnOrName,
    threshold: float = 0.5,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute class counts, `roc_area`, `sensitivity` and `specificity`, predicting positive above `threshold`.

    ROC AUC is the fraction of correctly ranked positive-negative pairs, with ties counting as half. It is computed
    from a running sum over distinct scores to avoid enumerating the pairs. `weight` names a column of row counts.
    """
    label = as_column(label)
    score = as_column(score)
    row_weight = col(weight) if weight else lit(1)
    counts = (
        df.where(label.isNotNull())
        .groupBy(*by, score.alias("_score"))
        .agg(
            sum_where(label, row_weight).alias("_positives"),
            sum_where(~label, row_weight).alias("_negatives"),
        )
    )
    counts = checkpoint(counts).where("_score IS NOT NULL")
    cumulative = GroupOrdering(counts, ["_score"], by).add(
        _negatives_through=running_sum("_negatives")
    )
    above_threshold = col("_score") > threshold
    totals = cumulative.groupBy(*by).agg(
        expr("coalesce(sum(_positives), 0) AS positives"),
        expr("coalesce(sum(_negatives), 0) AS negatives"),
        expr(
            "sum(_positives * (_negatives_through - _negatives / 2)) AS _ordered_pairs"
        ),
        sum_where(above_threshold, "_positives").alias("_hits"),
        sum_where(~above_threshold, "_negatives").alias("_rejections"),
    )
    return totals.selectExpr(
        *by,
        "positives",
        "negatives",
        "try_divide(_ordered_pairs, double(positives) * negatives) AS roc_area",
        "try_divide(_hits, positives) AS sensitivity",
        "try_divide(_rejections, negatives) AS specificity",
    )
