"""Nonparametric models of house sales: price smoothers and boosted tree classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from tablestats.operators.correlation import correlation_matrix
from tablestats.operators.inference import fit_line
from tablestats.operators.joins import join_summary
from tablestats.operators.learning.boosting import (
    MAX_FITTED_ROWS,
    BoostedTrees,
    TrainingSet,
)
from tablestats.operators.learning.classifier import TableClassifier
from tablestats.operators.learning.metrics import binary_metrics
from tablestats.operators.learning.smoothing import SmoothingSpline, local_smooth
from tablestats.operators.learning.splitting import stratified_folds, stratified_split
from tablestats.operators.learning.trees import TreeLimits
from tablestats.operators.ordering import descending, with_row_number
from tablestats.operators.quantiles import Distribution, quantile
from tablestats.plans import job
from tablestats.session import materialize
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table

CENTRAL_AIR_FEATURES = [
    "overallqual",
    "overallcond",
    "yearbuilt",
    "yearremodadd",
    "grlivarea",
    "lotarea",
]
TRAINING_FRACTION = 0.16
NUM_FOLDS = 5
TREE_DEPTHS = (3, 5)
CORRELATION_COLUMNS = ["saleprice", "grlivarea", "lotarea", "yearbuilt", "yearremodadd"]


@job
def price_smoothing_spline(
    spark: SparkSession, data_dir: str, dof: float = 12.0
) -> DataFrame:
    """Fit a cubic smoothing spline of price on year built; return each house's fitted value and residual."""
    houses = read_table(spark, data_dir, "houses").select(
        "id", "yearbuilt", "saleprice"
    )
    return (
        SmoothingSpline(houses, "yearbuilt", "saleprice")
        .predict(houses, dof)
        .drop("saleprice")
    )


@job
def price_spline_by_neighborhood(
    spark: SparkSession, data_dir: str, dof: float = 5.0
) -> DataFrame:
    """Fit a smoothing spline of price on living area per neighborhood; return fitted values and residuals."""
    houses = read_table(spark, data_dir, "houses").select(
        "id", "neighborhood", "grlivarea", "saleprice"
    )
    return (
        SmoothingSpline(houses, "grlivarea", "saleprice", ["neighborhood"])
        .predict(houses, dof)
        .drop("saleprice")
    )


@job
def spline_complexity_curve(
    spark: SparkSession, data_dir: str, last_training_year: int = 2008
) -> DataFrame:
    """Compute training and test errors for price splines with 2 to 51 degrees of freedom.

    Sales after `last_training_year` form the test set.
    """
    houses = read_table(spark, data_dir, "houses")
    is_training = col("yrsold") <= last_training_year
    spline = SmoothingSpline(houses.where(is_training), "yearbuilt", "saleprice")
    return spline.complexity_curve(houses.where(~is_training), range(2, 52)).withColumn(
        "dof", col("dof").cast("int")
    )


@job
def price_local_smooth(
    spark: SparkSession, data_dir: str, span: float = 0.75, points: int = 80
) -> DataFrame:
    """Evaluate a local quadratic regression of price on living area over an evenly spaced grid."""
    return local_smooth(
        read_table(spark, data_dir, "houses"),
        "grlivarea",
        "saleprice",
        span=span,
        points=points,
    )


@job
def boosted_classifier_tuning(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rounds: int = 500,
    seed: int = 1,
    max_rows: int = MAX_FITTED_ROWS,
    max_bins: int = TreeLimits.max_bins,
    min_leaf_share: float = TreeLimits.min_leaf_share,
) -> DataFrame:
    """Cross-validate tree depth and boosting rounds for a classifier that detects houses without central air.

    Writes the `houses` with their split and fold, all hyperparameter `settings`, and the `model` refitted with the
    best ones. Each model is fitted on at most `max_rows` houses and evaluated on its full validation fold.
    Returns no settings unless every fold contains both classes.
    """
    houses = read_table(spark, data_dir, "houses").select(
        "id", "centralair", *CENTRAL_AIR_FEATURES
    )
    valid_houses = houses.where("centralair IN ('N', 'Y')").dropna()
    with_split = stratified_split(
        valid_houses, "centralair", "id", TRAINING_FRACTION, seed
    ).drop("class_rows", "class_train_rows")
    with_folds = stratified_folds(
        with_split.where("split = 'train'"), "centralair", "id", NUM_FOLDS, seed
    )
    store = Store(spark, output)
    assignments = store.replace(
        "houses",
        with_folds.unionByName(
            with_split.where("split = 'test'"), allowMissingColumns=True
        ),
    )

    training_rows = assignments.where("split = 'train'")
    training_counts = training_rows.agg(
        count("*").alias("train_rows"),
        count_distinct("centralair", "fold").alias("strata"),
    )
    limits = TreeLimits(max_bins, min_leaf_share)
    training_set = TrainingSet(
        training_rows,
        col("centralair") == "N",
        CENTRAL_AIR_FEATURES,
        "id",
        "fold",
        max_rows,
        limits,
    )
    cv_result = training_set.cross_validate(TREE_DEPTHS, rounds)
    scores = join_summary(
        cv_result.scores, training_counts.where(col("strata") == 2 * NUM_FOLDS)
    )
    ranked_settings = with_row_number(
        scores, [descending("roc_area"), "max_depth", "rounds"]
    ).selectExpr(
        "max_depth",
        "rounds",
        "train_rows",
        "roc_area",
        "sensitivity",
        "specificity",
        "position = 1 AS chosen",
    )
    settings = store.replace("settings", ranked_settings)
    best_params = settings.where("chosen").first()
    model = (
        cv_result.refit(best_params.max_depth, best_params.rounds)
        if best_params
        else BoostedTrees(CENTRAL_AIR_FEATURES, [])
    )
    store.replace("model", model.to_table(spark))
    return settings


@job
def neighborhood_price_curves(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    by: Sequence[str] = ("neighborhood",),
    dof: float = 6,
) -> DataFrame:
    """Fit a spline of price on living area per group; return fitted values with the group's price-area correlation.

    Houses with a null price also get a fitted value. Writes these `curves`, each group's `correlations` between
    price, size and year columns, and the `skipped_groups`, whose priced houses have at most `dof` distinct areas.
    """
    by, store = list(by), Store(spark, output)
    houses = read_table(spark, data_dir, "houses").dropna(subset=by)
    group_stats = materialize(
        fit_line(houses, "saleprice", "grlivarea", by).select(*by, "n", "correlation")
    )
    predictions = join_summary(
        SmoothingSpline(houses, "grlivarea", "saleprice", by).predict(houses, dof),
        group_stats,
        by,
    )
    curves = store.replace(
        "curves",
        predictions.select(
            "id", *by, "grlivarea", "n", "correlation", "fitted", "residual"
        ),
    )
    store.replace_all(
        correlations=correlation_matrix(houses, CORRELATION_COLUMNS, by),
        skipped_groups=group_stats.join(curves.select(by).distinct(), by, "left_anti"),
    )
    return curves


@job
def house_price_class_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    label: str = "saleprice",
    leave_out: Sequence[str] = ("yrsold",),
    last_training_year: int = 2008,
    rounds: int = 100,
    depth: int = 3,
    max_rows: int = MAX_FITTED_ROWS,
) -> DataFrame:
    """Train a classifier to predict whether `label` exceeds its training median, and score every house.

    The trees are fitted on at most `max_rows` sales through `last_training_year`, using all columns except the id,
    `label` and `leave_out` as features. Writes the `model`, the `scores` from the reloaded model, and its `metrics`
    on later sales. Returns no scores unless the training set contains both classes.
    """
    houses = read_table(spark, data_dir, "houses")
    store = Store(spark, output)
    is_training = col(label).isNotNull() & (col("yrsold") <= last_training_year)
    label_stats = (
        Distribution(houses.where(is_training), label)
        .summarize(median=quantile(0.5), top=F.max("value"))
        .first()
    )
    has_both_classes = (
        label_stats is not None
        and label_stats.median is not None
        and label_stats.top > label_stats.median
    )
    houses = houses.where(lit(has_both_classes))
    is_above_median = col(label) > (label_stats.median if has_both_classes else 0)
    TableClassifier.fit(
        houses.where(is_training),
        is_above_median,
        "id",
        [label, *leave_out],
        depth,
        rounds,
        max_rows,
    ).save(store)

    predictions = (
        TableClassifier.load(store)
        .score(houses)
        .select(
            "id",
            when(is_training, "train").otherwise("apply").alias("split"),
            when(is_above_median, "high")
            .when(~is_above_median, "low")
            .alias("price_class"),
            "score",
            when(col("score") > 0.5, "high").otherwise("low").alias("predicted"),
        )
    )
    scores = store.replace("scores", predictions)
    store.replace(
        "metrics",
        binary_metrics(
            scores.where("split = 'apply'"), col("price_class") == "high", "score"
        ),
    )
    return scores
