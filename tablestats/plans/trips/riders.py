"""Classification of riders as casual or registered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofweek, hour, month, when

from tablestats.functions.arithmetic import indicator
from tablestats.functions.dates import wall_clock
from tablestats.operators.learning import splitting
from tablestats.operators.learning.boosting import MAX_FITTED_ROWS, TrainingSet
from tablestats.operators.learning.metrics import binary_metrics
from tablestats.operators.learning.trees import TreeLimits
from tablestats.operators.reshape import with_overall_scope, add_missing_keys
from tablestats.plans import job
from tablestats.plans.trips.cleaning import read_trips_with_station_ids
from tablestats.session import materialize
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table

CASUAL, REGISTERED = "Casual", "Registered"
TRAINING_FRACTION = 0.16


@job
def stratified_split(
    spark: SparkSession, data_dir: str, share: float = TRAINING_FRACTION, seed: int = 1
) -> DataFrame:
    """Create a reproducible train/test split, assigning exactly `share` of each subscription type to training."""
    trips = read_table(spark, data_dir, "trips").select("seq_id", "subsc_type")
    return splitting.stratified_split(trips, "subsc_type", "seq_id", share, seed)


@job
def binary_score_metrics(
    spark: SparkSession, data_dir: str, threshold: int = 900
) -> DataFrame:
    """Evaluate duration as the sole predictor of casual riders, overall and per start station."""
    trips = read_table(spark, data_dir, "trips").where(
        col("subsc_type").isin(CASUAL, REGISTERED)
    )
    scoped = with_overall_scope(
        trips.withColumnRenamed("strt_statn", "station_id"), "station_id", "station"
    )
    group_cols = ["scope", "station_id"]
    metrics = binary_metrics(
        scoped, col("subsc_type") == CASUAL, "duration", threshold, group_cols
    )
    return add_missing_keys(
        metrics, group_cols, [("all", None)], ["positives", "negatives"]
    )


@job
def rider_type_boosting(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rounds: int = 50,
    depth: int = 3,
    seed: int = 1,
    max_rows: int = MAX_FITTED_ROWS,
    max_bins: int = TreeLimits.max_bins,
    min_leaf_share: float = TreeLimits.min_leaf_share,
) -> DataFrame:
    """Train boosted trees on a 16% stratified sample and predict the probability that each trip's rider is casual.

    Fitting uses at most `max_rows` training rows. Writes the scores, the model (including each round's error and
    weight) and the test set metrics.
    """
    trips = read_trips_with_station_ids(spark, data_dir).where(
        col("subsc_type").isin(CASUAL, REGISTERED) & (col("duration") >= 0)
    )
    features = {
        "duration": col("duration"),
        "hour": hour("clock"),
        "weekday": dayofweek("clock"),
        "month": month("clock"),
        "round_trip": indicator(col("strt_statn") == col("end_statn")),
    }
    trips_with_features = trips.withColumn(
        "clock", wall_clock("start_date")
    ).withColumns(features)
    dataset = materialize(
        trips_with_features.select("seq_id", "subsc_type", *features)
    ).dropna()
    dataset = splitting.stratified_split(
        dataset, "subsc_type", "seq_id", TRAINING_FRACTION, seed
    )

    is_casual = col("subsc_type") == CASUAL
    limits = TreeLimits(max_bins, min_leaf_share)
    training_set = TrainingSet(
        dataset.where("split = 'train'"),
        is_casual,
        list(features),
        "seq_id",
        None,
        max_rows,
        limits,
    )
    model = training_set.fit(depth, rounds)
    scored = dataset.select(
        "seq_id", "subsc_type", "split", model.score().alias("score")
    )
    predicted_label = when(col("score") > 0.5, CASUAL).otherwise(REGISTERED)
    store = Store(spark, output)
    scores = store.replace_all(
        scores=scored.withColumn("predicted", predicted_label),
        model=model.to_table(spark),
    )["scores"]
    store.replace(
        "test_metrics",
        binary_metrics(scores.where("split = 'test'"), is_casual, "score"),
    )
    return scores
