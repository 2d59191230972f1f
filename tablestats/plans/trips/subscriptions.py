"""Trip duration by subscription type. Types are compared as exact strings, and re-sent trips are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofweek, expr, hour, ln

from tablestats.functions.dates import RUSH_HOURS, day_type, wall_clock
from tablestats.operators.describe import describe
from tablestats.operators.histograms import histogram_with_breaks
from tablestats.operators.inference import mean_test, one_way_anova
from tablestats.operators.regression.model import Regression
from tablestats.operators.regression.robust import (
    Andrews,
    NeweyWest,
    with_robust_covariance,
)
from tablestats.plans import job
from tablestats.plans.trips.cleaning import read_trips_with_station_ids
from tablestats.session import materialize
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table

SUBSCRIPTION_TYPE_COLUMN = "subsc_type"
MIN_TRIPS = 60


@job
def rider_duration_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    edges: Sequence[float] = range(0, 3501, 140),
) -> DataFrame:
    """Compute a duration histogram per type over shared, ascending bin `edges`, plus underflow and overflow bins.

    Writes the `histogram`, per-type `statistics` and `mean_intervals`, and the `anova` across types.
    """
    trips = (
        read_table(spark, data_dir, "trips")
        .select(SUBSCRIPTION_TYPE_COLUMN, "duration")
        .dropna()
    )
    bins = histogram_with_breaks(
        trips, "duration", edges, [SUBSCRIPTION_TYPE_COLUMN], all_bins=True
    )
    return Store(spark, output).replace_all(
        histogram=bins.selectExpr(
            SUBSCRIPTION_TYPE_COLUMN,
            "bin",
            "lower_bound",
            "upper_bound",
            "n",
            "frequency AS trips",
            "frequency / n AS share",
            "density",
        ),
        statistics=describe(trips, "duration", [SUBSCRIPTION_TYPE_COLUMN]),
        mean_intervals=mean_test(trips, "duration", [SUBSCRIPTION_TYPE_COLUMN]).drop(
            "t_value", "p_value"
        ),
        anova=one_way_anova(trips, "duration", SUBSCRIPTION_TYPE_COLUMN),
    )["histogram"]


@job
def rider_duration_robust_effects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prewhite: bool = False,
    bandwidth: float | None = 10.0,
    lag: int | None = None,
) -> DataFrame:
    """Regress log duration on weekend, rush hour and round trip indicators per type, with two robust standard errors.

    Each type's trips form one series, ordered by start time and processed in blocks. The Andrews `bandwidth` and
    Newey-West `lag` are selected automatically if None. Types with too few trips or a singular or perfect fit are
    omitted from the result. Writes `t_tests`.
    """
    predictors = {
        "weekend": day_type(dayofweek("clock")) == "Weekend",
        "rush": hour("clock").isin(*RUSH_HOURS),
        "round_trip": col("strt_statn") == col("end_statn"),
    }
    trips = (
        read_trips_with_station_ids(spark, data_dir)
        .where("duration > 0")
        .withColumn("clock", wall_clock("start_date"))
    )
    dataset = materialize(
        trips.withColumns(predictors).select(
            SUBSCRIPTION_TYPE_COLUMN, "clock", "seq_id", "duration", *predictors
        )
    ).dropna()
    model = Regression.fit(
        dataset,
        ln("duration"),
        list(predictors),
        [SUBSCRIPTION_TYPE_COLUMN],
        ["clock", "seq_id"],
        MIN_TRIPS,
        keep_rows=True,
    )
    robust_model = with_robust_covariance(
        model, NeweyWest(lag, prewhite), Andrews(bandwidth, prewhite)
    )
    t_tests = Store(spark, output).replace("t_tests", robust_model.coefficients())
    return (
        t_tests.where("NOT degenerate")
        .groupBy(SUBSCRIPTION_TYPE_COLUMN, "term", "n")
        .agg(
            expr("int(max(bandwidth) FILTER (WHERE method = 'newey_west')) AS lag"),
            F.max("estimate").alias("estimate"),
            expr(
                "max(std_error) FILTER (WHERE method = 'newey_west') AS se_newey_west"
            ),
            expr("max(std_error) FILTER (WHERE method = 'andrews') AS se_andrews"),
        )
    )
