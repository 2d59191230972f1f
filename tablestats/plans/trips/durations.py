"""Trip duration analysis: quantiles, outliers, histograms and sort positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, unix_seconds

from tablestats.functions.dates import instant
from tablestats.operators.histograms import histogram
from tablestats.operators.ordering import (
    SortKey,
    descending,
    with_row_numbers_by_group_order,
)
from tablestats.operators.quantiles import (
    Distribution,
    approximate_quantiles,
    remove_outliers,
)
from tablestats.operators.ranking import RowPositions, slice_rows
from tablestats.operators.reshape import (
    union_with_labels,
    unpivot_columns,
    with_overall_scope,
)
from tablestats.plans import job
from tablestats.plans.trips.cleaning import AGE_REFERENCE_YEAR, read_valid_trips
from tablestats.sources.tables import read_table


def _read_station_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_table(spark, data_dir, "trips").where("duration >= 0")
    return trips.selectExpr("strt_statn AS station_id", "duration")


@job
def duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, max, quartiles and 99th percentile of duration, overall and per start station."""
    scoped = with_overall_scope(
        _read_station_durations(spark, data_dir), "station_id", "station"
    )
    return Distribution(scoped, "duration", ["scope", "station_id"]).quantiles(
        [0, 0.25, 0.5, 0.75, 0.99, 1]
    )


@job
def approximate_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quartiles and the 99th percentile within 0.1% rank error, overall and per start station."""
    durations = _read_station_durations(spark, data_dir)
    probabilities = [0.25, 0.5, 0.75, 0.99]
    overall = approximate_quantiles(durations, "duration", probabilities).selectExpr(
        "bigint(NULL) AS station_id", "*"
    )
    per_station = approximate_quantiles(
        durations.dropna(), "duration", probabilities, ["station_id"]
    )
    return union_with_labels("scope", {"all": overall, "station": per_station})


@job
def trip_duration_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics and the outlier fraction for duration, overall and per subscription type."""
    scoped = with_overall_scope(
        read_table(spark, data_dir, "trips"), "subsc_type", "type", keep_null=True
    )
    return Distribution(scoped, "duration", ["scope", "subsc_type"]).boxplot()


@job
def trips_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose duration is null or within the box plot fences of the full table."""
    trips = read_table(spark, data_dir, "trips").select(
        "seq_id", "duration", "strt_statn", "end_statn"
    )
    return remove_outliers(trips, "duration")


@job
def trip_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute equal-width histograms of duration and of start and end times in Unix epoch seconds."""
    epoch_cols = {
        name: unix_seconds(instant(name, AGE_REFERENCE_YEAR))
        for name in ("start_date", "end_date")
    }
    unpivoted = unpivot_columns(
        read_valid_trips(spark, data_dir).withColumns(epoch_cols),
        ["duration", *epoch_cols],
        label="variable",
    )
    return (
        histogram(unpivoted, "value", bins, ["variable"])
        .drop("n")
        .withColumnRenamed("frequency", "trips")
    )


@job
def trips_sorted_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers ordered by start station and descending duration, both nulls last and nulls first."""
    trips = read_table(spark, data_dir, "trips").select(
        "seq_id", "strt_statn", "duration"
    )
    return with_row_numbers_by_group_order(
        trips.withColumn("untimed", isnull("duration")),
        [descending("duration"), "seq_id"],
        ["strt_statn", "untimed"],
        position=["strt_statn", "untimed"],
        missing_first_position=[
            SortKey("strt_statn", nulls_first=True),
            descending("untimed"),
        ],
    ).drop("untimed")


@job
def trips_position_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort trips by duration and slice by position: an explicit list, a range, and all but the first row."""
    slices = {
        "listed": RowPositions([1, 2, 3]),
        "range": RowPositions([(990, 1010)]),
        "without_first": RowPositions([1], exclude=True),
    }
    sliced = slice_rows(
        read_table(spark, data_dir, "trips"), ["duration", "seq_id"], slices
    )
    return sliced.select("slice", "seq_id", "duration", "position", "slice_position")
