"""Trip analysis by start and end station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    stddev_samp,
    var_samp,
    when,
)

from tablestats.functions.aggregates import aggregate_strict
from tablestats.functions.text import matches
from tablestats.operators.joins import lookup
from tablestats.operators.ranking import get_extreme_rows, first_rows, top_n_with_ties
from tablestats.operators.reshape import union_with_labels, unpivot_columns
from tablestats.plans import job
from tablestats.plans.trips.cleaning import read_trips_with_station_ids
from tablestats.session import checkpoint
from tablestats.sources.tables import read_table

SECONDS_PER_DAY = 86_400


def _join_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    with_start_station = lookup(
        trips, "strt_statn", stations, "id", prefix="start_station_"
    )
    return lookup(
        with_start_station, "end_statn", stations, "id", prefix="end_station_"
    )


@job
def trips_with_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trips with both stations' name, municipality, coordinates and status (null for unknown stations)."""
    trips = read_trips_with_station_ids(spark, data_dir).select(
        "seq_id", "duration", "strt_statn", "end_statn"
    )
    stations = read_table(spark, data_dir, "stations").drop("terminal")
    return _join_stations(trips, stations).drop("strt_statn", "end_statn")


@job
def busiest_stations(
    spark: SparkSession, data_dir: str, starts: int = 5, ends: int = 3
) -> DataFrame:
    """Return the top start and end station names by trip count, including ties. A relocated station counts as one."""
    trips = read_trips_with_station_ids(spark, data_dir).selectExpr(
        "strt_statn AS start", "end_statn AS end"
    )
    counts_by_name = (
        unpivot_columns(
            trips, trips.columns, label="direction", value="id", as_type="bigint"
        )
        .groupBy("direction", "id")
        .count()
        .join(read_table(spark, data_dir, "stations"), "id", "left")
        .groupBy("direction", "station")
        .agg(F.sum("count").alias("trips"))
    )
    top_stations = top_n_with_ties(
        checkpoint(counts_by_name),
        "trips",
        max(starts, ends),
        ["direction"],
        "station_rank",
    )
    return top_stations.where(
        col("station_rank") <= when(col("direction") == "start", starts).otherwise(ends)
    )


@job
def extreme_duration_trips(
    spark: SparkSession, data_dir: str, longest: int = 5, shortest: int = 6
) -> DataFrame:
    """Return the longest (including ties), shortest and shortest nonzero-duration trips, with station names."""
    trips = (
        read_trips_with_station_ids(spark, data_dir)
        .where("duration >= 0")
        .select("seq_id", "duration", "strt_statn", "end_statn")
    )
    rankings = {
        "longest": top_n_with_ties(trips, "duration", longest, name="position"),
        "shortest": first_rows(trips, ["duration", "seq_id"], shortest),
        "shortest_positive": first_rows(
            trips.where("duration > 0"), ["duration", "seq_id"], shortest
        ),
    }
    return _join_stations(
        union_with_labels("list", rankings), read_table(spark, data_dir, "stations")
    ).selectExpr(
        "list",
        "seq_id",
        "position",
        "start_station_station AS start_station",
        "end_station_station AS end_station",
        "duration",
        f"duration / {SECONDS_PER_DAY} AS duration_days",
    )


@job
def stations_of_longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations where maximum-duration trips start or end, with the count of those trips per station."""
    longest_trips = get_extreme_rows(read_table(spark, data_dir, "trips"), "duration")
    endpoints = longest_trips.select(
        explode(array_distinct(array("strt_statn", "end_statn"))).alias("id"),
        "duration",
    )
    counts = endpoints.groupBy("id", "duration").agg(count("*").alias("longest_trips"))
    stations = read_table(spark, data_dir, "stations").select(
        "id", "station", "municipal"
    )
    return stations.join(counts, "id").withColumnRenamed("id", "station_id")


@job
def trips_from_matching_stations(
    spark: SparkSession, data_dir: str, pattern: str = "Park|Pier|Market"
) -> DataFrame:
    """Return trips whose start station name matches `pattern`, excluding those that end at a removed station."""
    stations = read_table(spark, data_dir, "stations")
    return (
        read_table(spark, data_dir, "trips")
        .join(
            stations.where(matches("station", pattern)).selectExpr("id AS strt_statn"),
            "strt_statn",
            "left_semi",
        )
        .join(
            stations.where("status = 'Removed'").selectExpr("id AS end_statn"),
            "end_statn",
            "left_anti",
        )
        .select("seq_id", "strt_statn", "end_statn", "duration")
    )


@job
def destination_summary(
    spark: SparkSession, data_dir: str, more_than: int = 20
) -> DataFrame:
    """Summarize duration per end station with over `more_than` trips. The `strict_*` aggregates propagate nulls."""
    by_destination = (
        read_table(spark, data_dir, "trips")
        .where("end_statn IS NOT NULL")
        .groupBy("end_statn")
    )
    return by_destination.agg(
        count("*").alias("trips"),
        count("duration").alias("timed_trips"),
        F.sum("duration").alias("total_duration"),
        avg("duration").alias("mean_duration"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
        stddev_samp("duration").alias("sd_duration"),
        var_samp("duration").alias("var_duration"),
        aggregate_strict(avg, "duration").alias("strict_mean"),
        aggregate_strict(F.max, "duration").alias("strict_max"),
    ).where(col("trips") > more_than)
