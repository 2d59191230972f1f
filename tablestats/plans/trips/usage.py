"""Usage reports by rider demographics and time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofweek, expr, hour, month, try_divide

from tablestats.functions.aggregates import sum_where
from tablestats.functions.dates import day_type, rush_label, season_label, wall_clock
from tablestats.operators.describe import frequency_table, most_frequent
from tablestats.operators.joins import join_summary, lookup
from tablestats.operators.quantiles import Distribution, quantile
from tablestats.operators.reshape import (
    expand_grid,
    unpivot_columns,
    with_overall_scope,
    add_missing_keys,
)
from tablestats.plans import job
from tablestats.plans.trips.cleaning import rider_age, read_valid_trips
from tablestats.session import checkpoint
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table


@job
def trip_usage_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write trip counts and shares by gender, subscription type, municipality, day type, rush hour, season and hour.

    The municipality breakdown uses the start station and includes only trips where both station IDs are non-null.
    """
    municipalities = read_table(spark, data_dir, "stations").select("id", "municipal")
    calendar_cols = {
        "day_type": day_type(dayofweek("clock")),
        "rush": rush_label(hour("clock")),
        "season": season_label(month("clock")),
        "hour": hour("clock"),
    }
    dimensions = ["gender", "subsc_type", "municipal", *calendar_cols]
    counts = (
        lookup(
            read_valid_trips(spark, data_dir).withColumn(
                "clock", wall_clock("start_date")
            ),
            "strt_statn",
            municipalities,
            "id",
        )
        .withColumns(calendar_cols)
        .groupBy(
            *dimensions,
            expr("strt_statn IS NOT NULL AND end_statn IS NOT NULL").alias("routed")
        )
        .count()
    )
    unpivoted = unpivot_columns(
        counts, dimensions, ["routed", "count"], "dimension", "level", as_type="string"
    )
    report = frequency_table(
        unpivoted.where("routed OR dimension != 'municipal'"),
        "level",
        ["dimension"],
        "count",
    )
    return Store(spark, output).replace(
        "trip_usage", report.withColumnRenamed("frequency", "trips")
    )


@job
def rider_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null percentage, median and mode of rider age across trips, overall and per start station."""
    ages = read_valid_trips(spark, data_dir).groupBy(
        col("strt_statn").alias("station_id"), rider_age()
    )
    ages = checkpoint(
        ages.agg(count("*").alias("rows"), F.min("seq_id").alias("first_seen"))
    )
    scoped = with_overall_scope(ages, "station_id", "station")
    group_cols = ["scope", "station_id"]
    totals = scoped.groupBy(*group_cols).agg(
        F.sum("rows").alias("trips"),
        (100 * sum_where(col("age").isNull(), "rows") / F.sum("rows")).alias(
            "missing_pct"
        ),
    )
    medians = (
        Distribution(scoped, "age", group_cols, "rows")
        .summarize(median_age=quantile(0.5))
        .drop("n")
    )
    modes = most_frequent(scoped, "age", "first_seen", group_cols, "rows").toDF(
        *group_cols, "mode_age", "mode_trips"
    )
    summary = join_summary(
        join_summary(totals, medians, group_cols, "left"), modes, group_cols, "left"
    )
    return add_missing_keys(summary, group_cols, [("all", None)], ["trips"])


@job
def station_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled trip counts by station, day type and start hour, with their share of the station total."""
    counts = (
        read_valid_trips(spark, data_dir)
        .withColumn("clock", wall_clock("start_date"))
        .groupBy(
            col("strt_statn").alias("station_id"),
            day_type(dayofweek("clock")).alias("day_type"),
            hour("clock").alias("start_hour"),
        )
        .agg(count("*").alias("trips"))
    )
    stations = read_table(spark, data_dir, "stations").select(
        col("id").alias("station_id")
    )
    grid = expand_grid(stations, day_type=["Weekday", "Weekend"], start_hour=range(24))
    filled_counts = join_summary(grid, counts, grid.columns, "left").fillna(0, "trips")
    station_total = F.sum("trips").over(Window.partitionBy("station_id"))
    return filled_counts.withColumn("station_share", try_divide("trips", station_total))
