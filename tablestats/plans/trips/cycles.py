"""Daily and weekly seasonality of trip counts per town."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablestats.functions.dates import period_start, wall_clock
from tablestats.operators.forecasting.decomposition import decompose
from tablestats.operators.reshape import union_with_labels
from tablestats.operators.series import TimeSeriesSpec
from tablestats.plans import job
from tablestats.plans.trips.cleaning import read_valid_trips
from tablestats.session import materialize
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table

# Maps each cycle to its time unit and its seasonal period in that unit.
CYCLES = {"day": ("hour", 24), "week": ("day", 7)}


@job
def town_ride_cycles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cycles: Mapping[str, tuple[str, int]] = CYCLES,
) -> DataFrame:
    """Decompose each town's hourly and daily trip counts into trend, daily or weekly seasonality and remainder.

    Trips are bucketed by local start time and start town, and empty buckets count as 0. They are read once and
    pre-aggregated by hour, so each series' length is bounded by its date range. Stores the `components`.
    """
    trip_starts = read_valid_trips(spark, data_dir).select(
        col("strt_statn").alias("id"), wall_clock("start_date").alias("at")
    )
    station_towns = (
        read_table(spark, data_dir, "stations")
        .selectExpr("id", "municipal AS town")
        .dropna()
    )
    station_counts = trip_starts.groupBy(
        "id", period_start("at", "hour").alias("hour")
    ).count()
    hourly = materialize(
        station_counts.join(station_towns, "id")
        .groupBy("town", "hour")
        .agg(F.sum("count").alias("trips"))
    )

    def decompose_cycle(unit: str, period: int) -> DataFrame:
        grouped = hourly.dropna().groupBy(
            "town", period_start("hour", unit).alias("slot")
        )
        series = grouped.agg(F.sum("trips").alias("observed"))
        return decompose(
            series,
            TimeSeriesSpec(["town"], "slot"),
            "observed",
            unit=unit,
            period=period,
            fill=0,
        ).selectExpr(
            "town",
            "date(slot) AS slot_date",
            "hour(CAST(slot AS timestamp_ntz)) AS slot_hour",
            *("observed", "trend", "seasonal", "remainder"),
        )

    components = union_with_labels(
        "cycle", {name: decompose_cycle(*cycle) for name, cycle in cycles.items()}
    )
    return Store(spark, output).replace(
        "components", components.select("town", *components.drop("town").columns)
    )
