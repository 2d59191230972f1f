"""Hourly demand per station, from a stream of raw trips."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from tablestats.functions.dates import period_start, wall_clock
from tablestats.session import run_concurrently, scratch_tables
from tablestats.sources.incremental import AppendTable, MergeTable
from tablestats.sources.tables import SCHEMAS
from tablestats.streaming.feed import StreamSource

STATION_HOUR_KEYS = ["strt_statn", "hour_start"]
RIDE_KEYS = [*STATION_HOUR_KEYS, "trip_id"]


def _validate_trips(trips: DataFrame) -> DataFrame:
    """Add the wall-clock `hour_start` and, for invalid trips, a rejection `reason`."""
    reason = (
        when(col("strt_statn").isNull(), "no start station")
        .when(col("duration") < 0, "negative duration")
        .when(col("clock").isNull(), "unreadable start date")
    )
    hour_start = expr("clock - make_dt_interval(0, 0, minute(clock), second(clock))")
    return trips.withColumn("clock", wall_clock("start_date")).withColumns(
        {"hour_start": hour_start, "reason": reason}
    )


def station_hourly_demand(
    spark: SparkSession, feed: StreamSource, output: str, unit: str = "day"
) -> DataFrame:
    """Count `records` and distinct `rides` per start station and hour in `demand`; invalid trips go to `quarantine`.

    Rides are deduplicated against `seen_rides`, so each counts once however late it is redelivered. Both tables are
    partitioned by `unit`, and each batch reads and rewrites only the affected partitions.
    """
    hour_schema = "strt_statn bigint, hour_start timestamp_ntz"
    partition = period_start("hour_start", unit)
    aggregations = {"records": F.sum, "rides": F.sum}
    demand = MergeTable(
        spark,
        f"{output}/demand",
        f"{hour_schema}, records bigint, rides bigint",
        STATION_HOUR_KEYS,
        aggregations,
        partition,
    )
    ride_schema = f"{hour_schema}, trip_id bigint, first_batch bigint"
    seen_rides = MergeTable(
        spark,
        f"{output}/seen_rides",
        ride_schema,
        RIDE_KEYS,
        {"first_batch": F.min},
        partition,
    )
    quarantine = AppendTable(
        spark, f"{output}/quarantine", f"{SCHEMAS['trips']}, reason string"
    )

    def count_rides(trips: DataFrame, batch_id: int) -> DataFrame:
        rides_df = trips.groupBy(*RIDE_KEYS).agg(count("*").alias("records"))
        # A replayed batch may have already written its rides, so only rides from earlier batches are duplicates.
        new_rides = expr(
            f"CASE WHEN trip_id IS NULL THEN records WHEN first_batch < {batch_id} THEN 0 ELSE 1 END AS rides"
        )
        return rides_df.join(
            seen_rides.read(seen_rides.partitions_of(trips)), RIDE_KEYS, "left"
        ).select(*RIDE_KEYS, "records", new_rides)

    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        rejected_record = when(
            col("reason").isNotNull(), struct(*raw_df.columns)
        ).alias("record")
        with scratch_tables(spark) as materialize:
            trips = materialize(
                _validate_trips(raw_df).select(*RIDE_KEYS, "reason", rejected_record)
            )
            counts_df = materialize(
                count_rides(trips.where("reason IS NULL"), batch_id)
            )
            updates_by_table = {
                demand: counts_df.drop("trip_id"),
                seen_rides: counts_df.where(
                    "trip_id IS NOT NULL AND rides = 1"
                ).selectExpr(*RIDE_KEYS, f"{batch_id}L AS first_batch"),
                quarantine: trips.where("reason IS NOT NULL").select(
                    "record.*", "reason"
                ),
            }
            run_concurrently(
                spark,
                [
                    partial(table.apply, batch_id, df)
                    for table, df in updates_by_table.items()
                ],
            )

    feed.drain(spark, "trips", output, process_batch)
    return demand.read()
