"""Cleaning, type conversion and data quality profiling of raw trip records."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    lower,
    substring,
    when,
)

from tablestats.functions.dates import instant, wall_clock
from tablestats.functions.text import all_matches, first_match
from tablestats.operators.cleaning import exclude_rows
from tablestats.operators.profile import profile_column_quality
from tablestats.plans import job
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table

# Trip times are recorded at this fixed UTC offset, without daylight saving.
AGE_REFERENCE_YEAR = datetime.timedelta(hours=-5)

# Rider ages are calculated as of this year.
AGE_YEAR = 2014


def drop_negative_durations(trips: DataFrame) -> DataFrame:
    """A negative duration is a recording error. A missing one is not, so those trips stay."""
    return exclude_rows(trips, col("duration") < 0)


def read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_negative_durations(read_table(spark, data_dir, "trips"))


def read_trips_with_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid trips with non-null start and end station ids. The ids are not checked against the stations table."""
    return read_valid_trips(spark, data_dir).where(
        "strt_statn IS NOT NULL AND end_statn IS NOT NULL"
    )


def rider_age() -> Column:
    return (AGE_YEAR - col("birth_date").cast("long")).alias("age")


@job
def trips_clean_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the trips with instants for their date texts and ages for birth years, less negative durations.

    Also stores the rows with an unreadable date, and how many rows were read, removed and written.
    """
    raw = read_table(spark, data_dir, "trips")
    timestamp_cols = {"start_date": "start_at", "end_date": "end_at"}
    parsed = drop_negative_durations(raw).withColumns(
        {dst: instant(src, AGE_REFERENCE_YEAR) for src, dst in timestamp_cols.items()}
    )
    output_cols = [
        "seq_id",
        "duration",
        "start_at",
        "strt_statn",
        "end_at",
        "end_statn",
        "subsc_type",
        "zip_code",
    ]
    # Store the raw date string only where parsing failed, so nothing is parsed twice.
    unparsed_dates = [
        when(col(dst).isNull(), col(src)).alias(src)
        for src, dst in timestamp_cols.items()
    ]
    store = Store(spark, output)
    trips = store.replace(
        "trips", parsed.select(*output_cols, rider_age(), "gender", *unparsed_dates)
    )
    counts = raw.agg(
        count("*").alias("read"), count_if(col("duration") < 0).alias("removed")
    )
    store.replace_all(
        unreadable_dates=trips.select("seq_id", *timestamp_cols).dropna(
            "all", subset=list(timestamp_cols)
        ),
        load_report=counts.withColumn("written", trips.agg(count("*")).scalar()),
    )
    return trips.drop(*timestamp_cols)


@job
def trip_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw zip codes and bike numbers into typed fields. Values that fail to parse become null."""
    zip5 = when(col("zip_code").rlike(r"\A'?[0-9]{5}\z"), substring("zip_code", -5, 5))
    return (
        read_table(spark, data_dir, "trips")
        .withColumn("zip5", zip5)
        .select(
            "seq_id",
            "zip5",
            col("zip5").cast("int").alias("zip_number"),
            lower(first_match("bike_nr", "[A-Za-z]+")).alias("bike_series"),
            first_match("bike_nr", "[0-9]+").try_cast("long").alias("bike_number"),
            lower(array_join(all_matches("bike_nr", "[A-Za-z]+|[0-9]+"), "_")).alias(
                "bike_key"
            ),
        )
    )


@job
def trip_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks and unparseable dates per raw column, and flag constant, near-constant and id-like columns."""
    return profile_column_quality(
        read_table(spark, data_dir, "trips"),
        {"start_date": wall_clock, "end_date": wall_clock},
    )
