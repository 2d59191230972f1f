"""Weekly seasonality and weather correlations of each bike-share system's rentals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from tablestats.operators.correlation import correlation_matrix
from tablestats.operators.forecasting.decomposition import decompose
from tablestats.operators.series import TimeSeriesSpec
from tablestats.plans import job
from tablestats.plans.bikes.demand import WEATHER_RANGES, SYSTEM_KEYS
from tablestats.sources.tables import read_table


@job
def bike_weekly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each system's daily rentals into a trend, a day-of-week seasonal factor and a remainder."""
    grouped = (
        read_table(spark, data_dir, "bike_days")
        .where("dteday IS NOT NULL")
        .groupBy(*SYSTEM_KEYS, "dteday")
    )
    rentals_df = grouped.agg(avg("cnt").alias("rentals"))
    return decompose(
        rentals_df,
        TimeSeriesSpec(SYSTEM_KEYS, "dteday"),
        "rentals",
        multiplicative=True,
        unit="day",
        period=7,
    )


@job
def bike_weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each system's pairwise Pearson correlations among weather readings and casual and registered rentals."""
    daily_df = read_table(spark, data_dir, "bike_days")
    return correlation_matrix(
        daily_df, [*WEATHER_RANGES, "casual", "registered"], SYSTEM_KEYS
    )
