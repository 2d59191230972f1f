"""Column-level profiling of the house sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log10

from tablestats.operators import correlation
from tablestats.operators.columns import numeric_columns
from tablestats.operators.describe import cross_table
from tablestats.operators.histograms import (
    frequency_classes,
    kernel_density,
    weighted_moments,
)
from tablestats.operators.profile import approximate_cardinality, summarize_columns
from tablestats.plans import job
from tablestats.plans.houses.cleaning import QUALITY_LEVELS
from tablestats.session import checkpoint
from tablestats.sources.tables import read_table


@job
def house_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts for all columns, six-number summaries for numeric columns and value counts for strings."""
    return summarize_columns(read_table(spark, data_dir, "houses").drop("id"))


@job
def approximate_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for all columns, to cheaply detect constant and ID-like columns."""
    return approximate_cardinality(read_table(spark, data_dir, "houses"))


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of numeric columns, using pairwise-complete rows."""
    houses = read_table(spark, data_dir, "houses").drop("id")
    return correlation.correlation_matrix(houses, numeric_columns(houses))


@job
def quality_cross_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate houses by neighborhood and exterior quality, filling empty cells with zero."""
    houses = read_table(spark, data_dir, "houses").where("neighborhood IS NOT NULL")
    crosstab = cross_table(houses, "neighborhood", "exterqual", QUALITY_LEVELS)
    return crosstab.toDF(
        "neighborhood", *map(str.lower, QUALITY_LEVELS), "unlisted", "houses"
    )


@job
def price_frequency_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's price frequency distribution, with the mean and standard deviation from bin midpoints."""
    houses = read_table(spark, data_dir, "houses").where("yrsold IS NOT NULL")
    bins = checkpoint(frequency_classes(houses, "saleprice", ["yrsold"]))
    return bins.join(
        weighted_moments(bins, "midpoint", "frequency", ["yrsold"]), "yrsold"
    ).selectExpr(
        "yrsold",
        "bin AS class_no",
        "lower_bound",
        "upper_bound",
        "midpoint",
        "frequency",
        "relative_frequency",
        "mean AS grouped_mean",
        "sd AS grouped_sd",
    )


@job
def price_density(
    spark: SparkSession, data_dir: str, points: int = 512, adjust: float = 1.0
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of log10 price, using positive prices only."""
    return kernel_density(
        read_table(spark, data_dir, "houses"),
        log10("saleprice"),
        points=points,
        adjust=adjust,
    )
