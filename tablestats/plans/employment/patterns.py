"""Labour time series analysis: seasonal decomposition, unemployment regression and structural breaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lag, lit, log, try_divide

from tablestats.functions.arithmetic import percent_change
from tablestats.functions.dates import month_number, period_start
from tablestats.functions.significance import t_p_value
from tablestats.operators.forecasting.decomposition import decompose
from tablestats.operators.inference import fit_line
from tablestats.operators.regression.design import number
from tablestats.operators.regression.hypotheses import structural_breaks
from tablestats.operators.reshape import unpivot_columns
from tablestats.operators.series import TimeSeriesSpec
from tablestats.plans import job
from tablestats.session import checkpoint
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table

AREA_KEYS = ["area_id"]

# Differences between percent changes below this tolerance are treated as rounding error.
CHANGE_RESOLUTION = 1e-11


def read_deduplicated_employment(
    spark: SparkSession, data_dir: str, *metric_columns: str
) -> DataFrame:
    """Read the given employment metrics, drop duplicate rows and repartition by area.

    After deduplication an area's size is bounded by its number of months, so all downstream steps can share
    a single shuffle by area.
    """
    return (
        read_table(spark, data_dir, "employment")
        .select(*AREA_KEYS, "mes", *metric_columns)
        .distinct()
        .repartition(*AREA_KEYS)
    )


def _average_by_period(spark: SparkSession, data_dir: str, unit: str) -> DataFrame:
    metric_columns = ["unemployment_rate", "employed"]
    grouped = read_deduplicated_employment(spark, data_dir, *metric_columns).groupBy(
        *AREA_KEYS, period_start("mes", unit).alias("period")
    )
    return grouped.agg(*(avg(name).alias(name) for name in metric_columns))


@job
def employment_decomposition(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decompose each area's series into trend, seasonal and remainder components, and write the result.

    The decomposition is additive for the unemployment rate and multiplicative for employment.
    """
    decomposition_types = {
        "unemployment_rate": "additive",
        "employed": "multiplicative",
    }
    monthly_means = _average_by_period(spark, data_dir, "month").withColumnsRenamed(
        decomposition_types
    )
    series = unpivot_columns(
        monthly_means,
        list(decomposition_types.values()),
        [*AREA_KEYS, "period"],
        "kind",
        "observed",
    )
    components = decompose(
        series,
        TimeSeriesSpec([*AREA_KEYS, "kind"], "period"),
        "observed",
        col("kind") == "multiplicative",
    )
    return Store(spark, output).replace("components", components)


@job
def unemployment_change_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the quarterly percent change in the unemployment rate on that in employment, per area."""
    series_spec = TimeSeriesSpec(AREA_KEYS, "period")
    quarterly_means = series_spec.complete(
        _average_by_period(spark, data_dir, "quarter"), "quarter"
    )
    changes = quarterly_means.withColumns(
        {
            name: percent_change(name, lag(name).over(series_spec.window()))
            for name in ("unemployment_rate", "employed")
        }
    )
    linear_fits = fit_line(
        changes, "unemployment_rate", "employed", AREA_KEYS, CHANGE_RESOLUTION
    )
    t_value = coalesce(try_divide("slope", "std_error"), lit(float("inf")))
    return linear_fits.where("n >= 3 AND r_squared IS NOT NULL").select(
        *AREA_KEYS,
        "n",
        "intercept",
        "slope",
        "std_error",
        t_p_value(t_value, col("n") - 2).alias("p_value"),
        "r_squared"
    )


@job
def employment_trend_breaks(
    spark: SparkSession, data_dir: str, first_year: int = 2009, last_year: int = 2012
) -> DataFrame:
    """Test each area's log employment for structural breaks in level and annual growth.

    The `from` regime covers `first_year` onwards, and `during` covers `first_year` through `last_year`.
    Time is measured in years from January of `first_year`, so `intercept_shift` is the level shift at that month.
    """
    year = F.year("period")
    trend_term = number("growth", month_number("period") / 12 - first_year)
    regimes = {
        "from": year >= first_year,
        "during": year.between(first_year, last_year),
    }
    return structural_breaks(
        checkpoint(_average_by_period(spark, data_dir, "month")),
        log("employed"),
        [trend_term],
        regimes,
        AREA_KEYS,
    )
