"""Linear regression of price on living area per neighborhood, from a stream of house sales.

The state is a fixed set of statistical moments per neighborhood, so it is kept in Spark's state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, when

from tablestats.operators.inference import fit_line
from tablestats.sources.incremental import MergeTable
from tablestats.streaming.feed import StreamSource

FIT_COLUMNS = ["intercept", "slope", "std_error", "r_squared"]


def _fits(sales: DataFrame) -> DataFrame:
    valid_df = sales.dropna(subset=["neighborhood", "grlivarea", "saleprice"])
    is_valid_fit = expr("n >= 3 AND r_squared IS NOT NULL")
    fits_df = fit_line(valid_df, "saleprice", "grlivarea", ["neighborhood"])
    return fits_df.select(
        "neighborhood",
        "n",
        *(when(is_valid_fit, col(name)).alias(name) for name in FIT_COLUMNS),
    )


def price_regression(spark: SparkSession, feed: StreamSource, output: str) -> DataFrame:
    """After each batch, upsert regression results into `fits` for the neighborhoods with new sales."""
    fits = MergeTable(
        spark,
        f"{output}/fits",
        "neighborhood string, n bigint, "
        + ", ".join(f"{name} double" for name in FIT_COLUMNS),
        keys=["neighborhood"],
        combine={"n": F.max}
        | dict.fromkeys(FIT_COLUMNS, lambda name: max_by(name, "n")),
    )
    feed.drain(
        spark,
        "houses",
        output,
        lambda updates_df, batch_id: fits.apply(batch_id, updates_df),
        aggregate=_fits,
    )
    return fits.read()
