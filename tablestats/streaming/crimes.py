"""Monthly crime counts per neighborhood feature, from a stream of reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year

from tablestats.functions.dates import period_start
from tablestats.operators.spatial import PolygonIndex
from tablestats.session import scratch_tables
from tablestats.sources.geojson import extract_outer_rings
from tablestats.sources.incremental import MergeTable
from tablestats.streaming.feed import StreamSource


def crime_polygon_counts(
    feed: StreamSource, features: DataFrame, output: str
) -> DataFrame:
    """Merge reports into `counts`, counting each once per containing feature even if several of its polygons match."""
    spark = features.sparkSession
    keys = ["feature_id", "period"]
    index = PolygonIndex(
        extract_outer_rings(features).select("feature_id", "polygon_index", "ring")
    )
    schema = "feature_id bigint, period date, crimes bigint"
    counts = MergeTable(
        spark,
        f"{output}/counts",
        schema,
        keys,
        {"crimes": F.sum},
        partition=year("period"),
    )

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        dated_df = reports.where("occurred_at IS NOT NULL").withColumn(
            "period", period_start("occurred_at", "month")
        )
        point_counts_df = dated_df.groupBy("period", "longitude", "latitude").agg(
            count("*").alias("crimes")
        )
        matched_df = (
            index.locate(point_counts_df, "longitude", "latitude")
            .drop("polygon_index")
            .distinct()
        )
        with scratch_tables(spark) as materialize:
            counts.apply(
                batch_id,
                materialize(
                    matched_df.groupBy(*keys).agg(F.sum("crimes").alias("crimes"))
                ),
            )

    feed.drain(spark, "crimes", output, process_batch)
    return counts.read()
