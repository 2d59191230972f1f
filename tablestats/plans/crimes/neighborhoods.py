"""Neighborhood boundary exports and crime counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnull, lit

from tablestats.functions.aggregates import sum_where
from tablestats.functions.text import first_match
from tablestats.operators.joins import with_share
from tablestats.operators.ordering import (
    GroupOrdering,
    descending,
    with_row_number,
    position,
)
from tablestats.operators.ranking import with_rank
from tablestats.operators.spatial import PolygonIndex
from tablestats.plans import job
from tablestats.session import checkpoint, run_concurrently
from tablestats.sources.delimited import Dialect, read_delimited, write_delimited
from tablestats.sources.geojson import extract_outer_rings, read_features, vertices
from tablestats.sources.store import Store
from tablestats.sources.tables import read_table

POLYGON_KEYS = ["feature_id", "polygon_index"]

# Names can be "NA", be empty or contain line breaks, so use a dedicated null marker and multiline parsing.
EXPORT_DIALECT = Dialect(null_text=r"\N", multiline=True)


def count_crimes_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count `crimes` per coordinate so that the spatial join processes each location only once."""
    return (
        read_table(spark, data_dir, "crimes")
        .groupBy("longitude", "latitude")
        .agg(count("*").alias("crimes"))
    )


def with_crime_counts(rings_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Add a `crimes` count to each polygon. A crime on a shared border counts toward each adjacent polygon."""
    matched_df = PolygonIndex(rings_df.select(*POLYGON_KEYS, "ring")).locate(
        locations_df, "longitude", "latitude"
    )
    counts_df = matched_df.groupBy(*POLYGON_KEYS).agg(F.sum("crimes").alias("crimes"))
    return rings_df.join(counts_df, POLYGON_KEYS, "left").fillna(0, "crimes")


@job
def neighborhood_vertex_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one CSV row per boundary vertex, and store the IDs of features that have no polygon.

    The parts of a MultiPolygon are named `<name>_<index>`. The result is read back from the written files.
    """
    features_df = read_features(spark, data_dir, "neighborhoods")
    rings_df = with_row_number(extract_outer_rings(features_df), POLYGON_KEYS)
    vertices_df = vertices(rings_df).selectExpr(
        "position - 1 AS polygon_no",
        "vertex_no",
        "IF(multipart, name || '_' || polygon_index, name) AS polygon_name",
        "lon",
        "lat",
    )
    store = Store(spark, output)
    store.replace(
        "unusable_features",
        features_df.select("feature_id").join(rings_df, "feature_id", "left_anti"),
    )
    export_dir = store.next_version("vertices")
    write_delimited(vertices_df, export_dir, EXPORT_DIALECT)
    return read_delimited(spark, export_dir, vertices_df.schema, EXPORT_DIALECT)


@job
def crimes_per_neighborhood(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the neighborhoods ranked by crime count, and the number of crimes with missing coordinates.

    Polygons are grouped by name after stripping part suffixes such as `_2`.
    """
    input_dfs = extract_outer_rings(
        read_features(spark, data_dir, "neighborhoods")
    ), count_crimes_by_location(spark, data_dir)
    rings_df, locations_df = run_concurrently(
        spark, [partial(checkpoint, df) for df in input_dfs]
    )
    polygons_df = with_crime_counts(rings_df, locations_df)
    totals_df = polygons_df.groupBy(
        first_match("name", "[^_0-9]+").alias("neighborhood")
    ).agg(count("*").alias("polygons"), F.sum("crimes").alias("crimes"))
    coverage_df = locations_df.select(
        sum_where(lit(True), "crimes").alias("crimes"),
        sum_where(isnull("latitude") | isnull("longitude"), "crimes").alias("unplaced"),
    )
    ranking_df = with_rank(totals_df, "crimes", name="crime_rank")
    return Store(spark, output).replace_all(
        ranking=ranking_df, coordinate_report=coverage_df
    )["ranking"]


@job
def crime_map_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return boundary vertices with polygon-level and feature-level crime counts for a choropleth map."""
    rings_df = checkpoint(
        extract_outer_rings(read_features(spark, data_dir, "neighborhoods"))
    )
    polygons_df = with_crime_counts(rings_df, count_crimes_by_location(spark, data_dir))
    choropleth_df = polygons_df.withColumn(
        "feature_crimes", F.sum("crimes").over(Window.partitionBy("feature_id"))
    )
    return vertices(choropleth_df).select(
        *POLYGON_KEYS, "vertex_no", "lon", "lat", "crimes", "feature_crimes"
    )


@job
def offense_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offense groups by descending report count, with distinct incident counts and share of all reports."""
    grouped = read_table(spark, data_dir, "crimes").groupBy("offense_code_group")
    counts_df = checkpoint(
        grouped.agg(
            count("*").alias("crimes"),
            count_distinct("incident_number").alias("incidents"),
        )
    )
    ordering = GroupOrdering(counts_df, [descending("crimes"), "offense_code_group"])
    return ordering.add(with_share(counts_df, "crimes"), position=position())
