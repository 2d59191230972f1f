"""Read GeoJSON features and extract their polygons and vertices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, from_json, posexplode, size, when

from tablestats.operators.ordering import with_row_number
from tablestats.sources.store import exists
from tablestats.sources.tables import read_table

_POLYGON_TYPE = "array<array<array<double>>>"


def read_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """Read FeatureCollection files into one row per feature: its JSON and a 1-based `feature_id` in file order."""
    files = spark.read.schema("features array<string>").json(
        path, multiLine=True, mode="FAILFAST"
    )
    features = files.select(
        col("_metadata.file_path").alias("file"),
        posexplode("features").alias("at", "feature"),
    )
    return with_row_number(features, ["file", "at"], name="feature_id").select(
        "feature_id", "feature"
    )


def read_features(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read features from `<name>.geojson` if it exists, falling back to the table of the same name."""
    path = f"{data_dir}/{name}.geojson"
    return (
        read_feature_collections(spark, path)
        if exists(spark, path)
        else read_table(spark, data_dir, name)
    )


def _parse_json(json_col: Column, schema: str) -> Column:
    """Parse strict JSON, keeping the last value of duplicate keys. Malformed input or a schema mismatch yields null."""
    return from_json(
        json_col,
        schema,
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )


def extract_outer_rings(features: DataFrame) -> DataFrame:
    """Return one row per polygon of each well-formed Polygon or MultiPolygon feature, ignoring holes.

    Output columns: `feature_id`, `polygon_index` (0-based), `name`, `multipart` and `ring` (array of `lon`, `lat`).
    """
    # Wrap the feature in a single-element array so that the parser validates all of it and rejects trailing text.
    elements = _parse_json(expr("'[' || feature || ']'"), "array<string>")
    validated = features.select(
        "feature_id", when(size(elements) == 1, col("feature")).alias("json")
    )
    parsed = validated.select(
        "feature_id",
        _parse_json(col("json"), "properties struct<Name: string>")["properties"][
            "Name"
        ].alias("name"),
        _parse_json(col("json"), "geometry struct<type: string, coordinates: string>")[
            "geometry"
        ].alias("geometry"),
    )
    geometry_type = col("geometry.type")
    coordinates = col("geometry.coordinates")
    polygons = when(
        geometry_type == "Polygon", array(_parse_json(coordinates, _POLYGON_TYPE))
    ).when(
        geometry_type == "MultiPolygon",
        _parse_json(coordinates, f"array<{_POLYGON_TYPE}>"),
    )
    is_multipart = (geometry_type == "MultiPolygon").alias("multipart")
    exploded = parsed.select(
        "feature_id",
        "name",
        is_multipart,
        posexplode(polygons).alias("polygon_index", "rings"),
    )
    outer_ring = expr(
        "transform(get(rings, 0), point -> named_struct('lon', get(point, 0), 'lat', get(point, 1)))"
    )
    rings = exploded.select(
        "feature_id", "polygon_index", "name", "multipart", outer_ring.alias("ring")
    )
    return rings.where(
        "size(ring) > 0 AND forall(ring, point -> point.lon + point.lat IS NOT NULL)"
    )


def vertices(rings: DataFrame) -> DataFrame:
    """Explode `ring` into one row per vertex, with `vertex_no` (0-based), `lon` and `lat`."""
    exploded = rings.select("*", posexplode("ring").alias("vertex_no", "_vertex"))
    return exploded.select("*", "_vertex.*").drop("ring", "_vertex")
