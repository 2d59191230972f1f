"""Point-in-polygon join, implemented as an equi-join on grid cells.

Uses ray casting: a point is inside if a ray to its right crosses an odd number of edges. Each polygon is indexed
on a square grid scaled to its size, and each cell stores the crossing parity of the edges to its right. A point is
therefore tested only against the few edges near its cell, and none in the interior. Everything runs in the JVM.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    size,
)

from tablestats.functions import as_column
from tablestats.session import checkpoint

# A polygon spans up to this many cells per axis, or the square root of its vertex count if that is larger.
# Cell sizes are powers of two, so computing a point's cell index introduces no rounding error.
CELLS_PER_AXIS = 16

# Broadcast an index of up to this many cells and edges (about 50 MB). Larger indexes use a shuffle join.
MAX_BROADCAST_ENTRIES = 500_000

_GRID_KEYS = ["_level", "_row", "_column"]

_EDGE_CROSS_PRODUCT_SQL = (
    "(edge.x2 - edge.x1) * (_y - edge.y1) - (edge.y2 - edge.y1) * (_x - edge.x1)"
)

# A point on an edge sets the accumulator to null, which propagates to the result and counts as inside.
_CONTAINS_POINT_SQL = f"""
    aggregate(_edges, aggregate(_flips, _odd, (inside, y) -> inside != (y <= _y)), (inside, edge) -> CASE
        WHEN _y < edge.y1 OR _y > edge.y2 THEN inside
        WHEN {_EDGE_CROSS_PRODUCT_SQL} = 0 AND _x >= least(edge.x1, edge.x2) AND _x <= greatest(edge.x1, edge.x2) THEN NULL
        ELSE inside != (_y < edge.y2 AND {_EDGE_CROSS_PRODUCT_SQL} > 0)
    END) IS NOT FALSE"""


def _cell_index_sql(coordinate: str) -> str:
    return f"floor({coordinate} / pow(2, _level))"


def _edges(polygons_df: DataFrame, id_cols: list[str]) -> DataFrame:
    """Extract edges oriented upwards, so adjacent polygons agree on a shared border regardless of winding order."""
    extent_sql = "greatest(array_max(ring.lon) - array_min(ring.lon), array_max(ring.lat) - array_min(ring.lat), 1e-6)"
    vertex_pairs_df = polygons_df.selectExpr(
        *id_cols,
        f"int(ceil(log2({extent_sql} / greatest({CELLS_PER_AXIS}, sqrt(size(ring)))))) AS _level",
        "ring AS a",
        "slice(ring, 2, size(ring)) || slice(ring, 1, 1) AS b",
    ).select(*id_cols, "_level", inline(arrays_zip("a", "b")))
    lower_sql, upper_sql = (
        f"{func_name}(struct(a.lat, a.lon), struct(b.lat, b.lon))"
        for func_name in ("least", "greatest")
    )
    endpoint_exprs = [
        f"{lower_sql}.lon AS x1",
        f"{lower_sql}.lat AS y1",
        f"{upper_sql}.lon AS x2",
        f"{upper_sql}.lat AS y2",
    ]
    cell_range_exprs = [
        f"{_cell_index_sql('least(x1, x2)')} AS first",
        f"{_cell_index_sql('greatest(x1, x2)')} AS last",
    ]
    return vertex_pairs_df.selectExpr(
        *id_cols, "_level", *endpoint_exprs, *cell_range_exprs
    )


def _cells(polygons_df: DataFrame) -> DataFrame:
    """Return the grid cells covering each polygon, with their `_edges`.

    For edges entirely to a cell's right, only the endpoint y-coordinates matter, and shared endpoints cancel out.
    `_odd` is their crossing parity at the bottom of the cell, and `_flips` lists the y-coordinates where it changes.
    """
    id_cols = [name for name in polygons_df.columns if name != "ring"]
    grid_rows_df = (
        _edges(polygons_df, id_cols)
        .withColumn(
            "_row",
            expr(
                f"explode(sequence({_cell_index_sql('y1')}, {_cell_index_sql('y2')}))"
            ),
        )
        .groupBy(*id_cols, "_level", "_row")
        .agg(
            expr(
                "collect_list(struct(first, last, struct(x1, y1, x2, y2) AS edge)) AS _strip"
            )
        )
    )
    toggle_sql = "(kept, y) -> IF(array_contains(kept, y), array_remove(kept, y), kept || array(y))"
    cells_df = grid_rows_df.withColumn(
        "_column",
        expr("explode(sequence(array_min(_strip.first), array_max(_strip.last)))"),
    )
    cells_df = cells_df.selectExpr(
        *id_cols,
        *_GRID_KEYS,
        "filter(_strip, entry -> entry.first <= _column AND entry.last >= _column).edge AS _edges",
        "filter(_strip, entry -> entry.first > _column).edge AS _beyond",
        "sort_array(_beyond.y1 || _beyond.y2) AS _ends",
        f"size(filter(_ends, y -> {_cell_index_sql('y')} < _row)) % 2 = 1 AS _odd",
        f"aggregate(filter(_ends, y -> {_cell_index_sql('y')} = _row), CAST(array() AS array<double>), {toggle_sql}) AS _flips",
    )
    return cells_df.drop("_beyond", "_ends")


class PolygonIndex:
    """A spatial index of polygons, reusable across joins with point DataFrames or streaming batches.

    `polygons_df` has a `ring` column of `lon`, `lat` vertices. Its other columns must uniquely identify the polygon.
    """

    def __init__(
        self, polygons_df: DataFrame, broadcast_entries: int = MAX_BROADCAST_ENTRIES
    ):
        cells_df = checkpoint(_cells(polygons_df)).where("_odd OR size(_edges) > 0")
        self._levels, num_entries = cells_df.agg(
            collect_set("_level"), F.sum(size("_edges") + 1)
        ).collect()[0]
        self._cells = (
            broadcast(cells_df)
            if (num_entries or 0) <= broadcast_entries
            else cells_df.hint("merge")
        )

    def locate(self, points_df: DataFrame, lon_col: str, lat_col: str) -> DataFrame:
        """Return one row per point and containing polygon, using planar geometry and including boundary points."""
        indexed_df = points_df.withColumns(
            {"_x": as_column(lon_col), "_y": as_column(lat_col)}
        ).dropna(subset=["_x", "_y"])
        indexed_df = indexed_df.withColumn(
            "_level", explode(lit(self._levels).cast("array<int>"))
        )
        indexed_df = indexed_df.withColumns(
            {
                "_row": expr(_cell_index_sql("_y")),
                "_column": expr(_cell_index_sql("_x")),
            }
        )
        return (
            indexed_df.join(self._cells, _GRID_KEYS)
            .where(_CONTAINS_POINT_SQL)
            .drop(*_GRID_KEYS, "_x", "_y", "_edges", "_odd", "_flips")
        )
