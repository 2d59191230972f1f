import itertools
import random

import pytest

from tablestats.operators.spatial import PolygonIndex
from tests.helpers import assert_rows_equal, create_df

POLYGON_SCHEMA = "polygon int, ring array<struct<lon: double, lat: double>>"


def holds(ring, x, y) -> bool:
    """Reference point-in-polygon test, exact for integers. Casts its ray upwards; PolygonIndex casts to the right."""
    crossings = 0
    for (x1, y1), (x2, y2) in map(sorted, zip(ring, ring[1:] + ring[:1])):
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if cross_product == 0 and x1 <= x <= x2 and min(y1, y2) <= y <= max(y1, y2):
            return True
        crossings += x1 <= x < x2 and cross_product < 0
    return crossings % 2 == 1


@pytest.mark.parametrize("broadcast_entries", [0, 10**6])
def test_locate_matches_reference_for_random_polygons_of_varying_size(
    spark, broadcast_entries
):
    rng = random.Random(3)
    rings = [
        [
            (rng.randint(-extent, extent), rng.randint(-extent, extent))
            for _ in range(rng.randint(3, 12))
        ]
        for extent in [1, 3, 10, 20, 500] * 6
    ]
    points = list(itertools.product(range(-21, 22), repeat=2))
    index = PolygonIndex(
        create_df(spark, enumerate(rings), POLYGON_SCHEMA), broadcast_entries
    )
    located_df = index.locate(
        create_df(spark, [*points, (0, 0), (None, 1), (1, None)], "x double, y double"),
        "x",
        "y",
    )
    expected = [
        (float(x), float(y), i)
        for i, ring in enumerate(rings)
        for x, y in [*points, (0, 0)]
        if holds(ring, x, y)
    ]
    assert_rows_equal(located_df, expected)


def test_empty_index_returns_no_matches(spark):
    points_df = create_df(spark, [(0, 0)], "x double, y double")
    assert (
        PolygonIndex(create_df(spark, [], POLYGON_SCHEMA))
        .locate(points_df, "x", "y")
        .collect()
        == []
    )
