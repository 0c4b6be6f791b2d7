"""Geospatial expressions for coordinates in degrees, assuming a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions import ColumnLike, as_column

EARTH_RADIUS_KM = 6371.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_KM * 1000)

# True when the lat and lon columns are within their valid ranges. NaN fails the check.
VALID_COORDINATES_SQL = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"


def great_circle_km(
    lat_a: ColumnLike, lon_a: ColumnLike, lat_b: ColumnLike, lon_b: ColumnLike
) -> Column:
    """Return the haversine distance, or null if any coordinate is null. Accurate even at a few metres apart."""
    lat_a, lon_a, lat_b, lon_b = map(as_column, (lat_a, lon_a, lat_b, lon_b))
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    half_angle = F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.when(
        (lat_a + lon_a + lat_b + lon_b).isNotNull(), half_angle * (2 * EARTH_RADIUS_KM)
    )


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the grid cell indices ``cell_lat`` and ``cell_lon`` for a row's ``lat`` and ``lon``."""
    return [
        F.expr(f"int(floor({axis} * {cells_per_degree}D)) AS cell_{axis}")
        for axis in ("lat", "lon")
    ]


def hilbert_index(lat_col: str, lon_col: str, bits: int = 20) -> Column:
    """Return a position's Hilbert curve index. Nearby indices correspond to nearby locations.

    Both axes span 360 degrees, so that the cells are square.
    """
    x, y = (
        f"bigint(({name} + 180) / 360 * {(1 << bits) - 1})"
        for name in (lon_col, lat_col)
    )
    initial_state = f"struct({x} AS x, {y} AS y, 0L AS index)"
    # Each bit selects a quadrant. The curve is reflected in the southern quadrants and unchanged in the northern ones.
    next_state = """
        CASE bit_get(at.x, level) * 2 + bit_get(at.y, level)
            WHEN 0 THEN struct(at.y AS x, at.x AS y, at.index * 4 AS index)
            WHEN 1 THEN struct(at.x AS x, at.y AS y, at.index * 4 + 1 AS index)
            WHEN 3 THEN struct(at.x AS x, at.y AS y, at.index * 4 + 2 AS index)
            ELSE struct(~at.y AS x, ~at.x AS y, at.index * 4 + 3 AS index)
        END
    """
    return F.expr(
        f"aggregate(sequence({bits - 1}, 0), {initial_state}, (at, level) -> {next_state}).index"
    )
