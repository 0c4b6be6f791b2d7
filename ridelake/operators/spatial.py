"""Exact nearest-neighbour spatial join within a radius."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.geo import (
    EARTH_RADIUS_KM,
    VALID_COORDINATES_SQL,
    great_circle_km,
)
from ridelake.operators.joins import join_dimension

# Cartesian coordinates on the unit sphere. A 3D grid has no discontinuity at the poles or the antimeridian.
_AXES = {
    "_x": "cos(radians(lat)) * cos(radians(lon))",
    "_y": "cos(radians(lat)) * sin(radians(lon))",
    "_z": "sin(radians(lat))",
}

# Pad the search radius by about 6 mm so that floating-point error does not drop matches on the boundary.
_MARGIN = 1e-9


def with_nearest(
    points: DataFrame,
    places: DataFrame,
    id_col: str,
    radius_m: float,
    salt_by: Sequence[str],
) -> DataFrame:
    """Add the id and ``distance_m`` of each point's nearest place within the radius, or nulls if there is none.

    Both DataFrames must have ``lat`` and ``lon``. Ties are broken by the smallest id. Each place is indexed
    in every grid cell that its radius overlaps (at most eight), so a point joins only to its own cell and
    is never exploded or re-aggregated.
    """
    chord_radius = (
        2 * math.sin(min(radius_m / (2000 * EARTH_RADIUS_KM), math.pi / 2)) + _MARGIN
    )
    cell_size = 2 * chord_radius + _MARGIN
    indexed_places = (
        places.filter(VALID_COORDINATES_SQL)
        .groupBy("lat", "lon")
        .agg(F.min(id_col).alias("id"))
    )
    for axis, axis_sql in _AXES.items():
        min_cell, max_cell = (
            F.floor((F.expr(axis_sql) + offset) / cell_size)
            for offset in (-chord_radius, chord_radius)
        )
        indexed_places = indexed_places.withColumn(
            axis, F.explode(F.sequence(min_cell, max_cell))
        )
    grid_index = indexed_places.groupBy(*_AXES).agg(
        F.expr("collect_list(struct(id, lat, lon)) AS _candidates")
    )

    indexed_points = points.withColumns(
        {
            axis: F.floor(F.expr(axis_sql) / cell_size)
            for axis, axis_sql in _AXES.items()
        }
    )
    distances = F.transform(
        "_candidates",
        lambda place: F.struct(
            (great_circle_km("lat", "lon", place.lat, place.lon) * 1000).alias(
                "distance_m"
            ),
            place.id.alias(id_col),
        ),
    )
    nearest = F.array_min(
        F.filter(distances, lambda place: place.distance_m <= radius_m)
    )
    joined = join_dimension(indexed_points, grid_index, list(_AXES), salt_by, growth=8)
    return joined.select(*points.columns, F.inline(F.array(nearest)))
