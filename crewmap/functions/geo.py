"""Geospatial expressions for distances, grid cells and map bounds.

Functions without coordinate arguments read the columns ``latitude`` and ``longitude``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from crewmap.rules import Rules

EARTH_RADIUS_KM = 6371.0

# Well-known ID (WKID) of the WGS 84 geographic coordinate system.
WGS84 = 4326


@dataclass(frozen=True)
class Grid:
    """A spatial grid defined by its number of cells per degree."""

    per_latitude: int
    per_longitude: int

    def cell(self) -> dict[str, Column]:
        """Return the ``cell_y`` and ``cell_x`` indices of the cell containing a position."""
        return {
            "cell_y": expr(f"floor(latitude * {self.per_latitude})"),
            "cell_x": expr(f"floor(longitude * {self.per_longitude})"),
        }


# At latitude 62 the cells are roughly square, about 13 km and 200 m wide respectively.
OVERVIEW_GRID = Grid(8, 4)
SITE_GRID = Grid(512, 256)


def is_finite() -> Column:
    """Check that neither coordinate is null, NaN or infinite."""
    return expr("abs(latitude) + abs(longitude) < DOUBLE('Infinity')")


def in_region(rules: Rules) -> Column:
    """Check whether a position is known and in the region. Trackers send longitude 0 for 'unknown'."""
    return expr(f"latitude > {rules.south_border} AND longitude != 0")


def visible(rules: Rules) -> Column:
    """Return 0 for a position outside the map bounds, otherwise 1. Bounds are inclusive."""
    return expr(
        f"IF(longitude > {rules.east_border} OR latitude < {rules.south_border}, 0, 1)"
    )


def in_space() -> dict[str, Column]:
    """Return Cartesian ``x``, ``y`` and ``z`` in kilometres, avoiding edge cases at the poles and date line."""
    return {
        "x": expr(
            f"{EARTH_RADIUS_KM} * cos(radians(latitude)) * cos(radians(longitude))"
        ),
        "y": expr(
            f"{EARTH_RADIUS_KM} * cos(radians(latitude)) * sin(radians(longitude))"
        ),
        "z": expr(f"{EARTH_RADIUS_KM} * sin(radians(latitude))"),
    }


def point_geometry() -> Column:
    """Build a point geometry struct in the map layer's format."""
    return expr(
        f"struct(longitude AS x, latitude AS y, struct({WGS84} AS wkid) AS spatial_reference)"
    )


def distance_km(
    other_latitude: str,
    other_longitude: str,
    latitude: str = "latitude",
    longitude: str = "longitude",
) -> Column:
    """Compute the haversine distance in kilometres between two pairs of coordinate columns."""
    haversine = f"""
        pow(sin(radians({other_latitude} - {latitude}) / 2), 2)
        + cos(radians({latitude})) * cos(radians({other_latitude}))
        * pow(sin(radians({other_longitude} - {longitude}) / 2), 2)
    """
    return expr(
        f"2 * {EARTH_RADIUS_KM} * asin(sqrt(greatest(0, least(1, {haversine}))))"
    )
