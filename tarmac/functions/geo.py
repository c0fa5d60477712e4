"""Geospatial expressions on a spherical Earth model.

Spatial jobs use Cartesian coordinates in metres, so the poles and the antimeridian need no special
handling, and a shorter chord distance always means a shorter great-circle distance.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    cos,
    floor,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_METRES = 6_371_000.0
AXES = ("x", "y", "z")


def is_valid_position(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Check that the coordinates are in range and not (0, 0). Returns false for null and NaN."""
    abs_lat = F.abs(latitude)
    abs_lon = F.abs(longitude)
    return coalesce(
        (abs_lat <= 90) & (abs_lon <= 180) & (abs_lat + abs_lon > 0), lit(False)
    )


def to_cartesian(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z columns in metres, null for invalid positions."""
    lat_radians = when(is_valid_position(latitude, longitude), radians(latitude))
    lon_radians = radians(longitude)
    xy_radius = cos(lat_radians) * EARTH_RADIUS_METRES
    return {
        "x": xy_radius * cos(lon_radians),
        "y": xy_radius * sin(lon_radians),
        "z": sin(lat_radians) * EARTH_RADIUS_METRES,
    }


def point_columns(prefix: str = "") -> list[Column]:
    """Return the x, y and z columns with the given name prefix."""
    return [col(prefix + axis) for axis in AXES]


def length(vector: Iterable[Column]) -> Column:
    x, y, z = (F.pow(component, 2) for component in vector)
    return sqrt(x + y + z)


def chord_distance(point_a: Iterable[Column], point_b: Iterable[Column]) -> Column:
    """Return the Euclidean distance between two points."""
    return length(a - b for a, b in zip(point_a, point_b))


def great_circle_distance(
    point_a: Iterable[Column], point_b: Iterable[Column]
) -> Column:
    """Return the great-circle distance in metres, or null if either point is null."""
    half_angle = asin(chord_distance(point_a, point_b) / (2 * EARTH_RADIUS_METRES))
    # Rounding can put antipodal points slightly more than a diameter apart, making asin NaN.
    return nanvl(half_angle, lit(math.pi / 2)) * (2 * EARTH_RADIUS_METRES)


def arc_to_chord(arc_metres: float) -> float:
    """Convert a great-circle distance to a chord distance, both in metres."""
    return (
        2
        * EARTH_RADIUS_METRES
        * math.sin(min(arc_metres / EARTH_RADIUS_METRES, math.pi) / 2)
    )


def grid_cell(point: Sequence[Column], cell_size: float | Column) -> Column:
    """Return the cell containing the point, in a cubic grid with edge length `cell_size`."""
    return struct(
        *(floor(coord / cell_size).alias(axis) for axis, coord in zip(AXES, point))
    )


def neighbouring_cells(point: Sequence[Column], cell_size: float | Column) -> Column:
    """Return the eight nearest cells, which cover a radius of `cell_size` / 2 around the point."""
    indices_per_axis = (
        [floor(coord / cell_size + offset).alias(axis) for offset in (-0.5, 0.5)]
        for axis, coord in zip(AXES, point)
    )
    return array(*(struct(*cell) for cell in product(*indices_per_axis)))
