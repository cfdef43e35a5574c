"""Points and distances on a spherical Earth.

Points are Cartesian, in metres from the Earth's centre, so the antimeridian and the poles need no
special handling.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check whether `lat` and `lon` are within their valid ranges. Never returns null."""
    return coalesce(
        col("lat").between(-90, 90) & col("lon").between(-180, 180), lit(False)
    )


def to_point() -> Column:
    """Convert `lat` and `lon` to a Cartesian point."""
    lat, lon = radians("lat"), radians("lon")
    unit_vector = [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]
    return vector(EARTH_RADIUS_M * component for component in unit_vector)


def vector(components: Iterable[Column]) -> Column:
    return struct(
        *(
            component.alias(axis)
            for component, axis in zip(components, AXES, strict=True)
        )
    )


def grid_cell(point: Column, cell_size_m: float) -> Column:
    """Return the index of the cubic grid cell that contains a point."""
    return vector(floor(point[axis] / cell_size_m) for axis in AXES)


def distance_m(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two points, rounded to the nearest metre."""
    return _arc_distance_m(point_a[axis] - point_b[axis] for axis in AXES)


def min_box_distance_m(point: Column, box_min: Column, box_max: Column) -> Column:
    """Return a lower bound on the distance from `point` to any point in the bounding box."""
    return _arc_distance_m(
        greatest(box_min[axis] - point[axis], point[axis] - box_max[axis], lit(0.0))
        for axis in AXES
    )


def max_box_distance_m(point: Column, box_min: Column, box_max: Column) -> Column:
    """Return an upper bound on the distance from `point` to any point in the bounding box."""
    return _arc_distance_m(
        greatest(point[axis] - box_min[axis], box_max[axis] - point[axis])
        for axis in AXES
    )


def _arc_distance_m(offsets: Iterable[Column]) -> Column:
    diameter = 2 * EARTH_RADIUS_M
    chord = sqrt(sum(offset * offset for offset in offsets))
    return floor(diameter * asin(least(chord / diameter, lit(1.0))) + 0.5)
