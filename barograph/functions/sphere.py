"""Spherical geometry helpers.

Points are represented as unit vectors and indexed on a 3D grid of cubic cells. Chord (Euclidean)
distance is monotonic in great-circle distance, and neither the poles nor the antimeridian need
special handling.
"""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from barograph.functions.columns import ColumnOrName, as_column
from barograph.functions.numbers import floor_div

EARTH_RADIUS_M = 6_371_000

_AXES = ("x", "y", "z")
_MICRODEGREES_PER_DEGREE = 1_000_000
_FULL_CIRCLE_MICRODEGREES = 360 * _MICRODEGREES_PER_DEGREE


def is_valid_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that latitude and longitude are in range. The config table doesn't enforce this."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def encode_site_id(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Pack six-decimal coordinates into a long. Equivalent coordinates get the same ID."""
    lat_index = ((as_column(latitude) + 90) * _MICRODEGREES_PER_DEGREE).cast("bigint")
    lon_index = ((as_column(longitude) + 180) * _MICRODEGREES_PER_DEGREE).cast(
        "bigint"
    ) % _FULL_CIRCLE_MICRODEGREES
    return lat_index * _FULL_CIRCLE_MICRODEGREES + F.when(
        F.abs(latitude) < 90, lon_index
    ).otherwise(0)


def site_to_unit_vector(site_id: ColumnOrName) -> Column:
    """Convert a site ID from `encode_site_id` to a unit vector."""
    latitude = F.radians(
        (floor_div(site_id, _FULL_CIRCLE_MICRODEGREES) - 90 * _MICRODEGREES_PER_DEGREE)
        / _MICRODEGREES_PER_DEGREE
    )
    longitude = F.radians(
        (
            as_column(site_id) % _FULL_CIRCLE_MICRODEGREES
            - 180 * _MICRODEGREES_PER_DEGREE
        )
        / _MICRODEGREES_PER_DEGREE
    )
    return F.struct(
        (F.cos(latitude) * F.cos(longitude)).alias("x"),
        (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z"),
    )


def _vector_norm(components: list[Column]) -> Column:
    x, y, z = components
    return F.sqrt(x * x + y * y + z * z)


def metres_to_chord(metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(min(metres / EARTH_RADIUS_M, math.pi) / 2)


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return _vector_norm([a[axis] - b[axis] for axis in _AXES])


def great_circle_m(a: Column, b: Column) -> Column:
    """Return great-circle distance in metres, numerically stable for near and antipodal points."""
    return (
        2
        * EARTH_RADIUS_M
        * F.atan2(chord_distance(a, b), _vector_norm([a[i] + b[i] for i in _AXES]))
    )


def grid_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the grid cell that contains the point."""
    return F.struct(
        *[F.floor((point[axis] + 1) / cell_size).alias(axis) for axis in _AXES]
    )


def cells_within_radius(
    point: Column, radius: Column | float, cell_size: Column | float
) -> Column:
    """Return up to eight cells that may be within `radius`. Requires `cell_size >= 2 * radius`."""
    axis_bounds = [
        [
            F.floor((point[axis] + 1 + offset) / cell_size).alias(axis)
            for offset in (-radius, radius)
        ]
        for axis in _AXES
    ]
    return F.array_distinct(
        F.array(*[F.struct(*corner) for corner in product(*axis_bounds)])
    )


def bounding_box(point: Column) -> Column:
    """Aggregate a group's points into their axis-aligned bounding box."""
    return F.struct(
        F.struct(*[F.min(point[axis]).alias(axis) for axis in _AXES]).alias("low"),
        F.struct(*[F.max(point[axis]).alias(axis) for axis in _AXES]).alias("high"),
    )


def min_distance_to_box(point: Column, box: Column) -> Column:
    """Return a lower bound on the distance from the point to any point in the box."""
    return _vector_norm(
        [
            F.greatest(box.low[i] - point[i], point[i] - box.high[i], F.lit(0.0))
            for i in _AXES
        ]
    )


def max_distance_to_box(point: Column, box: Column) -> Column:
    """Return an upper bound on the distance from the point to any point in the box."""
    return _vector_norm(
        [F.greatest(point[i] - box.low[i], box.high[i] - point[i]) for i in _AXES]
    )
