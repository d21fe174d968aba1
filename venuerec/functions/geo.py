"""Spherical geometry helpers. A point is a (latitude, longitude) pair of column names or SQL expressions in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371

Point = tuple[str, str]


def sql_double(value: float) -> str:
    """Format a value as a SQL double literal, parenthesised so it is safe after a minus sign."""
    return f"({float(value)!r}D)"


def point_literal(position: tuple[float, float]) -> Point:
    return sql_double(position[0]), sql_double(position[1])


def km_to_degrees(km: float) -> float:
    """Convert a great-circle distance to its central angle in degrees."""
    return math.degrees(km / EARTH_RADIUS_KM)


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def chord_to_km(length: Column) -> Column:
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(length / 2, F.lit(1.0)))


def is_valid_point(point: Point) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]."""
    return F.expr(f"{point[0]} BETWEEN -90 AND 90 AND {point[1]} BETWEEN -180 AND 180")


def distance_km(start: Point, end: Point) -> Column:
    """Compute the haversine great-circle distance. Both points must satisfy `is_valid_point`."""
    haversine = (
        f"pow(sin(radians({end[0]} - {start[0]}) / 2), 2)"
        f" + cos(radians({start[0]})) * cos(radians({end[0]}))"
        f" * pow(sin(radians({end[1]} - {start[1]}) / 2), 2)"
    )
    return F.expr(f"{2 * EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1D)))")


def unit_vector(point: Point) -> list[Column]:
    """Convert a point to x, y and z on the unit sphere, avoiding special cases at the poles and antimeridian."""
    latitude, longitude = (f"radians({angle})" for angle in point)
    return [
        F.expr(f"cos({latitude}) * cos({longitude})"),
        F.expr(f"cos({latitude}) * sin({longitude})"),
        F.expr(f"sin({latitude})"),
    ]
