"""Distance and coordinate expressions for a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lon_term = sin(radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    clamped = greatest(least(haversine, lit(1.0)), lit(0.0))
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))


def has_valid_coordinates() -> Column:
    """Return whether `lat` and `lon` are both non-null and in range."""
    return col("lat").between(-90, 90) & col("lon").between(-180, 180)


def cartesian_km() -> Column:
    """Convert `lat` and `lon` to a struct of Earth-centred x, y and z coordinates in km.

    A Cartesian grid needs no special handling at the poles or the antimeridian.
    """
    lat, lon = radians("lat"), radians("lon")
    return struct(
        (EARTH_RADIUS_KM * cos(lat) * cos(lon)).alias("x"),
        (EARTH_RADIUS_KM * cos(lat) * sin(lon)).alias("y"),
        (EARTH_RADIUS_KM * sin(lat)).alias("z"),
    )


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(distance_km / (2 * EARTH_RADIUS_KM))
