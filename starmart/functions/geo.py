"""Geospatial expressions for coordinates in degrees, using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0


def round_coordinate(degrees: Column) -> Column:
    """Round to three decimal places (about 110 m), with ties rounded away from zero."""
    return F.round(degrees, 3)


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that both coordinates are in range. NaN is invalid; nulls follow SQL null semantics."""
    return col(latitude).between(-90, 90) & col(longitude).between(-180, 180)


def location(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Return a (latitude, longitude) struct if both coordinates are in range, otherwise null."""
    point = struct(col(latitude).alias("latitude"), col(longitude).alias("longitude"))
    return when(is_valid_coordinate(latitude, longitude), point)


def distance_km(a: Column, b: Column) -> Column:
    """Return the haversine distance in km between two locations, or null if either is null."""
    from_latitude = radians(a["latitude"])
    to_latitude = radians(b["latitude"])
    latitude_term = sin((to_latitude - from_latitude) / 2) ** 2
    longitude_term = sin(radians(b["longitude"] - a["longitude"]) / 2) ** 2
    haversine = latitude_term + cos(from_latitude) * cos(to_latitude) * longitude_term
    central_angle = 2 * asin(sqrt(least(haversine, lit(1.0))))
    return when(a.isNotNull() & b.isNotNull(), EARTH_RADIUS_KM * central_angle)


def to_unit_vector(point: Column) -> dict[str, Column]:
    """Convert a location to a 3D unit vector, avoiding edge cases at the poles and antimeridian."""
    latitude = radians(point["latitude"])
    longitude = radians(point["longitude"])
    return {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }
