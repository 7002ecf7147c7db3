"""Geospatial column expressions, using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates(lat: Column, lon: Column) -> Column:
    """Check that coordinates are in range and are not the (0, 0) placeholder for an unknown location."""
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle (haversine) distance in metres, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(lat1)) * cos(
        radians(lat2)
    ) * F.pow(sin_half_dlon, 2)
    # Clamp to 1: floating-point error can push the haversine just above it for antipodal points.
    central_angle = 2 * asin(sqrt(least(haversine, lit(1.0))))
    return when((lat1 + lon1 + lat2 + lon2).isNotNull(), EARTH_RADIUS_M * central_angle)


def to_ecef(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to ECEF `x`, `y` and `z` in metres, which are continuous across the poles and the antimeridian."""
    axis_distance = EARTH_RADIUS_M * cos(radians(lat))
    return {
        "x": axis_distance * cos(radians(lon)),
        "y": axis_distance * sin(radians(lon)),
        "z": EARTH_RADIUS_M * sin(radians(lat)),
    }
