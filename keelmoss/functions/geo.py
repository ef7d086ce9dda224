"""Geospatial column expressions. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check that latitude and longitude are in range. Never true for null or NaN."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def is_placeholder(lat: Column, lon: Column) -> Column:
    """Check for (0, 0), which a transponder reports when it has no position fix."""
    return (lat == 0) & (lon == 0)


def great_circle_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the haversine distance in km between two positions, or null if any coordinate is null."""
    sin_half_dlat = F.sin(F.radians(to_lat - from_lat) / 2)
    sin_half_dlon = F.sin(F.radians(to_lon - from_lon) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat)) * sin_half_dlon**2
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def longitude_delta(from_lon: Column, to_lon: Column) -> Column:
    """Return the shortest signed longitude difference: negative westward, and +180 for opposite meridians."""
    delta = to_lon - from_lon
    return (
        F.when(delta > 180, delta - 360)
        .when(delta <= -180, delta + 360)
        .otherwise(delta)
    )


def wrap_longitude(lon: Column) -> Column:
    """Wrap a longitude that crossed the antimeridian back into [-180, 180)."""
    return F.when(lon >= 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon)
