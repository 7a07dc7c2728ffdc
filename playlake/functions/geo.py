"""Distances on a spherical Earth. Coordinates are in degrees, distances in metres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def haversine_distance_m(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two structs of `latitude` and `longitude`."""
    sin_dlat = F.sin(F.radians(destination.latitude - origin.latitude) / 2)
    sin_dlon = F.sin(F.radians(destination.longitude - origin.longitude) / 2)
    cos_lat_product = F.cos(F.radians(origin.latitude)) * F.cos(
        F.radians(destination.latitude)
    )
    haversine = F.least(
        sin_dlat * sin_dlat + cos_lat_product * sin_dlon * sin_dlon, F.lit(1.0)
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(haversine))


def cartesian_m(point: Column) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y` and `z`, avoiding antimeridian and pole discontinuities."""
    latitude = F.radians(point.latitude)
    longitude = F.radians(point.longitude)
    return {
        "x": EARTH_RADIUS_M * F.cos(latitude) * F.cos(longitude),
        "y": EARTH_RADIUS_M * F.cos(latitude) * F.sin(longitude),
        "z": EARTH_RADIUS_M * F.sin(latitude),
    }
