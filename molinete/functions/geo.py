"""Geometry on a spherical Earth. Coordinates are in degrees and distances in kilometres."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt, struct

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check whether latitude is in [-90, 90] and longitude is in [-180, 180]."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def haversine_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the haversine distance between two points."""
    lat_term = F.pow(sin(radians(other_lat - lat) / 2), 2)
    lon_term = F.pow(sin(radians(other_lon - lon) / 2), 2)
    haversine = lat_term + cos(radians(lat)) * cos(radians(other_lat)) * lon_term
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def to_cartesian_km(lat: Column, lon: Column) -> Column:
    """Convert a point to an (x, y, z) struct, avoiding edge cases at the poles and date line."""
    axis_distance = EARTH_RADIUS_KM * cos(radians(lat))
    return struct(
        (axis_distance * cos(radians(lon))).alias("x"),
        (axis_distance * sin(radians(lon))).alias("y"),
        (EARTH_RADIUS_KM * sin(radians(lat))).alias("z"),
    )
