"""Positions and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt, struct

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude in degrees to an Earth-centred (x, y, z) struct in km.

    Cartesian coordinates need no special handling at the poles or the antimeridian.
    """
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = EARTH_RADIUS_KM * cos(lat_rad)
    return struct(
        (xy_radius * cos(lon_rad)).alias("x"),
        (xy_radius * sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * sin(lat_rad)).alias("z"),
    )


def _euclidean_norm(x: Column, y: Column, z: Column) -> Column:
    return sqrt(x * x + y * y + z * z)


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance, numerically stable from identical to antipodal points."""
    diff_norm = _euclidean_norm(*(a[axis] - b[axis] for axis in AXES))
    sum_norm = _euclidean_norm(*(a[axis] + b[axis] for axis in AXES))
    return 2 * EARTH_RADIUS_KM * atan2(diff_norm, sum_norm)
