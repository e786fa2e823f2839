"""Geospatial helpers for a spherical Earth. Coordinates are in degrees and distances in metres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000


def is_valid_position(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return true where both coordinates are non-null and in range. Never returns null."""
    in_range = as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )
    return F.coalesce(in_range, F.lit(False))


def cartesian_m(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Convert to Earth-centred Cartesian coordinates in metres.

    These need no special handling at the poles or the antimeridian.
    """
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_M * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_M * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_M * F.sin(lat),
    }


def haversine_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the haversine distance between two points in metres."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
