"""Great-circle geometry in degrees and nautical miles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, atan2, cos, lit, nanvl, radians, sin, sqrt

from skyledger.functions.base import ColumnOrName, column, reusable

EARTH_RADIUS_NM = 3440.065


@reusable
def on_the_globe(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that latitude and longitude are within their valid ranges. Null and NaN do not pass."""
    return column(lat).between(-90, 90) & column(lon).between(-180, 180)


@reusable
def distance_nm(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the haversine distance between two points, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(column(lat2) - column(lat1)) / 2)
    sin_half_dlon = sin(radians(column(lon2) - column(lon1)) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(lat1)) * cos(
        radians(lat2)
    ) * F.pow(sin_half_dlon, 2)
    # Floating-point error can push the haversine of antipodal points above 1, where the arcsine is NaN.
    return nanvl(asin(sqrt(haversine)), lit(math.pi / 2)) * (2 * EARTH_RADIUS_NM)


def unit_vector(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> dict[str, Column]:
    """Convert a point to `x`, `y` and `z` on the unit sphere, avoiding special cases at the poles and antimeridian."""
    lat, lon = radians(lat), radians(lon)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


@reusable
def bearing(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the initial bearing from the first point to the second, in radians clockwise from north."""
    phi1 = radians(lat1)
    phi2 = radians(lat2)
    dlon = radians(column(lon2) - column(lon1))
    return atan2(
        sin(dlon) * cos(phi2), cos(phi1) * sin(phi2) - sin(phi1) * cos(phi2) * cos(dlon)
    )
