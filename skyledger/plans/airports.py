"""Airport reference data lookups for coordinates and time zones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import find_in_set, lit

from skyledger.functions.geo import distance_nm, on_the_globe
from skyledger.operators.lookup import broadcast_if_small, lookup


def airport_time_zones(airports: DataFrame) -> DataFrame:
    """Return `code` and `time_zone` for airports whose zone the JVM supports, since other zones fail on conversion."""
    jvm = airports.sparkSession._jvm
    supported_zones = jvm.java.lang.String.join(
        ",", jvm.java.time.ZoneId.getAvailableZoneIds()
    )
    return broadcast_if_small(
        airports.filter(find_in_set("time_zone", lit(supported_zones)) > 0).select(
            "code", "time_zone"
        )
    )


def airport_coordinates(airports: DataFrame, prefix: str = "") -> DataFrame:
    """Return `code` and the prefixed `lat` and `lon` for airports with valid coordinates."""
    return airports.filter(on_the_globe()).selectExpr(
        "code", f"lat AS {prefix}lat", f"lon AS {prefix}lon"
    )


def with_airport_coordinates(
    df: DataFrame, airports: DataFrame, code_col: str
) -> DataFrame:
    """Add `<code_col>_lat` and `<code_col>_lon` for a column of cleaned airport codes; null where unknown."""
    return lookup(
        df,
        broadcast_if_small(airport_coordinates(airports, f"{code_col}_")),
        {"code": code_col},
    )


def with_route_coordinates(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add coordinates for the cleaned `origin` and `dest`, and the distance `route_nm`; null where unknown."""
    geocoded_df = with_airport_coordinates(
        with_airport_coordinates(df, airports, "origin"), airports, "dest"
    )
    return geocoded_df.withColumn(
        "route_nm", distance_nm("origin_lat", "origin_lon", "dest_lat", "dest_lon")
    )
