"""Diagnostics for fixable coverage gaps and errors in weather enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from skyledger.functions.base import named_columns
from skyledger.functions.geo import distance_nm
from skyledger.functions.times import bucket, combine_date_and_time
from skyledger.operators.lookup import lookup
from skyledger.operators.spatial import with_nearest_place
from skyledger.plans.airports import airport_coordinates
from skyledger.plans.weather.reports import payload_columns
from skyledger.runtime.scratch import checkpointed


def find_nearest_stations(
    legs: DataFrame, usable_weather: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the nearest station and its distance for each airport with coordinates and departures but no station."""
    stations = usable_weather.groupBy(col("station").alias("code")).agg(
        *named_columns(reports="count(*)")
    )
    departures = legs.groupBy(col("origin").alias("code")).agg(
        *named_columns(departures="count(*)")
    )
    airport_stats = checkpointed(
        airport_coordinates(airports)
        .join(stations, "code", "left")
        .join(departures, "code", "left")
    )
    with_nearest = with_nearest_place(
        airport_stats.filter("departures > 0 AND reports IS NULL"),
        airport_stats.filter("reports > 0"),
    )
    distance = distance_nm("lat", "lon", "nearest.lat", "nearest.lon")
    return with_nearest.select(
        *named_columns(airport="code"),
        "departures",
        *named_columns(station="nearest.code", station_nm=distance),
    )


def compute_overnight_weather_errors(legs: DataFrame, buckets: DataFrame) -> DataFrame:
    """Count arrivals whose date differs from the flight date and measure their weather error, per destination.

    For each measurement, the error is the mean absolute difference between the bucket that enrichment joins on (using
    the flight date) and the bucket of the actual arrival.
    """
    measures = payload_columns(buckets)
    arrivals = legs.filter("status = 'flown' AND date(actual_arr) != fl_date")
    for name, time in {
        "attached": combine_date_and_time("fl_date", "actual_arr"),
        "met": "actual_arr",
    }.items():
        weather_lookup = buckets.select(
            "station", "valid", struct(*measures).alias(name)
        )
        arrivals = lookup(
            arrivals, weather_lookup, {"station": "dest", "valid": bucket(time)}
        )
    error_exprs = {
        f"{name}_error": f"avg(abs(attached.{name} - met.{name}))" for name in measures
    }
    compared_count = "count_if(attached IS NOT NULL AND met IS NOT NULL)"
    return arrivals.groupBy("dest").agg(
        *named_columns(arrivals="count(*)", compared=compared_count, **error_exprs)
    )
