"""Aggregations and correlations that relate flight delays to weather."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from skyledger.defaults import HOME_CARRIER, LATE_MINUTES
from skyledger.functions.base import named_columns
from skyledger.functions.times import bucket, combine_date_and_time
from skyledger.operators.lookup import lookup
from skyledger.plans.delays.punctuality import DEPARTURE_DELAY
from skyledger.plans.weather.reports import payload_columns

MIN_CORRELATION_SAMPLES = 3

_WIND_BAND = """CASE WHEN arr_wind_kt < 10 THEN 'light' WHEN arr_wind_kt < 20 THEN 'fresh'
                     WHEN arr_wind_kt IS NOT NULL THEN 'strong' END"""


def aggregate_delays_by_category(legs: DataFrame) -> DataFrame:
    """Aggregate cancellations, delays and taxi times by origin and flight `category`; a null origin marks a subtotal."""
    return (
        legs.withColumn("delay", expr(DEPARTURE_DELAY))
        .groupingSets([["origin", "category"], ["category"]], "origin", "category")
        .agg(
            *named_columns(
                legs="count(*)",
                cancelled_share="avg(int(status = 'cancelled'))",
                departures="count(delay)",
                late_share=f"avg(int(delay >= {LATE_MINUTES}))",
                mean_dep_delay="avg(delay)",
                mean_taxi_out="avg(IF(delay IS NULL, NULL, taxi_out))",
            )
        )
    )


def compute_delay_correlations(
    legs: DataFrame, weather_buckets: DataFrame
) -> DataFrame:
    """Compute the correlation and regression slope of departure delay against each weather measurement, per origin.

    Legs use the same join key as weather attachment: the time bucket of the actual departure time on the flight date.
    """
    flown_legs = legs.filter("status = 'flown' AND dep_delay IS NOT NULL")
    departure_bucket = bucket(combine_date_and_time("fl_date", "actual_dep"))
    legs_with_weather = lookup(
        flown_legs,
        weather_buckets,
        {"station": "origin", "valid": departure_bucket},
        "inner",
    )
    stats = (
        legs_with_weather.unpivot(
            ["origin", "dep_delay"],
            payload_columns(weather_buckets),
            "measure",
            "value",
        )
        .filter("value IS NOT NULL")
        .groupBy("origin", "measure")
        .agg(
            *named_columns(
                pairs="count(*)",
                together="covar_pop(value, dep_delay)",
                value_spread="var_pop(value)",
                delay_spread="var_pop(dep_delay)",
                # Compare min and max: the variance of a constant is not exactly 0 after merging partial aggregates.
                value_varies="min(value) < max(value)",
                delay_varies="min(dep_delay) < max(dep_delay)",
            )
        )
    )
    correlation = "try_divide(together, sqrt(value_spread * delay_spread))"
    return stats.filter(f"pairs >= {MIN_CORRELATION_SAMPLES}").selectExpr(
        "origin",
        "measure",
        "pairs",
        f"IF(value_varies AND delay_varies, {correlation}, NULL) AS correlation",
        "IF(value_varies, IF(delay_varies, try_divide(together, value_spread), 0), NULL) AS slope",
    )


def build_delay_cube(
    hub_flights: DataFrame, legs: DataFrame, carrier: str = HOME_CARRIER
) -> DataFrame:
    """Build a cube of a carrier's hub-to-hub arrival delay by aircraft, destination and arrival wind band.

    `rolled_up` is the grouping ID, a bitmask of the aggregated dimensions: 4 for aircraft, 2 for destination, 1 for wind.
    """
    arrivals = legs.filter(col("carrier") == carrier).filter(
        "status = 'flown' AND arr_delay IS NOT NULL"
    )
    dimensions = ("description", "dest", "wind_band")
    agg_exprs = {
        "legs": "count(*)",
        "late_legs": f"count_if(arr_delay >= {LATE_MINUTES})",
        "mean_arr_delay": "avg(arr_delay)",
    }
    return (
        hub_flights.withColumn("wind_band", expr(_WIND_BAND))
        .join(arrivals.select("record_id", "arr_delay"), "record_id")
        .cube(*dimensions)
        .agg(*named_columns(rolled_up="int(grouping_id())", **agg_exprs))
        .select("rolled_up", *dimensions, *agg_exprs)
    )
