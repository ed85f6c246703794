"""Entry points that run the punctuality and operations reports against a data lake."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.delays import (
    causes,
    episodes,
    operations,
    punctuality,
    weather_effects,
)
from skyledger.plans.inputs import (
    read_filings,
    read_legs,
    read_weather_reports,
    read_utc_legs,
)
from skyledger.plans.weather.around_flights import CATEGORY_FIELDS, with_origin_weather
from skyledger.plans.weather.hub_chain import build_hub_arrivals
from skyledger.plans.weather.reports import BUCKET_KEY, bucket_observations
from skyledger.sources.tables import read_table, read_tables

CORRELATED_MEASURES = (
    "temp_f",
    "wind_kt",
    "gust_kt",
    "visibility_mi",
    "ceiling_ft",
    "precip_in",
)


def route_punctuality(spark: SparkSession, lake: str) -> DataFrame:
    """Return monthly on-time performance per carrier and route."""
    return punctuality.compute_on_time_performance(read_legs(spark, lake, "arr_delay"))


def rolling_airport_delay(spark: SparkSession, lake: str) -> DataFrame:
    """Return daily and trailing 7-day departure delay per airport."""
    return punctuality.compute_rolling_weekly_delay(read_legs(spark, lake, "dep_delay"))


def worst_delays(spark: SparkSession, lake: str, places: int = 10) -> DataFrame:
    """Return the longest departure delays per airport and month, with the flight category at scheduled departure."""
    top_delays = punctuality.rank_longest_delays(
        read_legs(spark, lake, "sched_dep", "dep_delay"), places
    )
    return with_origin_weather(
        top_delays, read_weather_reports(spark, lake, *CATEGORY_FIELDS)
    ).select(
        *("origin", "flight_year", "month_num", "place"),
        *(
            "record_id",
            "carrier",
            "fl_num",
            "dest",
            "sched_dep",
            "dep_delay",
            "category",
        ),
    )


def approx_delay_quantiles(spark: SparkSession, lake: str) -> DataFrame:
    """Return approximate departure delay percentiles per airport, by month and overall."""
    return punctuality.estimate_delay_quantiles(read_legs(spark, lake, "dep_delay"))


def delay_by_weather(spark: SparkSession, lake: str) -> DataFrame:
    """Return delays, cancellations and taxi times by flight category, per airport and overall."""
    legs = read_legs(spark, lake, "sched_dep", "dep_delay", "taxi_out")
    return weather_effects.aggregate_delays_by_category(
        with_origin_weather(legs, read_weather_reports(spark, lake, *CATEGORY_FIELDS))
    )


def weather_delay_correlations(spark: SparkSession, lake: str) -> DataFrame:
    """Return the correlation between each weather measurement and departure delay, per airport."""
    weather = read_table(spark, lake, "weather").select(
        "report_id", *BUCKET_KEY, *CORRELATED_MEASURES
    )
    legs = read_legs(spark, lake, "actual_dep", "dep_delay")
    return weather_effects.compute_delay_correlations(
        legs, bucket_observations(weather)
    )


def aircraft_delay_cube(spark: SparkSession, lake: str) -> DataFrame:
    """Return the home carrier's hub-to-hub arrival delay by aircraft, destination and wind band."""
    flights = build_hub_arrivals(
        *read_tables(spark, lake, "segments", "aircraft_types", "flights", "weather")
    )
    return weather_effects.build_delay_cube(
        flights, read_legs(spark, lake, "arr_delay")
    )


def airport_movements(spark: SparkSession, lake: str) -> DataFrame:
    """Return departure and arrival counts per airport and 15-minute bucket, with the running backlog."""
    return operations.count_airport_movements(
        read_legs(spark, lake, "sched_dep", "sched_arr", "actual_dep", "actual_arr")
    )


def taxi_queue(spark: SparkSession, lake: str) -> DataFrame:
    """Return the taxi queue length at pushback for each departure."""
    return operations.compute_taxi_congestion(
        read_legs(spark, lake, "actual_dep", "taxi_out")
    )


def hub_connections(spark: SparkSession, lake: str) -> DataFrame:
    """Return the number of scheduled and feasible onward connections for each hub arrival."""
    return operations.count_onward_connections(
        read_legs(spark, lake, "sched_dep", "sched_arr", "actual_dep", "actual_arr")
    )


def arrival_delay_breakdown(spark: SparkSession, lake: str) -> DataFrame:
    """Return each flown leg's arrival delay split into gate, taxi and airborne delay, minus schedule padding."""
    return causes.compute_delay_breakdown(read_utc_legs(spark, lake))


def passenger_delays(spark: SparkSession, lake: str) -> DataFrame:
    """Return the estimated passenger-minutes of delay per leg, from late arrival or rebooking after a cancellation."""
    legs = read_legs(
        spark, lake, "sched_dep", "sched_arr", "actual_dep", "actual_arr", "arr_delay"
    )
    return causes.estimate_passenger_delay(legs, read_filings(spark, lake))


def disruption_episodes(spark: SparkSession, lake: str) -> DataFrame:
    """Return the episodes in which delays and cancellations persisted and propagated between airports."""
    return episodes.find_disruption_episodes(
        read_utc_legs(spark, lake), read_weather_reports(spark, lake, *CATEGORY_FIELDS)
    )
