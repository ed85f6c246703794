"""Entry points for running the weather jobs against a data lake. Outputs go to new paths in shared scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.columns import normalize_columns, other_columns
from skyledger.plans.flights.enrich import enrich_archived_extracts
from skyledger.plans.flights.extracts import FLIGHT_COLUMNS
from skyledger.plans.inputs import read_weather_buckets, read_legs, read_weather_reports
from skyledger.plans.segments.files import SEGMENT_ALIASES
from skyledger.plans.weather import around_flights, blind_spots, series
from skyledger.plans.weather.attach import (
    compute_match_coverage,
    run_weather_enrichment,
)
from skyledger.plans.weather.hub_chain import run_hub_pipeline
from skyledger.plans.weather.metar import decode_metar
from skyledger.plans.weather.reports import run_bucketing, filter_usable_reports
from skyledger.runtime.scratch import make_scratch_path
from skyledger.sources.csv_files import (
    read_csv_with_row_position,
    cast_columns,
    write_csv,
)
from skyledger.sources.tables import read_table, read_tables, table_path


def weather_buckets(spark: SparkSession, lake: str) -> DataFrame:
    """Export the weather table as a CSV feed, then write one row per station and 15-minute bucket."""
    weather = read_table(spark, lake, "weather")
    feed_path = make_scratch_path(spark, "weather-feed")
    write_csv(weather, feed_path)
    output_path = make_scratch_path(spark, "weather-buckets")
    return run_bucketing(
        spark, feed_path, output_path, dict(weather.dtypes), multiline=True
    ).table


def attach_weather(spark: SparkSession, lake: str) -> DataFrame:
    """Write every flight with its departure and arrival weather, and return its ID, airports and added columns."""
    flights_path = table_path(lake, "flights")
    weather_path = table_path(lake, "weather")
    enriched = run_weather_enrichment(
        spark, flights_path, weather_path, make_scratch_path(spark, "flight-weather")
    ).table
    return enriched.select(
        "record_id",
        "origin",
        "dest",
        *other_columns(enriched, "record_id", *FLIGHT_COLUMNS),
    )


def attach_weather_files(spark: SparkSession, lake: str) -> DataFrame:
    """Write the enriched extracts as CSV with weather added, preserving row order and headers, then read them back."""
    scratch_dir = make_scratch_path(spark, "weather-files")
    flights_path, feed_path, output_path = (
        f"{scratch_dir}/{name}" for name in ("flights", "weather", "attached")
    )
    enriched = enrich_archived_extracts(
        spark, lake, flights_path, ordered=True, keep_headers=True
    ).table
    weather = read_table(spark, lake, "weather").orderBy("report_id").drop("report_id")
    write_csv(weather, feed_path)
    options = {"multiline": True, "ordered": True, "keep_headers": True}
    with_weather = run_weather_enrichment(
        spark,
        flights_path,
        feed_path,
        output_path,
        payload_types=dict(weather.dtypes),
        **options,
    ).table
    output_df = cast_columns(
        read_csv_with_row_position(spark, output_path, "place"),
        dict(with_weather.dtypes + enriched.dtypes),
    )
    period_aliases = {
        name: SEGMENT_ALIASES[name] for name in ("flight_year", "month_num")
    }
    return normalize_columns(
        output_df.selectExpr("place.row_no AS out_row", "* EXCEPT (place)"),
        period_aliases,
    )


def hub_flights_with_weather(spark: SparkSession, lake: str) -> DataFrame:
    """Write the hub-to-hub flights with their likely aircraft and their origin and destination weather."""
    result = run_hub_pipeline(
        spark,
        segments=[table_path(lake, "segments")],
        aircraft_list=table_path(lake, "aircraft_types"),
        flights=[table_path(lake, "flights")],
        weather=table_path(lake, "weather"),
        output=make_scratch_path(spark, "hub-flights"),
    )
    return result.table.drop("fl_date_ts")


def weather_match_coverage(spark: SparkSession, lake: str) -> DataFrame:
    """Return the match rate of the time-bucket weather join per airport, endpoint and month."""
    return compute_match_coverage(*read_tables(spark, lake, "flights", "weather"))


def attach_nearest_weather(spark: SparkSession, lake: str) -> DataFrame:
    """Return the reports nearest in time to each leg's actual departure and arrival, within a one-hour tolerance."""
    reports = read_weather_reports(
        spark, lake, "temp_f", "wind_kt", "visibility_mi", "wx_codes"
    )
    return around_flights.find_nearest_reports(
        read_legs(spark, lake, "actual_dep", "actual_arr"), reports
    )


def weather_at_schedule(spark: SparkSession, lake: str) -> DataFrame:
    """Return the latest origin weather and flight category as of each leg's scheduled departure."""
    fields = (*around_flights.CATEGORY_FIELDS, "wind_kt", "wx_codes")
    with_weather = around_flights.with_origin_weather(
        read_legs(spark, lake, "sched_dep"), read_weather_reports(spark, lake, *fields)
    )
    return with_weather.select(
        "record_id", "report_id", "age_seconds", *fields, "category"
    )


def weather_before_departure(spark: SparkSession, lake: str) -> DataFrame:
    """Aggregate the origin's weather over the three hours before each leg's scheduled departure."""
    legs = read_legs(spark, lake, "sched_dep").select(
        "record_id", "origin", "sched_dep"
    )
    reports = read_weather_reports(spark, lake, *around_flights.LOOKBACK_FIELDS)
    return around_flights.with_pre_departure_weather(legs, reports).drop(
        "origin", "sched_dep"
    )


def weather_outages(spark: SparkSession, lake: str) -> DataFrame:
    """Find gaps in station reporting and count the departures scheduled during each gap."""
    return series.find_reporting_gaps(
        read_weather_reports(spark, lake), read_legs(spark, lake, "sched_dep")
    )


def temperature_spikes(spark: SparkSession, lake: str) -> DataFrame:
    """Find outlier temperature readings that differ implausibly from neighbouring readings."""
    return series.find_temperature_spikes(read_weather_reports(spark, lake, "temp_f"))


def low_visibility_spells(spark: SparkSession, lake: str) -> DataFrame:
    """Find periods with visibility below three miles and the departures scheduled during them."""
    return series.find_low_visibility_periods(
        read_weather_reports(spark, lake, "visibility_mi"),
        read_legs(spark, lake, "sched_dep"),
    )


def fill_weather_grid(spark: SparkSession, lake: str) -> DataFrame:
    """Build a gap-free 15-minute time series per station, forward-filling recent values."""
    measures = ("temp_f", "dew_f", "wind_kt", "visibility_mi")
    return series.forward_fill_buckets(
        read_weather_buckets(spark, lake, *measures), measures
    )


def daily_station_weather(spark: SparkSession, lake: str) -> DataFrame:
    """Aggregate weather by station and local date."""
    fields = ("temp_f", "visibility_mi", "wind_kt", "gust_kt", "precip_in", "wx_codes")
    return series.summarise_station_days(read_weather_reports(spark, lake, *fields))


def decode_report_text(spark: SparkSession, lake: str) -> DataFrame:
    """Parse pressure and cloud layers from the raw METAR text of every report."""
    return decode_metar(read_table(spark, lake, "weather"))


def substitute_stations(spark: SparkSession, lake: str) -> DataFrame:
    """Return the nearest fallback station for each airport without one, and the number of departures it would cover."""
    weather, airports = read_tables(spark, lake, "weather", "airports")
    return blind_spots.find_nearest_stations(
        read_legs(spark, lake), filter_usable_reports(weather), airports
    )


def overnight_weather_error(spark: SparkSession, lake: str) -> DataFrame:
    """Measure the error caused by joining overnight arrivals to the previous day's weather."""
    buckets = read_weather_buckets(spark, lake, "temp_f", "wind_kt", "visibility_mi")
    return blind_spots.compute_overnight_weather_errors(
        read_legs(spark, lake, "actual_arr"), buckets
    )
