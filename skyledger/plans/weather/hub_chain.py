"""End-to-end hub pipeline: summarise segments, assign aircraft to flights, and join origin and destination weather."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.defaults import BUCKET_SECONDS, HOME_CARRIER, HUBS
from skyledger.functions.text import clean_value, cleaned
from skyledger.operators.lookup import computed_for_lookup
from skyledger.plans.flights.enrich import (
    assign_aircraft,
    build_aircraft_lookup_with_count,
    build_home_aircraft_lookup,
)
from skyledger.plans.flights.extracts import read_flight_inputs, normalize_records
from skyledger.plans.results import JobResult, finished
from skyledger.plans.segments.aircraft import read_aircraft_list
from skyledger.plans.segments.merge import hub_summary_options, merge_inputs
from skyledger.plans.weather.attach import (
    enrich_flights_with_weather,
    join_time_bucket,
    with_flight_buckets,
)
from skyledger.plans.weather.reports import materialize_bucket_lookup, read_weather
from skyledger.runtime.files import validate_job_paths
from skyledger.sources.csv_files import stored_as_csv
from skyledger.sources.csv_records import Multiline
from skyledger.sources.lines import Files, index_paths_by_id


def _filter_stations(weather: DataFrame, airports: Sequence[str]) -> DataFrame:
    return weather.filter(
        cleaned("station").isin([clean_value(airport) for airport in airports])
    )


def build_hub_arrivals(
    segments: DataFrame, aircraft: DataFrame, flights: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return hub flights with their aircraft and destination weather only, for arrival analyses. Writes no output."""
    enriched = assign_aircraft(
        normalize_records(flights), build_home_aircraft_lookup(segments, aircraft), HUBS
    )
    return enrich_flights_with_weather(
        enriched, _filter_stations(weather, HUBS), ends=["arr"]
    )


def run_hub_pipeline(
    spark: SparkSession,
    segments: Files,
    aircraft_list: str,
    flights: Files,
    weather: str,
    output: str,
    carrier: str = HOME_CARRIER,
    hubs: Sequence[str] = HUBS,
    bucket_seconds: int = BUCKET_SECONDS,
    *,
    time_layouts: Sequence[str] = (),
    multiline: Multiline = None,
) -> JobResult:
    """Overwrite `output` with a CSV of the hub-to-hub flights, enriched with aircraft and weather.

    All inputs and required columns are validated before the output is modified, and no intermediate state is left
    behind, so a failed run is safe to rerun. See `run_weather_enrichment` for `time_layouts` and `multiline`.
    """
    validate_job_paths(
        spark,
        [
            *index_paths_by_id(segments).values(),
            aircraft_list,
            *index_paths_by_id(flights).values(),
            weather,
        ],
        output,
    )
    aircraft = read_aircraft_list(spark, aircraft_list)
    summary, order, _ = merge_inputs(
        spark, segments, hub_summary_options(carrier, hubs), aircraft, multiline
    )
    records = read_flight_inputs(spark, flights, time_layouts, multiline)
    reports = read_weather(spark, weather, None, time_layouts, multiline)
    buckets, metrics = materialize_bucket_lookup(
        _filter_stations(reports, hubs), bucket_seconds, computed_for_lookup
    )

    aircraft_lookup, summary_row_count = build_aircraft_lookup_with_count(
        summary, aircraft, order
    )
    enriched = assign_aircraft(records, aircraft_lookup, hubs)
    table, row_count = stored_as_csv(
        join_time_bucket(with_flight_buckets(enriched, bucket_seconds), buckets), output
    )
    return finished(
        "Hub chain",
        table,
        summary_rows=summary_row_count,
        **metrics,
        hub_flights=row_count,
    )
