"""Single-step queries over the data lake, for debugging which step of a job changed or dropped a value."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from skyledger.defaults import HOME_CARRIER, HUBS
from skyledger.functions import text, times
from skyledger.operators import columns
from skyledger.operators.dedupe import keep_first
from skyledger.operators.lookup import lookup
from skyledger.plans.collection import answers, requests
from skyledger.plans.flights import enrich
from skyledger.plans.flights.extracts import CLOCK_COLUMNS, normalize_records
from skyledger.plans.segments import aircraft, merge
from skyledger.plans.segments.cleaning import METRIC_COLUMNS
from skyledger.plans.segments.files import SEGMENT_ALIASES
from skyledger.plans.weather import reports
from skyledger.runtime.scratch import make_scratch_path
from skyledger.sources import csv_files, json_files, json_types
from skyledger.sources.archive import restore_whole_files
from skyledger.sources.tables import read_table, read_tables


def _select_raw_and_parsed(
    df: DataFrame, parse: Callable[[str], Column], *names: str
) -> DataFrame:
    """Select the ID (first) column, then each named column followed by its parsed value as `<name>_read`."""
    output_cols = (
        col for name in names for col in (name, parse(name).alias(f"{name}_read"))
    )
    return df.select(df.columns[0], *output_cols)


def normalize_keys(spark: SparkSession, lake: str) -> DataFrame:
    """Return each flight's raw and normalized carrier and airport codes."""
    return _select_raw_and_parsed(
        read_table(spark, lake, "flights"),
        text.cleaned,
        "mkt_unique_carrier",
        "origin",
        "dest",
    )


def normalize_codes(spark: SparkSession, lake: str) -> DataFrame:
    """Return each segment's raw aircraft type and its normalized lookup code."""
    return _select_raw_and_parsed(
        read_table(spark, lake, "segments"), text.aircraft_code, "aircraft_type"
    )


def normalize_descriptions(spark: SparkSession, lake: str) -> DataFrame:
    """Return each segment's aircraft description and the normalized key used to look up its code."""
    return _select_raw_and_parsed(
        decode_aircraft(spark, lake), text.description_key, "description"
    )


def coerce_numeric(spark: SparkSession, lake: str) -> DataFrame:
    """Return each segment's year, month and metric columns, both raw and parsed as integers."""
    return _select_raw_and_parsed(
        read_table(spark, lake, "segments"),
        text.whole_number,
        "flight_year",
        "month_num",
        *METRIC_COLUMNS,
    )


def normalize_hhmm(spark: SparkSession, lake: str) -> DataFrame:
    """Return each flight's raw HHMM times and the zero-padded values that enrichment writes."""
    return _select_raw_and_parsed(
        read_table(spark, lake, "flights"), times.padded_clock, *CLOCK_COLUMNS
    )


def parse_clock_columns(spark: SparkSession, lake: str) -> DataFrame:
    """Return each flight's HHMM times, both raw and parsed as minutes since midnight."""
    return _select_raw_and_parsed(
        read_table(spark, lake, "flights"), times.clock_minutes, *CLOCK_COLUMNS
    )


def parse_date_column(spark: SparkSession, lake: str) -> DataFrame:
    """Return each flight's raw date string and its parsed timestamp."""
    return _select_raw_and_parsed(
        read_table(spark, lake, "flights"), times.parse_flight_time, "fl_date"
    )


def derive_year_month(spark: SparkSession, lake: str) -> DataFrame:
    """Derive the year and month used to join each flight to the filings."""
    return parse_date_column(spark, lake).withColumns(
        times.year_and_month("fl_date_read")
    )


def compose_event_time(spark: SparkSession, lake: str) -> DataFrame:
    """Combine each flight's date with its actual departure and arrival times, before time bucketing."""
    flights_with_date = read_table(spark, lake, "flights").withColumn(
        "day", times.flight_date("fl_date")
    )
    return _select_raw_and_parsed(
        flights_with_date,
        lambda time_col: times.on_day("day", times.clock_minutes(time_col)),
        "dep_time",
        "arr_time",
    )


def drop_invalid_times(spark: SparkSession, lake: str) -> DataFrame:
    """Keep the weather reports that have a station and an observation time."""
    return reports.filter_usable_reports(read_table(spark, lake, "weather"))


def round_times(spark: SparkSession, lake: str) -> DataFrame:
    """Return each usable weather report's observation time and its time bucket."""
    return _select_raw_and_parsed(
        drop_invalid_times(spark, lake), times.bucket, "valid"
    )


def fill_blank(spark: SparkSession, lake: str) -> DataFrame:
    """Return each position's livery, falling back to its operator when blank."""
    positions = read_table(spark, lake, "positions")
    return _select_raw_and_parsed(
        positions,
        lambda livery_col: text.fill_blank(livery_col, "operating_as"),
        "painted_as",
    )


def conform_columns(spark: SparkSession, lake: str) -> DataFrame:
    """Return each on-time record's carrier and route under the canonical column names used by the filings."""
    normalized_flights = columns.normalize_columns(
        read_table(spark, lake, "flights"), SEGMENT_ALIASES
    )
    return normalized_flights.select(
        "record_id",
        *(name for name in SEGMENT_ALIASES if name in normalized_flights.columns),
    )


def union_by_name(spark: SparkSession, lake: str) -> DataFrame:
    """Union the carrier and route rows of the filings and on-time records by name, keeping the columns of both."""
    return columns.union_by_name(
        [project_minimal(spark, lake), conform_columns(spark, lake)]
    )


def filter_carrier(
    spark: SparkSession, lake: str, carrier: str = HOME_CARRIER
) -> DataFrame:
    """Return the raw segments of one carrier."""
    return merge.filter_carrier(read_table(spark, lake, "segments"), carrier)


def filter_endpoints(spark: SparkSession, lake: str) -> DataFrame:
    """Return the raw hub-to-hub segments of all carriers."""
    return merge.filter_endpoints(read_table(spark, lake, "segments"), HUBS)


def project_minimal(spark: SparkSession, lake: str) -> DataFrame:
    """Select each segment's summary key columns and ID."""
    return merge.project_minimal(read_table(spark, lake, "segments"), "segment_id")


def dedupe_keep_first(spark: SparkSession, lake: str) -> DataFrame:
    """Deduplicate segments on the raw carrier, route and month values, keeping the first."""
    return keep_first(
        read_table(spark, lake, "segments"), merge.SUMMARY_KEY, merge.SEGMENT_ORDER
    )


def decode_aircraft(spark: SparkSession, lake: str) -> DataFrame:
    """Add the aircraft description to every segment."""
    return aircraft.decode_aircraft(
        *read_tables(spark, lake, "segments", "aircraft_types")
    )


def lookup_last_wins(spark: SparkSession, lake: str) -> DataFrame:
    """Return the description of each known aircraft code used by the segments, keeping the last of any duplicates."""
    segments, aircraft_types = read_tables(spark, lake, "segments", "aircraft_types")
    used_codes = segments.select(
        text.aircraft_code("aircraft_type").alias("aircraft_code")
    ).distinct()
    return lookup(
        used_codes,
        aircraft.build_description_lookup(aircraft_types),
        ["aircraft_code"],
        "inner",
    )


def route_month_dimension(spark: SparkSession, lake: str) -> DataFrame:
    """Return the first-listed aircraft per route and month, across all carriers."""
    return enrich.build_aircraft_lookup(decode_aircraft(spark, lake))


def join_route_month(spark: SparkSession, lake: str) -> DataFrame:
    """Join every flight to the first-listed aircraft for its route and month, across all carriers."""
    return enrich.assign_aircraft(
        normalize_records(read_table(spark, lake, "flights")),
        route_month_dimension(spark, lake),
    )


def time_grid(spark: SparkSession, lake: str) -> DataFrame:
    """Return the snapshot times of each collection run."""
    runs = requests.filter_valid_runs(read_table(spark, lake, "collection_runs"))
    return requests.build_time_grid(runs).select("run_id", "snapshot_epoch")


def batch_routes(spark: SparkSession, lake: str) -> DataFrame:
    """Return the route batches of each collection run."""
    runs = requests.filter_valid_runs(read_table(spark, lake, "collection_runs"))
    batches = requests.batch_routes(read_table(spark, lake, "routes"), runs)
    return lookup(runs, batches, ["batch_size"], "inner").select(
        "run_id", "batch_no", "route_list"
    )


def unnest_responses(spark: SparkSession, lake: str) -> DataFrame:
    """Explode every successful response into records, whether or not its request was planned."""
    return answers.unnest_responses(
        read_table(spark, lake, "responses"), ["response_id"]
    )


def sink_csv(spark: SparkSession, lake: str) -> DataFrame:
    """Export the weather table as CSV and return the exported rows."""
    weather = columns.nullify_non_finite(read_table(spark, lake, "weather"))
    exported_df, _ = csv_files.stored_as_csv(
        weather, make_scratch_path(spark, "weather-export")
    )
    return exported_df


def sink_json(spark: SparkSession, lake: str) -> DataFrame:
    """Export the positions table as JSON Lines and return the exported rows."""
    positions = columns.nullify_non_finite(read_table(spark, lake, "positions"))
    exported_df, _ = json_files.stored_as_json(
        positions, make_scratch_path(spark, "position-export")
    )
    return exported_df


def scan_json_records(spark: SparkSession, lake: str) -> DataFrame:
    """Read all records from the archived JSON files, inferring a typed column for every key."""
    files = restore_whole_files(read_table(spark, lake, "position_files"))
    typed_df = json_types.read_json_table(
        spark, files.folder, time_keys=("timestamp", "eta")
    ).table
    return files.with_file_id(
        json_types.serialize_nested_columns(typed_df), "source_file", name="source_file"
    )
