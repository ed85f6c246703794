"""On-time record jobs that run against a data lake. Outputs go to new paths in the cluster's shared directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.flights.enrich import (
    assign_aircraft,
    enrich_archived_extracts,
    build_home_aircraft_lookup,
)
from skyledger.plans.flights.extracts import read_flight_files, normalize_records
from skyledger.plans.flights.flight_store import FlightStore
from skyledger.plans.flights.legs import (
    count_quality_issues,
    run_timeline,
    build_schedule_history,
)
from skyledger.plans.inputs import read_filings, read_legs, read_utc_legs
from skyledger.plans.segments.traffic import reconcile_departures
from skyledger.runtime.scratch import make_scratch_path
from skyledger.sources.archive import split_into_deliveries, restore_line_files
from skyledger.sources.csv_files import stored_as_csv
from skyledger.sources.outputs import write_and_reload_parquet
from skyledger.sources.tables import read_table, read_tables


def load_flight_files(spark: SparkSession, lake: str) -> DataFrame:
    """Load the archived on-time extracts, repairing their headers, and write the typed table."""
    files = restore_line_files(read_table(spark, lake, "flight_lines"))
    records = read_flight_files(spark, files, multiline=False)
    table, _ = write_and_reload_parquet(
        records, make_scratch_path(spark, "loaded-flights")
    )
    return table


def enrich_flights(spark: SparkSession, lake: str) -> DataFrame:
    """Enrich each on-time record with the first aircraft listed for its route and month, and write the result."""
    flights, segments, aircraft = read_tables(
        spark, lake, "flights", "segments", "aircraft_types"
    )
    enriched = assign_aircraft(
        normalize_records(flights), build_home_aircraft_lookup(segments, aircraft)
    )
    table, _ = stored_as_csv(enriched, make_scratch_path(spark, "enriched-flights"))
    return table


def enrich_flight_files(spark: SparkSession, lake: str) -> DataFrame:
    """Enrich hub-to-hub flights in the archived extracts using a persisted summary that retains aircraft codes."""
    return enrich_archived_extracts(
        spark, lake, make_scratch_path(spark, "enriched-extracts")
    ).table


def upsert_flight_files(spark: SparkSession, lake: str) -> DataFrame:
    """Load the lake's legs into a flight store, then upsert the archived extracts one delivery at a time."""
    store = FlightStore(spark, make_scratch_path(spark, "flight-store"))
    store.start(read_table(spark, lake, "flights"))
    for delivery_id, files in split_into_deliveries(
        restore_line_files(read_table(spark, lake, "flight_lines")), 2
    ):
        store.add_files(delivery_id, files, multiline=False)
    return store.read()


def flight_timeline(spark: SparkSession, lake: str) -> DataFrame:
    """Write one row per leg, with local timestamps, delays and taxi times."""
    return run_timeline(
        read_table(spark, lake, "flights"), make_scratch_path(spark, "timeline")
    ).table


def flight_times_utc(spark: SparkSession, lake: str) -> DataFrame:
    """Return each leg's UTC timestamps, with block and air times that account for time zones and DST."""
    return read_utc_legs(spark, lake).select(
        *("record_id", "carrier", "fl_num", "origin", "dest"),
        *(
            "sched_dep_utc",
            "dep_utc",
            "sched_arr_utc",
            "arr_utc",
            "landing_utc",
            "block_minutes",
            "air_minutes",
        ),
    )


def schedule_history(spark: SparkSession, lake: str) -> DataFrame:
    """Return the change history of each flight's scheduled times."""
    return build_schedule_history(read_legs(spark, lake, "sched_dep", "sched_arr"))


def flight_quality_report(spark: SparkSession, lake: str) -> DataFrame:
    """Count data quality issues in the raw on-time records per carrier and month."""
    return count_quality_issues(read_table(spark, lake, "flights"))


def reconcile_flights_segments(spark: SparkSession, lake: str) -> DataFrame:
    """Reconcile departure counts between the on-time records and the traffic filings."""
    return reconcile_departures(read_legs(spark, lake), read_filings(spark, lake))
