"""Entry points that run the segment jobs on a data lake. Outputs go to new paths in the cluster's shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyledger.operators.columns import ensure_columns
from skyledger.plans.inputs import read_filings
from skyledger.plans.segments import traffic
from skyledger.plans.segments.aircraft import audit_code_round_trip
from skyledger.plans.segments.cleaning import run_cleaning
from skyledger.plans.segments.files import FILE_ORDER
from skyledger.plans.segments.merge import SUMMARY_KEY, hub_summary_options, run_merge
from skyledger.plans.segments.summary_store import SummaryStore
from skyledger.runtime.scratch import make_scratch_path
from skyledger.sources.archive import split_into_deliveries, restore_line_files
from skyledger.sources.tables import read_table, read_tables, table_path


def merge_hub_segments(spark: SparkSession, lake: str) -> DataFrame:
    """Write one row per hub-to-hub route and month for the home carrier, with its first-listed aircraft."""
    segments_path = table_path(lake, "segments")
    aircraft_path = table_path(lake, "aircraft_types")
    return run_merge(
        spark,
        [segments_path],
        make_scratch_path(spark, "hub-summary"),
        hub_summary_options(),
        aircraft_path,
    ).table


def merge_segment_files(spark: SparkSession, lake: str) -> DataFrame:
    """Union the archived segment files by column name, decode their aircraft codes and write one CSV table."""
    files = restore_line_files(read_table(spark, lake, "segment_lines"))
    output = make_scratch_path(spark, "merged-segments")
    merged = run_merge(
        spark,
        files,
        output,
        aircraft_list=table_path(lake, "aircraft_types"),
        multiline=False,
    ).table
    output_cols = [
        *SUMMARY_KEY,
        "aircraft_type",
        "departures_performed",
        "seats",
        "passengers",
        "origin_city_name",
        "description",
    ]
    return ensure_columns(
        merged, dict.fromkeys(output_cols, expr("string(NULL)"))
    ).select(*FILE_ORDER, *output_cols)


def append_segment_files(spark: SparkSession, lake: str) -> DataFrame:
    """Write the initial hub summary, then incrementally load the archived segment files, one delivery at a time."""
    segments, lines, aircraft = read_tables(
        spark, lake, "segments", "segment_lines", "aircraft_types"
    )
    store = SummaryStore(spark, make_scratch_path(spark, "summary-store"), aircraft)
    store.start(segments)
    for delivery_id, files in split_into_deliveries(restore_line_files(lines), 2):
        store.add_files(delivery_id, files, multiline=False)
    return store.read()


def clean_segments(spark: SparkSession, lake: str) -> DataFrame:
    """Write the validated, typed filings, and quarantine invalid rows with a rejection reason."""
    return run_cleaning(
        read_table(spark, lake, "segments"), make_scratch_path(spark, "clean-segments")
    ).table


def aircraft_code_round_trip(spark: SparkSession, lake: str) -> DataFrame:
    """Report which aircraft codes are unknown, lost or changed after a round trip through a minimal summary."""
    return audit_code_round_trip(
        *read_tables(spark, lake, "segments", "aircraft_types")
    )


def route_month_ambiguity(spark: SparkSession, lake: str) -> DataFrame:
    """Measure how representative the first-listed aircraft is of the aircraft flown on each route and month."""
    return traffic.compute_aircraft_ambiguity(read_filings(spark, lake))


def route_load_factors(spark: SparkSession, lake: str) -> DataFrame:
    """Compute load factors for scheduled flights by route, year, carrier and overall."""
    return traffic.compute_load_factors(read_filings(spark, lake))


def route_year_over_year(
    spark: SparkSession, lake: str, before: int = 2023, after: int = 2024
) -> DataFrame:
    """Compare each carrier's routes between two years."""
    return traffic.compare_years(read_filings(spark, lake), before, after)


def market_competition(spark: SparkSession, lake: str) -> DataFrame:
    """Compute carrier market shares and concentration per airport pair and year."""
    return traffic.compute_market_shares(read_filings(spark, lake))
