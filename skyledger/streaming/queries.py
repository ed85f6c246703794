"""Backfill the streaming jobs from a lake into new scratch directories on the cluster's shared storage.

A backfill delivery spans weeks or months, so these queries partition their tables more coarsely than a live job would.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.flights.enrich import build_home_aircraft_lookup
from skyledger.plans.weather.reports import payload_columns
from skyledger.runtime.scratch import make_scratch_path
from skyledger.sources.archive import restore_line_files, restored_file_id
from skyledger.sources.tables import read_table, read_tables
from skyledger.streaming import flights, positions
from skyledger.streaming.replay import replay_files, replay_tables

log = logging.getLogger(__name__)


def stream_ingest_responses(spark: SparkSession, lake: str) -> DataFrame:
    """Build the deduplicated position table from API responses."""
    job = positions.ResponseIngest(
        spark, make_scratch_path(spark, "response-ingest"), "week"
    )
    return replay_tables(job, response_id=read_table(spark, lake, "responses"))


def stream_dedupe_positions(spark: SparkSession, lake: str) -> DataFrame:
    """Deduplicate the position feed using a two-hour watermark."""
    job = positions.WatermarkDeduplication(
        spark, make_scratch_path(spark, "recent-deduplication")
    )
    deduplicated = replay_tables(job, position_id=read_table(spark, lake, "positions"))
    log.info("Dropped %d position records as late", job.dropped_as_late)
    return deduplicated


def stream_latest_positions(spark: SparkSession, lake: str) -> DataFrame:
    """Return the latest position of each aircraft."""
    job = positions.LatestPositions(spark, make_scratch_path(spark, "latest-positions"))
    return replay_tables(job, position_id=read_table(spark, lake, "positions"))


def stream_route_traffic(spark: SparkSession, lake: str) -> DataFrame:
    """Count airborne aircraft per route over a one-hour sliding window."""
    job = positions.RouteTraffic(
        spark, make_scratch_path(spark, "route-traffic"), "week"
    )
    return replay_tables(job, position_id=read_table(spark, lake, "positions"))


def stream_coverage_sessions(spark: SparkSession, lake: str) -> DataFrame:
    """Return each aircraft's sessions of continuous tracking coverage."""
    job = positions.CoverageSessions(
        spark, make_scratch_path(spark, "coverage-sessions"), "week"
    )
    return replay_tables(job, position_id=read_table(spark, lake, "positions"))


def stream_hub_approaches(spark: SparkSession, lake: str) -> DataFrame:
    """Return when each flight first came within 60 nautical miles of its destination hub."""
    positions_df, airports = read_tables(spark, lake, "positions", "airports")
    job = positions.HubApproaches(
        spark, make_scratch_path(spark, "hub-approaches"), airports, "week"
    )
    return replay_tables(job, position_id=positions_df)


def stream_flight_weather(spark: SparkSession, lake: str) -> DataFrame:
    """Join flights with weather, handling late-arriving data on either feed."""
    records, weather = read_tables(spark, lake, "flights", "weather")
    measurement_types = {
        name: dtype
        for name, dtype in weather.dtypes
        if name in payload_columns(weather)
    }
    job = flights.FlightWeather(
        spark, make_scratch_path(spark, "flight-weather"), measurement_types, "month"
    )
    return replay_tables(job, record_id=records, report_id=weather)


def stream_flight_board(spark: SparkSession, lake: str) -> DataFrame:
    """Count each airport's daily legs, cancellations, diversions and late departures, after all revisions."""
    job = flights.FlightBoard(spark, make_scratch_path(spark, "flight-board"), "month")
    return replay_tables(job, record_id=read_table(spark, lake, "flights"))


def stream_enrich_flight_files(spark: SparkSession, lake: str) -> DataFrame:
    """Replay the archived on-time extracts through a watched directory, repairing each and adding aircraft details."""
    lines, segments, aircraft = read_tables(
        spark, lake, "flight_lines", "segments", "aircraft_types"
    )
    base_dir = make_scratch_path(spark, "extract-enrichment")
    job = flights.ExtractEnrichment(
        spark, base_dir, build_home_aircraft_lookup(segments, aircraft), multiline=False
    )
    return replay_files(job, restore_line_files(lines)).select(
        restored_file_id("file").alias("file_id"),
        *(
            "row_no",
            "fl_date",
            "origin",
            "dest",
            "dep_time",
            "arr_time",
            "aircraft_type",
            "description",
        ),
    )
