"""Collection jobs that run against a data lake, replaying its response log instead of calling the live service."""

import logging

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.collection.answers import (
    ingest_counts,
    find_pending_requests,
    make_replay_service,
)
from skyledger.plans.collection.backfill import (
    build_backfill_requests,
    find_missing_positions,
)
from skyledger.plans.collection.collector import run_collection
from skyledger.plans.collection.requests import invalid_runs, build_request_grid
from skyledger.plans.inputs import read_utc_legs
from skyledger.runtime.scratch import make_scratch_path
from skyledger.sources.outputs import write_and_reload_parquet, write_parquet
from skyledger.sources.service import REQUEST_KEY
from skyledger.sources.tables import read_tables

log = logging.getLogger(__name__)


def plan_snapshot_requests(spark: SparkSession, lake: str) -> DataFrame:
    """Return the requests for all collection runs. Runs with invalid settings are reported and skipped."""
    runs, routes = read_tables(spark, lake, "collection_runs", "routes")
    report_path = make_scratch_path(spark, "invalid-runs")
    invalid_count = write_parquet(invalid_runs(runs), report_path)
    if invalid_count:
        log.warning(
            "%d collection runs have invalid settings; they are listed in %s",
            invalid_count,
            report_path,
        )
    return build_request_grid(runs, routes)


def collect_positions(spark: SparkSession, lake: str) -> DataFrame:
    """Execute every collection run and write its position records as JSON."""
    runs, routes, responses = read_tables(
        spark, lake, "collection_runs", "routes", "responses"
    )
    return run_collection(
        runs,
        routes,
        make_replay_service(responses),
        make_scratch_path(spark, "collection"),
    ).table


def collection_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Return ingestion counts per request, batch and run, plus a grand total."""
    runs, routes, responses = read_tables(
        spark, lake, "collection_runs", "routes", "responses"
    )
    return ingest_counts(
        make_replay_service(responses)(build_request_grid(runs, routes)), runs
    )


def resume_collection(spark: SparkSession, lake: str) -> DataFrame:
    """Write the pending requests with all their columns, so `collector.send_pending_requests` can resume from them."""
    runs, routes, responses = read_tables(
        spark, lake, "collection_runs", "routes", "responses"
    )
    pending_df, _ = write_and_reload_parquet(
        find_pending_requests(build_request_grid(runs, routes), responses),
        make_scratch_path(spark, "owed"),
    )
    return pending_df.select(
        *REQUEST_KEY, "route_list", "calls", "reason", "wait_seconds"
    )


def plan_backfill_requests(spark: SparkSession, lake: str) -> DataFrame:
    """Write the requests needed to backfill home carrier flights that are missing from the position archive."""
    missing_df = find_missing_positions(
        read_utc_legs(spark, lake), *read_tables(spark, lake, "positions", "routes")
    )
    requests_df, _ = write_and_reload_parquet(
        build_backfill_requests(missing_df), make_scratch_path(spark, "backfill")
    )
    return requests_df.drop("run_id")
