"""Entry points that run the position jobs against a data lake, writing to new paths in the shared scratch directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.defaults import CONTINENTAL_BOUNDS, HOME_OPERATOR
from skyledger.operators.columns import nullify_non_finite
from skyledger.plans.collection.answers import (
    RECORD_ORDER,
    make_replay_service,
    unnest_responses,
)
from skyledger.plans.collection.requests import DEFAULT_BATCH_SIZE, build_request_grid
from skyledger.plans.positions import convert, selection, statistics
from skyledger.plans.positions.position_store import PositionStore
from skyledger.plans.positions.records import JSON_KEYS, run_deduplication
from skyledger.runtime.scratch import checkpointed, make_scratch_path
from skyledger.sources.archive import restore_whole_files
from skyledger.sources.csv_files import cast_columns
from skyledger.sources.json_files import (
    PROVENANCE_COLUMNS,
    parse_json_array,
    explode_records,
    write_json,
)
from skyledger.sources.outputs import write_and_reload_parquet
from skyledger.sources.service import REQUEST_KEY
from skyledger.sources.tables import read_table, read_tables

HOME_FLEET = {"operating_as": (HOME_OPERATOR,), "painted_as": (HOME_OPERATOR,)}


def dedupe_positions(spark: SparkSession, lake: str) -> DataFrame:
    """Write the first record per track and timestamp as JSON."""
    return run_deduplication(
        read_table(spark, lake, "positions"),
        make_scratch_path(spark, "distinct-positions"),
    ).table


def positions_in_bounds(
    spark: SparkSession, lake: str, bounds: str = CONTINENTAL_BOUNDS
) -> DataFrame:
    """Return the positions inside a `north,south,west,east` bounding box."""
    return nullify_non_finite(
        selection.filter_bounds(read_table(spark, lake, "positions"), bounds)
    )


def positions_by_attributes(
    spark: SparkSession, lake: str, **allowed: Sequence[str] | None
) -> DataFrame:
    """Filter positions by operator, livery, flight, callsign or registration, defaulting to `HOME_FLEET`."""
    positions = read_table(spark, lake, "positions")
    return nullify_non_finite(
        selection.filter_attributes(positions, **(allowed or HOME_FLEET))
    )


def positions_on_routes(spark: SparkSession, lake: str) -> DataFrame:
    """Return the positions on the routes that the collector requests."""
    return nullify_non_finite(
        selection.filter_routes(*read_tables(spark, lake, "positions", "routes"))
    )


def cap_snapshot_records(spark: SparkSession, lake: str, limit: int = 10) -> DataFrame:
    """Return the first `limit` records of each snapshot, with the snapshot's total record count."""
    capped = selection.limit_per_snapshot(
        nullify_non_finite(read_table(spark, lake, "positions")), limit
    )
    return capped.select(
        "position_id",
        "snapshot_ts",
        "record_no",
        "available",
        "track_id",
        "ts",
        "lat",
        "lon",
    )


def archive_snapshot_extract(
    spark: SparkSession, lake: str, step_seconds: int = 1800, limit: int = 1000
) -> DataFrame:
    """Simulate the standard home fleet collection from the archive, write it as JSON and convert it to CSV."""
    positions, routes = read_tables(spark, lake, "positions", "routes")
    filtered = selection.filter_attributes(
        selection.filter_bounds(positions, CONTINENTAL_BOUNDS), **HOME_FLEET
    )
    extract = selection.simulate_batch_snapshots(
        filtered, routes, step_seconds, DEFAULT_BATCH_SIZE, limit
    ).select(
        *("batch_no", "snapshot_ts", "record_no", "position_id", "track_id", "ts"),
        *("origin", "dest", "lat", "lon", "alt", "speed", "eta"),
    )
    output_dir = make_scratch_path(spark, "snapshot-extract")
    row_count = write_json(extract, f"{output_dir}/json")
    converted = convert.convert_json_csv(
        spark, f"{output_dir}/json", f"{output_dir}/csv", lines=True
    ).table
    return cast_columns(converted, dict(extract.dtypes)) if row_count else extract


def convert_position_files(spark: SparkSession, lake: str) -> DataFrame:
    """Convert the archived JSON files to CSV and read them back as typed records."""
    files = restore_whole_files(read_table(spark, lake, "position_files"))
    output_dir = make_scratch_path(spark, "position-csv")
    result = convert.convert_json_csv(
        spark, files.folder, output_dir, provenance=True, require_records=False
    )
    typed = convert.cast_positions(result.table).withColumnRenamed(
        "source_record", "record_no"
    )
    return files.with_file_id(typed, "source_file")


def profile_position_files(spark: SparkSession, lake: str) -> DataFrame:
    """Store the archived JSON files as a typed table, and report each field's type, completeness and range."""
    files = restore_whole_files(read_table(spark, lake, "position_files"))
    output_dir = make_scratch_path(spark, "typed-files")
    return convert.load_json_table(
        spark, files.folder, output_dir, require_records=False
    ).table


def merge_position_archive(spark: SparkSession, lake: str) -> DataFrame:
    """Store the deduplicated archive, then insert new records from the collector's responses and the saved files."""
    positions, runs, routes, responses, files = read_tables(
        spark,
        lake,
        "positions",
        "collection_runs",
        "routes",
        "responses",
        "position_files",
    )
    collector_records = unnest_responses(
        make_replay_service(responses)(build_request_grid(runs, routes)), REQUEST_KEY
    )
    documents = files.select(
        files["file_id"].alias("file"), parse_json_array("content").alias("records")
    )
    file_records = convert.expand_records_to_columns(
        explode_records(documents), list(JSON_KEYS.values())
    )

    store = PositionStore(spark, make_scratch_path(spark, "position-store"))
    store.add("archive", positions, "archive", ["position_id"])
    store.add(
        "collector",
        checkpointed(collector_records),
        "collector",
        ["run_id", *RECORD_ORDER],
    )
    store.add(
        "files",
        checkpointed(convert.cast_positions(file_records)),
        "file",
        PROVENANCE_COLUMNS,
    )
    return store.read()


def position_lateness(spark: SparkSession, lake: str) -> DataFrame:
    """Measure how far out of order records arrive, which determines the watermark delay that a stream needs."""
    return statistics.compute_daily_lateness(read_table(spark, lake, "positions"))


def approx_distinct_traffic(spark: SparkSession, lake: str) -> DataFrame:
    """Store daily sketches of each origin's tracks and aircraft, and estimate daily, monthly and total distinct counts."""
    sketches = statistics.build_daily_traffic_sketches(
        read_table(spark, lake, "positions")
    )
    stored_sketches, _ = write_and_reload_parquet(
        sketches, make_scratch_path(spark, "traffic-sketches")
    )
    return statistics.estimate_traffic_by_period(stored_sketches)


def approx_busiest_routes(spark: SparkSession, lake: str) -> DataFrame:
    """Return the routes with roughly 0.5% or more of the records, and whether the collector requests them."""
    return statistics.estimate_busiest_routes(
        *read_tables(spark, lake, "positions", "routes")
    )


def route_list_audit(spark: SparkSession, lake: str) -> DataFrame:
    """Audit the collector's route list for entries that waste requests and for flown hub routes that are missing."""
    return statistics.audit_route_coverage(
        *read_tables(spark, lake, "positions", "routes")
    )
