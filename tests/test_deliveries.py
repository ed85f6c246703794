"""Tests for idempotent ingestion into the stored tables and quarantining of invalid input, using synthetic data."""

from skyledger.plans.flights.flight_store import FlightStore
from skyledger.plans.flights.legs import count_quality_issues, run_timeline
from skyledger.plans.positions.position_store import PositionStore
from skyledger.plans.positions.records import run_deduplication
from skyledger.plans.segments.cleaning import run_cleaning
from skyledger.plans.segments.summary_store import SummaryStore
from skyledger.sources.tables import read_table, read_tables
from tests.comparison import assert_same_rows, collect_sorted_rows


def test_older_extract_does_not_overwrite_newer_one(
    spark, awkward_lake, write_file, tmp_path
):
    store = FlightStore(spark, str(tmp_path / "store"))
    store.start(read_table(spark, awkward_lake, "flights"))
    older_files = {
        1: write_file(
            "older.csv",
            "header",
            "2030/5/1,AA,1,DFW,LAX,730",
            "no date,AA,2,DFW,LAX,730",
        )
    }
    store.add_files("older", older_files)
    store.add_files(
        "newer", {2: write_file("newer.csv", "header", "5/1/2030,aa,1,dfw,lax,,745")}
    )
    before = store.read().toArrow()

    store.add_files("older", older_files)
    store.add_files("older-under-another-name", older_files)

    assert_same_rows(store.read(), before)
    upserted_df = store.read().filter("source_file_id IS NOT NULL")
    assert collect_sorted_rows(
        upserted_df, "crs_dep_time", "dep_time", "source_file_id", "outcome"
    ) == [(None, "0745", 2, "inserted")]
    assert (tmp_path / "store/flights/flight_year=2030/month_num=5").is_dir()
    assert collect_sorted_rows(
        spark.read.parquet(store.quarantine_path).filter("delivery = 'older'"), "row_no"
    ) == [(2,)]


def test_invalid_segment_files_are_reported_and_reingestion_is_idempotent(
    spark, awkward_lake, write_file, tmp_path
):
    segments_df, aircraft_df = read_tables(
        spark, awkward_lake, "segments", "aircraft_types"
    )
    store = SummaryStore(spark, str(tmp_path / "store"), aircraft_df)
    store.start(segments_df)
    initial_count = store.read().count()
    paths = [
        write_file(
            "usable.csv",
            "CARRIER,ORIGIN,DEST,YEAR,MONTH",
            "AA,DFW,LAX,2030,1",
            "AA,DFW,LAX,2030,1",
        ),
        write_file("timeless.csv", "CARRIER,ORIGIN,DEST", "AA,ORD,LAX"),
    ]
    for _ in range(2):
        assert collect_sorted_rows(store.add_files("delivery", paths)) == [
            (2, ["flight_year", "month_num"])
        ]
        assert store.read().count() == initial_count + 1
    rejected_df = spark.read.parquet(store.rejected_path)
    assert collect_sorted_rows(rejected_df, "file_id", "missing_columns") == [
        (2, ["flight_year", "month_num"])
    ]


def test_position_merge_is_idempotent(spark, awkward_lake, tmp_path):
    positions_df = read_table(spark, awkward_lake, "positions")
    store = PositionStore(spark, str(tmp_path))
    store.add("first", positions_df, "archive", ["position_id"])
    before = store.read().toArrow()
    store.add("second", positions_df, "file", ["position_id"])
    store.add("first", positions_df, "archive", ["position_id"])
    assert_same_rows(store.read(), before)
    assert (tmp_path / "positions/utc_day=2024-01-01").is_dir()
    quarantined_df = spark.read.parquet(store.quarantine_path).filter(
        "delivery = 'first'"
    )
    assert (
        quarantined_df.count()
        == positions_df.filter("track_id IS NULL OR ts IS NULL").count()
    )


def test_cleaning_row_counts_reconcile_with_input(spark, awkward_lake, tmp_path):
    segments_df = read_table(spark, awkward_lake, "segments")
    metrics = run_cleaning(segments_df, str(tmp_path)).figures
    assert all(metrics.values()) and sum(metrics.values()) == segments_df.count()
    reasons = {
        reason
        for reason, in collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "quarantine")), "reason"
        )
    }
    assert reasons == {"no carrier", "no origin", "no dest", "bad year", "bad month"}


def test_timeline_row_counts_reconcile_with_input(spark, awkward_lake, tmp_path):
    flights_df = read_table(spark, awkward_lake, "flights")
    metrics = run_timeline(flights_df, str(tmp_path)).figures
    superseded_count = sum(
        count
        for count, in collect_sorted_rows(
            count_quality_issues(flights_df), "superseded"
        )
    )
    assert (
        metrics["legs"] + metrics["quarantined"] + superseded_count
        == flights_df.count()
    )


def test_deduplication_reports_input_and_output_counts(spark, awkward_lake, tmp_path):
    positions_df = read_table(spark, awkward_lake, "positions")
    distinct_count = positions_df.select("track_id", "ts").distinct().count()
    assert run_deduplication(positions_df, str(tmp_path)).figures == {
        "records": positions_df.count(),
        "kept": distinct_count,
    }
