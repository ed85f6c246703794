"""Tests for streaming failure recovery and late data. Failures and hand-written rows are synthetic."""

import contextlib
from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.catalog import QUERIES
from skyledger.operators.columns import nullify_non_finite
from skyledger.operators.dedupe import keep_last
from skyledger.plans.flights.extracts import FLIGHT_COLUMNS
from skyledger.sources.tables import read_table
from skyledger.streaming.flights import (
    ExtractEnrichment,
    FlightBoard,
    FlightWeather,
    watch_files,
)
from skyledger.streaming.job import StreamJob, TableJob
from skyledger.streaming.positions import (
    CoverageSessions,
    HubApproaches,
    LatestPositions,
    WatermarkDeduplication,
    RouteTraffic,
)
from skyledger.streaming.sql import PUNCTUAL_POSITION_KEYS
from tests.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)

MIDNIGHT = datetime(2024, 2, 1)


def at(minutes):
    return MIDNIGHT + timedelta(minutes=minutes)


@pytest.fixture
def feed(spark, table, tmp_path):
    """Return a factory that creates a named Parquet stream and a function to append rows to it."""

    def create_stream(name, schema):
        input_dir = tmp_path / name
        input_dir.mkdir()

        def append_rows(*rows):
            table(schema, rows).write.mode("append").parquet(str(input_dir))

        return spark.readStream.schema(schema).parquet(str(input_dir)), append_rows

    return create_stream


@pytest.mark.parametrize(
    "name",
    [
        "stream_ingest_responses",
        "stream_latest_positions",
        "stream_coverage_sessions",
        "stream_flight_board",
    ],
)
def test_failure_between_write_and_commit_creates_no_duplicates(
    spark, awkward_lake, name
):
    """Cover one job of each type: insert-only, stateful update, incremental aggregation and recomputed aggregation."""
    attempted_batches = []

    def catch_up_with_restart(job, *streams):
        def store_and_fail_once(batch_df, batch_id):
            type(job).store(job, batch_df, batch_id)
            attempted_batches.append(batch_id)
            if len(attempted_batches) == 2:
                raise ConnectionError

        with mock.patch.object(job, "store", store_and_fail_once):
            with contextlib.suppress(StreamingQueryException):
                return StreamJob.catch_up(job, *streams)
            return StreamJob.catch_up(job, *streams)

    with mock.patch.object(TableJob, "catch_up", catch_up_with_restart):
        result_df = QUERIES[name](spark, awkward_lake)
    assert attempted_batches == ["batch-0", "batch-1", "batch-1", "batch-2"]
    assert_same_rows(result_df, run_sql(get_reference_sql(name), awkward_lake))


def test_late_weather_updates_flight_from_previous_day(spark, feed, tmp_path):
    route_schema = "origin string, dest string"
    flights, send_flight = feed(
        "flights", f"record_id bigint, fl_date string, {route_schema}, dep_time string"
    )
    weather, send_report = feed(
        "weather",
        "report_id bigint, station string, valid string, temp double, wind double",
    )

    def restart_and_collect():
        job = FlightWeather(
            spark, str(tmp_path / "job"), {"temp": "double", "wind": "double"}
        )
        job.catch_up(flights, weather)
        return collect_sorted_rows(job.read(), "record_id", "dep_temp", "dep_wind")

    send_flight(
        (1, "2024-01-31", "DFW", "LAX", "2358"), (2, "never", "DFW", "LAX", "2358")
    )
    assert restart_and_collect() == [(1, None, None), (2, None, None)]
    send_report((9, "DFW", "2024-02-01 00:05", 50.0, 5.0))
    assert restart_and_collect() == [(1, 50.0, 5.0), (2, None, None)]
    send_report((3, "dfw", "2024-01-31 23:55", 40.0, None))
    assert restart_and_collect() == [(1, 40.0, 5.0), (2, None, None)]


def test_read_skips_deduplication_for_unrevised_flights(spark, feed, tmp_path):
    route_schema = "origin string, dest string"
    flights, send_flight = feed(
        "flights", f"record_id bigint, fl_date string, {route_schema}, dep_time string"
    )
    weather, send_report = feed(
        "weather", "report_id bigint, station string, valid string, temp double"
    )
    job = FlightWeather(spark, str(tmp_path / "job"), {"temp": "double"})
    send_flight(
        *(
            (n, "2024-02-01", "DFW" if n else "ORD", "LAX", "1200")
            for n in [*range(1000), 1]
        )
    )
    send_report(
        (5, "DFW", "2024-02-01 12:00", 50.0), (6, "ORD", "2024-02-01 12:00", 30.0)
    )
    job.catch_up(flights, weather)
    send_report((2, "ORD", "2024-02-01 12:01", 20.0))
    job.catch_up(flights, weather)
    with mock.patch(
        "skyledger.streaming.flights.keep_last", wraps=keep_last
    ) as keep_last_spy:
        assert collect_sorted_rows(job.read(), "record_id", "dep_temp") == [
            (n, 50.0 if n else 20.0) for n in range(1000)
        ]
    # Only one block of 64 IDs is deduplicated, with one extra row each for the revised flight and the duplicate.
    assert keep_last_spy.call_args.args[0].count() == 64 + 2


def test_late_record_merges_sessions_across_midnight(spark, feed, tmp_path):
    positions, send = feed(
        "positions", "registration string, ts timestamp_ntz, alt int"
    )
    job = CoverageSessions(spark, str(tmp_path / "job"))
    send(("N1", at(-30), 5), ("n1 ", at(50), None), ("N1", at(90.01), None))
    job.catch_up(positions)
    assert job.read().count() == 3
    send(("N1", at(10), 7))
    job.catch_up(positions)
    assert collect_sorted_rows(job.read()) == [
        ("N1", at(-30), at(50), 3, 7),
        ("N1", at(90.01), at(90.01), 1, None),
    ]


def test_late_record_moves_approach_to_previous_day(spark, table, feed, tmp_path):
    schema = "position_id bigint, track_id string, ts timestamp_ntz, dest string, lat double, lon double, alt int"
    positions, send = feed("positions", f"{schema}, eta timestamp_ntz")
    airports_df = table("code string, lat double, lon double", [("DFW", 33.0, -97.0)])
    job = HubApproaches(spark, str(tmp_path / "job"), airports_df)
    for position_id, minutes in enumerate([5, -5]):
        send((position_id, "t", at(minutes), "dfw", 33.5, -97.0, 9000))
        job.catch_up(positions)
    assert collect_sorted_rows(job.read(), "track_id", "position_id", "entered_ts") == [
        ("t", 1, at(-5))
    ]


@contextlib.contextmanager
def untouched(folder, unrelated):
    """Assert that the block adds Parquet files, deletes none, and does not scan paths containing `unrelated`.

    The unrelated files are temporarily corrupted so that any scan of them fails.
    """
    existing_files = set(folder.rglob("*.parquet"))
    original_contents = {
        file: file.read_bytes() for file in existing_files if unrelated in str(file)
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    assert existing_files < set(folder.rglob("*.parquet"))
    for file, content in original_contents.items():
        file.write_bytes(content)


@pytest.mark.parametrize(
    ("kind", "unrelated", "column", "values"),
    [
        (LatestPositions, "shard", "records_seen", [1, 2]),
        (HubApproaches, "period", "position_id", [2, 3]),
        (RouteTraffic, "2024-02-11", "fixes", [1, 1, 2, 2]),
    ],
)
def test_late_position_does_not_scan_or_rewrite_unrelated_files(
    spark, table, feed, tmp_path, kind, unrelated, column, values
):
    base_schema = "position_id long, track_id string, registration string, ts timestamp_ntz, origin string, dest string"
    telemetry_schema = (
        "lat double, lon double, alt int, speed int, flight string, eta timestamp_ntz"
    )
    positions, send = feed("positions", f"{base_schema}, {telemetry_schema}")
    extra_args = (
        [table("code string, lat double, lon double", [("DFW", 33.0, -97.0)])]
        if kind is HubApproaches
        else []
    )
    job = kind(spark, str(tmp_path / "job"), *extra_args)
    inbound_values = ("LAX", "DFW", 33.5, -97.0, 9000)
    send(
        (1, "a", "N1", at(70), *inbound_values),
        (2, "b", "N2", at(14470), *inbound_values),
    )
    job.catch_up(positions)
    with untouched(tmp_path / "job", unrelated):
        send((3, "a", "N1", at(65), *inbound_values))
        job.catch_up(positions)
    assert collect_sorted_rows(job.read(), column) == [(value,) for value in values]


def test_late_flight_or_weather_report_updates_only_affected_rows(
    spark, feed, awkward_lake, tmp_path
):
    flights, send_flight = feed(
        "flights", read_table(spark, awkward_lake, "flights").schema.toDDL()
    )
    weather, send_report = feed(
        "weather", "report_id bigint, station string, valid string, temp double"
    )
    board_job = FlightBoard(spark, str(tmp_path / "jobs/board"))
    weather_job = FlightWeather(
        spark, str(tmp_path / "jobs/attached"), {"temp": "double"}
    )
    legs = [("2024-02-01", "DFW"), ("2024-02-01", "ORD"), ("2024-02-11", "DFW")]
    records = [
        (n, day, "AA", n, origin, "LAX", *["1200"] * 6, 0.0, 0.0)
        for n, (day, origin) in enumerate(legs)
    ]
    send_flight(*records)
    send_report((1, "DFW", "2024-02-11 12:00", 11.0))
    board_job.catch_up(flights)
    weather_job.catch_up(flights, weather)
    with untouched(tmp_path / "jobs", "2024-02-11"):
        send_report((2, "DFW", "2024-02-01 12:00", 1.0))
        weather_job.catch_up(flights, weather)
        send_flight((9, *records[0][1:-2], 1.0, 0.0))
        board_job.catch_up(flights)
    assert collect_sorted_rows(weather_job.read(), "record_id", "dep_temp") == [
        (0, 1.0),
        (1, None),
        (2, 11.0),
    ]
    assert collect_sorted_rows(board_job.read(), "origin", "legs", "cancellations") == [
        ("DFW", 1, 0),
        ("DFW", 1, 1),
        ("ORD", 1, 0),
    ]
    for table_path in ("board/board", "attached/flights"):
        assert spark.read.parquet(f"{tmp_path}/jobs/{table_path}").count() == 3 + 1


def test_records_behind_watermark_are_counted_as_late_across_restarts(
    spark, feed, tmp_path, configure
):
    configure({"spark.sql.streaming.numRecentProgressUpdates": "1"})
    positions, send = feed(
        "positions", "position_id bigint, track_id string, ts timestamp_ntz"
    )
    first_batch = [(1, "a", at(0)), (2, "a", at(180))]
    for rows in (
        first_batch,
        [(3, "a", at(180)), (4, "a", at(0)), (5, "b", at(61)), (6, None, at(200))],
        [(7, "c", at(60))],
    ):
        send(*rows)
        WatermarkDeduplication(spark, str(tmp_path / "job")).start(
            positions, availableNow=True
        ).awaitTermination()
    job = WatermarkDeduplication(spark, str(tmp_path / "job"))
    assert (collect_sorted_rows(job.read(), "position_id"), job.dropped_as_late) == (
        [(1,), (2,), (5,)],
        2,
    )


def test_deduplication_keeps_one_source_row_per_on_time_key(spark, awkward_lake):
    deduplicated_df = QUERIES["stream_dedupe_positions"](spark, awkward_lake)
    keys = collect_sorted_rows(deduplicated_df, "track_id", "ts")
    on_time_keys = {
        tuple(row.values())
        for row in run_sql(PUNCTUAL_POSITION_KEYS, awkward_lake).to_pylist()
    }
    assert len(keys) == len(set(keys)) and on_time_keys <= set(keys)
    assert deduplicated_df.exceptAll(
        nullify_non_finite(read_table(spark, awkward_lake, "positions"))
    ).isEmpty()


def test_extract_with_quoted_newline_fails_then_resumes_with_multiline(
    spark, table, write_file, tmp_path
):
    route_months_df = table(
        "origin string, dest string, flight_year int, month_num int, aircraft_type string, description string",
        [("JFK", "LAX", 2024, 2, "699", "A321")],
    )

    def write_extract(filename, *carriers):
        records = (
            f"2024/2/1,{carrier},1,JFK,LAX,800,805,820,1100,1105,1055,0,0"
            for carrier in carriers
        )
        write_file(f"inbox/{filename}", ",".join(FLIGHT_COLUMNS).upper(), *records)

    def collect_output(job):
        return collect_sorted_rows(
            job.read(), "mkt_unique_carrier", "row_no", "aircraft_type"
        )

    strict_job = ExtractEnrichment(spark, str(tmp_path / "job"), route_months_df)
    write_extract("first.csv", "AA")
    file_stream = watch_files(spark, str(tmp_path / "inbox"))
    strict_job.catch_up(file_stream)
    write_extract("second.csv", '"B\n6"', "DL")
    with pytest.raises(
        StreamingQueryException, match="Line 2 of file .*second.csv ends inside quotes"
    ):
        strict_job.catch_up(file_stream)
    assert collect_output(strict_job) == [("AA", 1, "699")]

    resumed_job = ExtractEnrichment(
        spark, strict_job.folder, route_months_df, multiline=True
    )
    resumed_job.catch_up(file_stream)
    assert collect_output(resumed_job) == [
        ("AA", 1, "699"),
        ("B\n6", 1, "699"),
        ("DL", 2, "699"),
    ]
