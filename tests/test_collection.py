"""Tests for request planning and API collection. All services, responses and tokens are fake."""

import io
import json
import urllib.error
import urllib.parse
import urllib.response
from datetime import datetime, timedelta, timezone
from unittest import mock

import pytest

from skyledger.plans.collection.answers import find_pending_requests
from skyledger.plans.collection.collector import send_pending_requests, run_collection
from skyledger.plans.collection.requests import (
    RunConfig,
    invalid_runs,
    build_request_grid,
    create_routes_df,
    create_runs_df,
)
from skyledger.plans.positions.convert import convert_json_csv, cast_positions
from skyledger.sources.service import HttpTransport, ServiceResponse, fetch_snapshots
from tests.comparison import collect_sorted_rows, read_output_lines

START_TIME = datetime(2024, 1, 1)
START_EPOCH_SECONDS = 1704067200


def grid(spark, routes, *runs):
    return build_request_grid(
        create_runs_df(spark, runs), create_routes_df(spark, routes)
    )


def test_request_grid_covers_every_snapshot_and_route_batch(spark):
    routes = [f"A{number}-B" for number in range(82)]
    run = RunConfig(
        START_TIME,
        START_TIME + timedelta(seconds=86399),
        step_seconds=1800,
        callsigns="X1",
    )
    requests = collect_sorted_rows(
        grid(spark, routes, run),
        "request_no",
        "batch_no",
        "snapshot_epoch",
        "route_list",
        "callsigns",
    )
    assert len(requests) == 288
    assert requests[0] == (1, 1, START_EPOCH_SECONDS, ",".join(routes[:15]), "X1")
    assert requests[-1] == (
        288,
        6,
        START_EPOCH_SECONDS + 84600,
        ",".join(routes[75:]),
        "X1",
    )


def test_request_grid_handles_time_range_edge_cases(spark):
    paris_time = datetime(2024, 1, 1, 1, tzinfo=timezone(timedelta(hours=1)))
    runs = [
        RunConfig(paris_time, paris_time, run_id=1),
        RunConfig(START_TIME, START_TIME - timedelta(seconds=1), run_id=2),
        RunConfig(START_TIME, START_TIME, step_seconds=0, run_id=3),
    ]
    assert collect_sorted_rows(
        grid(spark, ["A-B"], *runs), "run_id", "snapshot_epoch"
    ) == [(1, START_EPOCH_SECONDS)]
    invalid_df = invalid_runs(create_runs_df(spark, runs))
    assert collect_sorted_rows(invalid_df, "run_id", "reason") == [
        (2, "start after end"),
        (3, "step below 1"),
    ]
    assert grid(spark, [], *runs).isEmpty()


def test_retries_only_rate_limited_requests_once(spark, tmp_path):
    responses_by_batch = {
        1: [(200, "ok", None)],
        2: [(429, "", 7), (200, "ok", None)],
        3: [(429, "", None), (429, "", 9)],
        4: [(500, "no", None)],
    }

    def transport(request):
        if request["batch_no"] not in responses_by_batch:
            raise TimeoutError
        return responses_by_batch[request["batch_no"]][request["attempt"] - 1]

    requests = grid(spark, ["A-B"] * 5, RunConfig(START_TIME, START_TIME, batch_size=1))
    responses_df = fetch_snapshots(
        requests,
        transport,
        2,
        sleep=lambda seconds: (tmp_path / f"slept-{seconds}").touch(),
    )
    assert collect_sorted_rows(
        responses_df, "batch_no", "retried", "waited_seconds", "status"
    ) == [
        (1, False, 0, 200),
        (2, True, 7, 200),
        (3, True, 60, 429),
        (4, False, 0, 500),
        (5, False, 0, None),
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["slept-60", "slept-7"]
    assert responses_df.rdd.getNumPartitions() == 2


def test_restart_skips_completed_requests(spark, tmp_path):
    call_log_path = tmp_path / "calls.txt"
    output_dir = tmp_path / "collection"
    body = json.dumps(
        {"data": [{"track_id": "ü", "timestamp": "2024-01-01T00:00:00Z"}]}
    )
    waves = []

    def transport(request):
        with call_log_path.open("a") as log:
            log.write(f"{request['request_no']}\n")
        return (500, "", None) if request["request_no"] == 1 else (200, body, None)

    def service(requests):
        waves.append(requests)
        if len(waves) == 3:
            raise ConnectionError
        return fetch_snapshots(requests, transport, 2)

    input_dfs = create_runs_df(
        spark, [RunConfig(START_TIME, START_TIME + timedelta(hours=11))]
    ), create_routes_df(spark, ["A-B"])
    with pytest.raises(ConnectionError):
        run_collection(*input_dfs, service, str(output_dir), wave_size=4)
    result = run_collection(*input_dfs, service, str(output_dir))

    assert sorted(
        request_no
        for request_no in map(int, call_log_path.read_text().split())
        if request_no != 1
    ) == list(range(2, 13))
    assert (result.figures["records"], result.figures["kept"]) == (
        11,
        1,
    ) and result.figures["requests_sent"] < 12
    assert '"track_id":"ü"' in read_output_lines(output_dir / "positions")[0]
    assert set(
        collect_sorted_rows(
            spark.read.parquet(str(output_dir / "answers")).filter("NOT finished"),
            "status",
        )
    ) == {(500,)}


def echo_service(requests):
    """Return one record per request, with a track ID built from the request's routes and parameters."""

    def transport(request):
        timestamp = datetime.fromtimestamp(
            request["snapshot_epoch"], timezone.utc
        ).isoformat()
        record = {
            "track_id": request["route_list"] + (request["parameters"] or ""),
            "timestamp": timestamp,
        }
        return 200, json.dumps({"data": [record]}), None

    return fetch_snapshots(requests, transport, 1)


def test_reused_output_dir_returns_only_currently_requested_records(spark, tmp_path):
    def collect(route, day, **filters):
        input_dfs = create_runs_df(
            spark, [RunConfig(day, day, parameters=filters)]
        ), create_routes_df(spark, [route])
        result = run_collection(
            *input_dfs, echo_service, str(tmp_path / "day"), ordered=True
        )
        return result.figures["requests_sent"], collect_sorted_rows(
            result.table, "track_id", "ts"
        )

    next_day = START_TIME + timedelta(days=1)
    assert collect("JFK-LAX", START_TIME) == (1, [("JFK-LAX", START_TIME)])
    assert collect("DFW-ORD", START_TIME) == (1, [("DFW-ORD", START_TIME)])
    assert collect("JFK-LAX", next_day) == (1, [("JFK-LAX", next_day)])
    assert collect("JFK-LAX", START_TIME, squawks="7700") == (
        1,
        [('JFK-LAX{"squawks": "7700"}', START_TIME)],
    )
    assert collect("JFK-LAX", START_TIME) == (0, [("JFK-LAX", START_TIME)])
    converted = convert_json_csv(
        spark,
        str(tmp_path / "day/positions"),
        str(tmp_path / "csv"),
        True,
        provenance=True,
    )
    assert collect_sorted_rows(cast_positions(converted.table), "ts") == [(START_TIME,)]


def test_rejects_id_key_missing_from_all_records(spark, tmp_path):
    input_dfs = create_runs_df(
        spark, [RunConfig(START_TIME, START_TIME)]
    ), create_routes_df(spark, ["A-B"])
    with pytest.raises(ValueError, match="No record has the key hex"):
        run_collection(*input_dfs, echo_service, str(tmp_path), id_key="hex")


def test_each_wave_scans_only_its_own_requests(spark, tmp_path):
    scanned_row_counts = []

    def service(wave_df):
        scanned_row_counts.append(spark.read.parquet(*wave_df.inputFiles()).count())
        return echo_service(wave_df)

    result = send_pending_requests(
        grid(spark, ["A-B"], RunConfig(START_TIME, START_TIME + timedelta(hours=29))),
        service,
        str(tmp_path),
        wave_size=10,
    )
    assert (
        len(scanned_row_counts) == 3
        and sum(scanned_row_counts) == result.table.count() == 30
    )


def test_collector_resumes_from_pending_requests(spark, table, tmp_path):
    requests = grid(
        spark,
        ["A-B", "C-D"],
        RunConfig(START_TIME, START_TIME, batch_size=1, bounds="1,0,0,1"),
    )
    response_log_df = table(
        "response_id bigint, run_id bigint, batch_no int, snapshot_epoch bigint, "
        "status int, retry_after int, body string",
        [
            (1, 1, 1, START_EPOCH_SECONDS, 200, None, "{}"),
            (2, 1, 2, START_EPOCH_SECONDS, 200, None, '{"data":['),
        ],
    )

    def service(pending_df):
        return fetch_snapshots(
            pending_df,
            lambda request: (200, f"{request['route_list']} {request['bounds']}", None),
            1,
        )

    assert collect_sorted_rows(
        send_pending_requests(
            find_pending_requests(requests, response_log_df), service, str(tmp_path)
        ).table,
        "body",
    ) == [("C-D 1,0,0,1",)]


def test_http_transport_sends_filters_and_parses_retry_after():
    transport = HttpTransport(
        "https://tracking.invalid/positions", {"Authorization": "Bearer made-up"}
    )
    request = {
        "snapshot_epoch": START_EPOCH_SECONDS,
        "route_list": "A-B,C-D",
        "record_limit": 5,
        "bounds": None,
        "attempt": 1,
    }
    request["parameters"] = '{"squawks": "7700"}'
    success_response = urllib.response.addinfourl(
        io.BytesIO("{ü}".encode()), {}, transport.url, 200
    )
    rate_limit_error = urllib.error.HTTPError(
        transport.url, 429, "", {"Retry-After": "12"}, io.BytesIO(b"slow down")
    )
    with mock.patch(
        "urllib.request.urlopen", side_effect=[success_response, rate_limit_error]
    ) as urlopen:
        assert [transport(request), transport(request)] == [
            ServiceResponse(200, "{ü}"),
            ServiceResponse(429, "slow down", 12),
        ]
    sent_request = urlopen.call_args.args[0]
    query = dict(
        urllib.parse.parse_qsl(urllib.parse.urlsplit(sent_request.full_url).query)
    )
    assert query == {
        "timestamp": str(START_EPOCH_SECONDS),
        "routes": "A-B,C-D",
        "limit": "5",
        "squawks": "7700",
    }
    assert sent_request.get_header(
        "Authorization"
    ) == "Bearer made-up" and "made-up" not in repr(transport)


def test_cli_preserves_arbitrary_response_fields_in_csv(command, write_file, tmp_path):
    def transport(request):
        record = {
            "flight_id": "a",
            "timestamp": request["snapshot_epoch"],
            "asked": {"for": request["route_list"]},
        }
        return 200, json.dumps({"data": [record, {"flight_id": "ü"}]}, indent=2), None

    http_options = {
        "url": "https://tracking.invalid",
        "headers": write_file("headers.json", '{"Accept": "text/json"}'),
    }
    run_options = {
        "start": "2024-01-01",
        "end": "2024-01-01T00:59",
        "routes": "A-B,C-D",
        "batch_size": 1,
    }
    with mock.patch(
        "skyledger.cli.HttpTransport", return_value=transport
    ) as mock_transport_cls:
        metrics = command(
            "collect-positions",
            **http_options,
            **run_options,
            id_key="flight_id",
            output=tmp_path / "day",
        )
    mock_transport_cls.assert_called_once_with(
        "https://tracking.invalid", {"Accept": "text/json"}
    )
    assert metrics == {"invalid_runs": 0, "requests_sent": 2, "records": 4, "kept": 2}
    assert sorted(read_output_lines(tmp_path / "day/positions")) == [
        '{"flight_id":"a","timestamp":1704067200,"asked":{"for":"A-B"}}',
        '{"flight_id":"ü"}',
    ]
    metrics = command(
        "convert-json",
        "--lines",
        source=tmp_path / "day/positions",
        output=tmp_path / "csv",
    )
    assert metrics == {"rows_written": 2, "malformed": 0}
    assert read_output_lines(tmp_path / "csv")[0] == "flight_id,timestamp,asked"
