"""Tests for the delay, traffic and track reports, using small synthetic tables and hand-computed results."""

import itertools
import math
import random
from datetime import date, datetime, timedelta
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count

from skyledger.catalog import QUERIES
from skyledger.functions.geo import EARTH_RADIUS_NM
from skyledger.plans.delays.weather_effects import compute_delay_correlations
from skyledger.plans.flights.extracts import FLIGHT_COLUMNS
from skyledger.plans.tracks import airspace
from skyledger.plans.tracks.airspace import find_close_encounters
from tests.comparison import collect_sorted_rows

NM_PER_DEGREE = math.radians(EARTH_RADIUS_NM)


def at(minutes):
    return datetime(2024, 1, 1, 14) + timedelta(minutes=minutes)


TABLES = {
    "flights": (
        f"record_id {' '.join(FLIGHT_COLUMNS)}",
        (
            1,
            "2024-01-01",
            "AA",
            1,
            "DFW",
            "LAX",
            "0800",
            "0800",
            "0820",
            "1000",
            "0955",
            "0950",
            0,
            0,
        ),
        (
            2,
            "2024-01-01",
            "AA",
            2,
            "DFW",
            "LAX",
            "0750",
            "0810",
            "0825",
            "0950",
            "1010",
            "1005",
            0,
            0,
        ),
        (
            3,
            "2024-01-01",
            "AA",
            3,
            "DFW",
            "LAX",
            "0900",
            None,
            None,
            "1100",
            None,
            None,
            1,
            0,
        ),
        (
            4,
            "2024-01-03",
            "AA",
            1,
            "DFW",
            "LAX",
            "0800",
            "0840",
            "0850",
            "1000",
            "1045",
            "1040",
            0,
            0,
        ),
        (
            5,
            "2024-01-01",
            "AA",
            5,
            "LAX",
            "DFW",
            "1045",
            "1030",
            "1040",
            "1500",
            "1500",
            "1455",
            0,
            0,
        ),
    ),
    "weather": ("report_id station valid wind_kt", (1, "LAX", "2024-01-01 10:00", 25)),
    "segments": (
        "segment_id unique_carrier origin dest flight_year month_num aircraft_type service_class"
        " departures_scheduled departures_performed seats passengers distance",
        (1, *"AA DFW LAX 2023 1 614 F 1 1 100 50 1000".split()),
        (2, *"AA DFW LAX 2024 1 699 F 1 1 100 75 1000".split()),
        (3, *"DL LAX DFW 2024 1 614 F 1 1 50 25 2000".split()),
    ),
    "aircraft_types": ("line_no code description", (1, "699", "Test Jet")),
    "airports": (
        "code lat lon time_zone",
        ("DFW", 0, 0, "America/Chicago"),
        ("LAX", 0, 4, "America/Los_Angeles"),
    ),
    "positions": (
        "position_id track_id ts flight registration origin dest lat lon alt speed vspeed eta",
        (1, "a", at(0), "AA1", "N1", "DFW", "LAX", 0, 0, 0, 0, 0, None),
        (2, "a", at(10), "AA1", "N1", "DFW", "LAX", 0, 1, 10000, 300, 2000, at(222)),
        (3, "a", at(20), "AA1", "N1", "DFW", "LAX", 0, 10, 30000, 400, 0, at(234)),
        (4, "a", at(30), "AA1", "N1", "DFW", "LAX", 0, 3, 30000, 500, 0, None),
        (5, "b", at(90), None, " n1", "LAX", "DFW", 0, -0.5, 15000, None, -900, None),
    ),
}

# Report name -> (filter condition, selected columns, expected rows).
CASES = {
    "route_punctuality": (
        "true",
        "origin legs cancellations arrivals on_time_share mean_arr_delay p50_arr_delay p90_arr_delay",
        [("DFW", 4, 1, 3, 1 / 3, 20, 20, 45), ("LAX", 1, 0, 1, 1, 0, 0, 0)],
    ),
    "rolling_airport_delay": (
        "origin = 'DFW'",
        "fl_date legs mean_dep_delay week_legs week_cancelled_share week_mean_dep_delay",
        [
            (date(2024, 1, 1), 3, 10, 3, 1 / 3, 10),
            (date(2024, 1, 3), 1, 40, 4, 0.25, 20),
        ],
    ),
    "worst_delays": ("true", "place record_id dep_delay", [(1, 4, 40), (2, 2, 20)]),
    "delay_by_weather": (
        "origin = 'DFW'",
        "category legs cancelled_share departures late_share mean_dep_delay mean_taxi_out",
        [("UNKNOWN", 4, 0.25, 3, 2 / 3, 20, 15)],
    ),
    "aircraft_delay_cube": (
        "rolled_up >= 6",
        "rolled_up wind_band legs late_legs mean_arr_delay",
        [(6, None, 3, 2, 65 / 3), (6, "strong", 1, 0, -5), (7, None, 4, 2, 15)],
    ),
    "airport_movements": (
        "airport = 'DFW' AND day(bucket) = 1 AND hour(bucket) < 12",
        "hour(bucket) minute(bucket) sched_departures departures backlog",
        [(7, 45, 1, 0, 1), (8, 0, 1, 1, 1), (8, 15, 0, 1, 0), (9, 0, 1, 0, 0)],
    ),
    "taxi_queue": (
        "true",
        "record_id queue_length takeoffs_during",
        [(1, 0, 0), (2, 1, 1), (4, 0, 0), (5, 0, 0)],
    ),
    "hub_connections": (
        "true",
        "record_id planned held",
        [(1, 1, 1), (2, 1, 0), (3, 0, 0), (4, 0, 0), (5, 0, 0)],
    ),
    "route_load_factors": (
        "level IN ('carrier', 'total')",
        "carrier seats passengers seat_miles load_factor",
        [
            (None, 250, 150, 300000, 7 / 12),
            ("AA", 200, 125, 200000, 0.625),
            ("DL", 50, 25, 100000, 0.5),
        ],
    ),
    "route_year_over_year": (
        "true",
        "carrier trend growth codes_added codes_dropped",
        [
            ("AA", "continued", 0.5, ["699"], ["614"]),
            ("DL", "opened", None, ["614"], []),
        ],
    ),
    "market_competition": (
        "true",
        "flight_year passengers carriers leader leader_share concentration",
        [(2023, 50, 1, "AA", 1, 1), (2024, 100, 2, "AA", 0.75, 0.625)],
    ),
    "track_summaries": (
        "true",
        "track_id fixes max_alt path_nm direct_nm longest_gap_seconds",
        [
            ("a", 4, 30000, 17 * NM_PER_DEGREE, 3 * NM_PER_DEGREE, 600),
            ("b", 1, 15000, 0, 0, None),
        ],
    ),
    "track_jumps": (
        "true",
        "position_id speed_in_kt speed_out_kt",
        [(3, 54 * NM_PER_DEGREE, 42 * NM_PER_DEGREE)],
    ),
    "track_phases": (
        "true",
        "track_id phase_no phase fixes",
        [
            ("a", 1, "ground", 1),
            ("a", 2, "climb", 1),
            ("a", 3, "level", 2),
            ("b", 1, "descent", 1),
        ],
    ),
    "resample_tracks": (
        "interpolated",
        "minute(grid_ts) lon alt",
        [(5, 0.5, 5000), (15, 5.5, 20000), (25, 6.5, 30000)],
    ),
    "aircraft_turnarounds": (
        "true",
        "leg_no previous_track_id ground_seconds continuous",
        [(1, None, None, None), (2, "a", 3600, True)],
    ),
    "airspace_density": (
        "true",
        "lon_cell alt_band utc_hour mean_speed",
        [
            (-1, 10000, 15, None),
            (1, 10000, 14, 300),
            (3, 30000, 14, 500),
            (10, 30000, 14, 400),
        ],
    ),
    "nearest_airport": (
        "position_id IN (2, 3)",
        "nearest_code nearest_nm dest_nm",
        [
            ("DFW", NM_PER_DEGREE, 3 * NM_PER_DEGREE),
            ("LAX", 6 * NM_PER_DEGREE, 6 * NM_PER_DEGREE),
        ],
    ),
    "eta_accuracy": ("true", "*", [("LAX", 210, 2, -2, 6, 0.5)]),
}

# One aircraft's daily rotation of one-hour legs: origin, dest, scheduled hour, departure and arrival delay (minutes), tracked model.
ROTATION = (
    ("DFW", "LAX", 6, 40, 35, "B738"),
    ("LAX", "DFW", 8, 30, 15, "B738"),
    ("DFW", "LAX", 10, 15, 14, "B738"),
    ("LAX", "DFW", 12, 20, 20, "B738"),
    ("DFW", "LAX", 17, 25, 25, "A321"),
    ("DFW", "LAX", 19, 16, 16, None),
    ("LAX", "DFW", 21, 14, 14, "B738"),
)


def approx_rows(rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


@pytest.fixture(
    scope="module", params=[1, 3], ids=["one partition", "three partitions"]
)
def write_lake(request, lake, tmp_path_factory):
    def write_tables(tables):
        lake_dir = tmp_path_factory.mktemp("small-lake")
        for name, (columns, *rows) in tables.items():
            schema = pq.read_schema(f"{lake}/{name}.parquet")
            (lake_dir / f"{name}.parquet").mkdir()
            for partition in range(request.param):
                records = [
                    dict(zip(columns.split(), row, strict=True))
                    for row in rows[partition :: request.param]
                ]
                pq.write_table(
                    pa.Table.from_pylist(records, schema),
                    lake_dir / f"{name}.parquet/{partition}.parquet",
                )
        return str(lake_dir)

    return write_tables


@pytest.fixture(scope="module")
def small_lake(write_lake):
    return write_lake(TABLES)


@pytest.fixture(scope="module")
def rotation_lake(write_lake):
    flights, positions = [], []
    for leg_no, (origin, dest, hour, dep_delay, arr_delay, model) in enumerate(
        ROTATION, 1
    ):
        departure, arrival = datetime(2024, 1, 1, hour, dep_delay), datetime(
            2024, 1, 1, hour + 1, arr_delay
        )
        hhmm_times = (
            ts.strftime(fmt)
            for ts in (departure, arrival)
            for fmt in ("%H00", "%H%M", "%H%M")
        )
        flights.append(
            (leg_no, "2024-01-01", "AA", leg_no, origin, dest, *hhmm_times, 0, 0)
        )
        for ts in (departure, arrival):
            positions.append(
                (
                    len(positions),
                    f"t{leg_no}",
                    ts,
                    f"AA{leg_no}",
                    "N1",
                    model,
                    origin,
                    dest,
                    1,
                    1,
                )
            )
    rotation_tables = {
        "flights": (TABLES["flights"][0], *flights),
        "positions": (
            "position_id track_id ts flight registration aircraft_model origin dest lat lon",
            *positions,
        ),
        "airports": (
            "code time_zone",
            ("DFW", "Europe/London"),
            ("LAX", "Europe/London"),
        ),
    }
    return write_lake(TABLES | rotation_tables)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(spark, small_lake, name):
    condition, columns, expected = CASES[name]
    assert collect_sorted_rows(
        QUERIES[name](spark, small_lake).filter(condition).selectExpr(*columns.split())
    ) == approx_rows(expected)


def test_delay_chain_ends_at_on_time_arrival_long_turnaround_or_route_gap(
    spark, rotation_lake
):
    chains_df = QUERIES["knock_on_delay_chains"](spark, rotation_lake)
    assert collect_sorted_rows(
        chains_df, "record_id", "dep_delay", "root_track_id", "root_dep_delay", "depth"
    ) == [
        (1, 40, "t1", 40, 0),
        (2, 30, "t1", 40, 1),
        (3, 15, "t1", 40, 2),
        (4, 20, "t4", 20, 0),
        (5, 25, "t5", 25, 0),
        (6, 16, "t6", 16, 0),
    ]


def test_computes_tracked_model_shares_and_excludes_legs_without_description(
    spark, rotation_lake
):
    assert collect_sorted_rows(
        QUERIES["assigned_vs_tracked_aircraft"](spark, rotation_lake)
    ) == [
        ("Test Jet", None, 1, 0.25),
        ("Test Jet", "A321", 1, 0.25),
        ("Test Jet", "B738", 2, 0.5),
    ]


@pytest.mark.parametrize("partitions", [1, 4, 7])
def test_correlation_is_null_for_constant_columns(spark, configure, partitions):
    configure(
        {
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.adaptive.enabled": "false",
        }
    )
    hours_df = spark.range(616, numPartitions=partitions).selectExpr(
        "id",
        "IF(id % 2 = 0, 'VARYING', 'STEADY') AS origin",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 HOUR * id AS time",
    )
    delay_expr = "IF(origin = 'STEADY', 7, id) AS dep_delay"
    legs_df = hours_df.selectExpr(
        "origin",
        "'flown' AS status",
        "date(time) AS fl_date",
        "time AS actual_dep",
        delay_expr,
    )
    buckets_df = hours_df.selectExpr(
        "origin AS station", "time AS valid", "10.1D AS constant", "id / 2 AS rising"
    )
    assert collect_sorted_rows(
        compute_delay_correlations(legs_df, buckets_df)
    ) == approx_rows(
        [
            ("STEADY", "constant", 308, None, None),
            ("STEADY", "rising", 308, None, 0),
            ("VARYING", "constant", 308, None, None),
            ("VARYING", "rising", 308, 1.0, 2.0),
        ]
    )


@pytest.mark.parametrize("crowd_fixes", [0, 16, 10**6])
def test_encounters_in_and_near_hotspots_match_brute_force(table, crowd_fixes):
    rng, fixes = random.Random(1), {}
    # Tracks that report every ten seconds. Most stay at one location; some also report distant or nearby positions.
    for track, step in itertools.product(range(60), range(12)):
        second, alt = track % 7 + 10 * step, 12000 + 400 * track + rng.choice(
            [0, 0, 1, 500, 4000, 4001, 9000]
        )
        lon = rng.choice([0.0, 0.0, (0.0, 0.0, 0.0, 50.0, 0.5)[track % 5]])
        fixes[track, second] = (
            5000 - len(fixes),
            f"dense{track}",
            at(0) + timedelta(seconds=second),
            0.0,
            lon,
            alt,
        )
    for position_id in range(500):
        track, second = f"t{rng.randrange(1500)}", rng.choice(
            [*range(0, 150, 5), 29.5, 59.999999]
        )
        lon, alt = rng.choice([0.0, 0.0, 0.0, 0.5, rng.uniform(-1, 1)]), rng.randrange(
            10000, 40000, 500
        )
        alt += rng.randrange(2)
        fixes[track, second] = (
            position_id,
            track,
            at(0) + timedelta(seconds=second),
            0.0,
            lon,
            alt,
        )
    expected = []
    for position_id, track, ts, _, lon, alt in fixes.values():
        matches = [
            (abs(lon - other[4]) * NM_PER_DEGREE, *other[:2])
            for other in fixes.values()
            if other[1] != track
            and abs(ts - other[2]) <= timedelta(seconds=30)
            and abs(alt - other[5]) <= 2000
        ]
        if matches := sorted(match for match in matches if match[0] <= 40):
            expected.append(
                (
                    position_id,
                    track,
                    ts,
                    len({match[2] for match in matches}),
                    matches[0][2],
                    matches[0][0],
                )
            )
    schema = "position_id long, track_id string, ts timestamp_ntz, lat double, lon double, alt int"
    assert collect_sorted_rows(
        find_close_encounters(table(schema, list(fixes.values())), crowd_fixes)
    ) == approx_rows(sorted(expected))


def test_colocated_fixes_are_all_neighbours_at_scale(spark):
    ts_expr = "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 SECOND * (id % 29) AS ts"
    location_exprs = ("0D AS lat", "0D AS lon", "int(30000 + id % 1999) AS alt")
    fixes_df = spark.range(40_000).selectExpr(
        "id AS position_id", "string(id) AS track_id", ts_expr, *location_exprs
    )
    counts_df = (
        find_close_encounters(fixes_df)
        .groupBy("neighbours", "nearest_track_id")
        .agg(count("*"))
    )
    assert collect_sorted_rows(counts_df) == [(39_999, "0", 39_999), (39_999, "1", 1)]


def test_hotspot_with_frequent_reports_avoids_pairwise_join(spark):
    ts_expr = "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 10 SECONDS * (id DIV 4000) AS ts"
    location_exprs = ("0D AS lat", "0D AS lon", "int(30000 + id % 79 * 25) AS alt")
    fixes_df = spark.range(40_000).selectExpr(
        "id AS position_id", "string(id % 4000) AS track_id", ts_expr, *location_exprs
    )
    with mock.patch.object(
        airspace, "close_pairs", wraps=airspace.close_pairs
    ) as close_pairs_spy:
        assert collect_sorted_rows(
            find_close_encounters(fixes_df).groupBy("neighbours").count()
        ) == [(3999, 40_000)]
    # Fixes are never joined to each other, only to the hotspot's row for each of its two minutes.
    assert [call.args[2].count() for call in close_pairs_spy.call_args_list] == [0, 2]


def test_dense_traffic_is_aggregated_without_materializing_pairs(spark):
    ts_expr = "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 10 SECONDS * (id DIV 600) AS ts"
    location_exprs = ("0D AS lat", "id / 4096 AS lon", "30000 AS alt")
    fixes_df = spark.range(1200).selectExpr(
        "id AS position_id", "string(id % 600) AS track_id", ts_expr, *location_exprs
    )
    with mock.patch.object(
        airspace, "union_by_name", wraps=airspace.union_by_name
    ) as union_spy:
        assert collect_sorted_rows(
            find_close_encounters(fixes_df).groupBy("neighbours").count()
        ) == [(599, 1200)]
    assert sum(df.count() for df in union_spy.call_args.args[0]) == 2 * 1200
