"""Tests for delay causes, disruption episodes, rotations and backfills on synthetic legs with hand-computed results."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from skyledger.catalog import QUERIES
from skyledger.plans.collection.backfill import (
    build_backfill_requests,
    find_missing_positions,
)
from skyledger.plans.collection.collector import send_pending_requests
from skyledger.plans.collection.requests import create_routes_df
from skyledger.plans.delays.causes import (
    compute_delay_breakdown,
    estimate_passenger_delay,
)
from skyledger.plans.delays.episodes import find_disruption_episodes
from skyledger.plans.flights.extracts import FLIGHT_SCHEMA
from skyledger.plans.flights.legs import LEG_TIMES, build_flight_legs, with_utc_times
from skyledger.plans.network.rotations import run_rotations, with_rotations
from skyledger.plans.network.sql import ROTATION_LEGS
from skyledger.plans.weather.reports import deduplicate_reports
from skyledger.sources.service import ServiceResponse, fetch_snapshots
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql

AIRPORT_TIMEZONES = [
    ("AAA", "UTC"),
    ("BBB", "UTC"),
    ("CCC", "UTC"),
    ("PAR", "Europe/Paris"),
]
NEW_YEAR_EPOCH = 1704067200


def at(hour, minute=0, day=1):
    return datetime(2024, 1, day, hour, minute)


@pytest.fixture
def legs(table):
    """Return a factory that builds legs, numbered from 1, from strings of `day origin dest` and six HHMM times.

    A string with only two times (scheduled departure and arrival) describes a cancelled leg.
    """

    def parse_leg(record_id, spec):
        day, origin, dest, *times = spec.split()
        cancelled = len(times) == 2
        times = [times[0], None, None, times[1], None, None] if cancelled else times
        return (
            record_id,
            at(0, day=int(day)).date(),
            "AA",
            record_id,
            origin,
            dest,
            *times,
            float(cancelled),
            0.0,
        )

    def build_legs(*specs):
        flights_df = table(
            f"record_id long, {FLIGHT_SCHEMA}",
            list(itertools.starmap(parse_leg, enumerate(specs, 1))),
        )
        return with_utc_times(
            build_flight_legs(flights_df, *LEG_TIMES),
            table("code string, time_zone string", AIRPORT_TIMEZONES),
        )

    return build_legs


def test_delay_breakdown_uses_lower_medians_as_baseline(legs):
    legs_df = legs(
        "1 AAA PAR 0800 0800 0810 1030 1015 1010",
        "1 AAA PAR 0900 0920 0950 1130 1208 1200",
        "1 AAA PAR 1000 1000 0950 1230 1230 1225",
        "1 AAA PAR 1100 1330",
    )
    # The median taxi-out, airborne and taxi-in times are 10, 60 and 5 minutes, out of 90 scheduled.
    # The third leg is excluded because its takeoff precedes its gate departure.
    assert collect_sorted_rows(
        compute_delay_breakdown(legs_df).drop("carrier", "origin", "dest")
    ) == [
        (1, -15, 0, 0, 0, 0, 15),
        (2, 38, 20, 20, 10, 3, 15),
    ]


def test_cancelled_leg_passengers_are_rebooked_on_next_actual_departure(legs, table):
    legs_df = legs(
        "1 AAA BBB 0800 0900",
        "1 AAA BBB 0730 0800 0810 0830 0850 0845",
        "1 AAA BBB 0800 0800 0810 0900 0855 0850",
        "1 AAA BBB 1200 1300",
        "9 AAA BBB 1200 1200 1210 1300 1310 1305",
        "9 AAA BBB 1800 1900",
        "9 BBB AAA 2000 2000 2010 2100 2130 2125",
    )
    key_schema = "carrier string, origin string, dest string, flight_year int, month_num int, service_class string"
    segment_rows = [
        ("F", 900, 10),
        ("F", 2100, 20),
        ("F", None, 5),
        ("F", 70, 0),
        ("L", 999, 1),
    ]
    segment_rows = [("AA", "AAA", "BBB", 2024, 1, *values) for values in segment_rows]
    segments_df = table(
        f"{key_schema}, passengers int, departures_performed int", segment_rows
    )
    rebooking_delay_minutes = 8 * 1440 + 10
    assert collect_sorted_rows(
        estimate_passenger_delay(legs_df, segments_df),
        "record_id",
        "replacement_id",
        "passenger_minutes",
    ) == [
        *(
            (1, 2, 0),
            (2, None, 2000),
            (3, None, 0),
            (4, 5, 100 * rebooking_delay_minutes),
        ),
        *((5, None, 1000), (6, None, None), (7, None, None)),
    ]


def test_episode_links_consecutive_hours_and_airports_connected_by_disrupted_legs(
    legs, table
):
    def delayed_leg(origin, hour):
        return f"1 {origin} CCC {hour:02}00 {hour:02}20 {hour:02}30 2300 2320 2315"

    on_time_leg = "1 CCC AAA 0500 0500 0510 0600 0600 0555"
    legs_df = legs(
        *(
            delayed_leg("AAA", 8),
            delayed_leg("AAA", 8),
            delayed_leg("AAA", 9),
            "1 AAA PAR 0930 1250",
        ),
        # The leg above is due in Paris at 11:50 UTC, so it links to the 11:00 and 12:00 UTC hours but not to 14:00.
        *(
            delayed_leg("PAR", 13),
            delayed_leg("PAR", 13),
            "1 PAR BBB 1500 1600",
            "1 PAR BBB 1559 1700",
        ),
        *(
            delayed_leg("BBB", 5),
            delayed_leg("CCC", 5),
            delayed_leg("CCC", 5),
            on_time_leg,
            on_time_leg,
            on_time_leg,
        ),
    )
    schema = "report_id long, station string, valid string, visibility_mi double, ceiling_ft double"
    fog_reports_df = deduplicate_reports(
        table(schema, [(1, "AAA", "2024-01-01 07:50", 0.5, None)]),
        "visibility_mi",
        "ceiling_ft",
    )
    assert collect_sorted_rows(find_disruption_episodes(legs_df, fog_reports_df)) == [
        ("AAA", at(8), at(13), 2, 3, 6, 1, 100, 0.5),
        ("PAR", at(14), at(15), 1, 1, 2, 2, 0, 0.0),
    ]


def test_backfill_requests_only_positions_missing_from_archive(
    spark, legs, table, tmp_path
):
    legs_df = legs(
        "1 AAA BBB 0800 0800 0810 0900 0900 0855",
        "1 AAA BBB 0820 0820 0825 0850 0850 0845",
        "1 BBB CCC 0820 0820 0825 0850 0850 0845",
        "1 PAR AAA 0920 0920 0925 0850 0850 0845",
        "1 BBB AAA 0820 0820 0825 0850 0850 0845",
        "1 AAA BBB 1005 1005 1010 1025 1025 1020",
        "1 AAA BBB 1200 1300",
    )
    position_rows = [
        (at(7, 59), " aaa", "aa1"),
        (at(8, 45), "AAA", "AA1"),
        (at(9), "BBB", "AA1"),
        (None, "AAA", "AA1"),
    ]
    routes_df = create_routes_df(spark, ["PAR-AAA", "aaa - bbb", "BBB-CCC", "PAR-AAA"])
    missing_df = find_missing_positions(
        legs_df,
        table("ts timestamp_ntz, origin string, flight string", position_rows),
        routes_df,
    )
    requests_df = build_backfill_requests(missing_df, run_id=7, batch_size=2)
    assert collect_sorted_rows(requests_df) == [
        (7, NEW_YEAR_EPOCH + 17 * 1800, 1, "PAR-AAA,AAA-BBB", 3),
        (7, NEW_YEAR_EPOCH + 17 * 1800, 2, "BBB-CCC", 1),
        (7, NEW_YEAR_EPOCH + 18 * 1800, 1, "AAA-BBB", 1),
    ]
    empty_response = ServiceResponse(status=200, retry_after=None, body='{"data": []}')
    result = send_pending_requests(
        requests_df,
        lambda batch_df: fetch_snapshots(batch_df, lambda query: empty_response, 1),
        str(tmp_path),
    )
    assert result.figures == {"requests_sent": 3}


def is_valid_connection(leg, prev_leg):
    turnaround = leg.sched_dep_utc - prev_leg.sched_arr_utc
    return (leg.carrier, leg.origin) == (
        prev_leg.carrier,
        prev_leg.dest,
    ) and turnaround >= timedelta(minutes=30)


def validate_and_count_rotations(rows):
    """Assert that each rotation is a valid sequence of legs and return the rotation count per carrier."""
    rotations = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.leg_no):
        rotations[row.rotation_id].append(row)
    for rotation_id, rotation in rotations.items():
        assert [leg.leg_no for leg in rotation] == list(range(1, len(rotation) + 1))
        assert (rotation[0].record_id, rotation[0].ground_minutes) == (
            rotation_id,
            None,
        )
        for prev_leg, leg in itertools.pairwise(rotation):
            assert is_valid_connection(leg, prev_leg)
            assert (
                prev_leg.sched_arr_utc + timedelta(minutes=leg.ground_minutes)
                == leg.sched_dep_utc
            )
    return Counter(rotation[0].carrier for rotation in rotations.values())


def reference_min_rotations(rows):
    """Count the legs per carrier that have no predecessor in a maximum matching found by augmenting paths."""
    successors = {}

    def try_augment(leg, visited):
        for prev_leg in rows:
            if is_valid_connection(leg, prev_leg) and prev_leg not in visited:
                visited.add(prev_leg)
                if prev_leg not in successors or try_augment(
                    successors[prev_leg], visited
                ):
                    successors[prev_leg] = leg
                    return True
        return False

    return Counter(leg.carrier for leg in rows if not try_augment(leg, set()))


def test_rotation_count_equals_minimum_from_maximum_matching(table):
    rng, rows = random.Random(5), []
    for record_id in range(250):
        departure = at(0) + timedelta(minutes=30 * rng.randrange(150))
        arrival = departure + timedelta(minutes=rng.choice([29, 30, 31, 600]))
        rows.append(
            (record_id, rng.choice("XY"), *rng.choices("ABC", k=2), departure, arrival)
        )
    invalid_rows = [
        (900, "X", "A", "B", at(9), at(9)),
        (901, "X", "A", "B", None, at(9)),
    ]
    route_schema = "record_id long, carrier string, origin string, dest string"
    schedule_df = table(
        f"{route_schema}, sched_dep_utc timestamp_ntz, sched_arr_utc timestamp_ntz",
        rows + invalid_rows,
    )
    actual = with_rotations(schedule_df).collect()
    assert sorted(row[:6] for row in actual) == rows and validate_and_count_rotations(
        actual
    ) == reference_min_rotations(actual)


def test_rotations_assign_aircraft_fifo_and_write_fleet_summary(spark, legs, tmp_path):
    legs_df = legs(
        *("1 AAA BBB 0800 0900", "1 CCC BBB 0700 0850", "1 BBB AAA 0919 1000"),
        *["1 BBB CCC 0930 1100"] * 2,
    )
    result = run_rotations(legs_df, str(tmp_path))
    assert collect_sorted_rows(
        result.table, "record_id", "rotation_id", "leg_no", "ground_minutes"
    ) == [
        *(
            (1, 1, 1, None),
            (2, 2, 1, None),
            (3, 3, 1, None),
            (4, 2, 2, 40),
            (5, 1, 2, 30),
        )
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "fleets"))) == [
        ("AA", 3, 5, 35.0)
    ]


def test_each_leg_belongs_to_one_valid_rotation_on_edge_case_data(spark, awkward_lake):
    actual_df = QUERIES["schedule_rotations"](spark, awkward_lake)
    expected = run_sql(ROTATION_LEGS, awkward_lake)
    assert_same_rows(actual_df.select(*expected.column_names), expected)
    assert validate_and_count_rotations(actual_df.collect()).total() < expected.num_rows
