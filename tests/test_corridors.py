"""Tests for corridor detection and track anomaly scoring, using synthetic tracks along known paths."""

import math
import random
from datetime import datetime, timedelta

import pytest

from skyledger.plans.tracks import queries
from skyledger.plans.tracks.corridors import (
    score_tracks,
    compute_track_features,
    with_corridors,
)
from skyledger.plans.tracks.sql import TRACK_SUMMARIES
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql

# Corridor name -> (lateral offset in nautical miles, track count). Positive is right of course: south when eastbound.
CORRIDORS = {"south": (40, 20), "north": (-50, 12), "direct": (0, 6)}


def generate_track_points(
    track_id, offset_nm, top_alt=35000, minutes_per_fix=10, dest="EAST"
):
    for step in range(11):
        arc_factor = math.sin(math.pi * step / 10)
        timestamp = datetime(2024, 1, 1) + timedelta(minutes=step * minutes_per_fix)
        yield track_id, timestamp, -offset_nm / 60 * arc_factor, float(step), round(
            top_alt * arc_factor
        ), " west", dest


@pytest.fixture
def tracks(table):
    rng = random.Random(1)
    points = [
        point
        for name, (offset_nm, count) in CORRIDORS.items()
        for i in range(count)
        for point in generate_track_points(
            f"{name}-{i}", rng.gauss(offset_nm, 3), rng.choice([34000, 35000, 36000])
        )
    ]
    points[5] = (*points[5][:2], 20.0, *points[5][3:])
    points += [
        *generate_track_points("detour", 150),
        *generate_track_points("low", 40, top_alt=12000),
        *generate_track_points("slow", 40, minutes_per_fix=25),
    ]
    points += [
        *generate_track_points("lost", 40, dest=None),
        next(generate_track_points("glimpsed", 40)),
    ]
    schema = "track_id string, ts timestamp_ntz, lat double, lon double, alt int, origin string, dest string"
    airports_df = table(
        "code string, lat double, lon double", [("WEST", 0.0, 0.0), ("EAST", 0.0, 10.0)]
    )
    return with_corridors(compute_track_features(table(schema, points), airports_df))


def test_corridors_are_detected_and_ranked_by_track_count_despite_outlier_point(tracks):
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            tracks, "track_id", "corridor", "corridor_bow_nm"
        )
    }
    for rank, (name, (offset_nm, count)) in enumerate(CORRIDORS.items(), start=1):
        assert [actual[f"{name}-{i}"] for i in range(count)] == [
            (rank, pytest.approx(offset_nm, abs=4))
        ] * count
    assert actual["detour"][0] == 1 and actual["lost"] == (None, None)


def test_track_without_en_route_points_defaults_to_main_corridor(tracks):
    unmeasured = collect_sorted_rows(
        tracks.filter("basis != 'measured'"),
        "track_id",
        "corridor",
        "off_corridor_nm",
        "basis",
    )
    assert unmeasured == [
        ("glimpsed", 1, None, "assumed"),
        ("lost", None, None, "unknown route"),
    ]


def test_only_injected_anomalies_are_flagged(tracks):
    anomalies_df = score_tracks(tracks.filter("track_id != 'glimpsed'")).filter(
        "unusual"
    )
    assert collect_sorted_rows(anomalies_df, "track_id", "reason") == [
        ("detour", "path"),
        ("low", "height"),
        ("slow", "duration"),
    ]


@pytest.mark.parametrize("query", [queries.route_corridors, queries.unusual_tracks])
def test_returns_one_row_per_track(spark, awkward_lake, query):
    columns = ["track_id", "origin", "dest"]
    assert_same_rows(
        query(spark, awkward_lake).select(columns),
        run_sql(TRACK_SUMMARIES, awkward_lake).select(columns),
    )
