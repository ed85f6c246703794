"""Tests for position filters, and for predicate pushdown and column pruning in Parquet scans."""

import pytest

from skyledger.catalog import QUERIES
from skyledger.plans.positions.selection import filter_attributes, filter_bounds
from tests.comparison import get_executed_plan, collect_sorted_rows


@pytest.mark.parametrize(
    "bounds",
    ["1,2,3", "a,b,c,d", "10,20,0,1", "91,0,0,1", "1,0,0,181", "nan,0,0,1", ""],
)
def test_rejects_malformed_bounding_box(table, bounds):
    with pytest.raises(ValueError):
        filter_bounds(table("lat double, lon double", []), bounds)


def test_bounding_box_can_cross_antimeridian(table):
    positions_df = table(
        "lat double, lon double",
        [(0.0, lon) for lon in (170.0, -175.0, 0.0, 200.0, float("nan"), None)],
    )
    assert collect_sorted_rows(filter_bounds(positions_df, "1,-1,170,-170"), "lon") == [
        (-175.0,),
        (170.0,),
    ]


def test_attribute_filter_requires_match_in_every_list(table):
    positions_df = table(
        "id int, flight string, callsign string",
        [(1, " aa1", "X"), (2, "AA2", None), (3, "AA3", "X")],
    )
    assert collect_sorted_rows(
        filter_attributes(positions_df, flight=["AA1", "aa2"], callsign=None), "id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        filter_attributes(positions_df, flight=["AA1", "aa2"], callsign="x"), "id"
    ) == [(1,)]
    assert filter_attributes(positions_df, flight=[]).isEmpty()
    with pytest.raises(ValueError, match="colour"):
        filter_attributes(positions_df, colour=["red"])


def get_file_scans(spark, lake, query_name):
    return [
        line
        for line in get_executed_plan(QUERIES[query_name](spark, lake)).splitlines()
        if "FileScan" in line
    ]


def test_bounding_box_filter_is_pushed_down_to_scan(spark, lake, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    (scan,) = get_file_scans(spark, lake, "positions_in_bounds")
    assert (
        "GreaterThanOrEqual(lat,24.5)" in scan and "LessThanOrEqual(lon,-66.0)" in scan
    )


@pytest.mark.parametrize(
    ("name", "tables", "unread"),
    [
        ("weather_at_schedule", 2, ["metar", "wheels_off", "arr_time"]),
        ("track_phases", 1, ["callsign", "eta"]),
        ("track_jumps", 1, ["origin", "vspeed"]),
        ("taxi_queue", 1, ["arr_time"]),
    ],
)
def test_scans_each_table_once_and_prunes_unused_columns(
    spark, awkward_lake, name, tables, unread
):
    scans = get_file_scans(spark, awkward_lake, name)
    assert len(scans) == tables
    assert not [column for column in unread for scan in scans if f"{column}#" in scan]
