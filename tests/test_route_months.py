"""Tests for counting summary rows while building the route-month lookup table. All rows are synthetic."""

import pytest

from skyledger.plans.flights.enrich import (
    build_aircraft_lookup_with_count,
    build_aircraft_lookup,
)
from tests.comparison import collect_sorted_rows

SUMMARY_SCHEMA = "place long, origin string, dest string, flight_year string, month_num string, description string"
SUMMARY_ROWS = [
    (1, "JFK", "LAX", "2024", "1", "A321"),
    (2, "JFK", "LAX", "2024.0", "01", "B737"),
    (3, "JFK", "LAX", "2024", "2", "B737"),
    (4, None, "LAX", "2024", "Jan", None),
]


@pytest.mark.parametrize(
    "kept, codes", [(4, [(1, "699", "A321"), (2, "721", "A321")]), (4, []), (0, [])]
)
def test_counts_each_row_once_without_changing_lookup(table, kept, codes):
    summary_df = (
        table(SUMMARY_SCHEMA, SUMMARY_ROWS).repartition(2).filter(f"place <= {kept}")
    )
    aircraft_df = table("line_no long, code string, description string", codes)
    route_months_df, row_count = build_aircraft_lookup_with_count(
        summary_df, aircraft_df, ["place"]
    )
    assert row_count == kept
    assert collect_sorted_rows(route_months_df) == collect_sorted_rows(
        build_aircraft_lookup(summary_df, aircraft_df, ["place"])
    )
