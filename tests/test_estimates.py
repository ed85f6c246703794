"""Tests that compare sketch-based approximations with exact results."""

import bisect

import pytest

from skyledger.plans.delays.queries import approx_delay_quantiles
from skyledger.plans.delays.sql import SORTED_DEPARTURE_DELAYS
from skyledger.plans.positions import statistics
from skyledger.plans.positions.queries import (
    approx_busiest_routes,
    approx_distinct_traffic,
)
from skyledger.plans.positions.sql import EXACT_DISTINCT_TRAFFIC, EXACT_ROUTE_RECORDS
from tests.comparison import collect_sorted_rows, run_sql


@pytest.fixture(params=["lake", "awkward_lake"])
def any_lake(request):
    return request.getfixturevalue(request.param)


def index_rows_by_key(table):
    """Return a dict of rows keyed by their first two columns."""
    return {tuple(row.values())[:2]: row for row in table.to_pylist()}


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, any_lake):
    estimates = index_rows_by_key(approx_delay_quantiles(spark, any_lake).toArrow())
    exact = index_rows_by_key(run_sql(SORTED_DEPARTURE_DELAYS, any_lake))
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        delays = exact[key]["delays"]
        assert row["legs"] == len(delays) and row["p50"] <= row["p90"] <= row["p99"]
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}"]
            assert value in delays
            assert (
                bisect.bisect_left(delays, value)
                <= (percentile + 0.5) / 100 * len(delays) + 1
            )
            assert (
                bisect.bisect_right(delays, value)
                >= (percentile - 0.5) / 100 * len(delays) - 1
            )


def test_approx_distinct_traffic_is_within_five_percent(spark, any_lake):
    estimates = index_rows_by_key(approx_distinct_traffic(spark, any_lake).toArrow())
    exact = index_rows_by_key(run_sql(EXACT_DISTINCT_TRAFFIC, any_lake))
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        assert row["records"] == exact[key]["records"]
        for column in ("tracks", "aircraft"):
            assert row[column] == pytest.approx(exact[key][column], rel=0.05, abs=2)


def test_approx_busiest_routes_finds_all_heavy_hitters(spark, any_lake):
    estimates = index_rows_by_key(approx_busiest_routes(spark, any_lake).toArrow())
    exact = index_rows_by_key(run_sql(EXACT_ROUTE_RECORDS, any_lake))
    total = sum(row["records"] for row in exact.values())
    assert {
        route for route, row in exact.items() if row["records"] >= 0.005 * total
    } <= estimates.keys()
    for route, row in estimates.items():
        assert (
            exact[route]["records"] >= 0.004 * total
            and row["listed"] == exact[route]["listed"]
        )
        assert row["records"] == pytest.approx(
            exact[route]["records"], abs=0.001 * total
        )


def test_heavy_hitter_is_found_when_route_cardinality_exceeds_sketch_capacity(
    spark, table
):
    positions_df = spark.range(200_000).selectExpr(
        "IF(id % 200 = 0, 'a to b', string(id)) AS origin", "'c' AS dest"
    )
    busiest_df = statistics.estimate_busiest_routes(
        positions_df, table("route string", [])
    )
    assert collect_sorted_rows(busiest_df) == [
        ("A TO B", "C", pytest.approx(1000, abs=200), False)
    ]
