"""Position feed statistics: record lateness, traffic estimates and route coverage."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, hll_sketch_agg, lit

from skyledger.defaults import HUBS
from skyledger.functions.base import named_columns
from skyledger.functions.text import cleaned
from skyledger.functions.times import whole_seconds_between
from skyledger.operators.lookup import lookup
from skyledger.operators.sequences import id_blocks, with_running_aggregates
from skyledger.plans.positions.selection import (
    normalize_route_columns,
    parse_route_endpoints,
)

# Inclusive upper bound of each lateness band, in seconds.
LATENESS_BANDS = {"prompt": 60, "hour": 3600, "six_hours": 21600, "day": 86400}

# 2^14 registers: at most 16 kB per sketch, with a standard error below 1%.
SKETCH_PRECISION = 14
# This many counters keep the frequent-items estimation error below 0.05% of the total record count.
MAX_TRACKED_ROUTES = 10000


def compute_daily_lateness(positions: DataFrame) -> DataFrame:
    """Count records per UTC day and lateness band, measuring lateness against the running maximum event time."""
    events = positions.select("position_id", "ts").dropna()
    with_max_ts = with_running_aggregates(
        events,
        [],
        ["position_id"],
        id_blocks("position_id"),
        maxima={"newest": col("ts")},
    )
    band_cases = " ".join(
        f"WHEN late <= {limit} THEN '{name}'" for name, limit in LATENESS_BANDS.items()
    )
    return (
        with_max_ts.withColumn("late", whole_seconds_between("ts", "newest"))
        .groupBy(
            *named_columns(
                utc_day="date(ts)", band=f"CASE {band_cases} ELSE 'longer' END"
            )
        )
        .agg(*named_columns(records="count(*)", max_late_seconds="max(late)"))
    )


def build_daily_traffic_sketches(positions: DataFrame) -> DataFrame:
    """Return the record count and HyperLogLog sketches of tracks and aircraft per origin and UTC day."""
    # Sketches ignore empty strings, so prefix every track ID to count an empty ID as a distinct value.
    track_sketch = hll_sketch_agg(concat(lit("#"), "track_id"), SKETCH_PRECISION)
    aircraft_sketch = hll_sketch_agg(cleaned("registration"), SKETCH_PRECISION)
    return (
        positions.groupBy(*named_columns(origin=cleaned("origin"), utc_day="date(ts)"))
        .agg(
            *named_columns(
                records="count(*)", tracks=track_sketch, aircraft=aircraft_sketch
            )
        )
        .dropna(subset=["origin", "utc_day"])
    )


def estimate_traffic_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and overall traffic by merging daily sketches, without rescanning the positions."""
    period = expr(
        "explode(array(string(utc_day), date_format(utc_day, 'yyyy-MM'), 'all'))"
    )
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in ("tracks", "aircraft")
    }
    grouped = sketches.withColumn("period", period).groupBy("origin", "period")
    return grouped.agg(*named_columns(records="sum(records)", **estimates))


def estimate_busiest_routes(
    positions: DataFrame, routes: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return routes with an estimated record share of at least `min_share`, flagging those in the route list.

    Each task builds one fixed-size frequent-items sketch, which avoids a shuffle by route.
    """
    # Cleaned codes are upper-case, so a lower-case separator cannot occur inside them.
    route = concat(cleaned("origin"), lit(" to "), cleaned("dest"))
    k = math.ceil(1 / min_share) * 2
    top_k_expr = f"approx_top_k(route, {k}, {max(k, MAX_TRACKED_ROUTES)})"
    top_routes = (
        positions.select(route.alias("route"))
        .dropna()
        .agg(*named_columns(total="count(*)", top=top_k_expr))
    )
    busiest_routes = (
        top_routes.selectExpr("total", "inline(top) AS (route, records)")
        .filter(f"records >= total * {min_share}")
        .selectExpr(
            "split_part(route, ' to ', 1) AS origin",
            "split_part(route, ' to ', 2) AS dest",
            "records",
        )
    )
    listed_routes = parse_route_endpoints(routes).withColumn("listed", lit(True))
    return lookup(busiest_routes, listed_routes, ["origin", "dest"]).fillna(
        {"listed": False}
    )


def audit_route_coverage(
    positions: DataFrame, routes: DataFrame, hubs: Sequence[str] = HUBS
) -> DataFrame:
    """Return the list entry count, track count and `verdict` for every route that is listed or flown between hubs."""
    entry_counts = (
        parse_route_endpoints(routes, "pos")
        .groupBy("origin", "dest")
        .agg(*named_columns(entries="count(*)"))
    )
    route_tracks = (
        positions.withColumns(normalize_route_columns())
        .select("origin", "dest", "track_id")
        .dropna()
    )
    track_counts = route_tracks.groupBy("origin", "dest").agg(
        *named_columns(tracks="count(DISTINCT track_id)")
    )
    is_hub_to_hub = col("origin").isin(*hubs) & col("dest").isin(*hubs)
    verdict = """CASE WHEN entries = 0 THEN 'missing' WHEN tracks = 0 THEN 'never_flown'
                      WHEN entries > 1 THEN 'repeated' ELSE 'covered' END"""
    joined = track_counts.join(entry_counts, ["origin", "dest"], "full").fillna(0)
    return joined.filter((col("entries") > 0) | is_hub_to_hub).withColumn(
        "verdict", expr(verdict)
    )
