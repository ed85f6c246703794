"""Graph analyses of routes (from filings) and itineraries (from legs)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from skyledger.defaults import HUBS
from skyledger.functions.base import named_columns
from skyledger.operators.graphs import (
    relax_until_converged,
    connected_components,
    page_rank,
)
from skyledger.operators.lookup import lookup
from skyledger.runtime.scratch import checkpointed

DAMPING_FACTOR = 0.85
PAGERANK_ITERATIONS = 20
MIN_CONNECTION_MINUTES = 45

_CARRIES_PASSENGERS = "passengers > 0 AND origin != dest"


def rank_airports(filings: DataFrame) -> DataFrame:
    """Return each airport's PageRank over passenger-weighted routes, and its number of destinations."""
    routes = filings.filter(_CARRIES_PASSENGERS).groupBy(
        *named_columns(source="origin", target="dest")
    )
    ranked = page_rank(
        routes.agg(*named_columns(weight="sum(passengers)")),
        DAMPING_FACTOR,
        PAGERANK_ITERATIONS,
    )
    return ranked.toDF("airport", "score", "destinations")


def compute_min_legs(filings: DataFrame, hubs: Sequence[str] = HUBS) -> DataFrame:
    """Return the minimum number of `legs` to each reachable airport and the `last_stop` before it, per year and hub."""
    edges = checkpointed(
        filings.filter(_CARRIES_PASSENGERS)
        .select("flight_year", "origin", "dest")
        .distinct()
    )
    nonstop = edges.filter(col("origin").isin(*hubs)).selectExpr(
        "flight_year",
        "origin AS hub",
        "dest AS airport",
        "1 AS legs",
        "origin AS last_stop",
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        outgoing_edges = lookup(
            edges,
            frontier,
            {"flight_year": "flight_year", "airport": "origin"},
            "inner",
        )
        return outgoing_edges.filter("dest != hub").selectExpr(
            "flight_year",
            "hub",
            "dest AS airport",
            "legs + 1 AS legs",
            "origin AS last_stop",
        )

    return relax_until_converged(
        nonstop,
        ["flight_year", "hub", "airport"],
        ["legs", "last_stop"],
        expand_frontier,
    )


def find_carrier_networks(filings: DataFrame) -> DataFrame:
    """Label each carrier's airports with their connected component's lowest airport code (`network`) and its size."""
    edges = filings.filter("departures_performed > 0").selectExpr(
        "carrier", "origin AS source", "dest AS target"
    )
    components = checkpointed(connected_components(edges, ["carrier"]))
    networks = components.groupBy("carrier", "component").agg(
        *named_columns(network="min(node)", network_size="count(*)")
    )
    labelled = lookup(components, networks, ["carrier", "component"])
    return labelled.selectExpr("carrier", "node AS airport", "network", "network_size")


def compute_earliest_arrivals(legs: DataFrame, hubs: Sequence[str] = HUBS) -> DataFrame:
    """Return the earliest arrival and earliest nonstop arrival at each airport via flown legs, per day and hub.

    Arriving earlier never rules out a connection, so only the earliest arrival at each airport is propagated. Each leg
    therefore joins to at most one row per hub.
    """
    flown = checkpointed(
        legs.filter(
            "status = 'flown' AND actual_dep IS NOT NULL AND actual_arr IS NOT NULL"
        ).select("fl_date", "origin", "dest", "actual_dep", "actual_arr")
    )
    key_columns = ["fl_date", "hub", "airport"]
    nonstop = (
        flown.filter(col("origin").isin(*hubs) & expr("dest != origin"))
        .groupBy("fl_date", *named_columns(hub="origin", airport="dest"))
        .agg(*named_columns(earliest_arr="min(actual_arr)"))
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        return (
            lookup(
                flown, frontier, {"fl_date": "fl_date", "airport": "origin"}, "inner"
            )
            .filter(
                f"dest != hub AND actual_dep >= earliest_arr + INTERVAL {MIN_CONNECTION_MINUTES} MINUTES"
            )
            .selectExpr(
                "fl_date", "hub", "dest AS airport", "actual_arr AS earliest_arr"
            )
        )

    earliest = relax_until_converged(
        nonstop, key_columns, ["earliest_arr"], expand_frontier
    )
    return earliest.join(
        nonstop.withColumnRenamed("earliest_arr", "nonstop_arr"), key_columns, "left"
    )
