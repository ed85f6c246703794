"""Detection of disruption episodes that persist at an airport and propagate to others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor

from skyledger.functions.base import named_columns
from skyledger.functions.times import epoch_seconds, from_epoch_seconds
from skyledger.operators.graphs import connected_components
from skyledger.operators.lookup import lookup
from skyledger.plans.weather.around_flights import with_origin_weather
from skyledger.runtime.scratch import checkpointed

DELAY_THRESHOLD_MINUTES = 15
# An airport-hour is disrupted if both the count and the share of delayed or cancelled legs reach these thresholds.
MIN_DISRUPTED_LEGS = 2
MIN_DISRUPTED_SHARE = 0.5

_SECONDS_PER_HOUR = 3600


def find_disruption_episodes(legs: DataFrame, weather_reports: DataFrame) -> DataFrame:
    """Return the time range, extent, delay totals and poor-weather share of each disruption episode.

    An episode is a connected component of disrupted airport-hours. A leg is disrupted (`troubled`) if it is cancelled
    or departs late, and is assigned to the UTC hour of its scheduled departure. Two airport-hours share an edge if they
    are consecutive at one airport, or if a disrupted leg from one was scheduled to arrive at the other's airport in
    that hour or the previous one. Episodes can span any number of hours; components are found by graph contraction.
    """
    hour_cols = {
        f"{endpoint}_hour": floor(
            epoch_seconds(f"sched_{endpoint}_utc") / _SECONDS_PER_HOUR
        )
        for endpoint in ("dep", "arr")
    }
    legs_with_hours = legs.filter("sched_dep_utc IS NOT NULL").withColumns(hour_cols)
    flagged_legs = checkpointed(
        legs_with_hours.selectExpr(
            *(
                "origin",
                "dest",
                "sched_dep",
                "dep_delay",
                "arr_hour",
                "status = 'cancelled' AS cancelled",
            ),
            f"cancelled OR dep_delay >= {DELAY_THRESHOLD_MINUTES} AS troubled",
            f"{_node_struct('origin', 'dep_hour')} AS node",
        )
    )
    node_counts = flagged_legs.groupBy("node").agg(
        *named_columns(bad="count_if(troubled)", legs="count(*)")
    )
    is_disrupted = (
        f"bad >= {MIN_DISRUPTED_LEGS} AND bad >= {MIN_DISRUPTED_SHARE} * legs"
    )
    disrupted_nodes = checkpointed(node_counts.filter(is_disrupted).select("node"))
    disrupted_legs = checkpointed(
        lookup(flagged_legs.filter("troubled"), disrupted_nodes, ["node"], "semi")
    )

    components = connected_components(_build_edges(disrupted_legs, disrupted_nodes), [])
    impact_aggs = {
        "troubled_legs": "count(*)",
        "cancellations": "count_if(cancelled)",
        "delay_minutes": "sum(IF(cancelled, 0, dep_delay))",
    }
    legs_by_node = with_origin_weather(disrupted_legs, weather_reports).groupBy("node")
    node_metrics = legs_by_node.agg(
        *named_columns(
            **impact_aggs, poor_weather="count_if(category IN ('IFR', 'LIFR'))"
        )
    )
    episode_aggs = named_columns(
        first_airport="min(struct(node.hour, node.airport)).airport",
        start_utc=from_epoch_seconds(F.min("node.hour") * _SECONDS_PER_HOUR),
        end_utc=from_epoch_seconds((F.max("node.hour") + 1) * _SECONDS_PER_HOUR),
        airports="count(DISTINCT node.airport)",
        airport_hours="count(*)",
        **{name: f"sum({name})" for name in impact_aggs},
        poor_weather_share="sum(poor_weather) / sum(troubled_legs)",
    )
    labeled_nodes = lookup(node_metrics, components, ["node"]).withColumn(
        "episode", coalesce("component", "node")
    )
    return labeled_nodes.groupBy("episode").agg(*episode_aggs).drop("episode")


def _node_struct(airport: str, hour: str) -> str:
    return f"struct({airport} AS airport, {hour} AS hour)"


def _build_edges(disrupted_legs: DataFrame, disrupted_nodes: DataFrame) -> DataFrame:
    target_exprs = ", ".join(
        [
            _node_struct("origin", "node.hour + 1"),
            _node_struct("dest", "arr_hour"),
            _node_struct("dest", "arr_hour + 1"),
        ]
    )
    candidate_edges = disrupted_legs.selectExpr(
        "node AS source", f"explode(array({target_exprs})) AS target"
    ).distinct()
    return lookup(candidate_edges, disrupted_nodes, {"node": "target"}, "semi")
