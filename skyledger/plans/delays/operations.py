"""Airport operations metrics: movements, taxi congestion and hub connections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, trunc, when

from skyledger.defaults import HUBS
from skyledger.functions.base import named_columns
from skyledger.functions.times import MINUTES_PER_DAY, bucket, epoch_minutes
from skyledger.operators.lookup import lookup
from skyledger.operators.ranges import count_in_range
from skyledger.operators.sequences import with_running_aggregates
from skyledger.runtime.scratch import checkpointed

# Minimum and maximum scheduled layover for a bookable connection.
PLANNED_CONNECTION_MINUTES = (45, 180)
# Minimum gate-to-gate time a passenger needs to make a connection.
MIN_TRANSFER_MINUTES = 30


def count_airport_movements(legs: DataFrame) -> DataFrame:
    """Count scheduled and actual movements per airport and 15-minute bucket, with the running departure `backlog`."""
    event_types = ("sched_departures", "sched_arrivals", "departures", "arrivals")
    events = legs.withColumn(
        "departed", expr("IF(status = 'cancelled', NULL, actual_dep)")
    ).selectExpr(
        """stack(4,
            'sched_departures', origin, sched_dep, int(departed IS NOT NULL),
            'sched_arrivals', dest, sched_arr, 0,
            'departures', origin, departed, -1,
            'arrivals', dest, IF(status = 'flown', actual_arr, NULL), 0
        ) AS (kind, airport, time, due)"""
    )
    bucket_counts = (
        events.filter("time IS NOT NULL")
        .groupBy("airport", bucket("time").alias("bucket"))
        .agg(
            *named_columns(
                **{
                    event_type: f"count_if(kind = '{event_type}')"
                    for event_type in event_types
                },
                backlog="sum(due)",
            )
        )
    )
    return with_running_aggregates(
        bucket_counts,
        ["airport"],
        ["bucket"],
        [trunc("bucket", "month")],
        {"backlog": col("backlog")},
    )


def compute_taxi_congestion(legs: DataFrame) -> DataFrame:
    """For each departure, count the other aircraft taxiing out at pushback and the takeoffs during its taxi-out.

    Both counts come from each airport's per-minute running totals of pushbacks and takeoffs, which avoids a self-join.
    """
    departures = (
        legs.filter(
            "status != 'cancelled' AND actual_dep IS NOT NULL AND taxi_out >= 0"
        )
        .select(
            "record_id",
            "origin",
            "actual_dep",
            "taxi_out",
            epoch_minutes("actual_dep").alias("start"),
        )
        .withColumn("takeoff", expr("start + taxi_out"))
    )
    minute_counts = (
        departures.selectExpr(
            "origin", "stack(2, start, 1, 0, takeoff, 0, 1) AS (minute, pushed, lifted)"
        )
        .groupBy("origin", "minute")
        .agg(*named_columns(pushed="sum(pushed)", lifted="sum(lifted)"))
    )
    sum_exprs = {"on_taxiway": expr("pushed - lifted"), "airborne": col("lifted")}
    running_totals = with_running_aggregates(
        minute_counts,
        ["origin"],
        ["minute"],
        [expr(f"floor(minute / {MINUTES_PER_DAY})")],
        sum_exprs,
    )
    queue_states = running_totals.selectExpr(
        "origin",
        "minute",
        "struct(on_taxiway, airborne - lifted AS lifted_before) AS state",
    )
    for time_col in ("start", "takeoff"):
        state_lookup = queue_states.withColumnRenamed("state", f"at_{time_col}")
        departures = lookup(
            departures, state_lookup, {"origin": "origin", "minute": time_col}
        )
    return departures.selectExpr(
        *("record_id", "origin", "actual_dep", "taxi_out"),
        "at_start.on_taxiway - int(taxi_out > 0) AS queue_length",
        "at_takeoff.lifted_before - at_start.lifted_before AS takeoffs_during",
    )


def count_onward_connections(legs: DataFrame, hubs: Sequence[str] = HUBS) -> DataFrame:
    """Count each hub arrival's scheduled same-carrier connections (`planned`) and those still feasible (`held`)."""
    min_layover, max_layover = PLANNED_CONNECTION_MINUTES
    range_width = max_layover - min_layover + 1
    hub_legs = checkpointed(
        legs.filter(col("origin").isin(*hubs) | col("dest").isin(*hubs))
    )
    legs_with_bounds = hub_legs.withColumns(
        {
            "x": epoch_minutes("sched_dep"),
            "y": when(expr("status != 'cancelled'"), epoch_minutes("actual_dep")),
            "start": epoch_minutes("sched_arr") + min_layover,
            "threshold": when(
                expr("status = 'flown'"),
                epoch_minutes("actual_arr") + MIN_TRANSFER_MINUTES,
            ),
        }
    )
    outbound = legs_with_bounds.withColumn("hub", col("origin")).filter(
        col("hub").isin(*hubs) & isnotnull("sched_dep")
    )
    inbound = legs_with_bounds.withColumn("hub", col("dest")).filter(
        col("hub").isin(*hubs) & isnotnull("sched_arr")
    )
    counts = count_in_range(inbound, outbound, ["carrier", "hub"], range_width)
    # An invalid leg with the same origin and destination can match its own range, so subtract self-matches.
    is_self_match = f"origin = dest AND x - start BETWEEN 0 AND {range_width - 1}"
    return lookup(inbound, counts, ["carrier", "hub", "start", "threshold"]).selectExpr(
        *("record_id", "carrier", "hub", "sched_arr"),
        f"in_range - IF({is_self_match}, 1, 0) AS planned",
        f"reaching - IF({is_self_match} AND y >= threshold, 1, 0) AS held",
    )
