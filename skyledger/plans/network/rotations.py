"""Compute the minimum fleet needed to fly a schedule, and assign each aircraft a rotation of legs.

Each connection between two legs saves an aircraft, so maximising connections minimises rotations. Connections at
different airports are independent, and any ready aircraft can take any later departure. It is therefore optimal to
greedily assign each departure a waiting aircraft whenever there is one. This forms a FIFO queue whose dequeue order
follows from running totals, which avoids joining each arrival to all of its candidate departures.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_date

from skyledger.functions.base import named_columns
from skyledger.functions.times import minutes
from skyledger.operators.graphs import compute_chain_positions
from skyledger.operators.sequences import with_running_aggregates
from skyledger.plans.results import JobResult, finished
from skyledger.runtime.scratch import checkpointed, checkpointed_with
from skyledger.sources.outputs import write_and_reload_parquet, write_parquet

MIN_TURN_MINUTES = 30

_QUEUE_KEY = ["carrier", "airport"]


def with_rotations(
    legs: DataFrame, min_turn_minutes: int = MIN_TURN_MINUTES
) -> DataFrame:
    """Return the legs with a positive scheduled duration, adding `rotation_id`, `leg_no` and `ground_minutes`.

    A leg can follow a leg of the same carrier that was due at its origin at least `min_turn_minutes` earlier. The
    aircraft that has waited longest departs first, with ties broken by `record_id`. A rotation's ID is the `record_id`
    of its first leg.
    """
    if min_turn_minutes < 0:
        raise ValueError(f"A turn cannot take {min_turn_minutes} minutes")
    scheduled = legs.filter("sched_arr_utc > sched_dep_utc")
    scheduled = checkpointed(
        scheduled.select(
            "record_id", "carrier", "origin", "dest", "sched_dep_utc", "sched_arr_utc"
        )
    )
    linked = checkpointed(
        scheduled.join(
            _match_previous_legs(scheduled, min_turn_minutes), "record_id", "left"
        )
    )
    chain_positions = compute_chain_positions(
        linked.selectExpr("record_id AS node", "previous")
    ).withColumnRenamed("node", "record_id")
    return linked.join(chain_positions, "record_id").selectExpr(
        *scheduled.columns,
        "head AS rotation_id",
        "int(steps + 1) AS leg_no",
        "(sched_dep_utc - arrived) DIV INTERVAL '1' MINUTE AS ground_minutes",
    )


def compute_fleet_sizes(rotations: DataFrame) -> DataFrame:
    """Return each carrier's number of `rotations` (its required fleet size), number of `legs` and mean ground time."""
    aggregates = named_columns(
        rotations="count_if(leg_no = 1)",
        legs="count(*)",
        mean_ground_minutes="avg(ground_minutes)",
    )
    return rotations.groupBy("carrier").agg(*aggregates)


def run_rotations(
    legs: DataFrame, output_dir: str, min_turn_minutes: int = MIN_TURN_MINUTES
) -> JobResult:
    """Write the assigned legs to `rotations` and the per-carrier fleet sizes to `fleets`, under `output_dir`."""
    table, leg_count = write_and_reload_parquet(
        with_rotations(legs, min_turn_minutes), f"{output_dir}/rotations"
    )
    fleets, rotation_count = checkpointed_with(
        compute_fleet_sizes(table), "coalesce(sum(rotations), 0)"
    )
    carrier_count = write_parquet(fleets, f"{output_dir}/fleets")
    return finished(
        "Schedule rotations",
        table,
        legs=leg_count,
        rotations=rotation_count,
        carriers=carrier_count,
    )


def _match_previous_legs(legs: DataFrame, min_turn_minutes: int) -> DataFrame:
    """Match legs to waiting aircraft, returning each aircraft's `previous` leg and the time it `arrived`."""
    with_ready_time = legs.withColumn(
        "ready", col("sched_arr_utc") + minutes(min_turn_minutes)
    )
    unpivot_sql = "stack(2, dest, ready, false, origin, sched_dep_utc, true) AS (airport, time, leaves)"
    events = with_ready_time.selectExpr(
        "carrier", "record_id", "sched_arr_utc", unpivot_sql
    )
    window_args = (_QUEUE_KEY, ["time", "leaves", "record_id"], [to_date("time")])
    counts = {"arrivals": expr("int(NOT leaves)"), "departures": expr("int(leaves)")}
    running_counts = checkpointed(
        with_running_aggregates(
            events, *window_args, sums=counts, own_row=False
        ).fillna(0, list(counts))
    )
    # The number of departures that found no waiting aircraft is the running maximum of departures minus arrivals.
    deficit = {"unserved": expr("departures + int(leaves) - arrivals")}
    departures = with_running_aggregates(
        running_counts.filter("leaves"), *window_args, maxima=deficit, own_row=False
    )
    matched_departures = departures.withColumn(
        "turn", expr("departures - greatest(unserved, 0)")
    ).filter("turn < arrivals")
    arrivals = running_counts.filter("NOT leaves").select(
        *_QUEUE_KEY,
        *named_columns(turn="arrivals", previous="record_id", arrived="sched_arr_utc"),
    )
    return (
        matched_departures.select(*_QUEUE_KEY, "turn", "record_id")
        .join(arrivals, [*_QUEUE_KEY, "turn"])
        .drop(*_QUEUE_KEY, "turn")
    )
