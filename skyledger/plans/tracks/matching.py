"""Match tracks to the on-time records of the same flights and analyze the matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from skyledger.defaults import LATE_MINUTES
from skyledger.functions.base import named_columns
from skyledger.functions.times import seconds_between
from skyledger.operators.lookup import lookup
from skyledger.operators.sequences import id_blocks, with_running_aggregates
from skyledger.plans.tracks.fixes import with_track_columns
from skyledger.plans.tracks.paths import with_turnarounds
from skyledger.runtime.scratch import checkpointed

# Tracking may start long after departure, or shortly before it.
_EARLIEST_DEPARTURE = "first_ts - INTERVAL 12 HOURS"
_LATEST_DEPARTURE = "first_ts + INTERVAL 30 MINUTES"
_LEG_FIELDS = (
    "record_id",
    "dep_utc",
    "origin",
    "dest",
    "fl_date",
    "status",
    "dep_delay",
    "arr_delay",
    "landing_utc",
)

HORIZON_BUCKET_MINUTES = 30
# Beyond this ground time, a late departure is no longer attributed to a late inbound arrival.
KNOCK_ON_MAX_GROUND_SECONDS = 3 * 60 * 60


def with_matching_leg(tracks: DataFrame, utc_legs: DataFrame) -> DataFrame:
    """Add the number of candidate legs as `candidates` and the closest one in time as `leg`.

    A candidate has the track's flight number and origin, and departs near the start of the track. The departure date
    is part of the join key, so each track joins to at most two days of that flight's legs.
    """
    keyed_legs = utc_legs.selectExpr(
        "concat(carrier, fl_num) AS flight",
        "origin",
        "date(dep_utc) AS day",
        f"struct({', '.join(_LEG_FIELDS)}) AS leg",
    )
    candidate_days = expr(
        f"explode(array_distinct(array(date({_EARLIEST_DEPARTURE}), date({_LATEST_DEPARTURE}))))"
    )
    in_departure_window = (
        f"leg.dep_utc BETWEEN {_EARLIEST_DEPARTURE} AND {_LATEST_DEPARTURE}"
    )
    sort_key = f"IF({in_departure_window}, struct(abs(leg.dep_utc - first_ts), leg.record_id), NULL)"
    return (
        lookup(
            tracks.withColumn("day", candidate_days),
            keyed_legs,
            ["flight", "origin", "day"],
        )
        .groupBy(*tracks.columns)
        .agg(
            *named_columns(
                candidates=f"count_if({in_departure_window})",
                leg=f"min_by(leg, {sort_key})",
            )
        )
    )


def with_time_to_landing(fixes: DataFrame, matched_tracks: DataFrame) -> DataFrame:
    """Return the pre-landing fixes of flown legs, with their `leg` and the `minutes_left` until landing."""
    landed_tracks = matched_tracks.filter(
        "leg.status = 'flown' AND leg.landing_utc IS NOT NULL"
    )
    tracks = landed_tracks.select("track_id", "first_ts", "last_ts", "leg")
    pre_landing_fixes = with_track_columns(fixes, tracks).filter("leg.landing_utc > ts")
    return pre_landing_fixes.withColumn(
        "minutes_left", seconds_between("ts", "leg.landing_utc").cast("double") / 60
    )


def compute_eta_errors(fixes: DataFrame, matched_tracks: DataFrame) -> DataFrame:
    """Compute the tracking service's ETA error metrics by destination and half-hour bucket of time to landing."""
    horizon_expr = f"int(floor(minutes_left / {HORIZON_BUCKET_MINUTES}) * {HORIZON_BUCKET_MINUTES})"
    return (
        with_time_to_landing(fixes.filter("eta IS NOT NULL"), matched_tracks)
        .withColumn(
            "error", seconds_between("leg.landing_utc", "eta").cast("double") / 60
        )
        .groupBy(*named_columns(dest="leg.dest", horizon_minutes=horizon_expr))
        .agg(
            *named_columns(
                estimates="count(*)",
                mean_error="avg(error)",
                mean_abs_error="avg(abs(error))",
                within_5_share="avg(int(abs(error) <= 5))",
            )
        )
    )


def compare_assigned_and_tracked_aircraft(
    matched_tracks: DataFrame, enriched_flights: DataFrame
) -> DataFrame:
    """Compute the count and share of each tracked aircraft model per assigned aircraft description."""
    tracked_aircraft = matched_tracks.filter("leg IS NOT NULL").select(
        "leg.record_id", "aircraft_model"
    )
    assigned_aircraft = enriched_flights.filter("description IS NOT NULL").select(
        "record_id", "description"
    )
    grouped_pairs = lookup(
        tracked_aircraft, assigned_aircraft, ["record_id"], "inner"
    ).groupBy("description", "aircraft_model")
    share = col("tracks") / F.sum("tracks").over(Window.partitionBy("description"))
    return grouped_pairs.agg(*named_columns(tracks="count(*)")).withColumn(
        "share", share
    )


def build_delay_chains(matched_tracks: DataFrame) -> DataFrame:
    """Link each delayed track to the root track where the aircraft's delay originated, with its depth in the chain.

    A chain is a run of consecutive tracks of one aircraft, so its root is the most recent track that did not inherit
    its delay. This is computed as a running maximum, so no iteration is needed regardless of chain length.
    """
    delayed_turnarounds = with_turnarounds(checkpointed(matched_tracks)).filter(
        f"leg.dep_delay >= {LATE_MINUTES}"
    )
    turnaround_cols = ("leg_no", "previous_track_id", "ground_seconds", "continuous")
    leg_cols = ("leg.record_id", "leg.dep_delay", "leg.arr_delay")
    delayed_tracks = checkpointed(
        delayed_turnarounds.select(
            "track_id", "registration", *leg_cols, *turnaround_cols
        )
    )
    inbound_delays = delayed_tracks.selectExpr(
        "track_id AS previous_track_id", "arr_delay AS inbound_delay"
    )
    is_quick_turnaround = (
        f"continuous AND ground_seconds BETWEEN 0 AND {KNOCK_ON_MAX_GROUND_SECONDS}"
    )
    is_inherited_delay = f"inbound_delay >= {LATE_MINUTES} AND {is_quick_turnaround}"
    tracks_with_root = with_running_aggregates(
        lookup(delayed_tracks, inbound_delays, ["previous_track_id"]),
        keys=["registration"],
        order=["leg_no"],
        blocks=id_blocks("leg_no")[:1],
        maxima={
            "root": expr(
                f"IF({is_inherited_delay}, NULL, struct(leg_no, track_id, dep_delay))"
            )
        },
    )
    return tracks_with_root.selectExpr(
        *("track_id", "registration", "record_id", "dep_delay"),
        "root.track_id AS root_track_id",
        "root.dep_delay AS root_dep_delay",
        "leg_no - root.leg_no AS depth",
    )
