"""Plan only the requests needed to backfill gaps in the position archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import ceil, col, explode, floor, lit, row_number, sequence

from skyledger.defaults import BUCKET_SECONDS, HOME_CARRIER
from skyledger.functions.base import named_columns
from skyledger.functions.text import clean_value, cleaned
from skyledger.functions.times import bucket, epoch_seconds
from skyledger.operators.lookup import broadcast_if_small, lookup
from skyledger.plans.collection.requests import DEFAULT_BATCH_SIZE
from skyledger.plans.positions.selection import parse_route_endpoints

BACKFILL_STEP_SECONDS = 1800


def find_missing_positions(
    legs: DataFrame,
    positions: DataFrame,
    routes: DataFrame,
    carrier: str = HOME_CARRIER,
    step_seconds: int = BACKFILL_STEP_SECONDS,
) -> DataFrame:
    """Return each `snapshot_epoch` at which a leg on a listed route was active, gate to gate, but has no archived position.

    A position matches a leg on origin and flight number, and a snapshot on its 15-minute bucket. Output rows include
    the leg's `record_id`, its `route`, and the route's first `pos` in the route list.
    """
    if step_seconds < 1 or step_seconds % BUCKET_SECONDS:
        raise ValueError(
            f"The archive has a snapshot every {BUCKET_SECONDS} seconds, so the step must be a multiple"
        )
    route_lookup_df = broadcast_if_small(
        parse_route_endpoints(routes, "pos")
        .groupBy("origin", "dest")
        .agg(*named_columns(pos="min(pos)"))
    )
    operated_df = legs.filter("status != 'cancelled' AND block_minutes > 0").filter(
        col("carrier") == clean_value(carrier)
    )
    step_bounds = {
        "first": ceil(epoch_seconds("dep_utc") / step_seconds),
        "last": floor(epoch_seconds("arr_utc") / step_seconds),
    }
    active_legs_df = (
        lookup(operated_df, route_lookup_df, ["origin", "dest"], "inner")
        .withColumns(step_bounds)
        .filter("first <= last")
    )
    expected_df = active_legs_df.withColumn(
        "step", explode(sequence("first", "last"))
    ).selectExpr(
        *(
            "record_id",
            "origin",
            "pos",
            "origin || '-' || dest AS route",
            "carrier || fl_num AS flight",
        ),
        f"step * {step_seconds} AS snapshot_epoch",
    )
    join_key_cols = named_columns(
        snapshot_epoch=epoch_seconds(bucket("ts")),
        origin=cleaned("origin"),
        flight=cleaned("flight"),
    )
    archived_df = (
        positions.select(*join_key_cols)
        .filter(col("flight").startswith(clean_value(carrier)))
        .distinct()
    )
    return lookup(expected_df, archived_df, archived_df.columns, "anti").drop(
        "origin", "flight"
    )


def build_backfill_requests(
    missing_positions: DataFrame, run_id: int = 0, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Build requests for `collector.send_pending_requests` from the output of `find_missing_positions`.

    Each snapshot requests only the routes with missing positions at that time, in route list order. `missing_legs`
    is the number of legs a request covers.
    """
    if batch_size < 1:
        raise ValueError(f"A request needs room for a route, not for {batch_size}")
    # Each window partition has at most one row per listed route.
    route_index = (
        row_number().over(Window.partitionBy("snapshot_epoch").orderBy("pos")) - 1
    )
    route_list_sql = (
        "array_join(sort_array(collect_list(struct(pos, route))).route, ',')"
    )
    return (
        missing_positions.groupBy("snapshot_epoch", "pos", "route")
        .count()
        .withColumns(
            {
                "run_id": lit(run_id).cast("long"),
                "batch_no": (route_index / batch_size).cast("int") + 1,
            }
        )
        .groupBy("run_id", "snapshot_epoch", "batch_no")
        .agg(*named_columns(route_list=route_list_sql, missing_legs="sum(count)"))
    )
