"""Apply the tracking service's request filters to stored positions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, split

from skyledger.functions.base import named_columns
from skyledger.functions.text import clean_value, cleaned
from skyledger.functions.times import bucket, epoch_seconds
from skyledger.operators.dedupe import top_n_per_key
from skyledger.operators.lookup import broadcast_if_small, lookup
from skyledger.plans.collection.requests import number_routes

FILTER_ATTRIBUTES = ("operating_as", "painted_as", "flight", "callsign", "registration")


class Bounds(NamedTuple):
    """A bounding box in degrees. If `west` is greater than `east`, the box crosses the antimeridian."""

    north: float
    south: float
    west: float
    east: float

    @classmethod
    def parse(cls, text: str) -> "Bounds":
        try:
            bbox = cls(*map(float, text.split(",")))
        except (TypeError, ValueError):
            raise ValueError(
                f"Bounds must be four numbers, north,south,west,east, not {text!r}"
            ) from None
        if not (
            -90 <= bbox.south <= bbox.north <= 90
            and abs(bbox.west) <= 180
            and abs(bbox.east) <= 180
        ):
            raise ValueError(f"The bounds {text!r} are not a box on the globe")
        return bbox


def filter_bounds(positions: DataFrame, bounds: str) -> DataFrame:
    """Return the positions inside a `north,south,west,east` bounding box, including its edges."""
    bbox = Bounds.parse(bounds)
    within_west = col("lon") >= bbox.west
    within_east = col("lon") <= bbox.east
    in_lon_range = (
        within_west & within_east
        if bbox.west <= bbox.east
        else (within_west | within_east) & col("lon").between(-180, 180)
    )
    return positions.filter(col("lat").between(bbox.south, bbox.north) & in_lon_range)


def filter_attributes(
    positions: DataFrame, **allowed: Sequence[str] | None
) -> DataFrame:
    """Return the positions that match every given allowlist on `FILTER_ATTRIBUTES`, ignoring case and padding."""
    unknown_attributes = sorted(set(allowed) - set(FILTER_ATTRIBUTES))
    if unknown_attributes:
        raise ValueError(
            f"Positions cannot be selected by {', '.join(unknown_attributes)}"
        )
    for name, values in allowed.items():
        if values is not None:
            allowed_values = [values] if isinstance(values, str) else values
            positions = positions.filter(
                cleaned(name).isin([clean_value(value) for value in allowed_values])
            )
    return positions


def normalize_route_columns() -> dict[str, Column]:
    """Return expressions that normalise `origin` and `dest` for use as join keys."""
    return {"origin": cleaned("origin"), "dest": cleaned("dest")}


def parse_route_endpoints(routes: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse `ORIGIN-DEST` entries into distinct `origin` and `dest` pairs, dropping malformed entries."""
    split_routes = routes.withColumn("ends", split("route", "-")).filter(
        "size(ends) = 2"
    )
    endpoints = split_routes.selectExpr(
        *extra_columns, "get(ends, 0) AS origin", "get(ends, 1) AS dest"
    )
    return endpoints.withColumns(normalize_route_columns()).dropna().distinct()


def filter_routes(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the positions on a listed route. Routes are directional."""
    return lookup(
        positions,
        broadcast_if_small(parse_route_endpoints(routes)),
        normalize_route_columns(),
        "semi",
    )


def with_snapshot_ts(positions: DataFrame) -> DataFrame:
    """Drop positions without a timestamp and add each remaining row's 15-minute bucket as `snapshot_ts`."""
    return positions.filter("ts IS NOT NULL").withColumn("snapshot_ts", bucket("ts"))


def limit_per_snapshot(positions: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` records of each snapshot, with `record_no` and the snapshot's total as `available`."""
    snapshots = with_snapshot_ts(positions)
    record_counts = snapshots.groupBy("snapshot_ts").agg(
        *named_columns(available="count(*)")
    )
    return top_n_per_key(
        snapshots, ["snapshot_ts"], ["position_id"], limit, "record_no"
    ).join(record_counts, "snapshot_ts")


def simulate_batch_snapshots(
    positions: DataFrame,
    routes: DataFrame,
    step_seconds: int,
    batch_size: int,
    limit: int,
) -> DataFrame:
    """Simulate the service's response for each route batch at each time step, up to `limit` records per response."""
    batches = number_routes(routes).withColumn(
        "batch_no", expr(f"int((route_no - 1) DIV {batch_size} + 1)")
    )
    route_lookup = broadcast_if_small(parse_route_endpoints(batches, "batch_no"))
    on_routes = lookup(
        with_snapshot_ts(positions), route_lookup, normalize_route_columns(), "inner"
    )
    step_aligned = on_routes.filter(epoch_seconds("snapshot_ts") % step_seconds == 0)
    return top_n_per_key(
        step_aligned, ["batch_no", "snapshot_ts"], ["position_id"], limit, "record_no"
    )
