"""Airspace context for position fixes: nearby traffic, airport distances and destination weather."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lead, struct, transform, unix_micros

from skyledger.functions.base import named_columns
from skyledger.functions.geo import EARTH_RADIUS_NM, distance_nm, unit_vector
from skyledger.functions.text import cleaned
from skyledger.functions.times import as_instant
from skyledger.operators.columns import union_by_name, with_columns_no_pushdown
from skyledger.operators.lookup import computed_for_lookup, lookup
from skyledger.operators.ranges import count_covering, first_in_box
from skyledger.operators.spatial import close_pairs, with_nearest_place
from skyledger.plans.airports import (
    airport_coordinates,
    airport_time_zones,
    with_airport_coordinates,
)
from skyledger.plans.tracks.fixes import distance_to
from skyledger.plans.weather.around_flights import with_latest_report
from skyledger.runtime.scratch import checkpointed

BAND_FEET = 10000

NEARBY_MIN_FEET = 10000
NEARBY_SECONDS = 30
NEARBY_FEET = 2000
NEARBY_NM = 40
# A location with more fixes than this in any minute is a hotspot, and is counted with range queries instead of a
# pairwise join. Both methods are exact.
CROWD_FIXES = 16

_NEARBY_MICROS = NEARBY_SECONDS * 10**6
_MINUTE_MICROS = 2 * _NEARBY_MICROS
_HEIGHTS_IN_REACH = 2 * NEARBY_FEET + 1
_CROWD = ["spot", "middle"]
_REACH = {**dict.fromkeys("xyz", NEARBY_NM), "micros": _NEARBY_MICROS}


def aggregate_traffic_density(fixes: DataFrame) -> DataFrame:
    """Compute airborne fix count, track count and mean speed per one-degree cell, altitude band and UTC hour of day."""
    group_cols = named_columns(
        lat_cell="int(floor(lat))",
        lon_cell="int(floor(lon))",
        alt_band=f"alt - alt % {BAND_FEET}",
        utc_hour="hour(ts)",
    )
    aggregates = named_columns(
        fixes="count(*)", tracks="count(DISTINCT track_id)", mean_speed="avg(speed)"
    )
    return fixes.filter("alt > 0").groupBy(*group_cols).agg(*aggregates)


def find_close_encounters(
    fixes: DataFrame, hotspot_threshold: int = CROWD_FIXES
) -> DataFrame:
    """Return the fixes at or above `NEARBY_MIN_FEET` with other aircraft nearby, with their count and the nearest one.

    Faulty receivers report many aircraft at a single location, such as (0, 0), across all altitudes. These hotspots
    bypass the pairwise join, regardless of how often their tracks report.
    """
    tagged_fixes = _with_hotspots(
        _with_position_and_time_keys(fixes.filter(f"alt >= {NEARBY_MIN_FEET}")),
        hotspot_threshold,
    )
    encounter_dfs = [
        _find_pairwise_encounters(tagged_fixes, tagged_fixes.filter("spot IS NULL")),
        _find_hotspot_encounters(tagged_fixes, tagged_fixes.filter("spot IS NOT NULL")),
    ]
    return (
        union_by_name(encounter_dfs)
        .groupBy("position_id", "track_id", "ts")
        .agg(
            *named_columns(
                neighbours="sum(tracks)",
                nearest="min(struct(nm, nearest_id, nearest_track_id))",
            )
        )
        .selectExpr(
            "* EXCEPT (nearest)", "nearest.nearest_track_id", "nearest.nm AS nearest_nm"
        )
    )


def _with_position_and_time_keys(fixes: DataFrame) -> DataFrame:
    """Add Earth-centered coordinates in whole nautical miles, epoch `micros` and the minute's midpoint (`middle`)."""
    cartesian_cols = {
        axis: floor(component * EARTH_RADIUS_NM)
        for axis, component in unit_vector().items()
    }
    keyed_fixes = fixes.withColumns(
        {**cartesian_cols, "micros": unix_micros(as_instant("ts"))}
    )
    return checkpointed(
        keyed_fixes.withColumn("middle", expr(_minute_midpoint_sql("micros")))
    )


def _minute_midpoint_sql(micros: str) -> str:
    return f"{micros} - pmod({micros}, {_MINUTE_MICROS}) + {_NEARBY_MICROS}"


def _explode_adjacent_minutes() -> Column:
    return expr(
        f"explode(sequence(middle - {_MINUTE_MICROS}, middle + {_MINUTE_MICROS}, {_MINUTE_MICROS}))"
    )


def _with_hotspots(fixes: DataFrame, hotspot_threshold: int) -> DataFrame:
    """Add `spot`, the ID of the hotspot at which a fix is counted, or null if there is none.

    A track that also reports near a hotspot in the same or an adjacent minute could be counted at both locations. To
    avoid double counting, it is excluded from that hotspot and handled by the pairwise join.
    """
    location_cols = ["lat", "lon"]
    counts_per_minute = fixes.groupBy(*location_cols, "middle").agg(
        *named_columns(spot="min(position_id)", n="count(*)")
    )
    hotspots = computed_for_lookup(
        counts_per_minute.filter(col("n") > hotspot_threshold)
        .groupBy(*location_cols)
        .agg(*named_columns(spot="min(spot)"))
    )
    tagged_fixes = lookup(fixes, hotspots, location_cols)
    adjacent_minutes = _explode_adjacent_minutes()
    hotspot_visits = tagged_fixes.filter("spot IS NOT NULL").select(
        "track_id", "middle", *named_columns(visit="struct(spot, lat, lon)")
    )
    fixes_with_visits = lookup(
        tagged_fixes,
        hotspot_visits.withColumn("middle", adjacent_minutes).distinct(),
        ["track_id", "middle"],
        "inner",
    )
    fixes_near_hotspot = fixes_with_visits.filter("NOT spot <=> visit.spot").filter(
        distance_to("visit") <= 2 * NEARBY_NM + 1
    )
    excluded_tracks = computed_for_lookup(
        fixes_near_hotspot.selectExpr(
            "track_id", "visit.spot", "true AS strays"
        ).distinct()
    )
    flagged_fixes = lookup(tagged_fixes, excluded_tracks, ["track_id", "spot"])
    return flagged_fixes.withColumn("spot", expr("IF(strays, NULL, spot)")).drop(
        "strays"
    )


def _find_pairwise_encounters(fixes: DataFrame, others: DataFrame) -> DataFrame:
    """Count the nearby `tracks` in `others` for each fix and find the nearest.

    A fix may have several output rows, which cover disjoint sets of tracks. The number of pairs is quadratic in the
    traffic, so pairs are aggregated in the partition that produces them and are never sorted or shuffled.
    """

    def to_neighbor_struct(other: Column) -> Column:
        separation_nm = distance_nm("lat", "lon", other["lat"], other["lon"])
        return struct(
            *named_columns(
                nm=separation_nm,
                nearest_id=other["position_id"],
                nearest_track_id=other["track_id"],
            )
        )

    tolerances = {"alt": NEARBY_FEET, **_REACH}
    required_cols = ["position_id", "track_id", "lat", "lon", *tolerances]
    candidates = close_pairs(
        fixes.select(*required_cols, "ts"),
        tolerances,
        others.select(*required_cols),
        gather_by="track_id",
    )
    other_track_fixes = transform(
        expr("filter(others, other -> other.track_id != track_id)"), to_neighbor_struct
    )
    encounters = with_columns_no_pushdown(
        candidates,
        met=F.filter(other_track_fixes, lambda other: other["nm"] <= NEARBY_NM),
    ).filter("size(met) > 0")
    track_count_expr = "size(array_distinct(met.nearest_track_id)) AS tracks"
    return encounters.selectExpr(
        "position_id",
        "track_id",
        "ts",
        track_count_expr,
        "inline(array(array_min(met)))",
    )


def _find_hotspot_encounters(fixes: DataFrame, members: DataFrame) -> DataFrame:
    """For each fix and hotspot in range, count the tracks close in time and altitude and find the first by position ID.

    A hotspot's `members` are grouped into one-minute buckets. The time window around a fix is also one minute long,
    so it covers either the start or the end of a bucket. Only one time bound then needs checking, and multiplying
    time by `direction` always makes it an upper bound.
    """
    hotspot_buckets = members.select(
        "spot", "lat", "lon", "x", "y", "z", *named_columns(micros="middle")
    ).distinct()
    hotspot_minutes = computed_for_lookup(
        members.select(_explode_adjacent_minutes().alias("middle")).distinct()
    )
    fixes = lookup(fixes, hotspot_minutes, ["middle"], "semi")
    candidates = close_pairs(
        fixes, {**_REACH, "micros": _MINUTE_MICROS}, hotspot_buckets
    ).withColumn("nm", distance_to("other"))
    query_boxes = candidates.filter(f"nm <= {NEARBY_NM}").selectExpr(
        "struct(position_id, track_id, ts, nm, middle, bigint(alt) AS x, micros AS y) AS fix",
        *("other.spot", "other.micros AS middle", "int(spot <=> other.spot) AS own"),
        f"bigint(alt) - {NEARBY_FEET} AS start",
        "IF(micros <= other.micros, 1, -1) AS direction",
        f"direction * micros + {_NEARBY_MICROS} AS limit",
    )
    query_boxes = checkpointed(query_boxes)
    points = members.withColumn("direction", expr("explode(array(1, -1))")).selectExpr(
        *_CROWD,
        "direction",
        "bigint(alt) AS x",
        "direction * micros AS y",
        "position_id AS id",
        "track_id AS owner",
    )
    first_points = first_in_box(
        query_boxes, points, [*_CROWD, "direction"], _HEIGHTS_IN_REACH
    )
    first_other_track_expr = (
        "get(filter(lowest, point -> point.owner != fix.track_id), 0)"
    )
    matched_boxes = lookup(
        query_boxes, first_points, [*_CROWD, "direction", "start", "limit"], "inner"
    )
    encounters = (
        matched_boxes.groupBy("fix", "spot", "own")
        .agg(*named_columns(first=f"min({first_other_track_expr})"))
        .filter("first IS NOT NULL")
    )
    encounters = checkpointed(encounters.select("fix.*", "spot", "own", "first"))
    track_counts = count_covering(
        encounters, _build_encounter_ranges(members), _CROWD, _HEIGHTS_IN_REACH
    )
    return lookup(encounters, track_counts, [*_CROWD, "x", "y"]).selectExpr(
        *("position_id", "track_id", "ts", "nm", "covering - own AS tracks"),
        *("first.id AS nearest_id", "first.owner AS nearest_track_id"),
    )


def _build_encounter_ranges(members: DataFrame) -> DataFrame:
    """Build the altitude and time ranges in which each hotspot track counts as nearby, as disjoint boxes per track.

    Within a minute, a fix is in range either from the start of the minute `until` some time, or `since` some time to
    the end of the minute. The set of a track's fixes in range is constant between consecutive altitude boundaries, so
    only the maximum `until` and the minimum `since` are needed.
    """
    tolerance_micros = _NEARBY_MICROS
    track_keys = [*_CROWD, "track_id"]
    time_bounds_expr = f"stack(2, {_minute_midpoint_sql('early')}, NULL, early, {_minute_midpoint_sql('late')}, late, NULL) AS (middle, until, since)"
    time_windows = members.selectExpr(
        "spot",
        "track_id",
        "alt",
        f"micros - {tolerance_micros} AS early",
        f"micros + {tolerance_micros} AS late",
    )
    bound_aggregates = named_columns(until="max(until)", since="min(since)")
    bounds_by_altitude = (
        time_windows.selectExpr("*", time_bounds_expr)
        .groupBy(*track_keys, expr("bigint(alt) AS alt"))
        .agg(*bound_aggregates)
    )
    altitude_bounds_expr = f"stack(2, alt - {NEARBY_FEET}, until, since, alt + {NEARBY_FEET + 1}, NULL, NULL) AS (start, until, since)"
    altitude_window = Window.partitionBy(*track_keys).orderBy("start")
    in_range_window = altitude_window.rangeBetween(1 - _HEIGHTS_IN_REACH, 0)
    altitude_bands = bounds_by_altitude.selectExpr(
        *track_keys, altitude_bounds_expr
    ).select(
        *(*_CROWD, "start", lead("start").over(altitude_window).alias("stop")),
        *named_columns(
            until=F.max("until").over(in_range_window),
            since=F.min("since").over(in_range_window),
        ),
    )
    count_deltas_expr = f"""stack(3, IF(until IS NULL, NULL, middle - {tolerance_micros}), 1, until + 1, -1,
                           IF(since <= until, until + 1, since), 1) AS (y, change)"""
    return (
        altitude_bands.filter("start < stop")
        .selectExpr(*_CROWD, "start", "stop", count_deltas_expr)
        .filter("y IS NOT NULL")
    )


def compute_airport_distances(fixes: DataFrame, airports: DataFrame) -> DataFrame:
    """Find each fix's nearest airport and the remaining distance to its destination."""
    fixes_with_nearest = with_nearest_place(
        checkpointed(fixes), airport_coordinates(airports)
    )
    return with_airport_coordinates(
        fixes_with_nearest.withColumn("dest", cleaned("dest")), airports, "dest"
    ).select(
        "position_id",
        "track_id",
        "ts",
        *named_columns(nearest_code="nearest.code", nearest_nm=distance_to("nearest")),
        distance_nm("lat", "lon", "dest_lat", "dest_lon").alias("dest_nm"),
    )


def with_destination_weather(
    fixes: DataFrame, airports: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the airborne fixes with the destination's local time and its latest weather report as of that time."""
    airborne_fixes = fixes.filter("alt > 0").withColumn("dest", cleaned("dest"))
    fixes_with_time_zone = lookup(
        airborne_fixes, airport_time_zones(airports), {"code": "dest"}
    )
    fixes_with_local_time = fixes_with_time_zone.withColumn(
        "dest_local_ts", expr("convert_timezone('UTC', time_zone, ts)")
    )
    return with_latest_report(fixes_with_local_time, reports, "dest", "dest_local_ts")
