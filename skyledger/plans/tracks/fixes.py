"""Position fixes: position records with a track ID, a timestamp and valid coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, to_date, unix_date

from skyledger.functions.geo import distance_nm, on_the_globe
from skyledger.operators.dedupe import keep_first
from skyledger.operators.lookup import lookup
from skyledger.operators.sequences import with_adjacent_rows
from skyledger.plans.positions.records import HAS_POSITION_KEY, POSITION_KEY


def extract_position_fixes(positions: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep the first record per track and timestamp, including `extra_cols`, then drop those with invalid coordinates."""
    records = positions.filter(HAS_POSITION_KEY).select(
        "position_id", *POSITION_KEY, "lat", "lon", *extra_cols
    )
    return keep_first(records, POSITION_KEY, ["position_id"]).filter(on_the_globe())


def track_day() -> Column:
    """Return the date used to sub-partition tracks, so a transponder that never changes its ID does not cause skew."""
    return to_date("ts")


def with_adjacent_fixes(fixes: DataFrame, *extra_cols: str) -> DataFrame:
    """Add the timestamp and `extra_cols` of the track's `previous` and `next` fix."""
    return with_adjacent_rows(
        fixes, ["track_id"], "ts", track_day(), ["ts", *extra_cols]
    )


def distance_to(point_col: str) -> Column:
    """Return the distance in nautical miles from a row's position to the point in the struct column `point_col`."""
    return distance_nm("lat", "lon", f"{point_col}.lat", f"{point_col}.lon")


def with_track_columns(fixes: DataFrame, tracks: DataFrame) -> DataFrame:
    """Inner join fixes to their tracks. Each track is replicated per day so that long tracks do not skew the join."""
    exploded_days = expr(
        "explode(sequence(unix_date(date(first_ts)), unix_date(date(last_ts))))"
    )
    join_keys = {"track_id": "track_id", "day": unix_date(track_day())}
    return lookup(fixes, tracks.withColumn("day", exploded_days), join_keys, "inner")
