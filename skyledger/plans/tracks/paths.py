"""Per-track metrics derived only from each track's position fixes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from skyledger.functions.base import named_columns
from skyledger.functions.geo import distance_nm
from skyledger.functions.text import cleaned
from skyledger.functions.times import (
    epoch_seconds,
    from_epoch_seconds,
    seconds_between,
    whole_seconds_between,
)
from skyledger.operators.dedupe import first_non_null
from skyledger.operators.sequences import with_run_numbers, with_running_aggregates
from skyledger.plans.tracks.fixes import distance_to, track_day, with_adjacent_fixes

IDENTITY_COLUMNS = ("flight", "registration", "aircraft_model", "origin", "dest")

# Upper bound on a plausible airliner ground speed.
JUMP_SPEED_KT = 700
LEVEL_FEET_PER_MINUTE = 300
RESAMPLE_STEP_SECONDS = 5 * 60
RESAMPLE_MAX_GAP_SECONDS = 40 * 60

_PHASE_SQL = f"""CASE WHEN alt <= 0 THEN 'ground' WHEN alt IS NULL THEN NULL
    WHEN vspeed > {LEVEL_FEET_PER_MINUTE} THEN 'climb' WHEN vspeed < -{LEVEL_FEET_PER_MINUTE} THEN 'descent'
    WHEN vspeed IS NOT NULL THEN 'level' END"""


def _with_clean_identity(fixes: DataFrame) -> tuple[DataFrame, list[str]]:
    identity_columns = [name for name in IDENTITY_COLUMNS if name in fixes.columns]
    return (
        fixes.withColumns({name: cleaned(name) for name in identity_columns}),
        identity_columns,
    )


def get_track_identities(fixes: DataFrame) -> DataFrame:
    """Return each track's time range and the first non-null value of each `IDENTITY_COLUMNS` column in the input."""
    fixes, identity_columns = _with_clean_identity(fixes)
    time_range = named_columns(first_ts="min(ts)", last_ts="max(ts)")
    return fixes.groupBy("track_id").agg(
        *time_range, *(first_non_null(name, "ts") for name in identity_columns)
    )


def summarise_tracks(fixes: DataFrame) -> DataFrame:
    """Return the `get_track_identities` columns plus fix count, distances, max altitude and speed, and longest gap.

    Aggregates in two stages: first per track and day, then per track.
    """

    def distance_between(start: str, end: str) -> Column:
        return distance_nm(f"{start}.lat", f"{start}.lon", f"{end}.lat", f"{end}.lon")

    def merge_partials(partials: DataFrame, *keys: str) -> DataFrame:
        with_previous = partials.withColumn(
            "before", lag("last").over(Window.partitionBy(*keys).orderBy("first_ts"))
        )
        return with_previous.groupBy(*keys).agg(
            *named_columns(
                fixes="sum(fixes)",
                first_ts="min(first_ts)",
                first="min(first)",
                last="max(last)",
            ),
            *(first_non_null(name, "first_ts") for name in identity_columns),
            *named_columns(
                alt="max(alt)",
                speed="max(speed)",
                path=F.sum(
                    col("path")
                    + coalesce(distance_between("before", "first"), lit(0.0))
                ),
                gap=F.max(
                    greatest("gap", whole_seconds_between("before.ts", "first_ts"))
                ),
            ),
        )

    fixes, identity_columns = _with_clean_identity(fixes)
    point = "struct(ts, lat, lon)"
    initial_values = named_columns(
        day=track_day(),
        fixes="1",
        first_ts="ts",
        first=point,
        last=point,
        path="0D",
        gap="bigint(NULL)",
    )
    daily_partials = merge_partials(
        fixes.select("track_id", *identity_columns, "alt", "speed", *initial_values),
        "track_id",
        "day",
    )
    return merge_partials(daily_partials, "track_id").select(
        "track_id",
        "fixes",
        "first_ts",
        *named_columns(last_ts="last.ts"),
        *identity_columns,
        *named_columns(
            max_alt="alt",
            max_speed="speed",
            path_nm="path",
            direct_nm=distance_between("first", "last"),
        ),
        *named_columns(longest_gap_seconds="gap"),
    )


def with_implied_speeds(fixes: DataFrame) -> DataFrame:
    """Add the implied ground speeds, in knots, from the previous fix and to the next fix."""
    speeds = {
        "speed_in_kt": distance_to("previous")
        / (seconds_between("previous.ts", "ts").cast("double") / 3600),
        "speed_out_kt": distance_to("next")
        / (seconds_between("ts", "next.ts").cast("double") / 3600),
    }
    return (
        with_adjacent_fixes(fixes, "lat", "lon")
        .withColumns(speeds)
        .drop("previous", "next")
    )


def find_position_jumps(fixes: DataFrame) -> DataFrame:
    """Return outlier fixes whose implied inbound and outbound speeds both exceed `JUMP_SPEED_KT`."""
    return with_implied_speeds(fixes).filter(
        f"speed_in_kt > {JUMP_SPEED_KT} AND speed_out_kt > {JUMP_SPEED_KT}"
    )


def segment_flight_phases(fixes: DataFrame) -> DataFrame:
    """Split each track into numbered ground, climb, level and descent phases, skipping fixes with an unknown phase."""
    with_phase = fixes.withColumn("phase", expr(_PHASE_SQL)).filter("phase IS NOT NULL")
    return (
        with_run_numbers(
            with_phase,
            ["track_id"],
            "ts",
            track_day(),
            col("phase"),
            equal_null,
            "phase_no",
        )
        .groupBy("track_id", expr("int(phase_no) AS phase_no"), "phase")
        .agg(
            *named_columns(
                first_ts="min(ts)",
                last_ts="max(ts)",
                fixes="count(*)",
                min_alt="min(alt)",
                max_alt="max(alt)",
            )
        )
    )


def resample(fixes: DataFrame) -> DataFrame:
    """Resample each track to a five-minute grid, interpolating linearly across gaps up to `RESAMPLE_MAX_GAP_SECONDS`."""
    step = RESAMPLE_STEP_SECONDS
    next_within_gap = when(
        seconds_between("ts", "next.ts") <= RESAMPLE_MAX_GAP_SECONDS, col("next")
    )
    first_index, last_index = (
        floor(epoch_seconds(time) / step) for time in ("ts", coalesce("next.ts", "ts"))
    )
    fraction = try_divide(
        *(seconds_between("ts", end).cast("double") for end in ("grid_ts", "next.ts"))
    )
    grid_points = (
        with_adjacent_fixes(
            fixes.withColumn("alt", expr("double(alt)")), "lat", "lon", "alt"
        )
        .withColumn("next", next_within_gap)
        .withColumn("mark", explode(sequence(first_index, last_index)))
        .withColumn("grid_ts", from_epoch_seconds(col("mark") * step))
        .filter("grid_ts = ts OR (grid_ts > ts AND grid_ts < next.ts)")
        .withColumns({"share": fraction, "interpolated": expr("grid_ts > ts")})
    )
    value_exprs = (
        f"IF(interpolated, {v} + (next.{v} - {v}) * share, {v}) AS {v}"
        for v in ("lat", "lon", "alt")
    )
    return grid_points.selectExpr("track_id", "grid_ts", *value_exprs, "interpolated")


def with_turnarounds(tracks: DataFrame) -> DataFrame:
    """Add each track's leg number, previous track and ground time, per aircraft registration.

    `continuous` is true when the origin matches the previous destination. Tracks without a registration are dropped.
    """
    with_previous = with_running_aggregates(
        tracks.filter("registration IS NOT NULL"),
        keys=["registration"],
        order=["first_ts", "track_id"],
        blocks=[to_date("first_ts")],
        sums={"earlier": lit(1)},
        maxima={"before": struct("first_ts", "track_id", "last_ts", "dest")},
        own_row=False,
    )
    return with_previous.select(
        *tracks.columns,
        *named_columns(
            leg_no="int(coalesce(earlier, 0) + 1)",
            previous_track_id="before.track_id",
            ground_seconds=whole_seconds_between("before.last_ts", "first_ts"),
            continuous="before.dest = origin",
        ),
    )
