"""Flight legs: one row per flight number, date and route, with clock times resolved to local timestamps."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, equal_null, expr, lag, lead, struct

from skyledger.functions.base import named_columns, reusable
from skyledger.functions.text import cleaned
from skyledger.functions.times import (
    clock_gap,
    clock_minutes,
    clock_text,
    flight_date,
    on_day,
    year_and_month,
)
from skyledger.operators.columns import with_columns_no_pushdown
from skyledger.operators.dedupe import keep_last
from skyledger.operators.lookup import lookup
from skyledger.plans.airports import airport_time_zones
from skyledger.plans.flights.extracts import CLOCK_COLUMNS
from skyledger.plans.results import JobResult, finished
from skyledger.sources.outputs import write_and_reload_parquet, write_parquet

LEG_KEY = ("fl_date", "carrier", "fl_num", "origin", "dest")
LEG_KEY_SCHEMA = "fl_date date, carrier string, fl_num int, origin string, dest string"
HAS_FULL_KEY = " AND ".join(f"leg.{name} IS NOT NULL" for name in LEG_KEY)

# Maps each local timestamp to the sequence of clock columns used to derive it from the flight date.
_TIMESTAMP_CLOCKS = {
    "sched_dep": ("crs_dep_time",),
    "sched_arr": ("crs_dep_time", "crs_arr_time"),
    "actual_dep": ("crs_dep_time", "dep_time"),
    "actual_arr": ("crs_dep_time", "crs_arr_time", "arr_time"),
}
# Maps each duration, in minutes, to its start and end clock columns.
_DURATION_CLOCKS = {
    "dep_delay": ("crs_dep_time", "dep_time"),
    "arr_delay": ("crs_arr_time", "arr_time"),
    "taxi_out": ("dep_time", "wheels_off"),
    "taxi_in": ("wheels_on", "arr_time"),
}
LEG_TIMES = {**_TIMESTAMP_CLOCKS, **_DURATION_CLOCKS}

_STATUS_EXPR = "CASE WHEN cancelled = 1 THEN 'cancelled' WHEN diverted = 1 THEN 'diverted' ELSE 'flown' END"


def with_leg_key(records: DataFrame) -> DataFrame:
    """Add a `leg` struct column holding the leg key of each raw or normalized record."""
    key_cols = named_columns(
        fl_date=(
            flight_date("fl_date")
            if dict(records.dtypes)["fl_date"] == "string"
            else "date(fl_date)"
        ),
        carrier=cleaned("mkt_unique_carrier"),
        fl_num="op_carrier_fl_num",
        origin=cleaned("origin"),
        dest=cleaned("dest"),
    )
    return with_columns_no_pushdown(records, leg=struct(*key_cols))


def filter_incomplete_keys(records: DataFrame) -> DataFrame:
    """Return the records that have a null in any leg key field."""
    return with_leg_key(records).filter(f"NOT ({HAS_FULL_KEY})").drop("leg")


def build_flight_legs(records: DataFrame, *time_cols: str) -> DataFrame:
    """Return the latest record per leg with its status and the requested `LEG_TIMES` columns.

    Only the clock columns needed for `time_cols` are read.
    """
    clock_cols = {
        name: clock_minutes(name)
        for name in CLOCK_COLUMNS
        if any(name in LEG_TIMES[time_col] for time_col in time_cols)
    }
    keyed = (
        with_leg_key(records)
        .filter(HAS_FULL_KEY)
        .select("record_id", "leg.*", *named_columns(status=_STATUS_EXPR, **clock_cols))
    )
    latest = keep_last(
        keyed, ["fl_num", "fl_date", "carrier", "origin", "dest"], ["record_id"]
    )
    return latest.select(
        "record_id",
        *LEG_KEY,
        "status",
        *(_derive_leg_time(time_col).alias(time_col) for time_col in time_cols),
    )


@reusable
def _derive_leg_time(name: str) -> Column:
    """Build the expression for a `LEG_TIMES` timestamp or duration.

    Clock times have no date, so each is resolved relative to the previous one; overnight arrivals fall on the next day.
    """
    clock_cols = LEG_TIMES[name]
    minute_diffs = [
        clock_gap(start, end) for start, end in itertools.pairwise(clock_cols)
    ]
    if name in _DURATION_CLOCKS:
        return minute_diffs[0]
    return on_day("fl_date", sum(minute_diffs, col(clock_cols[0])))


def run_timeline(records: DataFrame, output_dir: str) -> JobResult:
    """Write legs to `legs` and records with an incomplete key to `quarantine`, both under `output_dir`."""
    legs, leg_count = write_and_reload_parquet(
        build_flight_legs(records, *LEG_TIMES), f"{output_dir}/legs"
    )
    quarantined_count = write_parquet(
        filter_incomplete_keys(records), f"{output_dir}/quarantine"
    )
    return finished(
        "Flight timeline", legs, legs=leg_count, quarantined=quarantined_count
    )


def with_utc_times(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Add UTC timestamps and elapsed block (gate-to-gate) and air minutes. Requires all `LEG_TIMES` columns.

    A local time that is skipped or repeated by a DST transition uses the offset from before the transition.
    """

    def to_utc(zone_col: str, local_time_col: str) -> Column:
        return expr(f"convert_timezone({zone_col}, 'UTC', {local_time_col})")

    time_zones = airport_time_zones(airports)
    for airport_col in ("origin", "dest"):
        legs = lookup(
            legs,
            time_zones.withColumnRenamed("time_zone", f"{airport_col}_zone"),
            {"code": airport_col},
        )
    utc_legs = legs.withColumns(
        {
            "sched_dep_utc": to_utc("origin_zone", "sched_dep"),
            "dep_utc": to_utc("origin_zone", "actual_dep"),
            "sched_arr_utc": to_utc("dest_zone", "sched_arr"),
            "arr_utc": to_utc("dest_zone", "actual_arr"),
        }
    )
    block_minutes = "int((arr_utc - dep_utc) DIV INTERVAL '1' MINUTE)"
    return utc_legs.drop("origin_zone", "dest_zone").selectExpr(
        "*",
        "arr_utc - taxi_in * INTERVAL '1' MINUTE AS landing_utc",
        f"{block_minutes} AS block_minutes",
        f"{block_minutes} - taxi_out - taxi_in AS air_minutes",
    )


def build_schedule_history(legs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each flight's scheduled times, with each version valid until the next starts."""
    flight_key = ["carrier", "fl_num", "origin", "dest"]
    # A flight has at most one leg per day, so window partition size is bounded by the date range.
    date_window = Window.partitionBy(*flight_key).orderBy("fl_date")
    version_window = Window.partitionBy(*flight_key).orderBy("version_no")
    scheduled_times = struct(
        *named_columns(
            dep_clock=clock_text("sched_dep"), arr_clock=clock_text("sched_arr")
        )
    )
    versions = (
        legs.dropna(subset=["sched_dep", "sched_arr"])
        .withColumn("times", scheduled_times)
        .withColumn("changed", ~equal_null("times", lag("times").over(date_window)))
        .withColumn("version_no", count_if("changed").over(date_window).cast("int"))
        .groupBy(*flight_key, "version_no", "times.dep_clock", "times.arr_clock")
        .agg(*named_columns(valid_from="min(fl_date)", legs="count(*)"))
    )
    valid_to = lead("valid_from").over(version_window).alias("valid_to")
    return versions.select(
        *flight_key,
        "version_no",
        "dep_clock",
        "arr_clock",
        "valid_from",
        valid_to,
        "legs",
    )


def count_quality_issues(records: DataFrame) -> DataFrame:
    """Count raw records and each type of data quality issue per carrier and month."""
    clock_parsed_flags = {
        f"{name}_read": clock_minutes(name).isNotNull() for name in CLOCK_COLUMNS
    }
    issue_conditions = {
        "missing_key": f"NOT ({HAS_FULL_KEY})",
        "untidy_airport": "NOT (origin <=> leg.origin AND dest <=> leg.dest)",
        "bad_clock": " OR ".join(
            f"({name} IS NOT NULL AND NOT {name}_read)" for name in CLOCK_COLUMNS
        ),
        "missing_actual": "(dep_time IS NULL OR arr_time IS NULL) AND NOT (cancelled <=> 1 OR diverted <=> 1)",
        "departed_but_cancelled": "cancelled = 1 AND dep_time_read",
    }
    counts_per_leg = (
        with_leg_key(records)
        .withColumns(clock_parsed_flags)
        .select("leg.*", *named_columns(**issue_conditions))
        .groupBy(*LEG_KEY)
        .agg(
            *named_columns(
                records="count(*)",
                **{name: f"count_if({name})" for name in issue_conditions},
            )
        )
        .withColumns(
            {
                **year_and_month("fl_date"),
                "superseded": expr("IF(missing_key = 0, records - 1, 0)"),
            }
        )
    )
    sum_exprs = {
        name: f"sum({name})" for name in ("records", *issue_conditions, "superseded")
    }
    return counts_per_leg.groupBy("carrier", "flight_year", "month_num").agg(
        *named_columns(**sum_exprs)
    )
