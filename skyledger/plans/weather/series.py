"""Per-station weather time series: reporting gaps, outliers, low-visibility periods and daily summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    last,
    lead,
    lit,
    row_number,
    struct,
    to_date,
)

from skyledger.defaults import BUCKET_SECONDS
from skyledger.functions.base import named_columns
from skyledger.functions.times import SECONDS_PER_DAY, epoch_seconds, from_epoch_seconds
from skyledger.operators.sequences import with_adjacent_rows, with_run_numbers
from skyledger.operators.timelines import count_events_in_spans, with_neighbour_median
from skyledger.plans.weather.around_flights import MAX_REPORT_AGE_SECONDS
from skyledger.runtime.scratch import checkpointed

LOW_VISIBILITY_MI = 3
SPIKE_THRESHOLD_DEGREES = 25
SPIKE_WINDOW_SECONDS = 3 * 60 * 60
SPIKE_MIN_NEIGHBOURS = 3
MAX_FORWARD_FILL_SECONDS = 2 * 60 * 60


def _select_departures(legs: DataFrame) -> DataFrame:
    return legs.select(
        *named_columns(station="origin", at=epoch_seconds("sched_dep")), "status"
    )


def find_reporting_gaps(reports: DataFrame, legs: DataFrame) -> DataFrame:
    """Find each station's reporting gaps longer than the maximum report age and count departures scheduled in them."""
    gaps = (
        with_adjacent_rows(
            reports, ["station"], "at", to_date("valid"), ["at", "valid"]
        )
        .selectExpr(
            "station",
            "valid AS silent_from",
            "next.valid AS silent_to",
            "next.at - at AS gap_seconds",
        )
        .filter(f"gap_seconds > {MAX_REPORT_AGE_SECONDS}")
    )
    start = epoch_seconds("silent_from") + 1
    end = epoch_seconds("silent_to") - 1
    return count_events_in_spans(
        checkpointed(gaps),
        _select_departures(legs),
        ["station"],
        start,
        end,
        {"departures": lit(True)},
    )


def find_low_visibility_periods(reports: DataFrame, legs: DataFrame) -> DataFrame:
    """Find continuous periods of low visibility and count the scheduled and cancelled departures in each."""

    def is_same_period(previous: Column, current: Column) -> Column:
        return (
            previous["low"]
            & current["low"]
            & (current["at"] - previous["at"] <= MAX_REPORT_AGE_SECONDS)
        )

    readings = reports.dropna(subset=["visibility_mi"]).withColumn(
        "low", col("visibility_mi") < LOW_VISIBILITY_MI
    )
    periods = (
        with_run_numbers(
            readings,
            ["station"],
            "at",
            to_date("valid"),
            struct("low", "at"),
            is_same_period,
            "spell",
        )
        .filter("low")
        .groupBy("station", "spell")
        .agg(
            *named_columns(
                began="min(valid)",
                ended="max(valid)",
                reports="count(*)",
                min_visibility_mi="min(visibility_mi)",
            )
        )
        .drop("spell")
    )
    count_conditions = {
        "departures": lit(True),
        "cancellations": expr("status = 'cancelled'"),
    }
    start = epoch_seconds("began")
    end = epoch_seconds("ended")
    return count_events_in_spans(
        checkpointed(periods),
        _select_departures(legs),
        ["station"],
        start,
        end,
        count_conditions,
    )


def find_temperature_spikes(reports: DataFrame) -> DataFrame:
    """Find reports whose temperature is far from the median of the station's other readings within three hours."""
    readings = reports.dropna(subset=["temp_f"]).drop("valid")
    with_median = with_neighbour_median(
        readings, ["station"], "temp_f", SPIKE_WINDOW_SECONDS
    )
    spikes = with_median.filter(
        f"neighbours >= {SPIKE_MIN_NEIGHBOURS} AND abs(temp_f - median) > {SPIKE_THRESHOLD_DEGREES}"
    )
    return spikes.withColumn("observed_at", from_epoch_seconds("at")).selectExpr(
        "report_id",
        "station",
        "observed_at",
        "temp_f",
        "neighbours",
        "median AS median_temp_f",
    )


def forward_fill_buckets(buckets: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return every bucket of each day on which a station reported, forward-filling each measure for up to two hours.

    The fill runs on the sparse buckets, which are exploded last, so the dense rows are never shuffled.
    """
    slots_per_day = SECONDS_PER_DAY // BUCKET_SECONDS
    max_fill_slots = MAX_FORWARD_FILL_SECONDS // BUCKET_SECONDS
    day_window = Window.partitionBy("station", "day").orderBy("slot")
    running_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_non_null = {
        name: last(
            expr(f"IF({name} IS NULL, NULL, struct(slot, {name} AS value))"),
            ignorenulls=True,
        ).over(running_window)
        for name in measures
    }
    fill_ranges = (
        buckets.withColumn("slot", floor(epoch_seconds("valid") / BUCKET_SECONDS))
        .withColumn(
            "day",
            expr(
                f"explode(sequence(floor(slot / {slots_per_day}), floor((slot + {max_fill_slots}) / {slots_per_day})))"
            ),
        )
        .withColumns(
            {
                **last_non_null,
                "opens": row_number().over(day_window) == 1,
                "next_slot": lead("slot").over(day_window),
                "last_slot": F.max("slot").over(full_day_window),
            }
        )
        .selectExpr(
            "*",
            f"IF(opens, day * {slots_per_day}, greatest(slot, day * {slots_per_day})) AS first_filled",
            f"coalesce(next_slot, (day + 1) * {slots_per_day}) - 1 AS last_filled",
        )
        .filter(f"last_slot >= day * {slots_per_day} AND first_filled <= last_filled")
    )
    fill_exprs = {
        name: f"IF(filled - {name}.slot BETWEEN 0 AND {max_fill_slots}, {name}.value, NULL)"
        for name in measures
    }
    exploded = fill_ranges.withColumn(
        "filled", expr("explode(sequence(first_filled, last_filled))")
    )
    bucket_time = from_epoch_seconds(col("filled") * BUCKET_SECONDS)
    return exploded.select(
        "station",
        *named_columns(bucket=bucket_time, observed="filled = slot", **fill_exprs),
    )


def summarise_station_days(reports: DataFrame) -> DataFrame:
    """Summarise weather per station and local day, aggregating by hour first so that each hour has equal weight."""
    hourly = reports.groupBy(
        "station", *named_columns(local_day="date(valid)", hour="hour(valid)")
    ).agg(
        *named_columns(
            reports="count(*)",
            coldest="min(temp_f)",
            warmest="max(temp_f)",
            temperature="avg(temp_f)",
            visibility="min(visibility_mi)",
            wind="max(greatest(wind_kt, gust_kt))",
            precipitation="max(precip_in)",
            thunder="count_if(contains(wx_codes, 'TS')) > 0",
        )
    )
    return hourly.groupBy("station", "local_day").agg(
        *named_columns(
            reports="sum(reports)",
            hours_covered="int(count(*))",
            min_temp_f="min(coldest)",
            max_temp_f="max(warmest)",
            mean_temp_f="avg(temperature)",
            min_visibility_mi="min(visibility)",
            peak_wind_kt="max(wind)",
            precip_in="sum(precipitation)",
            thunder="bool_or(thunder)",
        )
    )
