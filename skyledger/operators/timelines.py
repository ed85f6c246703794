"""As-of joins and time-window aggregates that match query times (`moments`) to events without a cross join.

Times are integers, such as epoch seconds, in a column named `at`. Distinct query times and events are unioned into
one sorted timeline per key and day, and events near midnight are replicated to the adjacent day. A day's timeline
therefore has at most two rows per second, regardless of how many input rows share a query time. Callers join the
results back to their rows with `lookup`.
"""

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    last,
    lit,
    sequence,
    stack,
    struct,
)

from skyledger.functions.times import SECONDS_PER_DAY
from skyledger.operators.columns import other_columns, union_by_name
from skyledger.operators.sequences import with_running_aggregates


def _day(timestamp: Column) -> Column:
    return floor(timestamp / SECONDS_PER_DAY)


def _build_timeline(
    moments: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    lookback: int,
    lookahead: int,
) -> DataFrame:
    """Union each day's query times with the events from `lookback` seconds before to `lookahead` seconds after that day."""
    timestamp = col("at")
    query_times_df = (
        moments.select(*keys, "at")
        .dropna()
        .distinct()
        .withColumns({"_day": _day(timestamp), "_asked": lit(True)})
    )
    event_days = explode(
        sequence(_day(timestamp - lookahead), _day(timestamp + lookback))
    )
    return union_by_name(
        [query_times_df, events.withColumns({"_day": event_days, "_asked": lit(False)})]
    )


def _nest_event_columns(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    return events.select(
        *keys, "at", struct(*other_columns(events, *keys)).alias("event")
    )


def _last_event(keys: Sequence[str], sort_order: Column) -> Column:
    running_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy(sort_order, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return last("event", ignorenulls=True).over(running_window)


def latest_events(
    moments: DataFrame, events: DataFrame, keys: Sequence[str], within: int
) -> DataFrame:
    """Return the latest event at or up to `within` seconds before each distinct query time, as the struct `event`.

    Events must be unique per key and time. Query times with no matching event are dropped.
    """
    timeline_df = _build_timeline(
        moments, _nest_event_columns(events, keys), keys, within, 0
    )
    matched_df = timeline_df.withColumn("event", _last_event(keys, asc("at")))
    return matched_df.where(f"_asked AND at - event.at <= {within}").select(
        *keys, "at", "event"
    )


def nearest_events(
    moments: DataFrame, events: DataFrame, keys: Sequence[str], within: int
) -> DataFrame:
    """Like `latest_events`, but return the nearest event in either direction. Ties go to the earlier event."""
    timeline_df = _build_timeline(
        moments, _nest_event_columns(events, keys), keys, within, within
    )
    candidates_df = timeline_df.withColumns(
        {
            "_before": _last_event(keys, asc("at")),
            "_after": _last_event(keys, desc("at")),
        }
    )
    nearest_event = expr(
        "IF(_before IS NULL OR _after.at - at < at - _before.at, _after, _before)"
    )
    matched_df = candidates_df.where("_asked").select(
        *keys, "at", nearest_event.alias("event")
    )
    return matched_df.where(f"abs(at - event.at) <= {within}")


def following_events(
    moments: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `latest_events`, but return the earliest event at or after each query time, with no time limit.

    The timeline is scanned in reverse order, and only each day's earliest event is propagated to earlier days.
    """
    timeline_df = _build_timeline(
        moments, _nest_event_columns(events, keys), keys, 0, 0
    ).withColumn("_back", -col("at"))
    next_event_expr = {"_soonest": expr("IF(_asked, NULL, struct(_back, event))")}
    matched_df = with_running_aggregates(
        timeline_df, keys, ["_back", "_asked"], [-col("_day")], maxima=next_event_expr
    )
    return matched_df.where("_asked AND _soonest IS NOT NULL").select(
        *keys, "at", "_soonest.event"
    )


def trailing_totals(
    moments: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    window_seconds: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events over a trailing window of `window_seconds` that ends at each distinct query time, inclusive."""
    trailing_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy("at")
        .rangeBetween(1 - window_seconds, 0)
    )
    timeline_df = _build_timeline(moments, events, keys, window_seconds - 1, 0)
    aggregated_df = timeline_df.select(
        *keys,
        "at",
        "_asked",
        *(agg.over(trailing_window).alias(name) for name, agg in aggregates.items()),
    )
    return aggregated_df.where("_asked").drop("_asked")


def with_neighbour_median(
    events: DataFrame, keys: Sequence[str], value_col: str, radius_seconds: int
) -> DataFrame:
    """Add the count (`neighbours`) and `median` value of the key's other events within `radius_seconds`.

    Events must be unique per key and time. Spark would recompute the median for every window, which is quadratic for
    dense events, whereas pandas maintains a sorted sliding window. Each pandas group is one week of a key, plus overlap.
    """
    seconds_per_week = 7 * SECONDS_PER_DAY

    def compute_rolling_median(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("at")
        values = pd.Series(
            pdf[value_col].to_numpy(),
            pd.to_timedelta(pdf["at"] - pdf["at"].iloc[0], unit="s"),
        )
        window = values.rolling(
            pd.Timedelta(seconds=2 * radius_seconds), center=True, closed="both"
        )
        # The window includes the current event. Excluding it shifts the median towards one of the adjacent values.
        median = window.median()
        lower = window.quantile(0.5 - 1e-9, interpolation="lower")
        upper = window.quantile(0.5 + 1e-9, interpolation="higher")
        neighbour_count = window.count().astype("int64") - 1
        median_if_odd = lower.where(values >= upper, upper)
        median_if_even = (
            lower.where(values >= median, median)
            + upper.where(values <= median, median)
        ) / 2
        pdf = pdf.assign(
            neighbours=neighbour_count.to_numpy(),
            median=median_if_odd.where(
                neighbour_count % 2 == 1, median_if_even
            ).to_numpy(),
        )
        return pdf[pdf["at"] // seconds_per_week == pdf["_week"]]

    event_weeks = expr(
        f"explode(sequence(floor((at - {radius_seconds}) / {seconds_per_week}), floor((at + {radius_seconds}) / {seconds_per_week})))"
    )
    weekly_df = events.withColumn("_week", event_weeks)
    schema = f"{weekly_df.schema.toDDL()}, neighbours bigint, median double"
    medians_df = weekly_df.groupBy(*keys, "_week").applyInPandas(
        compute_rolling_median, schema
    )
    return medians_df.withColumn(
        "median", expr("IF(neighbours > 0, median, NULL)")
    ).drop("_week")


def count_events_in_spans(
    spans: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Add to each distinct span the number of events from `start` to `end`, inclusive, that meet each condition.

    Spans can be any length, since each count is the running total at the end minus the one just before the start.
    Both inputs are read twice, so checkpoint any that is expensive to compute.
    """
    events_by_second = events.dropna(subset=[*keys, "at"]).groupBy(*keys, "at")
    counts_df = events_by_second.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    endpoints_df = spans.select(
        "*", stack(lit(2), start - 1, lit(-1), end, lit(1)).alias("at", "_sign")
    )
    timeline_df = union_by_name([endpoints_df, counts_df])
    # Events have a null sign, so they sort before span endpoints in the same second.
    running_df = with_running_aggregates(
        timeline_df,
        keys,
        ["at", "_sign"],
        [_day(col("at"))],
        {name: col(name) for name in conditions},
    )
    span_counts = (
        expr(f"coalesce(sum(_sign * {name}), 0) AS {name}") for name in conditions
    )
    return (
        running_df.where("_sign IS NOT NULL").groupBy(*spans.columns).agg(*span_counts)
    )
