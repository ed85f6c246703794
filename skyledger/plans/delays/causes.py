"""Delay attribution by flight phase and passenger delay estimates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from skyledger.functions.base import named_columns
from skyledger.functions.times import epoch_seconds, year_and_month
from skyledger.operators.dedupe import keep_first
from skyledger.operators.lookup import computed_for_lookup, lookup
from skyledger.operators.timelines import following_events
from skyledger.runtime.scratch import checkpointed

_CARRIER_ROUTE_KEY = ("carrier", "origin", "dest")
# Maps each flight phase to its duration column and the grouping keys for its median.
_PHASES = {
    "taxi_out": ("taxi_out", ["origin"]),
    "air": ("air_minutes", ["origin", "dest"]),
    "taxi_in": ("taxi_in", ["dest"]),
}


def _minutes_between(start: str, end: str) -> Column:
    return expr(f"({end} - {start}) DIV INTERVAL '1' MINUTE")


def compute_delay_breakdown(legs: DataFrame) -> DataFrame:
    """Break down arrival delay by flight phase for each flown leg with valid UTC times.

    A phase's excess is its duration minus the lower median for that airport or route. `padding` is the scheduled block
    time minus the three medians, so `total_delay` always equals the gate delay plus the excesses minus the padding.
    """
    interval_exprs = {
        "total_delay": _minutes_between("sched_arr_utc", "arr_utc"),
        "gate_delay": _minutes_between("sched_dep_utc", "dep_utc"),
        "allowed": _minutes_between("sched_dep_utc", "sched_arr_utc"),
    }
    valid_legs = legs.filter(
        "status = 'flown' AND air_minutes > 0 AND taxi_out >= 0 AND taxi_in >= 0"
    )
    duration_cols = (duration_col for duration_col, _ in _PHASES.values())
    with_medians = flown_legs = checkpointed(
        valid_legs.select(
            "record_id",
            *_CARRIER_ROUTE_KEY,
            *duration_cols,
            *named_columns(**interval_exprs),
        )
    )
    for phase, (duration_col, keys) in _PHASES.items():
        # The aggregation buffer holds one count per distinct duration, so it stays small even for busy airports.
        median = expr(
            f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {duration_col}) AS usual_{phase}"
        )
        with_medians = lookup(
            with_medians,
            computed_for_lookup(flown_legs.groupBy(*keys).agg(median)),
            keys,
        )
    return with_medians.selectExpr(
        *(
            "record_id",
            *_CARRIER_ROUTE_KEY,
            "int(total_delay) AS total_delay",
            "int(gate_delay) AS gate_delay",
        ),
        *(
            f"int({duration_col} - usual_{phase}) AS {phase}_excess"
            for phase, (duration_col, _) in _PHASES.items()
        ),
        f"int(allowed - {' - '.join(f'usual_{phase}' for phase in _PHASES)}) AS padding",
    )


def estimate_passenger_delay(legs: DataFrame, filings: DataFrame) -> DataFrame:
    """Estimate passenger delay per leg as `lost_minutes` times `est_passengers`.

    `est_passengers` is the mean number of passengers per departure filed for the carrier, route and month. For a flown
    leg, `lost_minutes` is the arrival delay. For a cancelled leg, it runs until the arrival of the carrier's next flight
    on the route, with no limit on wait time or capacity. Negative delays are clamped to zero; diverted legs get null.
    """
    legs = checkpointed(legs)
    scheduled_filings = filings.filter(
        "service_class = 'F' AND passengers IS NOT NULL AND departures_performed > 0"
    )
    month_cols = year_and_month("fl_date")
    mean_load = named_columns(
        est_passengers="sum(passengers) / sum(departures_performed)"
    )
    monthly_loads = scheduled_filings.groupBy(*_CARRIER_ROUTE_KEY, *month_cols).agg(
        *mean_load
    )
    operated_legs = legs.filter("status != 'cancelled'").withColumn(
        "late", expr("IF(status = 'flown', arr_delay, NULL)")
    )
    legs_with_delay = operated_legs.unionByName(
        _with_replacement_flight(legs), allowMissingColumns=True
    )
    return lookup(
        legs_with_delay,
        monthly_loads,
        {**{key: key for key in _CARRIER_ROUTE_KEY}, **month_cols},
    ).selectExpr(
        *(
            "record_id",
            "fl_date",
            *_CARRIER_ROUTE_KEY,
            "status",
            "est_passengers",
            "replacement_id",
        ),
        "IF(late < 0, 0, late) AS lost_minutes",
        "est_passengers * lost_minutes AS passenger_minutes",
    )


def _with_replacement_flight(legs: DataFrame) -> DataFrame:
    """Return the cancelled legs with their `replacement_id` and the resulting arrival delay in minutes (`late`)."""
    flown_legs = legs.filter("status = 'flown'").dropna(
        subset=["actual_dep", "actual_arr"]
    )
    departures = flown_legs.select(
        *_CARRIER_ROUTE_KEY,
        "record_id",
        "actual_arr",
        epoch_seconds("actual_dep").alias("at"),
    )
    cancelled_legs = legs.filter("status = 'cancelled'").withColumn(
        "at", epoch_seconds("sched_dep")
    )
    next_departures = following_events(
        cancelled_legs,
        keep_first(departures, ["at", *_CARRIER_ROUTE_KEY], ["record_id"]),
        _CARRIER_ROUTE_KEY,
    )
    replacement_cols = named_columns(
        replacement_id="event.record_id",
        late=_minutes_between("sched_arr", "event.actual_arr"),
    )
    return lookup(cancelled_legs, next_departures, [*_CARRIER_ROUTE_KEY, "at"]).select(
        *legs.columns, *replacement_cols
    )
