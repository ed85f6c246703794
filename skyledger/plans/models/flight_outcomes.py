"""Predict flight outcomes from features known in advance. Flights on or after `split_date` form the test set."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from skyledger.defaults import LATE_MINUTES
from skyledger.functions.base import named_columns
from skyledger.functions.geo import bearing, distance_nm
from skyledger.functions.times import epoch_seconds
from skyledger.operators.lookup import lookup
from skyledger.operators.timelines import trailing_totals
from skyledger.plans.airports import with_route_coordinates
from skyledger.plans.delays.punctuality import DEPARTURE_DELAY
from skyledger.plans.models.learning import learn_duration, learn_probability
from skyledger.plans.results import JobResult
from skyledger.plans.weather.around_flights import CATEGORY_FIELDS, with_origin_weather

WEATHER_FIELDS = (*CATEGORY_FIELDS, "wind_kt", "gust_kt", "wx_codes")

# Longer durations are treated as data errors and excluded.
MAX_TAXI_MINUTES = 180
MAX_FLIGHT_MINUTES = 720
RECENT_TRAFFIC_SECONDS = 15 * 60

_WEATHER_FEATURES = {
    "category": "category",
    "phenomena": "coalesce(wx_codes, '')",
    "wind": "floor(least(greatest(wind_kt, 0), 50) / 5)",
    "gusty": "gust_kt IS NOT NULL",
}
# The airport is omitted: given the weather features, it adds more noise than signal.
_SCHEDULE_FEATURES = {
    "carrier": "carrier",
    # Delays accumulate over the operating day, which starts around 05:00.
    "hours_into_day": "pmod(hour(sched_dep) - 5, 24)",
    **_WEATHER_FEATURES,
}
_TAXI_FEATURES = {
    "origin": "origin",
    "hour": "string(hour(actual_dep))",
    "traffic": "ln(recent)",
    **_WEATHER_FEATURES,
}
_APPROACH_FEATURES = {
    "located": "left_nm IS NOT NULL",
    "distance": "coalesce(round(left_nm), 0)",
    "eastward": "coalesce(round(left_nm * sin(course), -1), 0)",
    "terminal_area": "least(coalesce(round(left_nm), 0), 100)",
    "route_if_lost": "IF(left_nm IS NULL, coalesce(round(route_nm), 0), 0)",
    "phase": "concat_ws(' ', string(left_nm IS NULL), string(sign(vspeed)))",
}


def _build_examples(
    df: DataFrame,
    id_cols: list[str],
    label_expr: str,
    features: dict[str, str],
    split_date: date,
) -> DataFrame:
    return df.select(
        *id_cols,
        *named_columns(
            label=f"double({label_expr})",
            later=col("fl_date") >= split_date,
            **features,
        ),
    )


def _chance(
    legs: DataFrame,
    reports: DataFrame,
    label_expr: str,
    split_date: date,
    model_path: str,
) -> JobResult:
    examples = _build_examples(
        with_origin_weather(legs, reports),
        ["record_id"],
        label_expr,
        _SCHEDULE_FEATURES,
        split_date,
    )
    return learn_probability(examples, list(_SCHEDULE_FEATURES), model_path)


def predict_delay_probability(
    legs: DataFrame, reports: DataFrame, split_date: date, model_path: str
) -> JobResult:
    """Predict the probability of a late departure from the schedule and the latest prior weather report."""
    departed_legs = legs.filter(f"{DEPARTURE_DELAY} IS NOT NULL")
    return _chance(
        departed_legs, reports, f"dep_delay >= {LATE_MINUTES}", split_date, model_path
    )


def predict_cancellation_probability(
    legs: DataFrame, reports: DataFrame, split_date: date, model_path: str
) -> JobResult:
    """Predict the probability of cancellation from the schedule and the latest prior weather report."""
    return _chance(
        legs.filter("sched_dep IS NOT NULL"),
        reports,
        "status = 'cancelled'",
        split_date,
        model_path,
    )


def predict_taxi_minutes(
    legs: DataFrame, reports: DataFrame, split_date: date, model_path: str
) -> JobResult:
    """Predict taxi-out minutes from the airport, hour, recent pushback count and weather at pushback."""
    departed_legs = legs.filter(f"{DEPARTURE_DELAY} IS NOT NULL").withColumn(
        "at", epoch_seconds("actual_dep")
    )
    pushback_counts = departed_legs.groupBy("origin", "at").count()
    recent_traffic = trailing_totals(
        pushback_counts,
        pushback_counts,
        ["origin"],
        RECENT_TRAFFIC_SECONDS,
        {"recent": F.sum("count")},
    )
    valid_legs = with_origin_weather(
        departed_legs.filter(f"taxi_out BETWEEN 1 AND {MAX_TAXI_MINUTES}"),
        reports,
        "actual_dep",
    )
    examples = _build_examples(
        lookup(valid_legs, recent_traffic, ["origin", "at"]),
        ["record_id"],
        "taxi_out",
        _TAXI_FEATURES,
        split_date,
    )
    return learn_duration(examples, list(_TAXI_FEATURES), model_path)


def predict_landing_minutes(
    fixes: DataFrame, airports: DataFrame, split_date: date, model_path: str
) -> JobResult:
    """Predict minutes to landing for airborne fixes with a matched `leg`, mainly from the remaining distance.

    A fix far off its route is treated as a position error; its prediction uses the route length and the sign of the
    vertical speed instead.
    """
    airborne_fixes = fixes.filter(f"alt > 0 AND minutes_left <= {MAX_FLIGHT_MINUTES}")
    with_route = airborne_fixes.withColumns(
        {name: col(f"leg.{name}") for name in ("origin", "dest", "fl_date")}
    )
    with_distances = (
        with_route_coordinates(with_route, airports)
        .withColumns(
            {
                "flown_nm": distance_nm("origin_lat", "origin_lon", "lat", "lon"),
                "left_nm": distance_nm("lat", "lon", "dest_lat", "dest_lon"),
                "course": bearing("lat", "lon", "dest_lat", "dest_lon"),
            }
        )
        .withColumn(
            "left_nm",
            expr("IF(flown_nm + left_nm > 1.2 * route_nm + 50, NULL, left_nm)"),
        )
    )
    examples = _build_examples(
        with_distances,
        ["position_id", "track_id"],
        "minutes_left",
        _APPROACH_FEATURES,
        split_date,
    )
    return learn_duration(examples, list(_APPROACH_FEATURES), model_path)
