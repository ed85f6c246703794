"""DuckDB reference queries for the individual steps."""

from collections.abc import Callable

from skyledger.plans import sql
from skyledger.plans.collection.sql import (
    RUN_BATCHES,
    RUN_TIMES,
    unnest_response_records,
)
from skyledger.plans.flights.sql import (
    CLOCK_COLUMNS,
    NORMALIZED_FLIGHTS,
    join_summary_aircraft,
)
from skyledger.plans.positions.sql import POSITIONS
from skyledger.plans.segments import sql as segments
from skyledger.plans.weather.sql import FINITE_NUMBERS, USABLE_WEATHER


def _select_raw_and_parsed(
    source: str, id_col: str, parse: Callable[[str], str], *names: str
) -> str:
    return f"SELECT {id_col}, {', '.join(f'{name}, {parse(name)} AS {name}_read' for name in names)} FROM {source}"


def _timestamp_on_flight_date(clock: str) -> str:
    return f"{sql.flight_time('fl_date')}::DATE + to_minutes({sql.clock(clock)})"


_DECODED_SUBQUERY = f"({segments.DECODED_SEGMENTS})"
_CODE_COLUMNS = ("mkt_unique_carrier", "origin", "dest")
_PERIOD_COLUMNS = ("flight_year", "month_num")

NORMALIZE_KEYS = _select_raw_and_parsed(
    "flights", "record_id", sql.cleaned, *_CODE_COLUMNS
)
NORMALIZE_CODES = _select_raw_and_parsed(
    "segments", "segment_id", segments.aircraft_code, "aircraft_type"
)
NORMALIZE_DESCRIPTIONS = _select_raw_and_parsed(
    _DECODED_SUBQUERY, "segment_id", segments.description_key, "description"
)
COERCE_NUMERIC = _select_raw_and_parsed(
    "segments",
    "segment_id",
    sql.whole_number,
    *_PERIOD_COLUMNS,
    *segments.METRIC_COLUMNS,
)
NORMALIZE_HHMM = _select_raw_and_parsed(
    "flights", "record_id", sql.padded_clock, *CLOCK_COLUMNS
)
PARSE_CLOCK_COLUMNS = _select_raw_and_parsed(
    "flights", "record_id", sql.clock, *CLOCK_COLUMNS
)
PARSE_DATE_COLUMN = _select_raw_and_parsed(
    "flights", "record_id", sql.flight_time, "fl_date"
)
DERIVE_YEAR_MONTH = sql.select_from(
    "*, year(fl_date_read)::INTEGER AS flight_year, month(fl_date_read)::INTEGER AS month_num",
    PARSE_DATE_COLUMN,
)
COMPOSE_EVENT_TIME = _select_raw_and_parsed(
    "flights", "record_id", _timestamp_on_flight_date, "dep_time", "arr_time"
)
DROP_INVALID_TIMES = USABLE_WEATHER
ROUND_TIMES = _select_raw_and_parsed(
    f"({USABLE_WEATHER})", "report_id", sql.bucket, "valid"
)
FILL_BLANK = f"""
SELECT position_id, painted_as, IF({sql.cleaned('painted_as')} IS NULL, operating_as, painted_as) AS painted_as_read
FROM positions
"""

CONFORM_COLUMNS = (
    "SELECT record_id, mkt_unique_carrier AS unique_carrier, origin, dest FROM flights"
)
PROJECT_MINIMAL = f"SELECT {segments.SUMMARY_KEY}, segment_id FROM segments"
UNION_BY_NAME = f"{PROJECT_MINIMAL} UNION ALL BY NAME {CONFORM_COLUMNS}"
FILTER_CARRIER = f"SELECT * FROM segments WHERE {segments.IS_HOME_CARRIER}"
FILTER_ENDPOINTS = f"SELECT * FROM segments WHERE {segments.IS_HUB_TO_HUB}"
DEDUPE_KEEP_FIRST = (
    f"SELECT DISTINCT ON ({segments.SUMMARY_KEY}) * FROM segments ORDER BY segment_id"
)

DECODE_AIRCRAFT = segments.DECODED_SEGMENTS
LOOKUP_LAST_WINS = f"""
SELECT aircraft_code, description FROM ({segments.AIRCRAFT_CODE_ROUND_TRIP}) WHERE outcome != 'unknown'
"""
ROUTE_MONTH_DIMENSION = f"""
SELECT origin, dest, {', '.join(f'{sql.whole_number(name)} AS {name}' for name in _PERIOD_COLUMNS)},
       arg_min_null(aircraft_type, segment_id) AS aircraft_type, arg_min_null(description, segment_id) AS description
FROM {_DECODED_SUBQUERY} GROUP BY ALL
"""
JOIN_ROUTE_MONTH = join_summary_aircraft(NORMALIZED_FLIGHTS, segments.DECODED_SEGMENTS)

TIME_GRID = RUN_TIMES
BATCH_ROUTES = RUN_BATCHES
UNNEST_RESPONSES = unnest_response_records("FROM responses", "response_id")

SINK_CSV = f"SELECT * REPLACE ({FINITE_NUMBERS}) FROM weather"
SINK_JSON = f"SELECT * FROM {POSITIONS}"
