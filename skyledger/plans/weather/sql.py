"""DuckDB SQL equivalents of the weather jobs."""

from skyledger.plans.flights.sql import (
    IS_HUB_TO_HUB,
    ENRICH_FLIGHT_FILES,
    ENRICH_FLIGHTS,
    FLIGHT_TIMELINE,
)
from skyledger.plans.sql import (
    HAS_VALID_COORDINATES,
    WHITESPACE_PATTERN,
    bucket,
    cleaned,
    clock,
    distance,
    finite_or_null,
    flight_time,
    select_from,
    parse_timestamp,
    null_if_missing,
)

_NUMERIC_COLUMNS = (
    "temp_f",
    "dew_f",
    "wind_dir",
    "wind_kt",
    "gust_kt",
    "visibility_mi",
    "ceiling_ft",
    "precip_in",
)
_PAYLOAD_COLUMNS = (*_NUMERIC_COLUMNS, "wx_codes", "metar")
_STRING_COLUMNS = ("station", "valid", "wx_codes", "metar")
FINITE_NUMBERS = ", ".join(
    f"{finite_or_null(name)} AS {name}" for name in _NUMERIC_COLUMNS
)
DEP_ARR_WEATHER_COLUMNS = ", ".join(
    f"{side}_{name}" for name in _PAYLOAD_COLUMNS for side in ("dep", "arr")
)

CSV_WEATHER = f"""
SELECT * REPLACE ({', '.join(f'{null_if_missing(name)} AS {name}' for name in _STRING_COLUMNS)})
FROM weather
"""


def _usable_weather_sql(weather_sql: str) -> str:
    key_exprs = f"{cleaned('station')} AS station, {parse_timestamp('valid')} AS valid"
    parsed_sql = select_from(f"* REPLACE ({key_exprs}, {FINITE_NUMBERS})", weather_sql)
    return (
        f"SELECT * FROM ({parsed_sql}) WHERE station IS NOT NULL AND valid IS NOT NULL"
    )


def _buckets(weather_sql: str) -> str:
    first_value_exprs = ", ".join(
        f"arg_min({name}, report_id) AS {name}" for name in _PAYLOAD_COLUMNS
    )
    return f"SELECT station, {bucket('valid')} AS bucket, count(*) AS reports, {first_value_exprs} FROM ({weather_sql}) GROUP BY ALL"


USABLE_WEATHER = _usable_weather_sql("FROM weather")
REPORTS = f"{USABLE_WEATHER} QUALIFY row_number() OVER (PARTITION BY station, valid ORDER BY report_id) = 1"
STATION_BUCKETS = _buckets(USABLE_WEATHER)

WEATHER_BUCKETS = _buckets(_usable_weather_sql(CSV_WEATHER))


def _attach_weather_sql(
    dated_flights_sql: str, buckets_sql: str = STATION_BUCKETS
) -> str:
    bucket_exprs = {
        side: bucket(f"fl_date_ts::DATE + to_minutes({clock(f'{side}_time')})")
        for side in ("dep", "arr")
    }
    return f"""
    WITH buckets AS ({buckets_sql}),
    timed AS (
        SELECT * REPLACE ({cleaned('origin')} AS origin, {cleaned('dest')} AS dest),
               {bucket_exprs['dep']} AS dep_round, {bucket_exprs['arr']} AS arr_round
        FROM ({dated_flights_sql})
    )
    SELECT timed.*, {', '.join(f'{side}.{name} AS {side}_{name}' for name in _PAYLOAD_COLUMNS for side in bucket_exprs)}
    FROM timed LEFT JOIN buckets dep ON dep.station = origin AND dep.bucket = dep_round
               LEFT JOIN buckets arr ON arr.station = dest AND arr.bucket = arr_round
    """


ATTACH_WEATHER = f"""
SELECT record_id, origin, dest, fl_date_ts, year(fl_date_ts)::INTEGER AS flight_year,
       month(fl_date_ts)::INTEGER AS month_num, dep_round, arr_round, {DEP_ARR_WEATHER_COLUMNS}
FROM ({_attach_weather_sql(f"SELECT *, {flight_time('fl_date')} AS fl_date_ts FROM flights")})
"""

HUB_FLIGHTS_WITH_WEATHER = select_from(
    "* EXCLUDE (fl_date_ts)",
    _attach_weather_sql(
        f"SELECT *, fl_date AS fl_date_ts FROM ({ENRICH_FLIGHTS}) WHERE {IS_HUB_TO_HUB}"
    ),
)

_FLIGHT_FILE = f"""
SELECT row_number() OVER (ORDER BY file_id, row_no) AS out_row,
       * EXCLUDE (file_id, row_no)
         REPLACE ({null_if_missing('aircraft_type')} AS aircraft_type, {null_if_missing('description')} AS description),
       fl_date::TIMESTAMP AS fl_date_ts
FROM ({ENRICH_FLIGHT_FILES})
"""

ATTACH_WEATHER_FILES = _attach_weather_sql(_FLIGHT_FILE, WEATHER_BUCKETS)

WEATHER_MATCH_COVERAGE = f"""
WITH attached AS ({ATTACH_WEATHER}), buckets AS ({STATION_BUCKETS}),
ends AS (
    SELECT origin AS airport, 'dep' AS side, flight_year, month_num, dep_round AS rounded FROM attached
    UNION ALL SELECT dest, 'arr', flight_year, month_num, arr_round FROM attached
),
searched AS (
    SELECT *, EXISTS (FROM buckets WHERE station = airport AND bucket = rounded) AS hit,
           EXISTS (FROM buckets WHERE station = airport AND bucket = rounded - INTERVAL 15 MINUTES)
           OR EXISTS (FROM buckets WHERE station = airport AND bucket = rounded + INTERVAL 15 MINUTES) AS beside
    FROM ends
)
SELECT airport, side, flight_year, month_num, count(*) AS records, count(rounded) AS timed,
       count(*) FILTER (hit) AS matched, count(*) FILTER (beside AND NOT hit) AS near_miss,
       count(*) FILTER (hit) / nullif(count(rounded), 0) AS match_share
FROM searched GROUP BY ALL
"""

_LEGS_AND_REPORTS_CTE = f"WITH legs AS MATERIALIZED ({FLIGHT_TIMELINE}), reports AS MATERIALIZED ({REPORTS})"


def _nearest_report_sql(side: str, airport_col: str) -> str:
    payload_exprs = ", ".join(
        f"{name} AS {side}_{name}"
        for name in ("temp_f", "wind_kt", "visibility_mi", "wx_codes")
    )
    return f"""
    SELECT record_id, report_id AS {side}_report_id,
           date_diff('second', actual_{side}, valid)::INTEGER AS {side}_offset_seconds, {payload_exprs}
    FROM legs LEFT JOIN reports ON station = {airport_col}
     AND valid BETWEEN actual_{side} - INTERVAL 60 MINUTES AND actual_{side} + INTERVAL 60 MINUTES
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY abs({side}_offset_seconds), valid) = 1
    """


ATTACH_NEAREST_WEATHER = f"""
{_LEGS_AND_REPORTS_CTE}
SELECT * FROM ({_nearest_report_sql('dep', 'origin')}) JOIN ({_nearest_report_sql('arr', 'dest')}) USING (record_id)
"""

WEATHER_AT_SCHEDULE = f"""
{_LEGS_AND_REPORTS_CTE}
SELECT record_id, report_id, date_diff('second', valid, sched_dep)::INTEGER AS age_seconds,
       visibility_mi, ceiling_ft, wind_kt, wx_codes,
       CASE WHEN visibility_mi < 1 OR ceiling_ft < 500 THEN 'LIFR'
            WHEN visibility_mi < 3 OR ceiling_ft < 1000 THEN 'IFR'
            WHEN visibility_mi <= 5 OR ceiling_ft <= 3000 THEN 'MVFR'
            WHEN visibility_mi IS NOT NULL THEN 'VFR' ELSE 'UNKNOWN' END AS category
FROM legs LEFT JOIN reports ON station = origin AND valid BETWEEN sched_dep - INTERVAL 90 MINUTES AND sched_dep
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY valid DESC) = 1
"""

WEATHER_BEFORE_DEPARTURE = f"""
{_LEGS_AND_REPORTS_CTE}
SELECT record_id, count(report_id) AS reports, count(*) FILTER (wx_codes LIKE '%TS%') AS thunder_reports,
       min(visibility_mi) AS min_visibility_mi, min(ceiling_ft) AS min_ceiling_ft, avg(temp_f) AS mean_temp_f,
       greatest(max(wind_kt), max(gust_kt)) AS peak_wind_kt
FROM legs LEFT JOIN reports ON station = origin AND valid > sched_dep - INTERVAL 3 HOURS AND valid <= sched_dep
GROUP BY record_id
"""

WEATHER_OUTAGES = f"""
{_LEGS_AND_REPORTS_CTE},
gaps AS (
    SELECT station, valid AS silent_from, lead(valid) OVER (PARTITION BY station ORDER BY valid) AS silent_to,
           date_diff('second', silent_from, silent_to) AS gap_seconds
    FROM reports QUALIFY gap_seconds > 5400
)
SELECT gaps.*, count(record_id) AS departures
FROM gaps LEFT JOIN legs ON origin = station AND sched_dep > silent_from AND sched_dep < silent_to GROUP BY ALL
"""

TEMPERATURE_SPIKES = f"""
WITH readings AS MATERIALIZED (SELECT * FROM ({REPORTS}) WHERE temp_f IS NOT NULL)
SELECT a.report_id, a.station, a.valid AS observed_at, a.temp_f,
       count(*) AS neighbours, median(b.temp_f) AS median_temp_f
FROM readings a JOIN readings b ON a.station = b.station AND a.report_id != b.report_id
 AND b.valid BETWEEN a.valid - INTERVAL 3 HOURS AND a.valid + INTERVAL 3 HOURS
GROUP BY ALL HAVING neighbours >= 3 AND abs(a.temp_f - median_temp_f) > 25
"""

LOW_VISIBILITY_SPELLS = f"""
{_LEGS_AND_REPORTS_CTE},
marked AS (
    SELECT *, lag(visibility_mi) OVER series < 3 AND valid <= lag(valid) OVER series + INTERVAL 90 MINUTES AS goes_on
    FROM reports WHERE visibility_mi IS NOT NULL WINDOW series AS (PARTITION BY station ORDER BY valid)
),
numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY station ORDER BY valid) AS spell
    FROM marked WHERE visibility_mi < 3
),
spells AS (
    SELECT station, min(valid) AS began, max(valid) AS ended, count(*) AS reports,
           min(visibility_mi) AS min_visibility_mi
    FROM numbered GROUP BY station, spell
)
SELECT spells.*, count(record_id) AS departures, count(*) FILTER (status = 'cancelled') AS cancellations
FROM spells LEFT JOIN legs ON origin = station AND sched_dep BETWEEN began AND ended GROUP BY ALL
"""

_FORWARD_FILL_COLUMNS = ("temp_f", "dew_f", "wind_kt", "visibility_mi")

FILL_WEATHER_GRID = f"""
WITH buckets AS ({WEATHER_BUCKETS}),
grid AS (SELECT DISTINCT station, bucket::DATE + to_minutes(15 * slot) AS bucket FROM buckets, range(96) slots(slot))
SELECT station, bucket, reports IS NOT NULL AS observed,
       {', '.join(f'last_value({name} IGNORE NULLS) OVER recent AS {name}' for name in _FORWARD_FILL_COLUMNS)}
FROM grid LEFT JOIN buckets USING (station, bucket)
WINDOW recent AS (PARTITION BY station ORDER BY bucket RANGE INTERVAL 2 HOURS PRECEDING)
"""

DAILY_STATION_WEATHER = f"""
WITH by_hour AS (
    SELECT *, avg(temp_f) OVER clock_hour AS hour_temp, max(precip_in) OVER clock_hour AS hour_precip,
           valid = min(valid) OVER clock_hour AS opens_hour
    FROM ({REPORTS}) WINDOW clock_hour AS (PARTITION BY station, date_trunc('hour', valid))
)
SELECT station, valid::DATE AS local_day, count(*) AS reports, count(DISTINCT hour(valid))::INTEGER AS hours_covered,
       min(temp_f) AS min_temp_f, max(temp_f) AS max_temp_f, avg(hour_temp) FILTER (opens_hour) AS mean_temp_f,
       min(visibility_mi) AS min_visibility_mi, greatest(max(wind_kt), max(gust_kt)) AS peak_wind_kt,
       sum(hour_precip) FILTER (opens_hour) AS precip_in, coalesce(bool_or(wx_codes LIKE '%TS%'), false) AS thunder
FROM by_hour GROUP BY ALL
"""

DECODE_REPORT_TEXT = rf"""
WITH split AS (SELECT report_id, regexp_split_to_array(metar || ' RMK', '{WHITESPACE_PATTERN}+') AS every_word FROM weather),
coded AS (
    SELECT report_id, every_word[:list_position(every_word, 'RMK') - 1] AS words,
           list_filter(words, lambda w: regexp_full_match(w, '(FEW|SCT|BKN|OVC|VV)\d\d\d(CB|TCU)?')) AS layers
    FROM split
)
SELECT report_id, list_contains(words, 'AUTO') AS automatic,
       list_filter(words, lambda w: regexp_full_match(w, 'A\d\d\d\d'))[1][2:]::INTEGER / 100 AS altimeter_inhg,
       list_transform(layers, lambda w: regexp_extract(w, '[A-Z]+')) AS layer_covers,
       list_transform(layers, lambda w: regexp_extract(w, '\d+')::INTEGER * 100) AS layer_bases_ft
FROM coded
"""

SUBSTITUTE_STATIONS = f"""
WITH located AS (
    SELECT *, code IN (SELECT station FROM ({USABLE_WEATHER})) AS reporting FROM airports WHERE {HAS_VALID_COORDINATES}
),
departing AS (SELECT origin, count(*) AS departures FROM ({FLIGHT_TIMELINE}) GROUP BY origin)
SELECT a.code AS airport, departures, s.code AS station, {distance('a', 's')} AS station_nm
FROM located a JOIN departing ON origin = a.code LEFT JOIN located s ON s.reporting WHERE NOT a.reporting
QUALIFY row_number() OVER (PARTITION BY a.code ORDER BY station_nm, s.code) = 1
"""

_COMPARED_COLUMNS = ("temp_f", "wind_kt", "visibility_mi")

OVERNIGHT_WEATHER_ERROR = f"""
WITH buckets AS ({WEATHER_BUCKETS})
SELECT dest, count(*) AS arrivals, count(a.reports + m.reports) AS compared,
       {', '.join(f'avg(abs(a.{name} - m.{name})) AS {name}_error' for name in _COMPARED_COLUMNS)}
FROM ({FLIGHT_TIMELINE}) JOIN ({ATTACH_WEATHER}) USING (record_id, dest)
LEFT JOIN buckets a ON a.station = dest AND a.bucket = arr_round
LEFT JOIN buckets m ON m.station = dest AND m.bucket = {bucket('actual_arr')}
WHERE status = 'flown' AND actual_arr::DATE != fl_date GROUP BY dest
"""
