"""DuckDB SQL equivalents of the on-time record jobs."""

from skyledger.plans.segments.sql import (
    CLEAN_SEGMENTS,
    FIRST_HUB_SEGMENTS,
    HUB_SEGMENTS,
    ROUTE_MONTH_KEY,
    lookup_code,
)
from skyledger.plans.sql import (
    HUBS,
    WHITESPACE_PATTERN,
    cleaned,
    clock,
    split_csv_line,
    finite_or_null,
    flight_time,
    padded_clock,
    select_from,
    strip_whitespace,
    null_if_missing,
    whole_number,
)

CLOCK_COLUMNS = (
    "crs_dep_time",
    "dep_time",
    "wheels_off",
    "crs_arr_time",
    "arr_time",
    "wheels_on",
)
FLIGHT_COLUMNS = (
    "fl_date",
    "mkt_unique_carrier",
    "op_carrier_fl_num",
    "origin",
    "dest",
    *CLOCK_COLUMNS,
    "cancelled",
    "diverted",
)
LEG_KEY = "fl_date, carrier, fl_num, origin, dest"
IS_HUB_TO_HUB = f"upper(origin) IN {HUBS} AND upper(dest) IN {HUBS}"

_HAS_FULL_KEY = "(fl_date IS NOT NULL AND fl_num IS NOT NULL AND carrier || origin || dest IS NOT NULL)"
_NORMALIZED_KEY = f"""{cleaned('mkt_unique_carrier')} AS carrier, op_carrier_fl_num AS fl_num,
    {cleaned('origin')} AS origin, {cleaned('dest')} AS dest"""
_PARSED_DATE = f"{flight_time('fl_date')}::DATE AS fl_date"
_PADDED_CLOCKS = ", ".join(f"{padded_clock(name)} AS {name}" for name in CLOCK_COLUMNS)


def normalize_flights(flights_sql: str) -> str:
    flag_exprs = f"{finite_or_null('cancelled')} AS cancelled, {finite_or_null('diverted')} AS diverted"
    return select_from(
        f"* REPLACE ({_PARSED_DATE}, {_PADDED_CLOCKS}, {flag_exprs})", flights_sql
    )


NORMALIZED_FLIGHTS = normalize_flights("FROM flights")

LOAD_FLIGHT_FILES = rf"""
WITH placed AS (
    SELECT *, row_number() OVER file AS place, IF(ends_with(first(line) OVER file, 'DEP_'), 2, 1) AS header_end
    FROM flight_lines WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
),
records AS (
    SELECT file_id, line_no,
           IF(place = header_end, regexp_extract(line, 'DIVERTED{WHITESPACE_PATTERN}+(\d{{4}}/\d\d?/\d\d?.*)', 1), line) AS record
    FROM placed WHERE place >= header_end
),
fields AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS row_no,
           {', '.join(null_if_missing(f'split[{index}]') + f' AS {name}' for index, name in enumerate(FLIGHT_COLUMNS, 1))}
    FROM (SELECT *, {split_csv_line('record')} AS split FROM records WHERE record != '')
)
SELECT * REPLACE ({_PARSED_DATE}, {_PADDED_CLOCKS}, {whole_number('op_carrier_fl_num')} AS op_carrier_fl_num,
    {whole_number('cancelled')}::DOUBLE AS cancelled, {whole_number('diverted')}::DOUBLE AS diverted)
FROM fields
"""


def join_summary_aircraft(flights_sql: str, summary_sql: str) -> str:
    return f"""
    WITH listed AS (
        SELECT origin, dest, {whole_number('flight_year')} AS y, {whole_number('month_num')} AS m,
               arg_min_null(aircraft_type, segment_id) AS aircraft_type,
               arg_min_null(description, segment_id) AS description
        FROM ({summary_sql}) GROUP BY ALL
    )
    SELECT f.*, year(fl_date)::INTEGER AS flight_year, month(fl_date)::INTEGER AS month_num, aircraft_type, description
    FROM ({flights_sql}) f LEFT JOIN listed s
      ON f.origin IS NOT DISTINCT FROM s.origin AND f.dest IS NOT DISTINCT FROM s.dest
     AND year(fl_date) IS NOT DISTINCT FROM y AND month(fl_date) IS NOT DISTINCT FROM m
    """


def enriched(flights_sql: str, summary_sql: str) -> str:
    aircraft_type_expr = f"IF({strip_whitespace('aircraft_type')} != '', aircraft_type, {lookup_code('e.description')})"
    return f"SELECT * REPLACE ({aircraft_type_expr} AS aircraft_type) FROM ({join_summary_aircraft(flights_sql, summary_sql)}) e"


MINIMAL_SUMMARY = select_from(
    "* REPLACE (NULL::VARCHAR AS aircraft_type)", FIRST_HUB_SEGMENTS
)

ENRICH_FLIGHTS = enriched(NORMALIZED_FLIGHTS, MINIMAL_SUMMARY)

ENRICH_FLIGHT_FILES = (
    f"{enriched(LOAD_FLIGHT_FILES, HUB_SEGMENTS)} WHERE {IS_HUB_TO_HUB}"
)

_VALUE_COLUMNS = ", ".join((*CLOCK_COLUMNS, "cancelled", "diverted"))

UPSERT_FLIGHT_FILES = f"""
WITH stored AS (
    SELECT * FROM (SELECT record_id, fl_date, {_NORMALIZED_KEY}, struct_pack({_VALUE_COLUMNS}) AS was FROM ({NORMALIZED_FLIGHTS}))
    WHERE {_HAS_FULL_KEY} QUALIFY row_number() OVER (PARTITION BY {LEG_KEY} ORDER BY record_id DESC) = 1
),
delivered AS (
    SELECT * FROM (
        SELECT file_id, row_no, fl_date, {_NORMALIZED_KEY}, struct_pack({_VALUE_COLUMNS}) AS revised FROM ({LOAD_FLIGHT_FILES})
    )
    WHERE {_HAS_FULL_KEY} QUALIFY row_number() OVER (PARTITION BY {LEG_KEY} ORDER BY file_id DESC, row_no DESC) = 1
)
SELECT {LEG_KEY}, unnest(coalesce(revised, was)), file_id AS source_file_id,
       CASE WHEN file_id IS NULL THEN 'kept' WHEN record_id IS NULL THEN 'inserted'
            WHEN revised IS DISTINCT FROM was THEN 'updated' ELSE 'confirmed' END AS outcome
FROM stored FULL JOIN delivered USING ({LEG_KEY})
"""


def _clock_diff_minutes(start: str, end: str) -> str:
    raw_diff = f"({end} - {start})"
    return f"CASE WHEN {raw_diff} < -180 THEN {raw_diff} + 1440 WHEN {raw_diff} > 1259 THEN {raw_diff} - 1440 ELSE {raw_diff} END"


_PARSED_RECORDS = f"""
SELECT record_id, {_PARSED_DATE}, {_NORMALIZED_KEY}, {', '.join(f'{clock(name)} AS {name}' for name in CLOCK_COLUMNS)},
       cancelled, diverted, flights AS raw
FROM flights
"""

FLIGHT_TIMELINE = f"""
SELECT record_id, {LEG_KEY},
       CASE WHEN cancelled = 1 THEN 'cancelled' WHEN diverted = 1 THEN 'diverted' ELSE 'flown' END AS status,
       fl_date + to_minutes(crs_dep_time) AS sched_dep,
       sched_dep + to_minutes({_clock_diff_minutes('crs_dep_time', 'crs_arr_time')}) AS sched_arr,
       sched_dep + to_minutes({_clock_diff_minutes('crs_dep_time', 'dep_time')}) AS actual_dep,
       sched_arr + to_minutes({_clock_diff_minutes('crs_arr_time', 'arr_time')}) AS actual_arr,
       {_clock_diff_minutes('crs_dep_time', 'dep_time')} AS dep_delay, {_clock_diff_minutes('crs_arr_time', 'arr_time')} AS arr_delay,
       {_clock_diff_minutes('dep_time', 'wheels_off')} AS taxi_out, {_clock_diff_minutes('wheels_on', 'arr_time')} AS taxi_in
FROM ({_PARSED_RECORDS}) WHERE {_HAS_FULL_KEY}
QUALIFY row_number() OVER (PARTITION BY {LEG_KEY} ORDER BY record_id DESC) = 1
"""


def to_local_time(utc_time: str, zone: str) -> str:
    return f"timezone({zone}, timezone('UTC', {utc_time}))"


def _to_utc_time(local_time: str, zone: str) -> str:
    """Convert to UTC using the previous day's offset, unless only the next day's offset round-trips to the local time."""

    def convert_with_offset_at(reference_time: str) -> str:
        return f"({local_time} - ({to_local_time(reference_time, zone)} - {reference_time}))"

    before = convert_with_offset_at(f"({local_time} - INTERVAL 1 DAY)")
    after = convert_with_offset_at(f"({local_time} + INTERVAL 1 DAY)")
    return f"IF({to_local_time(before, zone)} != {local_time} AND {to_local_time(after, zone)} = {local_time}, {after}, {before})"


AIRPORT_TIME_ZONES = "(SELECT code, name AS zone FROM airports JOIN pg_timezone_names() ON time_zone = name)"

FLIGHT_TIMES_UTC = f"""
SELECT record_id, carrier, fl_num, origin, dest,
       {_to_utc_time('sched_dep', 'o.zone')} AS sched_dep_utc, {_to_utc_time('actual_dep', 'o.zone')} AS dep_utc,
       {_to_utc_time('sched_arr', 'd.zone')} AS sched_arr_utc, {_to_utc_time('actual_arr', 'd.zone')} AS arr_utc,
       arr_utc - to_minutes(taxi_in) AS landing_utc, date_diff('minute', dep_utc, arr_utc)::INTEGER AS block_minutes,
       block_minutes - taxi_out - taxi_in AS air_minutes
FROM ({FLIGHT_TIMELINE})
LEFT JOIN {AIRPORT_TIME_ZONES} o ON o.code = origin LEFT JOIN {AIRPORT_TIME_ZONES} d ON d.code = dest
"""

SCHEDULE_HISTORY = f"""
WITH days AS (
    SELECT {LEG_KEY}, strftime(sched_dep, '%H%M') AS dep_clock, strftime(sched_arr, '%H%M') AS arr_clock,
           row_number() OVER (PARTITION BY carrier, fl_num, origin, dest ORDER BY fl_date) - row_number()
               OVER (PARTITION BY carrier, fl_num, origin, dest, dep_clock, arr_clock ORDER BY fl_date) AS island
    FROM ({FLIGHT_TIMELINE}) WHERE sched_arr IS NOT NULL
),
versions AS (SELECT * EXCLUDE (fl_date), min(fl_date) AS valid_from, count(*) AS legs FROM days GROUP BY ALL)
SELECT carrier, fl_num, origin, dest, (row_number() OVER flight)::INTEGER AS version_no, dep_clock, arr_clock,
       valid_from, lead(valid_from) OVER flight AS valid_to, legs
FROM versions WINDOW flight AS (PARTITION BY carrier, fl_num, origin, dest ORDER BY valid_from)
"""

FLIGHT_QUALITY_REPORT = f"""
SELECT carrier, year(fl_date)::INTEGER AS flight_year, month(fl_date)::INTEGER AS month_num, count(*) AS records,
       count(*) FILTER (NOT {_HAS_FULL_KEY}) AS missing_key,
       count(*) FILTER (raw.origin IS DISTINCT FROM origin OR raw.dest IS DISTINCT FROM dest) AS untidy_airport,
       count(*) FILTER ({' OR '.join(f'raw.{name} IS NOT NULL AND {name} IS NULL' for name in CLOCK_COLUMNS)}) AS bad_clock,
       count(*) FILTER ((raw.dep_time IS NULL OR raw.arr_time IS NULL)
           AND cancelled IS DISTINCT FROM 1 AND diverted IS DISTINCT FROM 1) AS missing_actual,
       count(*) FILTER (cancelled = 1 AND dep_time IS NOT NULL) AS departed_but_cancelled,
       count(*) FILTER ({_HAS_FULL_KEY} AND record_id < last_id) AS superseded
FROM (SELECT *, max(record_id) OVER (PARTITION BY {LEG_KEY}) AS last_id FROM ({_PARSED_RECORDS}))
GROUP BY ALL
"""

RECONCILE_FLIGHTS_SEGMENTS = f"""
WITH operated AS (
    SELECT carrier, origin, dest, year(fl_date)::INTEGER AS flight_year, month(fl_date)::INTEGER AS month_num,
           count(*) FILTER (status != 'cancelled') AS legs_operated
    FROM ({FLIGHT_TIMELINE}) GROUP BY ALL
),
filed AS (
    SELECT {ROUTE_MONTH_KEY}, sum(coalesce(departures_performed, 0))::BIGINT AS departures_filed
    FROM ({CLEAN_SEGMENTS}) GROUP BY ALL
)
SELECT *, legs_operated - departures_filed AS difference,
       CASE WHEN departures_filed IS NULL THEN 'flights_only' WHEN legs_operated IS NULL THEN 'segments_only'
            WHEN difference = 0 THEN 'equal' ELSE 'differs' END AS verdict
FROM operated FULL JOIN filed USING ({ROUTE_MONTH_KEY})
"""
