"""DuckDB reference queries for the segment jobs."""

from skyledger.plans.sql import (
    HUBS,
    WHITESPACE_PATTERN,
    cleaned,
    split_csv_line,
    padded,
    select_from,
    null_if_missing,
    whole_number,
)

SUMMARY_KEY = "unique_carrier, origin, dest, flight_year, month_num"
ROUTE_MONTH_KEY = "carrier, origin, dest, flight_year, month_num"
IS_HOME_CARRIER = f"{cleaned('unique_carrier')} = 'AA'"
IS_HUB_TO_HUB = f"{cleaned('origin')} IN {HUBS} AND {cleaned('dest')} IN {HUBS}"


def aircraft_code(text: str) -> str:
    return padded(f"regexp_replace(coalesce({text}, ''), '[^0-9]', '', 'g')", 3)


def description_key(text: str) -> str:
    return f"upper(trim(regexp_replace(coalesce({text}, ''), '{WHITESPACE_PATTERN}+', ' ', 'g')))"


def lookup_description(code: str) -> str:
    return f"""(SELECT arg_max_null(t.description, t.line_no) FROM aircraft_types t
        WHERE regexp_matches(t.code, '[0-9]') AND {aircraft_code('t.code')} = {aircraft_code(code)})"""


def lookup_code(description: str) -> str:
    return f"""(SELECT arg_max_null({padded('t.code', 3)}, t.line_no) FROM aircraft_types t
        WHERE nullif({description_key('t.description')}, '') = {description_key(description)})"""


DECODED_SEGMENTS = (
    f"SELECT *, {lookup_description('s.aircraft_type')} AS description FROM segments s"
)

HUB_SEGMENTS = (
    f"SELECT * FROM ({DECODED_SEGMENTS}) WHERE {IS_HOME_CARRIER} AND {IS_HUB_TO_HUB}"
)

FIRST_HUB_SEGMENTS = f"{HUB_SEGMENTS} QUALIFY row_number() OVER (PARTITION BY {SUMMARY_KEY} ORDER BY segment_id) = 1"

MERGE_HUB_SEGMENTS = select_from(f"{SUMMARY_KEY}, description", FIRST_HUB_SEGMENTS)

# Source header aliases for each column, in priority order.
_HEADER_ALIASES = {
    "unique_carrier": "UNIQUE_CARRIER OP_UNIQUE_CARRIER MKT_UNIQUE_CARRIER REPORTING_AIRLINE CARRIER",
    "origin": "ORIGIN ORIGIN_AIRPORT ORIGIN_AIRPORT_ID",
    "dest": "DEST DEST_AIRPORT DEST_AIRPORT_ID",
    "flight_year": "YEAR FLIGHT_YEAR",
    "month_num": "MONTH MONTH_NUM",
    "aircraft_type": "AIRCRAFT_TYPE AIRCRAFT_CONFIG AIRCRAFT_GROUP AIRCRAFT_TYPE_CODE",
    "departures_performed": "DEPARTURES_PERFORMED",
    "seats": "SEATS",
    "passengers": "PASSENGERS",
    "origin_city_name": "ORIGIN_CITY_NAME",
}


def _place(column: str) -> str:
    index_exprs = ", ".join(
        f"list_position(header, '{alias}')" for alias in _HEADER_ALIASES[column].split()
    )
    return f"coalesce({index_exprs})"


SEGMENT_FILE_ROWS = f"""
WITH split AS (
    SELECT file_id, line_no, line, {split_csv_line('line')} AS fields,
           first({split_csv_line('upper(line)')}) OVER file AS header, row_number() OVER file AS place
    FROM segment_lines WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS row_no,
       {', '.join(null_if_missing(f'fields[{_place(column)}]') + f' AS {column}' for column in _HEADER_ALIASES)},
       {_place('aircraft_type')} IS NOT NULL AS has_code,
       {' + '.join(map(_place, SUMMARY_KEY.split(', ')))} IS NOT NULL AS has_key
FROM split WHERE place > 1 AND line != ''
"""

_DECODED_FILE_ROWS = f"""
SELECT *, CASE WHEN has_code THEN {lookup_description('s.aircraft_type')} END AS description FROM ({SEGMENT_FILE_ROWS}) s
"""

MERGE_SEGMENT_FILES = select_from("* EXCLUDE (has_code, has_key)", _DECODED_FILE_ROWS)

APPEND_SEGMENT_FILES = f"""
SELECT {SUMMARY_KEY}, description, file_id AS source_file_id
FROM (
    ({MERGE_HUB_SEGMENTS}) UNION ALL BY NAME
    (SELECT * FROM ({_DECODED_FILE_ROWS}) WHERE has_key AND {IS_HOME_CARRIER} AND {IS_HUB_TO_HUB})
)
QUALIFY row_number() OVER (PARTITION BY {SUMMARY_KEY} ORDER BY file_id NULLS FIRST, row_no) = 1
"""

METRIC_COLUMNS = (
    "departures_scheduled",
    "departures_performed",
    "seats",
    "passengers",
    "distance",
)

CLEAN_SEGMENTS = f"""
SELECT * FROM (
    SELECT segment_id, {cleaned('unique_carrier')} AS carrier, {cleaned('origin')} AS origin, {cleaned('dest')} AS dest,
           {whole_number('flight_year')} AS flight_year, {whole_number('month_num')} AS month_num,
           {aircraft_code('aircraft_type')} AS aircraft_code, {cleaned('service_class')} AS service_class,
           {', '.join(f'{whole_number(name)}::BIGINT AS {name}' for name in METRIC_COLUMNS)}
    FROM (SELECT min(segment_id) AS segment_id, * EXCLUDE (segment_id) FROM segments GROUP BY ALL)
)
WHERE carrier || origin || dest IS NOT NULL AND flight_year BETWEEN 1900 AND 2100 AND month_num BETWEEN 1 AND 12
"""

AIRCRAFT_CODE_ROUND_TRIP = f"""
WITH used AS (
    SELECT {aircraft_code('aircraft_type')} AS aircraft_code, count(*) AS segment_rows,
           count(DISTINCT aircraft_type) AS spellings
    FROM segments GROUP BY 1
),
decoded AS (SELECT *, {lookup_description('used.aircraft_code')} AS description FROM used),
recovered AS (SELECT *, {lookup_code('decoded.description')} AS recovered_code FROM decoded),
listed AS (SELECT {aircraft_code('code')} FROM aircraft_types WHERE regexp_matches(code, '[0-9]'))
SELECT *, CASE WHEN aircraft_code NOT IN (FROM listed) THEN 'unknown' WHEN recovered_code IS NULL THEN 'lost'
               WHEN recovered_code = aircraft_code THEN 'same' ELSE 'changed' END AS outcome
FROM recovered
"""

ROUTE_MONTH_AMBIGUITY = f"""
WITH filed AS (
    SELECT *, sum(coalesce(departures_performed, 0)) OVER (PARTITION BY {ROUTE_MONTH_KEY}, aircraft_code) AS by_code
    FROM ({CLEAN_SEGMENTS})
)
SELECT {ROUTE_MONTH_KEY}, sum(coalesce(departures_performed, 0))::BIGINT AS departures,
       count(DISTINCT aircraft_code) AS aircraft_codes,
       first(aircraft_code ORDER BY segment_id) AS first_code,
       first(aircraft_code ORDER BY by_code DESC, aircraft_code) AS top_code,
       first(by_code ORDER BY segment_id) / nullif(departures, 0) AS first_share,
       max(by_code) / nullif(departures, 0) AS top_share
FROM filed GROUP BY {ROUTE_MONTH_KEY}
"""

ROUTE_LOAD_FACTORS = f"""
SELECT CASE WHEN carrier IS NULL THEN 'total' WHEN flight_year IS NULL THEN 'carrier'
            WHEN origin IS NULL THEN 'year' ELSE 'route' END AS level,
       carrier, flight_year, origin, dest, coalesce(sum(seats), 0)::BIGINT AS seats,
       coalesce(sum(passengers), 0)::BIGINT AS passengers, coalesce(sum(seats * distance), 0)::BIGINT AS seat_miles,
       coalesce(sum(passengers * distance), 0)::BIGINT AS passenger_miles,
       passenger_miles / nullif(seat_miles, 0) AS load_factor
FROM ({CLEAN_SEGMENTS})
WHERE service_class = 'F' AND seats > 0 AND passengers IS NOT NULL AND distance IS NOT NULL
GROUP BY ROLLUP (carrier, flight_year, (origin, dest))
"""

ROUTE_YEAR_OVER_YEAR = f"""
WITH years AS (
    SELECT carrier, origin, dest,
           coalesce(sum(passengers) FILTER (flight_year = 2023), 0)::BIGINT AS passengers_2023,
           coalesce(sum(passengers) FILTER (flight_year = 2024), 0)::BIGINT AS passengers_2024,
           coalesce(list(DISTINCT aircraft_code) FILTER (flight_year = 2023), []) AS codes_2023,
           coalesce(list(DISTINCT aircraft_code) FILTER (flight_year = 2024), []) AS codes_2024
    FROM ({CLEAN_SEGMENTS}) WHERE flight_year IN (2023, 2024) AND departures_performed > 0 GROUP BY ALL
)
SELECT carrier, origin, dest,
       CASE WHEN len(codes_2023) = 0 THEN 'opened' WHEN len(codes_2024) = 0 THEN 'closed' ELSE 'continued' END AS trend,
       passengers_2023, passengers_2024, (passengers_2024 - passengers_2023) / nullif(passengers_2023, 0) AS growth,
       list_sort(list_filter(codes_2024, lambda c: NOT list_contains(codes_2023, c))) AS codes_added,
       list_sort(list_filter(codes_2023, lambda c: NOT list_contains(codes_2024, c))) AS codes_dropped
FROM years
"""

MARKET_COMPETITION = f"""
WITH carried AS (
    SELECT least(origin, dest) AS airport_a, greatest(origin, dest) AS airport_b, flight_year, carrier,
           sum(passengers) AS own
    FROM ({CLEAN_SEGMENTS}) WHERE passengers > 0 AND origin != dest GROUP BY ALL
),
shares AS (SELECT *, own / sum(own) OVER (PARTITION BY airport_a, airport_b, flight_year) AS share FROM carried)
SELECT airport_a, airport_b, flight_year, sum(own)::BIGINT AS passengers, count(*) AS carriers,
       first(carrier ORDER BY own DESC, carrier) AS leader, max(share) AS leader_share,
       coalesce(max(share) FILTER (carrier = 'AA'), 0) AS home_share, sum(share * share) AS concentration
FROM shares GROUP BY ALL
"""
