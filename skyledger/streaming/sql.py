"""DuckDB reference queries for the expected output of each streaming job once all input has been processed."""

from skyledger.plans.collection.sql import unnest_response_records
from skyledger.plans.flights.sql import (
    FLIGHT_TIMELINE,
    LOAD_FLIGHT_FILES,
    MINIMAL_SUMMARY,
    enriched,
)
from skyledger.plans.positions.sql import POSITION_COLUMNS
from skyledger.plans.sql import (
    HUBS,
    HAS_VALID_COORDINATES,
    cleaned,
    distance,
    select_from,
)
from skyledger.plans.weather.sql import ATTACH_WEATHER, DEP_ARR_WEATHER_COLUMNS

STREAM_INGEST_RESPONSES = f"""
SELECT {POSITION_COLUMNS}, response_id, record_no FROM ({unnest_response_records('FROM responses', 'response_id')})
WHERE track_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY track_id, ts ORDER BY response_id, record_no) = 1
"""

# Keys that deduplication with a two-hour watermark must retain.
PUNCTUAL_POSITION_KEYS = """
SELECT track_id, ts FROM positions WHERE track_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY track_id, ts ORDER BY position_id) = 1
    AND ts > max(ts) OVER (ORDER BY position_id) - INTERVAL 2 HOURS
"""

_POSITIONS_WITH_REGISTRATION = f"""(
    SELECT * REPLACE ({cleaned('registration')} AS registration) FROM positions
    WHERE ts IS NOT NULL AND {cleaned('registration')} IS NOT NULL
)"""

STREAM_LATEST_POSITIONS = f"""
SELECT registration, position_id, track_id, ts, flight, lat, lon, alt, speed,
       count(*) OVER (PARTITION BY registration) AS records_seen
FROM {_POSITIONS_WITH_REGISTRATION} WHERE {HAS_VALID_COORDINATES}
QUALIFY row_number() OVER (PARTITION BY registration ORDER BY ts DESC, position_id) = 1
"""

STREAM_ROUTE_TRAFFIC = f"""
SELECT time_bucket(INTERVAL 30 MINUTES, ts) - to_minutes(back) AS window_start,
       {cleaned('origin')} AS origin, {cleaned('dest')} AS dest,
       count(DISTINCT track_id) AS tracks, count(DISTINCT (track_id, ts)) AS fixes, max(alt) AS max_alt
FROM positions, unnest([0, 30]) windows(back)
WHERE track_id IS NOT NULL AND ts IS NOT NULL AND alt > 0 AND {cleaned('origin')} || {cleaned('dest')} IS NOT NULL
GROUP BY ALL
"""

STREAM_COVERAGE_SESSIONS = f"""
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY registration ORDER BY ts) + INTERVAL 40 MINUTES AS after_gap
    FROM {_POSITIONS_WITH_REGISTRATION}
),
numbered AS (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY registration ORDER BY ts) AS spell FROM marked)
SELECT registration, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS records, max(alt) AS max_alt
FROM numbered GROUP BY registration, spell
"""

STREAM_HUB_APPROACHES = f"""
SELECT track_id, code AS hub, position_id, ts AS entered_ts, {distance('p', 'a')} AS distance_nm, alt, eta
FROM (SELECT * FROM positions WHERE track_id IS NOT NULL AND ts IS NOT NULL AND alt > 0 AND {HAS_VALID_COORDINATES}) p
JOIN (SELECT * FROM airports WHERE code IN {HUBS} AND {HAS_VALID_COORDINATES}) a ON code = {cleaned('dest')}
WHERE distance_nm <= 60 QUALIFY row_number() OVER (PARTITION BY track_id, hub ORDER BY ts, position_id) = 1
"""

STREAM_FLIGHT_WEATHER = select_from(
    f"record_id, origin, dest, dep_round, arr_round, {DEP_ARR_WEATHER_COLUMNS}",
    ATTACH_WEATHER,
)

STREAM_FLIGHT_BOARD = f"""
SELECT origin, fl_date, count(*) AS legs,
       count(*) FILTER (status = 'cancelled') AS cancellations, count(*) FILTER (status = 'diverted') AS diversions,
       count(*) FILTER (late) AS late_departures, coalesce(sum(dep_delay) FILTER (late), 0)::BIGINT AS late_minutes
FROM (SELECT *, status != 'cancelled' AND dep_delay >= 15 AS late FROM ({FLIGHT_TIMELINE})) GROUP BY ALL
"""

STREAM_ENRICH_FLIGHT_FILES = select_from(
    "file_id, row_no, fl_date, origin, dest, dep_time, arr_time, aircraft_type, description",
    enriched(LOAD_FLIGHT_FILES, MINIMAL_SUMMARY),
)
