"""DuckDB reference queries for the position archive jobs."""

from skyledger.plans.collection.sql import COLLECT_POSITIONS, position_fields
from skyledger.plans.sql import HUBS, bucket, cleaned, finite_or_null, seconds_between

POSITIONS = f"(SELECT * REPLACE ({finite_or_null('lat')} AS lat, {finite_or_null('lon')} AS lon) FROM positions)"
POSITION_COLUMNS = """track_id, ts, flight, callsign, registration, aircraft_model, operating_as, painted_as,
    origin, dest, lat, lon, alt, speed, vspeed, heading, eta"""

_IN_BOUNDS = "lat BETWEEN 24.5 AND 50 AND lon BETWEEN -125 AND -66"
_IS_HOME_FLEET = (
    f"{cleaned('operating_as')} = 'AAL' AND {cleaned('painted_as')} = 'AAL'"
)
_ROUTE_ENDPOINTS = f"""(
    SELECT DISTINCT (place // 15 + 1)::INTEGER AS batch_no, {cleaned('ends[1]')} AS listed_origin,
           {cleaned('ends[2]')} AS listed_dest
    FROM (SELECT row_number() OVER (ORDER BY pos) - 1 AS place, string_split(route, '-') AS ends FROM routes)
    WHERE len(ends) = 2
)"""
_ROUTE_JOIN_CONDITION = (
    f"listed_origin = {cleaned('origin')} AND listed_dest = {cleaned('dest')}"
)

DEDUPE_POSITIONS = f"""
SELECT *, count(*) OVER same AS copies FROM {POSITIONS}
WINDOW same AS (PARTITION BY track_id, ts) QUALIFY position_id = min(position_id) OVER same
"""

POSITIONS_IN_BOUNDS = f"SELECT * FROM positions WHERE {_IN_BOUNDS}"

POSITIONS_BY_ATTRIBUTES = f"SELECT * FROM {POSITIONS} WHERE {_IS_HOME_FLEET}"

POSITIONS_ON_ROUTES = (
    f"SELECT * FROM {POSITIONS} SEMI JOIN {_ROUTE_ENDPOINTS} ON {_ROUTE_JOIN_CONDITION}"
)

CAP_SNAPSHOT_RECORDS = f"""
SELECT position_id, {bucket('ts')} AS snapshot_ts,
       (row_number() OVER (PARTITION BY snapshot_ts ORDER BY position_id))::INTEGER AS record_no,
       count(*) OVER (PARTITION BY snapshot_ts) AS available, track_id, ts, lat, lon
FROM {POSITIONS} WHERE ts IS NOT NULL QUALIFY record_no <= 10
"""

ARCHIVE_SNAPSHOT_EXTRACT = f"""
SELECT batch_no, {bucket('ts')} AS snapshot_ts,
       (row_number() OVER (PARTITION BY batch_no, snapshot_ts ORDER BY position_id))::INTEGER AS record_no,
       position_id, track_id, ts, origin, dest, lat, lon, alt, speed, eta
FROM positions JOIN {_ROUTE_ENDPOINTS} ON {_ROUTE_JOIN_CONDITION}
WHERE {_IN_BOUNDS} AND {_IS_HOME_FLEET} AND minute(snapshot_ts) IN (0, 30) QUALIFY record_no <= 1000
"""

FILE_RECORDS = """
WITH documents AS (
    SELECT file_id, json_extract(IF(json_valid(content), content, NULL), '$[*]') AS records FROM position_files
)
SELECT file_id, generate_subscripts(records, 1)::INTEGER AS record_no, unnest(records) AS record FROM documents
WHERE list_bool_and(list_transform(records, lambda r: json_type(r) = 'OBJECT'))
"""

CONVERT_POSITION_FILES = f"""
SELECT file_id, record_no, {position_fields('record', "''")}, nullif(record->>'note', '') AS note,
       CASE WHEN json_type(record, 'receiver') = 'OBJECT'
            THEN json_object('kind', record->'$.receiver.kind', 'sites', record->'$.receiver.sites')::VARCHAR
       END AS receiver
FROM ({FILE_RECORDS})
"""

PROFILE_POSITION_FILES = rf"""
WITH records AS MATERIALIZED ({FILE_RECORDS}),
entries AS (
    SELECT DISTINCT ON (file_id, record_no, key) key AS field, nullif(type, 'NULL') AS kind, value->>'$' AS text
    FROM records, json_each(record) ORDER BY id
),
fields AS (
    SELECT field, count(kind) AS filled, count(*) AS present,
           min(try_cast(text AS DOUBLE)) AS low, max(try_cast(text AS DOUBLE)) AS high, min(text) AS early,
           max(text) AS late,
           CASE WHEN filled = 0 THEN 'empty'
                WHEN bool_and(kind LIKE '%BIGINT') AND count(try_cast(text AS BIGINT)) = filled THEN 'bigint'
                WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                WHEN field = 'timestamp' AND bool_and(regexp_full_match(text, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ'))
                     AND count(try_strptime(text, '%Y-%m-%dT%H:%M:%SZ')) = filled THEN 'timestamp'
                WHEN bool_and(kind IN ('OBJECT', 'ARRAY')) THEN 'nested' ELSE 'string' END AS column_type,
           column_type IN ('bigint', 'double') AS is_number, column_type = 'timestamp' AS is_time
    FROM entries GROUP BY field
)
SELECT field, column_type, filled, present - filled AS nulls, (SELECT count(*) FROM records) - present AS absent,
       IF(is_number, low, NULL) AS min_number, IF(is_number, high, NULL) AS max_number,
       IF(is_time, early, NULL)::TIMESTAMP AS first_ts, IF(is_time, late, NULL)::TIMESTAMP AS last_ts
FROM fields
"""

MERGE_POSITION_ARCHIVE = f"""
SELECT {POSITION_COLUMNS}, source FROM (
    SELECT *, 'archive' AS source FROM {POSITIONS}
    UNION ALL BY NAME SELECT *, 'collector' AS source FROM ({COLLECT_POSITIONS})
    UNION ALL BY NAME SELECT *, 'file' AS source FROM ({CONVERT_POSITION_FILES})
)
WHERE track_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY track_id, ts ORDER BY source, position_id, run_id, batch_no, snapshot_epoch, file_id, record_no
) = 1
"""

POSITION_LATENESS = f"""
SELECT ts::DATE AS utc_day,
       CASE WHEN late <= 60 THEN 'prompt' WHEN late <= 3600 THEN 'hour' WHEN late <= 21600 THEN 'six_hours'
            WHEN late <= 86400 THEN 'day' ELSE 'longer' END AS band,
       count(*) AS records, max(late) AS max_late_seconds
FROM (SELECT ts, floor({seconds_between('ts', 'max(ts) OVER (ORDER BY position_id)')})::BIGINT AS late FROM positions)
WHERE ts IS NOT NULL GROUP BY ALL
"""

# Exact counts for the values that the two sketch-based jobs approximate.
EXACT_DISTINCT_TRAFFIC = f"""
SELECT {cleaned('origin')} AS origin, period, count(*) AS records, count(DISTINCT track_id) AS tracks,
       count(DISTINCT {cleaned('registration')}) AS aircraft
FROM positions, unnest([strftime(ts, '%Y-%m-%d'), strftime(ts, '%Y-%m'), 'all']) periods(period)
WHERE ts IS NOT NULL AND {cleaned('origin')} IS NOT NULL GROUP BY ALL
"""

EXACT_ROUTE_RECORDS = f"""
SELECT *, EXISTS (FROM {_ROUTE_ENDPOINTS} WHERE {_ROUTE_JOIN_CONDITION}) AS listed
FROM (SELECT {cleaned('origin')} AS origin, {cleaned('dest')} AS dest, count(*) AS records FROM positions GROUP BY ALL)
WHERE origin IS NOT NULL AND dest IS NOT NULL
"""

ROUTE_LIST_AUDIT = f"""
WITH mentions AS (
    SELECT origin, dest, track_id FROM positions WHERE track_id IS NOT NULL
    UNION ALL BY NAME
    SELECT split_part(route, '-', 1) AS origin, split_part(route, '-', 2) AS dest, pos
    FROM routes WHERE route NOT LIKE '%-%-%'
),
counted AS (
    SELECT {cleaned('origin')} AS origin, {cleaned('dest')} AS dest,
           count(DISTINCT track_id) AS tracks, count(pos) AS entries
    FROM mentions GROUP BY ALL
)
SELECT *, CASE WHEN entries = 0 THEN 'missing' WHEN tracks = 0 THEN 'never_flown'
               WHEN entries > 1 THEN 'repeated' ELSE 'covered' END AS verdict
FROM counted WHERE origin || dest IS NOT NULL AND (entries > 0 OR (origin IN {HUBS} AND dest IN {HUBS}))
"""
