"""DuckDB SQL equivalents of the track analyses."""

from skyledger.plans.flights.sql import (
    ENRICH_FLIGHTS,
    FLIGHT_TIMELINE,
    FLIGHT_TIMES_UTC,
    AIRPORT_TIME_ZONES,
    to_local_time,
)
from skyledger.plans.sql import (
    HAS_VALID_COORDINATES,
    cleaned,
    distance,
    seconds_between,
)
from skyledger.plans.weather.sql import REPORTS

_TRACK_WINDOW = "WINDOW track AS (PARTITION BY track_id ORDER BY ts)"
_IDENTITY_COLUMNS = ("flight", "registration", "aircraft_model", "origin", "dest")

FIXES = f"""(
    SELECT *, lag(struct_pack(ts, lat, lon, alt)) OVER track AS earlier,
           lead(struct_pack(ts, lat, lon, alt)) OVER track AS later
    FROM (
        SELECT * FROM positions WHERE track_id IS NOT NULL AND ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY track_id, ts ORDER BY position_id) = 1
    )
    WHERE {HAS_VALID_COORDINATES} {_TRACK_WINDOW}
)"""

TRACK_SUMMARIES = f"""
SELECT * EXCLUDE (start, finish, longest_gap_seconds), {distance('start', 'finish')} AS direct_nm, longest_gap_seconds
FROM (
    SELECT track_id, count(*) AS fixes, min(ts) AS first_ts, max(ts) AS last_ts,
           {', '.join(f'arg_min({cleaned(name)}, ts) AS {name}' for name in _IDENTITY_COLUMNS)},
           max(alt) AS max_alt, max(speed) AS max_speed, coalesce(sum({distance('earlier', 'f')}), 0) AS path_nm,
           arg_min(struct_pack(lat, lon), ts) AS start, arg_max(struct_pack(lat, lon), ts) AS finish,
           floor(max({seconds_between('earlier.ts', 'ts')}))::BIGINT AS longest_gap_seconds
    FROM {FIXES} f GROUP BY track_id
)
"""

TRACK_JUMPS = f"""
SELECT position_id, track_id, ts, lat, lon,
       {distance('earlier', 'f')} / {seconds_between('earlier.ts', 'ts')} * 3600 AS speed_in_kt,
       {distance('f', 'later')} / {seconds_between('ts', 'later.ts')} * 3600 AS speed_out_kt
FROM {FIXES} f WHERE speed_in_kt > 700 AND speed_out_kt > 700
"""

TRACK_PHASES = f"""
WITH phased AS (
    SELECT *, CASE WHEN alt <= 0 THEN 'ground' WHEN vspeed > 300 THEN 'climb' WHEN vspeed < -300 THEN 'descent'
                   ELSE 'level' END AS phase,
           row_number() OVER track - row_number() OVER (PARTITION BY track_id, phase ORDER BY ts) AS island
    FROM {FIXES} WHERE alt <= 0 OR (alt > 0 AND vspeed IS NOT NULL) {_TRACK_WINDOW}
)
SELECT track_id, (row_number() OVER (PARTITION BY track_id ORDER BY min(ts)))::INTEGER AS phase_no, phase,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS fixes, min(alt) AS min_alt, max(alt) AS max_alt
FROM phased GROUP BY track_id, phase, island
"""

RESAMPLE_TRACKS = f"""
WITH fixes AS {FIXES},
marks AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 5 MINUTES, ts), later.ts, INTERVAL 5 MINUTES)) AS grid_ts
    FROM fixes WHERE later.ts <= ts + INTERVAL 40 MINUTES
),
inside AS (SELECT *, {seconds_between('ts', 'grid_ts')} / {seconds_between('ts', 'later.ts')} AS part FROM marks WHERE grid_ts > ts)
SELECT track_id, ts AS grid_ts, lat, lon, alt::DOUBLE AS alt, false AS interpolated
FROM fixes WHERE ts = time_bucket(INTERVAL 5 MINUTES, ts)
UNION ALL
SELECT track_id, grid_ts, lat + (later.lat - lat) * part, lon + (later.lon - lon) * part,
       alt + (later.alt::DOUBLE - alt) * part, true
FROM inside
"""

AIRCRAFT_TURNAROUNDS = f"""
SELECT track_id, registration, (row_number() OVER aircraft)::INTEGER AS leg_no,
       lag(track_id) OVER aircraft AS previous_track_id,
       floor({seconds_between('lag(last_ts) OVER aircraft', 'first_ts')})::BIGINT AS ground_seconds,
       lag(dest) OVER aircraft = origin AS continuous
FROM ({TRACK_SUMMARIES}) WHERE registration IS NOT NULL
WINDOW aircraft AS (PARTITION BY registration ORDER BY first_ts, track_id)
"""

AIRSPACE_DENSITY = f"""
SELECT floor(lat)::INTEGER AS lat_cell, floor(lon)::INTEGER AS lon_cell, alt // 10000 * 10000 AS alt_band,
       hour(ts)::INTEGER AS utc_hour, count(*) AS fixes, count(DISTINCT track_id) AS tracks, avg(speed) AS mean_speed
FROM {FIXES} WHERE alt > 0 GROUP BY ALL
"""

NEARBY_TRAFFIC = f"""
WITH high AS MATERIALIZED (SELECT * FROM {FIXES} WHERE alt >= 10000),
pairs AS (
    SELECT a.position_id, a.track_id, a.ts, b.track_id AS other, b.position_id AS other_id, {distance('a', 'b')} AS nm
    FROM high a JOIN high b ON b.ts BETWEEN a.ts - INTERVAL 30 SECONDS AND a.ts + INTERVAL 30 SECONDS
    WHERE a.track_id != b.track_id AND abs(a.alt - b.alt) <= 2000
)
SELECT position_id, track_id, ts, count(DISTINCT other) AS neighbours,
       first(other ORDER BY nm, other_id) AS nearest_track_id, min(nm) AS nearest_nm
FROM pairs WHERE nm <= 40 GROUP BY ALL
"""

NEAREST_AIRPORT = f"""
WITH fixes AS MATERIALIZED (SELECT * REPLACE ({cleaned('dest')} AS dest) FROM {FIXES}),
pairs AS (
    SELECT position_id, track_id, ts, dest, code, {distance('f', 'a')} AS nm
    FROM fixes f LEFT JOIN (SELECT * FROM airports WHERE {HAS_VALID_COORDINATES}) a ON true
)
SELECT position_id, track_id, ts, arg_min(code, (nm, code)) AS nearest_code, min(nm) AS nearest_nm,
       min(nm) FILTER (code = dest) AS dest_nm
FROM pairs GROUP BY ALL
"""

DESTINATION_WEATHER_EN_ROUTE = f"""
WITH reports AS MATERIALIZED ({REPORTS}),
bound AS MATERIALIZED (
    SELECT position_id, {cleaned('dest')} AS dest, {to_local_time('ts', 'zone')} AS dest_local_ts
    FROM {FIXES} LEFT JOIN {AIRPORT_TIME_ZONES} ON code = {cleaned('dest')} WHERE alt > 0
)
SELECT bound.*, report_id, wind_kt, visibility_mi, ceiling_ft
FROM bound LEFT JOIN reports ON station = dest AND valid BETWEEN dest_local_ts - INTERVAL 90 MINUTES AND dest_local_ts
QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY valid DESC) = 1
"""

MATCH_TRACKS_TO_FLIGHTS = f"""
WITH legs AS MATERIALIZED ({FLIGHT_TIMES_UTC})
SELECT track_id, flight, first_ts, count(record_id) OVER (PARTITION BY track_id) AS candidates,
       record_id, dep_utc, t.dest = l.dest AS same_dest
FROM ({TRACK_SUMMARIES}) t LEFT JOIN legs l ON carrier || fl_num = flight AND t.origin = l.origin
 AND dep_utc BETWEEN first_ts - INTERVAL 12 HOURS AND first_ts + INTERVAL 30 MINUTES
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY abs({seconds_between('first_ts', 'dep_utc')}), record_id) = 1
"""

FIXES_BEFORE_LANDING = f"""
SELECT position_id, track_id, alt, eta, l.dest, fl_date, landing_utc,
       {seconds_between('ts', 'landing_utc')} / 60 AS minutes_left
FROM {FIXES} JOIN ({MATCH_TRACKS_TO_FLIGHTS}) USING (track_id)
JOIN ({FLIGHT_TIMELINE}) l USING (record_id) JOIN ({FLIGHT_TIMES_UTC}) USING (record_id)
WHERE status = 'flown' AND landing_utc > ts
"""

ETA_ACCURACY = f"""
SELECT dest, (floor(minutes_left / 30) * 30)::INTEGER AS horizon_minutes, count(*) AS estimates,
       avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error, avg((abs(miss) <= 5)::INTEGER) AS within_5_share
FROM (SELECT *, {seconds_between('landing_utc', 'eta')} / 60 AS miss FROM ({FIXES_BEFORE_LANDING}) WHERE eta IS NOT NULL)
GROUP BY ALL
"""

ASSIGNED_VS_TRACKED_AIRCRAFT = f"""
SELECT description, aircraft_model, count(*) AS tracks,
       count(*) / sum(count(*)) OVER (PARTITION BY description) AS share
FROM ({MATCH_TRACKS_TO_FLIGHTS}) JOIN ({TRACK_SUMMARIES}) USING (track_id) JOIN ({ENRICH_FLIGHTS}) USING (record_id)
WHERE description IS NOT NULL GROUP BY description, aircraft_model
"""

KNOCK_ON_DELAY_CHAINS = f"""
WITH RECURSIVE late AS MATERIALIZED (
    SELECT t.*, record_id, dep_delay, arr_delay
    FROM ({AIRCRAFT_TURNAROUNDS}) t JOIN ({MATCH_TRACKS_TO_FLIGHTS}) USING (track_id)
    JOIN ({FLIGHT_TIMELINE}) USING (record_id) WHERE dep_delay >= 15
),
heirs AS MATERIALIZED (
    SELECT heir.* FROM late heir JOIN late parent ON heir.previous_track_id = parent.track_id
    WHERE parent.arr_delay >= 15 AND heir.continuous AND heir.ground_seconds BETWEEN 0 AND 10800
),
chains AS (
    SELECT track_id, registration, record_id, dep_delay,
           track_id AS root_track_id, dep_delay AS root_dep_delay, 0 AS depth
    FROM late ANTI JOIN heirs USING (track_id)
    UNION ALL
    SELECT h.track_id, h.registration, h.record_id, h.dep_delay, root_track_id, root_dep_delay, depth + 1
    FROM heirs h JOIN chains ON h.previous_track_id = chains.track_id
)
SELECT * FROM chains
"""
