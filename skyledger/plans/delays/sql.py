"""DuckDB reference queries for the punctuality and operations reports."""

from skyledger.plans.flights.sql import FLIGHT_TIMELINE, FLIGHT_TIMES_UTC
from skyledger.plans.segments.sql import CLEAN_SEGMENTS
from skyledger.plans.sql import HUBS, bucket
from skyledger.plans.weather.sql import (
    ATTACH_WEATHER,
    HUB_FLIGHTS_WITH_WEATHER,
    WEATHER_AT_SCHEDULE,
)

_LEGS_CTE = f"""
WITH legs AS MATERIALIZED (
    SELECT *, year(fl_date)::INTEGER AS flight_year, month(fl_date)::INTEGER AS month_num,
           CASE WHEN status != 'cancelled' THEN dep_delay END AS left_late,
           CASE WHEN status = 'flown' THEN arr_delay END AS came_late
    FROM ({FLIGHT_TIMELINE})
)"""

ROUTE_PUNCTUALITY = f"""
{_LEGS_CTE}
SELECT carrier, origin, dest, flight_year, month_num, count(*) AS legs,
       count(*) FILTER (status = 'cancelled') AS cancellations, count(*) FILTER (status = 'diverted') AS diversions,
       count(came_late) AS arrivals, avg((came_late < 15)::INTEGER) AS on_time_share, avg(came_late) AS mean_arr_delay,
       list(came_late ORDER BY came_late)[(count(came_late) * 5 + 9) // 10] AS p50_arr_delay,
       list(came_late ORDER BY came_late)[(count(came_late) * 9 + 9) // 10] AS p90_arr_delay
FROM legs GROUP BY ALL
"""

ROLLING_AIRPORT_DELAY = f"""
{_LEGS_CTE}
SELECT DISTINCT origin, fl_date, count(*) OVER today AS legs, avg(left_late) OVER today AS mean_dep_delay,
       count(*) OVER seven AS week_legs, avg((status = 'cancelled')::INTEGER) OVER seven AS week_cancelled_share,
       avg(left_late) OVER seven AS week_mean_dep_delay
FROM legs
WINDOW today AS (PARTITION BY origin, fl_date),
       seven AS (PARTITION BY origin ORDER BY fl_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

WORST_DELAYS = f"""
{_LEGS_CTE}
SELECT origin, flight_year, month_num, (row_number() OVER worst_first)::INTEGER AS place,
       record_id, carrier, fl_num, dest, sched_dep, dep_delay, category
FROM legs JOIN ({WEATHER_AT_SCHEDULE}) USING (record_id) WHERE left_late >= 15
WINDOW worst_first AS (PARTITION BY origin, flight_year, month_num ORDER BY dep_delay DESC, record_id)
QUALIFY place <= 10
"""

# The exact sorted delays that the approximate quantiles are estimated from.
SORTED_DEPARTURE_DELAYS = f"""
{_LEGS_CTE}
SELECT origin, period, list(left_late ORDER BY left_late) AS delays
FROM legs, unnest([strftime(fl_date, '%Y-%m'), 'all']) periods(period) WHERE left_late IS NOT NULL GROUP BY ALL
"""

DELAY_BY_WEATHER = f"""
{_LEGS_CTE}
SELECT origin, category, count(*) AS legs, avg((status = 'cancelled')::INTEGER) AS cancelled_share,
       count(left_late) AS departures, avg((left_late >= 15)::INTEGER) AS late_share, avg(left_late) AS mean_dep_delay,
       avg(taxi_out) FILTER (left_late IS NOT NULL) AS mean_taxi_out
FROM legs JOIN ({WEATHER_AT_SCHEDULE}) USING (record_id) GROUP BY category, ROLLUP (origin)
"""

WEATHER_DELAY_CORRELATIONS = f"""
{_LEGS_CTE},
flown AS (
    SELECT legs.origin, dep_delay,
           dep_temp_f, dep_wind_kt, dep_gust_kt, dep_visibility_mi, dep_ceiling_ft, dep_precip_in
    FROM legs JOIN ({ATTACH_WEATHER}) USING (record_id) WHERE status = 'flown' AND dep_delay IS NOT NULL
)
SELECT origin, name[5:] AS measure, count(*) AS pairs,
       CASE WHEN min(value) < max(value) AND min(dep_delay) < max(dep_delay)
            THEN corr(value, dep_delay) END AS correlation,
       CASE WHEN min(value) < max(value) THEN regr_slope(dep_delay, value) END AS slope
FROM (UNPIVOT flown ON COLUMNS(* EXCLUDE (origin, dep_delay))) GROUP BY ALL HAVING pairs >= 3
"""

AIRCRAFT_DELAY_CUBE = f"""
{_LEGS_CTE},
arrived AS (
    SELECT description, legs.dest, arr_delay,
           CASE WHEN arr_wind_kt < 10 THEN 'light' WHEN arr_wind_kt < 20 THEN 'fresh'
                WHEN arr_wind_kt >= 20 THEN 'strong' END AS wind_band
    FROM legs JOIN ({HUB_FLIGHTS_WITH_WEATHER}) USING (record_id) WHERE carrier = 'AA' AND came_late IS NOT NULL
)
SELECT grouping(description, dest, wind_band)::INTEGER AS rolled_up, description, dest, wind_band, count(*) AS legs,
       count(*) FILTER (arr_delay >= 15) AS late_legs, avg(arr_delay) AS mean_arr_delay
FROM arrived GROUP BY CUBE (description, dest, wind_band) HAVING count(*) > 0
"""

AIRPORT_MOVEMENTS = f"""
{_LEGS_CTE},
moves AS (
    SELECT origin AS airport, sched_dep AS moment, 'due out' AS kind, left_late IS NOT NULL AS went FROM legs
    UNION ALL SELECT dest, sched_arr, 'due in', false FROM legs
    UNION ALL SELECT origin, actual_dep, 'out', false FROM legs WHERE status != 'cancelled'
    UNION ALL SELECT dest, actual_arr, 'in', false FROM legs WHERE status = 'flown'
)
SELECT airport, {bucket('moment')} AS bucket,
       count(*) FILTER (kind = 'due out') AS sched_departures, count(*) FILTER (kind = 'due in') AS sched_arrivals,
       count(*) FILTER (kind = 'out') AS departures, count(*) FILTER (kind = 'in') AS arrivals,
       (sum(count(*) FILTER (went) - departures) OVER (PARTITION BY airport ORDER BY bucket))::BIGINT AS backlog
FROM moves WHERE moment IS NOT NULL GROUP BY airport, bucket
"""

TAXI_QUEUE = f"""
{_LEGS_CTE},
taxiing AS MATERIALIZED (
    SELECT *, actual_dep + to_minutes(taxi_out) AS takeoff FROM legs WHERE left_late IS NOT NULL AND taxi_out >= 0
)
SELECT a.record_id, a.origin, a.actual_dep, a.taxi_out,
       count(*) FILTER (b.actual_dep <= a.actual_dep AND a.actual_dep < b.takeoff) AS queue_length,
       count(*) FILTER (b.takeoff < a.takeoff) AS takeoffs_during
FROM taxiing a LEFT JOIN taxiing b
  ON a.origin = b.origin AND a.record_id != b.record_id AND b.takeoff >= a.actual_dep AND b.actual_dep <= a.takeoff
GROUP BY ALL
"""

HUB_CONNECTIONS = f"""
{_LEGS_CTE}
SELECT a.record_id, a.carrier, a.dest AS hub, a.sched_arr, count(b.record_id) AS planned,
       count(*) FILTER (
           a.status = 'flown' AND b.status != 'cancelled' AND b.actual_dep >= a.actual_arr + INTERVAL 30 MINUTES
       ) AS held
FROM legs a LEFT JOIN legs b ON b.carrier = a.carrier AND b.origin = a.dest AND b.record_id != a.record_id
 AND b.sched_dep BETWEEN a.sched_arr + INTERVAL 45 MINUTES AND a.sched_arr + INTERVAL 180 MINUTES
WHERE a.dest IN {HUBS} AND a.sched_arr IS NOT NULL GROUP BY ALL
"""

_UTC_LEGS = f"legs NATURAL JOIN ({FLIGHT_TIMES_UTC})"

ARRIVAL_DELAY_BREAKDOWN = f"""
{_LEGS_CTE},
compared AS (
    SELECT *, quantile_disc(taxi_out, 0.5) OVER (PARTITION BY origin) AS usual_out,
           quantile_disc(air_minutes, 0.5) OVER (PARTITION BY origin, dest) AS usual_air,
           quantile_disc(taxi_in, 0.5) OVER (PARTITION BY dest) AS usual_in
    FROM {_UTC_LEGS} WHERE status = 'flown' AND air_minutes > 0 AND taxi_out >= 0 AND taxi_in >= 0
)
SELECT record_id, carrier, origin, dest, date_sub('minute', sched_arr_utc, arr_utc)::INTEGER AS total_delay,
       date_sub('minute', sched_dep_utc, dep_utc)::INTEGER AS gate_delay, taxi_out - usual_out AS taxi_out_excess,
       air_minutes - usual_air AS air_excess, taxi_in - usual_in AS taxi_in_excess,
       date_sub('minute', sched_dep_utc, sched_arr_utc)::INTEGER - usual_out - usual_air - usual_in AS padding
FROM compared
"""

PASSENGER_DELAYS = f"""
{_LEGS_CTE},
loads AS (
    SELECT carrier, origin, dest, flight_year, month_num, sum(passengers) / sum(departures_performed) AS est_passengers
    FROM ({CLEAN_SEGMENTS}) WHERE service_class = 'F' AND passengers IS NOT NULL AND departures_performed > 0
    GROUP BY ALL
),
replacements AS (
    SELECT lost.record_id, taken.record_id AS replacement_id, taken.actual_arr AS replacement_arr
    FROM legs lost JOIN legs taken USING (carrier, origin, dest)
    WHERE lost.status = 'cancelled' AND taken.status = 'flown' AND taken.actual_arr IS NOT NULL
      AND taken.actual_dep >= lost.sched_dep
    QUALIFY row_number() OVER (PARTITION BY lost.record_id ORDER BY taken.actual_dep, taken.record_id) = 1
)
SELECT record_id, fl_date, carrier, origin, dest, status, est_passengers, replacement_id,
       IF(late < 0, 0, late) AS lost_minutes, est_passengers * lost_minutes AS passenger_minutes
FROM (
    SELECT *, coalesce(came_late, date_diff('minute', sched_arr, replacement_arr)) AS late
    FROM legs LEFT JOIN replacements USING (record_id)
)
LEFT JOIN loads USING (carrier, origin, dest, flight_year, month_num)
"""

DISRUPTION_EPISODES = f"""
{_LEGS_CTE.replace('WITH', 'WITH RECURSIVE', 1)},
troubled AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY hour, origin) AS node FROM (
        SELECT origin, dest, status, dep_delay, sched_arr_utc, category, date_trunc('hour', sched_dep_utc) AS hour,
               status = 'cancelled' OR dep_delay >= 15 AS bad
        FROM {_UTC_LEGS} JOIN ({WEATHER_AT_SCHEDULE}) USING (record_id) WHERE sched_dep_utc IS NOT NULL
        WINDOW same AS (PARTITION BY origin, hour)
        QUALIFY bad AND count_if(bad) OVER same >= greatest(2, count(*) OVER same / 2)
    )
),
links AS MATERIALIZED (
    SELECT DISTINCT unnest([leg.node, other.node]) AS a, unnest([other.node, leg.node]) AS b
    FROM troubled leg, (SELECT DISTINCT node, origin, hour FROM troubled) other
    WHERE other.origin = leg.origin AND other.hour = leg.hour + INTERVAL 1 HOUR
       OR other.origin = leg.dest AND date_diff('hour', leg.sched_arr_utc, other.hour) IN (0, 1)
),
joined AS (SELECT node, node AS a FROM troubled UNION SELECT node, b FROM joined JOIN links USING (a))
SELECT arg_min(origin, node) AS first_airport, min(hour) AS start_utc, max(hour) + INTERVAL 1 HOUR AS end_utc,
       count(DISTINCT origin) AS airports, count(DISTINCT node) AS airport_hours, count(*) AS troubled_legs,
       count(*) FILTER (status = 'cancelled') AS cancellations,
       coalesce(sum(dep_delay) FILTER (status != 'cancelled'), 0)::BIGINT AS delay_minutes,
       avg((category IN ('IFR', 'LIFR'))::INTEGER) AS poor_weather_share
FROM troubled JOIN (SELECT node, min(a) AS episode FROM joined GROUP BY node) USING (node) GROUP BY episode
"""
