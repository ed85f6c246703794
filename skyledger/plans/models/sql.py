"""DuckDB reference SQL for the rows each model must score and their labels. Predictions cannot be expressed in SQL."""

from skyledger.plans.flights.sql import FLIGHT_TIMELINE
from skyledger.plans.segments.sql import CLEAN_SEGMENTS
from skyledger.plans.tracks.sql import FIXES_BEFORE_LANDING
from skyledger.plans.weather.sql import WEATHER_BUCKETS

_TEST_SPLIT_FLAG = "year(fl_date) >= 2024 AS later"

DELAY_OUTCOMES = f"""
SELECT record_id, dep_delay >= 15 AS late, {_TEST_SPLIT_FLAG}
FROM ({FLIGHT_TIMELINE}) WHERE status != 'cancelled' AND dep_delay IS NOT NULL
"""

CANCELLATION_OUTCOMES = f"""
SELECT record_id, status = 'cancelled' AS cancelled, {_TEST_SPLIT_FLAG} FROM ({FLIGHT_TIMELINE}) WHERE sched_dep IS NOT NULL
"""

TAXI_OUTCOMES = f"""
SELECT record_id, taxi_out, {_TEST_SPLIT_FLAG}
FROM ({FLIGHT_TIMELINE}) WHERE status != 'cancelled' AND actual_dep IS NOT NULL AND taxi_out BETWEEN 1 AND 180
"""

LANDING_OUTCOMES = f"""
SELECT position_id, track_id, minutes_left, {_TEST_SPLIT_FLAG} FROM ({FIXES_BEFORE_LANDING}) WHERE alt > 0 AND minutes_left <= 720
"""

LAST_QUARTER_PASSENGERS = f"""
WITH monthly AS (
    SELECT origin, dest, month_num, sum(passengers)::BIGINT AS actual FROM ({CLEAN_SEGMENTS})
    WHERE flight_year = 2024 GROUP BY ALL
),
active AS (
    SELECT origin, dest, avg(actual) AS summer_mean, unnest([10, 11, 12]) AS month_num
    FROM monthly WHERE monthly.month_num BETWEEN 7 AND 9 AND actual > 0 GROUP BY origin, dest HAVING count(*) = 3
)
SELECT origin, dest, month_num, actual, summer_mean FROM active LEFT JOIN monthly USING (origin, dest, month_num)
"""

REGIME_FEATURES = f"""
SELECT station, bucket, temp_f, temp_f - dew_f AS dryness, wind_kt, visibility_mi
FROM ({WEATHER_BUCKETS}) WHERE temp_f + dew_f + wind_kt + visibility_mi IS NOT NULL
"""
