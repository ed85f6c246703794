"""DuckDB reference SQL for the network analyses."""

from skyledger.plans.flights.sql import FLIGHT_TIMELINE, FLIGHT_TIMES_UTC
from skyledger.plans.segments.sql import CLEAN_SEGMENTS
from skyledger.plans.sql import HUBS


def _pagerank_iteration(step: int) -> str:
    previous_cte = f"scores_{step - 1}"
    return f"""scores_{step} AS MATERIALIZED (
        SELECT airport, destinations, size, 0.15 / size + 0.85 * (
            (SELECT coalesce(sum(score * share), 0) FROM links JOIN {previous_cte} p ON p.airport = origin
             WHERE dest = nodes.airport)
            + (SELECT coalesce(sum(score), 0) FROM {previous_cte} p WHERE p.destinations = 0) / size
        ) AS score
        FROM nodes
    )"""


AIRPORT_RANK = f"""
WITH links AS MATERIALIZED (
    SELECT origin, dest, sum(passengers) / sum(sum(passengers)) OVER (PARTITION BY origin) AS share
    FROM ({CLEAN_SEGMENTS}) WHERE passengers > 0 AND origin != dest GROUP BY origin, dest
),
nodes AS MATERIALIZED (
    SELECT airport, count(*) FILTER (airport = origin) AS destinations, count(*) OVER () AS size
    FROM links, unnest([origin, dest]) ends(airport) GROUP BY airport
),
scores_0 AS (SELECT *, 1 / size AS score FROM nodes),
{', '.join(map(_pagerank_iteration, range(1, 21)))}
SELECT airport, score, destinations FROM scores_20
"""

FEWEST_LEGS_FROM_HUBS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT flight_year, origin, dest FROM ({CLEAN_SEGMENTS}) WHERE passengers > 0 AND origin != dest
),
rings AS (
    SELECT DISTINCT flight_year, origin AS hub, 0 AS legs, [origin] AS ring, [origin] AS seen
    FROM links WHERE origin IN {HUBS}
    UNION ALL
    SELECT flight_year, hub, legs + 1, list(DISTINCT dest), seen || list(DISTINCT dest)
    FROM rings JOIN links USING (flight_year) WHERE list_contains(ring, origin) AND NOT list_contains(seen, dest)
    GROUP BY flight_year, hub, legs, seen
)
SELECT flight_year, hub, dest AS airport, legs + 1 AS legs, min(origin) AS last_stop
FROM rings JOIN links USING (flight_year) WHERE list_contains(ring, origin) AND NOT list_contains(seen, dest)
GROUP BY ALL
"""

CARRIER_NETWORKS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT carrier, unnest([origin, dest]) AS a, unnest([dest, origin]) AS b
    FROM ({CLEAN_SEGMENTS}) WHERE departures_performed > 0 AND origin != dest
),
joined AS (
    SELECT carrier, a AS airport, a FROM links
    UNION SELECT carrier, airport, b FROM joined JOIN links USING (carrier, a)
)
SELECT carrier, airport, min(a) AS network, count(DISTINCT a) AS network_size FROM joined GROUP BY ALL
"""

EARLIEST_ARRIVALS = f"""
WITH RECURSIVE flown AS MATERIALIZED (
    SELECT * FROM ({FLIGHT_TIMELINE}) WHERE status = 'flown' AND actual_dep IS NOT NULL AND actual_arr IS NOT NULL
),
journeys AS (
    SELECT fl_date, origin AS hub, dest AS airport, actual_arr AS arrived, true AS nonstop
    FROM flown WHERE origin IN {HUBS}
    UNION
    SELECT fl_date, hub, dest, actual_arr, false
    FROM journeys JOIN flown USING (fl_date) WHERE origin = airport AND actual_dep >= arrived + INTERVAL 45 MINUTES
)
SELECT fl_date, hub, airport, min(arrived) AS earliest_arr, min(arrived) FILTER (nonstop) AS nonstop_arr
FROM journeys WHERE airport != hub GROUP BY ALL
"""

# The legs that the rotations must cover. The query does not specify which minimum path cover is chosen.
ROTATION_LEGS = f"""
SELECT record_id, carrier, origin, dest, sched_dep_utc, sched_arr_utc
FROM ({FLIGHT_TIMES_UTC}) WHERE sched_arr_utc > sched_dep_utc
"""
