"""DuckDB reference queries for the collection jobs."""

from skyledger.plans.flights.sql import FLIGHT_TIMELINE, FLIGHT_TIMES_UTC
from skyledger.plans.sql import bucket, cleaned, select_from

REQUEST_KEY = "run_id, batch_no, snapshot_epoch"

_TEXT_FIELDS = (
    "flight",
    "callsign",
    "registration",
    "aircraft_model",
    "operating_as",
    "painted_as",
    "origin",
    "dest",
)
_NON_TEXT_FIELD_TYPES = {
    "lat": "DOUBLE",
    "lon": "DOUBLE",
    "alt": "INTEGER",
    "speed": "INTEGER",
    "vspeed": "INTEGER",
    "heading": "INTEGER",
    "eta": "TIMESTAMP",
}


def position_fields(record: str, null_text: str = "NULL") -> str:
    """Build the SELECT list that parses a JSON position object. Text fields equal to `null_text` become null."""

    def extract_text(name: str) -> str:
        return f"nullif({record}->>'{name}', {null_text}) AS {name}"

    typed_fields = (
        f"try_cast({record}->>'{name}' AS {sql_type}) AS {name}"
        for name, sql_type in _NON_TEXT_FIELD_TYPES.items()
    )
    timestamp_field = f"try_cast({record}->>'timestamp' AS TIMESTAMP) AS ts"
    return ", ".join(
        [
            extract_text("track_id"),
            timestamp_field,
            *map(extract_text, _TEXT_FIELDS),
            *typed_fields,
        ]
    )


def unnest_response_records(responses_sql: str, passthrough_cols: str) -> str:
    parsed_sql = f"SELECT *, json_extract(IF(json_valid(body), body, NULL), '$.data[*]') AS data FROM ({responses_sql})"
    unnested_sql = f"SELECT *, unnest(data) AS record, generate_subscripts(data, 1) AS place FROM ({parsed_sql})"
    fields = position_fields("record")
    return f"{select_from(f'{passthrough_cols}, place::INTEGER AS record_no, {fields}', unnested_sql)} WHERE status = 200"


VALID_RUNS = """
SELECT * FROM (
    SELECT * REPLACE (coalesce(step_seconds, 3600) AS step_seconds, coalesce(batch_size, 15) AS batch_size)
    FROM collection_runs
)
WHERE start_ts <= end_ts AND step_seconds >= 1 AND batch_size >= 1
"""

RUN_TIMES = f"""
SELECT run_id, floor(epoch(moment))::BIGINT AS snapshot_epoch
FROM ({VALID_RUNS}), unnest(generate_series(start_ts, end_ts, to_seconds(step_seconds))) moments(moment)
"""

RUN_BATCHES = f"""
SELECT run_id, (place // batch_size + 1)::INTEGER AS batch_no, string_agg(route, ',' ORDER BY place) AS route_list
FROM ({VALID_RUNS}), (SELECT route, row_number() OVER (ORDER BY pos) - 1 AS place FROM routes) GROUP BY ALL
"""

PLAN_SNAPSHOT_REQUESTS = f"""
SELECT {REQUEST_KEY}, row_number() OVER (PARTITION BY run_id ORDER BY batch_no, snapshot_epoch) AS request_no,
       route_list, record_limit, bounds, operating_as, painted_as
FROM collection_runs JOIN ({RUN_TIMES}) USING (run_id) JOIN ({RUN_BATCHES}) USING (run_id)
"""

FINAL_RESPONSES = f"""
WITH calls AS (
    SELECT {REQUEST_KEY}, list(struct_pack(status, retry_after, body) ORDER BY response_id) AS made
    FROM responses GROUP BY ALL
)
SELECT {REQUEST_KEY}, made[1].status IS NOT DISTINCT FROM 429 AS retried,
       unnest(IF(retried, coalesce(made[2], made[1]), made[1])), made[1].retry_after AS first_retry_after
FROM ({PLAN_SNAPSHOT_REQUESTS}) LEFT JOIN calls USING ({REQUEST_KEY})
"""

_FLAGGED_RECORDS = f"""
SELECT r.*, dedupe IS FALSE OR row_number() OVER same_position = 1 AS stays
FROM ({unnest_response_records(FINAL_RESPONSES, REQUEST_KEY)}) r JOIN collection_runs USING (run_id)
WINDOW same_position AS (PARTITION BY run_id, track_id, ts ORDER BY batch_no, snapshot_epoch, record_no)
"""

COLLECT_POSITIONS = f"{select_from('* EXCLUDE (stays)', _FLAGGED_RECORDS)} WHERE stays"

COLLECTION_COUNTS = f"""
WITH found AS (SELECT {REQUEST_KEY}, count(*) AS records, count(*) FILTER (stays) AS kept FROM ({_FLAGGED_RECORDS}) GROUP BY ALL)
SELECT CASE grouping({REQUEST_KEY}) WHEN 0 THEN 'request' WHEN 1 THEN 'batch' WHEN 3 THEN 'run' ELSE 'total' END AS level,
       {REQUEST_KEY}, count(*) AS requests, count(*) FILTER (retried) AS retried,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
       coalesce(sum(records), 0)::BIGINT AS records, coalesce(sum(kept), 0)::BIGINT AS kept
FROM ({FINAL_RESPONSES}) LEFT JOIN found USING ({REQUEST_KEY}) GROUP BY ROLLUP ({REQUEST_KEY})
"""

RESUME_COLLECTION = f"""
WITH tried AS (
    SELECT {REQUEST_KEY}, route_list, count(response_id) AS calls,
           bool_or(status = 200 AND json_type(IF(json_valid(body), body, NULL)) = 'OBJECT') AS finished,
           arg_max_null(status, response_id) AS last_status, arg_max_null(retry_after, response_id) AS last_wait
    FROM ({PLAN_SNAPSHOT_REQUESTS}) LEFT JOIN responses USING ({REQUEST_KEY}) GROUP BY ALL
)
SELECT {REQUEST_KEY}, route_list, calls,
       CASE WHEN calls = 0 THEN 'never_sent' WHEN last_status = 429 THEN 'rate_limited'
            WHEN last_status = 200 THEN 'bad_body' ELSE 'error' END AS reason,
       IF(reason = 'rate_limited', coalesce(last_wait, 60), 0) AS wait_seconds
FROM tried WHERE finished IS NOT TRUE
"""

PLAN_BACKFILL_REQUESTS = f"""
WITH listed AS (
    SELECT {cleaned('ends[1]')} AS origin, {cleaned('ends[2]')} AS dest, min(pos) AS pos
    FROM (SELECT pos, string_split(route, '-') AS ends FROM routes) WHERE len(ends) = 2 GROUP BY ALL
),
due AS (
    SELECT *, unnest(generate_series(date_trunc('hour', dep_utc), arr_utc, INTERVAL 30 MINUTES)) AS snapshot
    FROM ({FLIGHT_TIMES_UTC}) JOIN listed USING (origin, dest)
    WHERE carrier = 'AA' AND block_minutes > 0
      AND record_id IN (SELECT record_id FROM ({FLIGHT_TIMELINE}) WHERE status != 'cancelled')
),
seen AS (
    SELECT {bucket('ts')} AS snapshot, {cleaned('origin')} AS origin, {cleaned('flight')} AS flight FROM positions
),
lacking AS (
    SELECT snapshot, pos, origin || '-' || dest AS route, count(*) AS legs,
           (row_number() OVER (PARTITION BY snapshot ORDER BY pos) + 14) // 15 AS batch
    FROM (SELECT *, carrier || fl_num AS flight FROM due) ANTI JOIN seen USING (snapshot, origin, flight)
    WHERE snapshot >= dep_utc GROUP BY snapshot, pos, origin, dest
)
SELECT epoch(snapshot)::BIGINT AS snapshot_epoch, batch::INTEGER AS batch_no,
       string_agg(route, ',' ORDER BY pos) AS route_list, sum(legs)::BIGINT AS missing_legs
FROM lacking GROUP BY snapshot, batch
"""
