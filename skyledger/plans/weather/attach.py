"""Enrich flights with origin and destination weather, joined on the time bucket of the actual departure and arrival.

This is an equi-join on buckets, so a report two minutes away is missed if it falls across a bucket boundary. Both
times are combined with the flight date without time zone conversion, so an overnight arrival gets the previous day's
weather. See `around_flights` for nearest-timestamp matching.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, try_make_timestamp_ntz

from skyledger.defaults import BUCKET_SECONDS
from skyledger.functions.base import named_columns, quoted
from skyledger.functions.text import cleaned, whole_number
from skyledger.functions.times import (
    bucket,
    clock_minutes,
    on_day,
    parse_flight_time,
    seconds_interval,
    year_and_month,
)
from skyledger.operators.columns import (
    normalize_columns,
    require_columns,
    restore_column_names,
    nullify_non_finite,
)
from skyledger.operators.lookup import lookup, lookup_complete_keys
from skyledger.plans.results import JobResult, finished
from skyledger.plans.segments.files import SEGMENT_ALIASES
from skyledger.plans.weather.reports import (
    materialize_bucket_lookup,
    bucket_observations,
    payload_columns,
    read_weather_feed,
    filter_usable_reports,
)
from skyledger.runtime.files import validate_job_paths
from skyledger.sources.csv_files import read_csv, stored_as_csv
from skyledger.sources.csv_records import Multiline
from skyledger.sources.tables import is_parquet, read_ordered, read_parquet

# Maps each flight endpoint's column prefix to its airport column.
ENDPOINTS = {"dep": "origin", "arr": "dest"}
_PERIOD_COLUMNS = ("flight_year", "month_num")
_SOURCE_ORDER_COLUMN = "_source_order"


def with_flight_buckets(
    flights: DataFrame,
    bucket_seconds: int = BUCKET_SECONDS,
    time_layouts: Sequence[str] = (),
) -> DataFrame:
    """Clean the airport codes and add `fl_date_ts`, `dep_round`, `arr_round` and, if missing, the year and month.

    If the input already has year and month columns, an unparseable date falls back to the first day of that month.
    """
    require_columns(flights, ["fl_date", *ENDPOINTS.values()], "the flights")
    is_string_date = dict(flights.dtypes)["fl_date"] == "string"
    date = (
        parse_flight_time("fl_date", *time_layouts)
        if is_string_date
        else col("fl_date").cast("timestamp_ntz")
    )
    with_date = flights.withColumns(
        {**{name: cleaned(name) for name in ENDPOINTS.values()}, "fl_date_ts": date}
    )
    if set(_PERIOD_COLUMNS) <= set(flights.columns):
        year, month = (
            whole_number(col(name).cast("string")) for name in _PERIOD_COLUMNS
        )
        day = coalesce(
            "fl_date_ts", try_make_timestamp_ntz(year, month, *map(lit, (1, 0, 0, 0)))
        )
    else:
        with_date, day = (
            with_date.withColumns(year_and_month("fl_date_ts")),
            "fl_date_ts",
        )
    timestamps = {
        f"{end}_round": (
            on_day(day, clock_minutes(f"{end}_time"))
            if f"{end}_time" in flights.columns
            else expr("CAST(NULL AS timestamp_ntz)")
        )
        for end in ENDPOINTS
    }
    return with_date.withColumns(timestamps).withColumns(
        {name: bucket(name, bucket_seconds) for name in timestamps}
    )


def get_weather_column_mapping(
    payload: Iterable[str], ends: Sequence[str] = tuple(ENDPOINTS)
) -> dict[str, str]:
    """Map each weather column added to a flight to its source measurement, in output order."""
    return {f"{end}_{name}": name for name in payload for end in ends}


def get_added_column_headers(source_names: Mapping[str, str]) -> dict[str, str]:
    """Map each column that enrichment can add to its CSV header, in the uppercase style of the on-time extracts.

    `source_names` maps each measurement to its original name in the feed, which is appended as is to `DEP_` and `ARR_`.
    """
    time_headers = {
        name: name.upper()
        for name in ("fl_date_ts", *(f"{end}_round" for end in ENDPOINTS))
    }
    period_headers = {name: SEGMENT_ALIASES[name][0] for name in _PERIOD_COLUMNS}
    weather_headers = {
        f"{end}_{name}": f"{end.upper()}_{header}"
        for name, header in source_names.items()
        for end in ENDPOINTS
    }
    return time_headers | period_headers | weather_headers


def join_time_bucket(
    flights: DataFrame, buckets: DataFrame, ends: Sequence[str] = tuple(ENDPOINTS)
) -> DataFrame:
    """Left join the weather buckets to the flights, adding a prefixed column per measurement for each of `ends`."""
    payload = payload_columns(buckets)
    added_columns = get_weather_column_mapping(payload, ends)
    collisions = {name.lower() for name in added_columns} & {
        name.lower() for name in flights.columns
    }
    if collisions:
        raise ValueError(
            f"Weather columns would overwrite flight columns: {', '.join(sorted(collisions))}"
        )
    joined = flights
    for end in ends:
        prefixed = buckets.withColumnsRenamed(
            {name: f"{end}_{name}" for name in payload}
        )
        joined = lookup_complete_keys(
            joined, prefixed, {"station": ENDPOINTS[end], "valid": f"{end}_round"}
        )
    return joined.selectExpr(*map(quoted, [*flights.columns, *added_columns]))


def enrich_flights_with_weather(
    flights: DataFrame,
    weather: DataFrame,
    bucket_seconds: int = BUCKET_SECONDS,
    ends: Sequence[str] = tuple(ENDPOINTS),
) -> DataFrame:
    """Bucket the flights and the raw weather feed by time, then join them on airport and bucket."""
    buckets = bucket_observations(weather, bucket_seconds)
    return join_time_bucket(with_flight_buckets(flights, bucket_seconds), buckets, ends)


def run_weather_enrichment(
    spark: SparkSession,
    flights: str,
    weather: str,
    output: str,
    bucket_seconds: int = BUCKET_SECONDS,
    *,
    time_layouts: Sequence[str] = (),
    payload_types: Mapping[str, str] | None = None,
    multiline: Multiline = None,
    ordered: bool = False,
    keep_headers: bool = False,
) -> JobResult:
    """Overwrite `output` with a CSV of all flight columns plus weather. The inputs may be CSV or Parquet.

    `time_layouts` lists additional Spark datetime patterns for both inputs, and `multiline` allows line breaks in their
    fields. `payload_types`, keyed by lowercase column name, avoids the schema inference scan of a CSV feed. `ordered`
    preserves the flights' row order. `keep_headers` preserves their original column names and names the new columns
    using `get_added_column_headers`. Weather rows without a station or a parseable time are counted in the job metrics.
    """
    validate_job_paths(spark, [flights, weather], output)
    if ordered:
        raw_flights = read_ordered(
            spark, flights, _SOURCE_ORDER_COLUMN, multiline=multiline
        )
    else:
        raw_flights = (
            read_parquet(spark, flights)
            if is_parquet(flights)
            else read_csv(spark, flights, multiline=multiline)
        )
    records = normalize_columns(
        nullify_non_finite(raw_flights),
        {name: SEGMENT_ALIASES[name] for name in _PERIOD_COLUMNS},
    )
    bucketed_flights = with_flight_buckets(records, bucket_seconds, time_layouts)
    feed = read_weather_feed(spark, weather, payload_types, time_layouts, multiline)
    buckets, metrics = materialize_bucket_lookup(feed.reports, bucket_seconds)
    enriched = join_time_bucket(bucketed_flights, buckets)
    if ordered:
        enriched = enriched.orderBy(_SOURCE_ORDER_COLUMN).drop(_SOURCE_ORDER_COLUMN)
    if keep_headers:
        added_headers = get_added_column_headers(
            {name: feed.written_names[name] for name in payload_columns(buckets)}
        )
        enriched = restore_column_names(
            enriched, added_headers | dict(zip(records.columns, raw_flights.columns))
        )
    table, row_count = stored_as_csv(enriched, output)
    return finished("Weather attachment", table, **metrics, rows_written=row_count)


def compute_match_coverage(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Count exact bucket matches and near misses (off by one bucket) per airport, endpoint and month."""
    candidate_buckets = (
        filter_usable_reports(weather)
        .select(
            "station",
            bucket("valid").alias("valid"),
            expr("explode(array(-1, 0, 1)) AS shift"),
        )
        .groupBy(
            "station",
            (col("valid") + seconds_interval(col("shift") * BUCKET_SECONDS)).alias(
                "valid"
            ),
        )
        .agg(*named_columns(exact="bool_or(shift = 0)"))
    )
    flight_endpoints = with_flight_buckets(flights).selectExpr(
        "stack(2, origin, 'dep', dep_round, dest, 'arr', arr_round) AS (airport, side, rounded)",
        *_PERIOD_COLUMNS,
    )
    return (
        lookup(
            flight_endpoints,
            candidate_buckets,
            {"station": "airport", "valid": "rounded"},
        )
        .groupBy("airport", "side", *_PERIOD_COLUMNS)
        .agg(
            *named_columns(
                records="count(*)",
                timed="count(rounded)",
                matched="count_if(exact)",
                near_miss="count_if(NOT exact)",
                match_share="try_divide(count_if(exact), count(rounded))",
            )
        )
    )
