"""The position record schema, for tables and for the tracking service's JSON."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from skyledger.functions.base import reusable
from skyledger.functions.text import finite
from skyledger.functions.times import parse_utc
from skyledger.operators.columns import nullify_non_finite
from skyledger.operators.dedupe import keep_first
from skyledger.plans.results import JobResult, finished
from skyledger.runtime.measures import observe_metric
from skyledger.sources.json_files import stored_as_json

POSITION_KEY = ("track_id", "ts")
HAS_POSITION_KEY = "track_id IS NOT NULL AND ts IS NOT NULL"

POSITION_TYPES = {
    "track_id": "string",
    "ts": "timestamp_ntz",
    "flight": "string",
    "callsign": "string",
    "registration": "string",
    "aircraft_model": "string",
    "operating_as": "string",
    "painted_as": "string",
    "origin": "string",
    "dest": "string",
    "lat": "double",
    "lon": "double",
    "alt": "int",
    "speed": "int",
    "vspeed": "int",
    "heading": "int",
    "eta": "timestamp_ntz",
}
POSITION_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in POSITION_TYPES.items())

JSON_KEYS = {name: "timestamp" if name == "ts" else name for name in POSITION_TYPES}
_JSON_TYPES = {
    "string": "string",
    "timestamp_ntz": "string",
    "double": "double",
    "int": "double",
}
POSITION_JSON_SCHEMA = f"struct<{', '.join(f'{JSON_KEYS[name]}:{_JSON_TYPES[dtype]}' for name, dtype in POSITION_TYPES.items())}>"


@reusable
def _position_column(prefix: str, name: str) -> Column:
    column = col(prefix + JSON_KEYS[name])
    dtype = POSITION_TYPES[name]
    if dtype == "timestamp_ntz":
        column = parse_utc(column)
    elif dtype == "double":
        column = finite(column.try_cast("double"))
    elif dtype == "int":
        column = column.try_cast("double").try_cast("int")
    return column.alias(name)


def position_columns(
    prefix: str = "", names: Iterable[str] = POSITION_TYPES
) -> list[Column]:
    """Build typed table columns from fields named by JSON key, such as `record.timestamp` for the prefix `record.`."""
    return [_position_column(prefix, name) for name in names]


def round_trip_position_json(records: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Round-trip records through `stored_as_json` using the service's JSON keys, for compatibility with its consumers."""
    table, row_count = stored_as_json(records.withColumnsRenamed(JSON_KEYS), path)
    return table.toDF(*records.columns), row_count


def run_deduplication(positions: DataFrame, output_dir: str) -> JobResult:
    """Write the first record per track and timestamp as JSON, with its number of occurrences as `copies`."""
    deduplicated = keep_first(
        nullify_non_finite(positions), POSITION_KEY, ["position_id"], copies="count(*)"
    )
    deduplicated, get_input_count = observe_metric(
        deduplicated, "coalesce(sum(copies), 0)"
    )
    table, output_count = round_trip_position_json(deduplicated, output_dir)
    return finished(
        "Position deduplication", table, records=get_input_count(), kept=output_count
    )
