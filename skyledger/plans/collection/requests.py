"""Expand collection run settings into requests, one per route batch and snapshot time."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, lit, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.functions.base import named_columns
from skyledger.functions.times import epoch_seconds, whole_seconds_between
from skyledger.operators.lookup import lookup
from skyledger.operators.sequences import id_blocks, with_running_aggregates
from skyledger.runtime.scratch import checkpointed_with

DEFAULT_STEP_SECONDS = 3600
# The maximum number of routes the service accepts per request.
DEFAULT_BATCH_SIZE = 15

# Passed to the service unchanged when set on a run. `parameters` is a JSON object of additional filters.
FILTERS = (
    "record_limit",
    "bounds",
    "operating_as",
    "painted_as",
    "flights",
    "callsigns",
    "registrations",
    "parameters",
)

_RUN_SCHEMA = (
    "start_ts timestamp_ntz, end_ts timestamp_ntz, step_seconds int, batch_size int, dedupe boolean, "
    "record_limit int, bounds string, operating_as string, painted_as string, "
    "flights string, callsigns string, registrations string, parameters string, run_id bigint"
)
_VALIDATION_ERROR_SQL = """CASE WHEN start_ts > end_ts THEN 'start after end' WHEN step_seconds < 1 THEN 'step below 1'
                 WHEN batch_size < 1 THEN 'batch size below 1' END"""
_SNAPSHOTS_PER_CHUNK = 1024


@dataclass(frozen=True)
class RunConfig:
    """Settings for one run. Naive datetimes are treated as UTC. `parameters` holds additional service filters."""

    start_ts: datetime
    end_ts: datetime
    step_seconds: int = DEFAULT_STEP_SECONDS
    batch_size: int = DEFAULT_BATCH_SIZE
    dedupe: bool = True
    record_limit: int | None = None
    bounds: str | None = None
    operating_as: str | None = None
    painted_as: str | None = None
    flights: str | None = None
    callsigns: str | None = None
    registrations: str | None = None
    run_id: int = 1
    parameters: Mapping[str, str] | None = None


def create_runs_df(spark: SparkSession, runs: Sequence[RunConfig]) -> DataFrame:
    """Create a DataFrame of runs matching the schema of the lake's `collection_runs` table."""
    schema = StructType.fromDDL(_RUN_SCHEMA)
    serialized_params = (
        json.dumps(dict(run.parameters), sort_keys=True) if run.parameters else None
        for run in runs
    )
    rows = [
        vars(run) | {"parameters": parameters}
        for run, parameters in zip(runs, serialized_params)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def create_routes_df(spark: SparkSession, routes: Sequence[str]) -> DataFrame:
    """Create a DataFrame matching the lake's `routes` schema from an ordered list of `ORIGIN-DEST` routes."""
    indices = pa.array(range(len(routes)), pa.int64())
    return spark.createDataFrame(
        pa.table({"pos": indices, "route": pa.array(routes, pa.string())})
    )


def filter_valid_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that pass validation, filling null settings with defaults."""
    defaults = {
        "step_seconds": DEFAULT_STEP_SECONDS,
        "batch_size": DEFAULT_BATCH_SIZE,
        "dedupe": True,
    }
    return runs.where(f"{_VALIDATION_ERROR_SQL} IS NULL").fillna(defaults)


def invalid_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that fail validation, each with its `reason`."""
    return runs.withColumn("reason", expr(_VALIDATION_ERROR_SQL)).where(
        "reason IS NOT NULL"
    )


def number_routes(routes: DataFrame) -> DataFrame:
    """Add a consecutive 1-based `route_no` in `pos` order, regardless of gaps in `pos`."""
    return with_running_aggregates(
        routes, [], ["pos"], id_blocks("pos")[:1], {"route_no": lit(1)}
    )


def batch_routes(routes: DataFrame, runs: DataFrame) -> DataFrame:
    """Split the routes into batches for each distinct `batch_size`, with `batch_no` and a comma-separated `route_list`."""
    numbered_df, route_count = checkpointed_with(number_routes(routes), "count(*)")
    route_numbers_df = (
        runs.select("batch_size")
        .distinct()
        .selectExpr("*", f"explode(sequence(1L, {route_count}L)) AS route_no")
    )
    return (
        route_numbers_df.join(numbered_df, "route_no")
        .groupBy(
            "batch_size", expr("int((route_no - 1) DIV batch_size + 1) AS batch_no")
        )
        .agg(
            *named_columns(
                route_list="array_join(sort_array(collect_list(struct(route_no, route))).route, ',')"
            )
        )
    )


def build_time_grid(runs: DataFrame) -> DataFrame:
    """Expand valid runs to one row per snapshot, adding `snapshot_epoch`, a 1-based `snapshot_no` and the `snapshots` count.

    Each time range is first split into chunks and repartitioned, so a long run is not exploded in a single task.
    """
    num_steps = floor(whole_seconds_between("start_ts", "end_ts") / col("step_seconds"))
    chunks_df = (
        runs.withColumns(
            {"snapshots": num_steps + 1, "_start": epoch_seconds("start_ts")}
        )
        .withColumn(
            "_first", expr(f"explode(sequence(1, snapshots, {_SNAPSHOTS_PER_CHUNK}))")
        )
        .repartition(
            runs.sparkSession.sparkContext.defaultParallelism, "run_id", "_first"
        )
    )
    snapshot_numbers = expr(
        f"explode(sequence(_first, least(_first + {_SNAPSHOTS_PER_CHUNK - 1}, snapshots)))"
    )
    return (
        chunks_df.withColumn("snapshot_no", snapshot_numbers)
        .withColumn("snapshot_epoch", expr("_start + (snapshot_no - 1) * step_seconds"))
        .drop("_start", "_first")
    )


def build_request_grid(runs: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one row per request, numbered within its run by batch and then time."""
    runs = filter_valid_runs(runs)
    return build_time_grid(
        lookup(runs, batch_routes(routes, runs), ["batch_size"], "inner")
    ).selectExpr(
        "run_id",
        "batch_no",
        "snapshot_epoch",
        "(batch_no - 1) * snapshots + snapshot_no AS request_no",
        "route_list",
        *(name for name in FILTERS if name in runs.columns),
    )


def with_request_signature(requests: DataFrame) -> DataFrame:
    """Add `question`, the routes and filters as JSON, since the request key alone does not identify what was requested."""
    signature_cols = [
        name for name in ("route_list", *FILTERS) if name in requests.columns
    ]
    return requests.withColumn(
        "question", to_json(struct(*signature_cols), {"ignoreNullFields": "true"})
    )
