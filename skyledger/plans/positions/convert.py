"""Convert JSON records to CSV or a typed table without a predefined schema, preserving all keys and nested values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, map_keys, struct

from skyledger.functions.base import named_columns
from skyledger.operators.columns import ensure_columns, nullify_missing_tokens
from skyledger.plans.positions.records import JSON_KEYS, position_columns
from skyledger.plans.results import JobResult, finished
from skyledger.runtime.files import validate_job_paths
from skyledger.sources.csv_files import stored_as_csv, write_csv
from skyledger.sources.json_files import (
    PROVENANCE_COLUMNS,
    column_names,
    collect_keys_by_first_seen,
    read_json_records,
)
from skyledger.sources.json_types import TIME_KEYS, read_json_table
from skyledger.sources.outputs import write_and_reload_parquet, write_parquet


def _collect_keys_in_first_seen_order(records: DataFrame) -> list[str]:
    key_lists = records.groupBy(map_keys("record").alias("keys")).agg(
        F.min(struct(*PROVENANCE_COLUMNS)).alias("seen")
    )
    grouped_by_key = key_lists.selectExpr(
        "seen", "posexplode(keys) AS (place, key)"
    ).groupBy("key")
    return [
        row["key"]
        for row in collect_keys_by_first_seen(
            grouped_by_key.agg(*named_columns(first_seen="min(struct(seen, place))"))
        )
    ]


def expand_records_to_columns(records: DataFrame, keys: list[str]) -> DataFrame:
    """Expand the `record` map into one string column per key, named by `column_names`."""
    value_columns = (
        col("record")[key].alias(name) for key, name in zip(keys, column_names(keys))
    )
    return records.select(*PROVENANCE_COLUMNS, *value_columns)


def _report_rejects(
    rejected: DataFrame, path: str, records: DataFrame, require_records: bool
) -> int:
    malformed_count = write_csv(rejected, path)
    if require_records and malformed_count and records.isEmpty():
        raise ValueError(
            f"No record could be read; see {path}. JSON Lines must be read as lines, and arrays not"
        )
    return malformed_count


def convert_json_csv(
    spark: SparkSession,
    source: str,
    destination: str,
    lines: bool = False,
    provenance: bool = False,
    rejects_path: str | None = None,
    require_records: bool = True,
) -> JobResult:
    """Overwrite `destination` with the records under `source` as CSV, with one column per distinct key.

    `lines` reads JSON Lines instead of one array per file. `provenance` adds columns identifying each record's source.
    Malformed documents produce no rows; their files are listed in `rejects_path`, by default next to the destination.
    If there are malformed documents and no valid records, `require_records` fails the job and leaves the destination
    unchanged.
    """
    validate_job_paths(spark, [source], destination)
    records, rejected = read_json_records(spark, source, lines)
    malformed_count = _report_rejects(
        rejected,
        rejects_path or f"{destination.rstrip('/')}-rejects",
        records,
        require_records,
    )
    keys = _collect_keys_in_first_seen_order(records)
    expanded = expand_records_to_columns(records, keys)
    table, row_count = stored_as_csv(
        expanded if provenance or not keys else expanded.drop(*PROVENANCE_COLUMNS),
        destination,
    )
    return finished(
        "JSON conversion", table, rows_written=row_count, malformed=malformed_count
    )


def load_json_table(
    spark: SparkSession,
    source: str,
    output_dir: str,
    lines: bool = False,
    time_keys: Sequence[str] = TIME_KEYS,
    require_records: bool = True,
) -> JobResult:
    """Write the records under `source` to `output_dir` as the typed Parquet table `records`, and return their profile.

    The profile lists each field's type, completeness and range, and is also written to `profile`. Malformed documents
    are listed in `rejects`. See `convert_json_csv` for `lines` and `require_records`.
    """
    validate_job_paths(spark, [source], output_dir)
    table, profile, rejected = read_json_table(spark, source, lines, time_keys)
    malformed_count = _report_rejects(
        rejected, f"{output_dir}/rejects", table, require_records
    )
    row_count = write_parquet(table, f"{output_dir}/records")
    profile, field_count = write_and_reload_parquet(profile, f"{output_dir}/profile")
    return finished(
        "JSON load",
        profile,
        rows_written=row_count,
        fields=field_count,
        malformed=malformed_count,
    )


def cast_positions(converted: DataFrame) -> DataFrame:
    """Cast converted records to the position schema, plus `note` and `receiver`. Empty strings become null, as in CSV."""
    null_defaults = dict.fromkeys(
        [*JSON_KEYS.values(), "note", "receiver"], expr("string(NULL)")
    )
    # A variant stores its keys in sorted order, so equal receivers serialise to the same string.
    receiver = expr("coalesce(to_json(try_parse_json(receiver)), receiver) AS receiver")
    typed = ensure_columns(converted, null_defaults).select(
        *PROVENANCE_COLUMNS, *position_columns(), "note", receiver
    )
    return nullify_missing_tokens(typed, ("",))
