"""Read and write JSON records: arrays of objects, as saved by collectors, and JSON Lines."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, expr, isnull, sign
from pyspark.sql.types import StringType, StructField, StructType

from skyledger.functions.base import ColumnOrName, named_columns, quoted
from skyledger.functions.documents import parse_strict_json
from skyledger.operators.columns import normalize_column_names
from skyledger.operators.lookup import computed_for_lookup, lookup
from skyledger.runtime.files import require_inputs
from skyledger.runtime.scratch import checkpointed
from skyledger.runtime.session import session_setting
from skyledger.sources.json_arrays import (
    BLOCK_BYTES,
    JsonArrayChunks,
    split_json_arrays,
)
from skyledger.sources.outputs import overwrite_output

PROVENANCE_COLUMNS = ("source_file", "source_record")
# The default column limit of Spark's CSV reader.
MAX_COLUMNS = 20480

# The type of a record's values: strings, with nested values as compact JSON, or variants, which preserve the JSON type.
JsonValueType = Literal["string", "variant"]

_MALFORMED_REASON_SQL = "'malformed, or not made of objects' AS reason"


def _get_timestamp_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]


def write_json(df: DataFrame, path: str) -> int:
    """Overwrite `path` with UTF-8 JSON Lines, including null fields, and return the row count.

    Timestamps are assumed to be UTC and formatted as `2024-01-01T13:59:57Z`.
    """
    iso_timestamps = {
        name: expr(f"replace(CAST({quoted(name)} AS string), ' ', 'T') || 'Z'")
        for name in _get_timestamp_columns(df)
    }
    return overwrite_output(
        df.withColumns(iso_timestamps), path, "json", ignoreNullFields=False
    )


def stored_as_json(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write a DataFrame as JSON Lines and return the reloaded DataFrame and its row count."""
    row_count = write_json(df, path)
    timestamp_columns = _get_timestamp_columns(df)
    fields = [
        (
            StructField(field.name, StringType())
            if field.name in timestamp_columns
            else field
        )
        for field in df.schema
    ]
    reloaded_df = df.sparkSession.read.schema(StructType(fields)).json(path)
    return (
        reloaded_df.withColumns(
            {
                name: expr(f"CAST({quoted(name)} AS timestamp_ntz)")
                for name in timestamp_columns
            }
        ),
        row_count,
    )


def parse_json_array(text: ColumnOrName, values: JsonValueType = "string") -> Column:
    """Parse text as a single complete JSON array of objects, returning null if it is anything else.

    Each record is parsed as a map, so no schema is required.
    """
    return parse_strict_json(
        text,
        f"array<map<string,{values}>>",
        accept=lambda records: ~exists(records, isnull),
    )


class JsonRecords(NamedTuple):
    """The parsed `records`, and the `file` and `reason` of each `rejected` document."""

    records: DataFrame
    rejected: DataFrame


def read_json_records(
    spark: SparkSession,
    path: str,
    lines: bool = False,
    block_bytes: int = BLOCK_BYTES,
    values: JsonValueType = "string",
) -> JsonRecords:
    """Read each `record` under `path`, with its `source_file` and 1-based position in its document (`source_record`).

    A document is a file containing one array of objects or, with `lines`, a line containing one object. Malformed
    documents yield no records. Large files, valid or not, are split across tasks and never loaded into memory in full.
    """
    require_inputs(spark, [path])
    # JSON allows duplicate keys, but variants reject them by default. All parsing runs while this setting is active.
    with session_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        if not lines:
            return _parse_array_chunks(
                split_json_arrays(spark, path, block_bytes), values
            )
        non_blank_df = spark.read.text(path, recursiveFileLookup=True).filter(
            "trim(value) != ''"
        )
        record = parse_strict_json("value", f"map<string,{values}>").alias("record")
        parsed_df = checkpointed(
            non_blank_df.select(
                *named_columns(source_file="_metadata.file_path", source_record="1"),
                record,
            )
        )
    return JsonRecords(
        parsed_df.dropna(),
        parsed_df.filter("record IS NULL").selectExpr(
            "source_file AS file", _MALFORMED_REASON_SQL
        ),
    )


def explode_records(documents: DataFrame, offset_sql: str = "0") -> DataFrame:
    """Explode each `file`'s `records` into the `read_json_records` schema, shifting record numbers by `offset_sql`."""
    records = documents.selectExpr(
        "file",
        f"{offset_sql} AS earlier",
        "posexplode_outer(records) AS (place, record)",
    )
    record_number_sql = "int(earlier + place + 1) AS source_record"
    return records.filter("place IS NOT NULL").selectExpr(
        "file AS source_file", record_number_sql, "record"
    )


def collect_keys_by_first_seen(keys: DataFrame) -> list[Row]:
    """Collect the row for each distinct `key`, ordered by `first_seen`. Raise if there are more than `MAX_COLUMNS`."""
    key_rows = keys.orderBy("first_seen", "key").limit(MAX_COLUMNS + 1).collect()
    if len(key_rows) > MAX_COLUMNS:
        raise ValueError(
            f"The records have more than {MAX_COLUMNS} different keys, which is too many for a table"
        )
    return key_rows


def column_names(keys: Sequence[str]) -> list[str]:
    """Map keys to column names, renaming those that are empty or collide case-insensitively with another column."""
    unique_names = normalize_column_names(keys, {}, reserved=PROVENANCE_COLUMNS)
    return [
        key if name == key.lower() else name for key, name in zip(keys, unique_names)
    ]


def _parse_array_chunks(chunks: JsonArrayChunks, values: JsonValueType) -> JsonRecords:
    parsed_df = checkpointed(
        chunks.parts.select(
            "file", "part", parse_json_array("text", values).alias("records")
        )
    )
    file_window = Window.partitionBy("file")
    sizes_df = parsed_df.selectExpr(
        "file", "part", "coalesce(array_size(records), -1) AS size"
    )
    status_columns = named_columns(
        earlier=F.sum("size").over(file_window.orderBy("part")) - col("size"),
        sound=F.min("size").over(file_window) >= sign(F.max("part").over(file_window)),
    )
    chunk_status_df = computed_for_lookup(
        sizes_df.select("file", "part", *status_columns)
    )
    rejected_df = chunks.set_aside.union(
        chunk_status_df.filter("part = 0 AND NOT sound").selectExpr(
            "file", _MALFORMED_REASON_SQL
        )
    )
    return JsonRecords(
        explode_records(
            lookup(parsed_df, chunk_status_df, ["file", "part"]).filter("sound"),
            "earlier",
        ),
        rejected_df,
    )
