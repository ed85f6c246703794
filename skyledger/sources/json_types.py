"""Read JSON records into a typed table with schema inference.

Values keep their JSON type, so `"12"` is a string and `12` is a number. A single aggregation collects the value types
seen for each key, and the key's column gets the narrowest type that fits them all. Only the keys and their types are
collected to the driver. Inference uses every record, with no sampling.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    forall,
    is_variant_null,
    lit,
    schema_of_variant,
    to_json,
    when,
)

from skyledger.functions.base import named_columns, quoted
from skyledger.runtime.scratch import checkpointed
from skyledger.sources.json_files import (
    PROVENANCE_COLUMNS,
    column_names,
    collect_keys_by_first_seen,
    read_json_records,
)

# Keys parsed as UTC timestamps, provided all of their values are formatted like `2024-01-01T13:59:57Z`.
TIME_KEYS = ("timestamp",)

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
# Column types, narrowest first, and the value kinds each accepts. Any other combination falls back to string.
_VALUE_KINDS_BY_TYPE = {
    "empty": (),
    "bigint": ("whole",),
    "double": ("whole", "fraction"),
    "boolean": ("boolean",),
    "timestamp": ("time",),
    "nested": ("nested",),
}
_VALUE_KIND_SQL = """CASE
    WHEN shape IS NULL OR shape = 'VOID' THEN NULL
    WHEN shape = 'BIGINT' THEN 'whole'
    WHEN shape = 'DOUBLE' OR shape LIKE 'DECIMAL%' THEN 'fraction'
    WHEN shape = 'BOOLEAN' THEN 'boolean'
    WHEN shape = 'STRING' THEN IF(time IS NULL, 'text', 'time')
    ELSE 'nested'
END"""


class JsonTable(NamedTuple):
    """The typed `table` of records, its field `profile`, and the `rejected` documents."""

    table: DataFrame
    profile: DataFrame
    rejected: DataFrame


def read_json_table(
    spark: SparkSession,
    path: str,
    lines: bool = False,
    time_keys: Sequence[str] = TIME_KEYS,
) -> JsonTable:
    """Load the output of `read_json_records` into one column per top-level key, in order of first appearance.

    Nested columns are variants and all-null columns are strings. In mixed-type columns, non-string values are
    serialized as JSON. Keys are matched exactly, and if an object has duplicate keys, the first value is used.
    """
    records, rejected = read_json_records(spark, path, lines, values="variant")
    profile = checkpointed(profile_fields(records, time_keys))
    fields = collect_keys_by_first_seen(
        profile.selectExpr("field AS key", "column_type", "first_seen")
    )
    names = column_names([field["key"] for field in fields])
    values = (
        _cast_value(col("record")[field["key"]], field["column_type"])
        for field in fields
    )
    table = records.select(
        *PROVENANCE_COLUMNS, *(value.alias(name) for value, name in zip(values, names))
    )
    return JsonTable(table, profile.drop("first_seen"), rejected)


def profile_fields(
    records: DataFrame, time_keys: Sequence[str] = TIME_KEYS
) -> DataFrame:
    """Compute the `column_type`, completeness and value range of each `field` in variant-valued records.

    `filled`, `nulls` and `absent` count the records where the field is non-null, null and missing. Numbers range from
    `min_number` to `max_number`, and timestamps from `first_ts` to `last_ts`. Each task shuffles one row per field.
    """
    keys_df = records.selectExpr(
        "*", "posexplode(array_distinct(map_keys(record))) AS (place, field)"
    )
    values_df = keys_df.selectExpr(
        "field",
        f"struct({', '.join(PROVENANCE_COLUMNS)}, place) AS seen",
        "record[field] AS value",
    )
    timestamp = when(
        col("field").isin(list(time_keys)), _cast_value(col("value"), "timestamp")
    )
    classified_df = values_df.withColumns(
        {"shape": schema_of_variant("value"), "time": timestamp}
    ).withColumn("kind", expr(_VALUE_KIND_SQL))
    number_sql = "IF(kind IN ('whole', 'fraction'), CAST(value AS double), NULL)"
    stats_df = classified_df.groupBy("field").agg(
        *named_columns(
            kinds="collect_set(kind)",
            filled="count(kind)",
            present="count(*)",
            first_seen="min(seen)",
        ),
        *named_columns(
            min_number=f"min({number_sql})",
            max_number=f"max({number_sql})",
            first_ts="min(time)",
            last_ts="max(time)",
        ),
    )
    type_candidates = (
        when(forall("kinds", lambda kind: kind.isin(list(allowed_kinds))), column_type)
        for column_type, allowed_kinds in _VALUE_KINDS_BY_TYPE.items()
    )
    return stats_df.withColumn(
        "column_type", coalesce(*type_candidates, lit("string"))
    ).selectExpr(
        *(
            "field",
            "column_type",
            "filled",
            "present - filled AS nulls",
            f"{records.count()}L - present AS absent",
        ),
        *(
            f"IF(column_type IN ('bigint', 'double'), {name}, NULL) AS {name}"
            for name in ("min_number", "max_number")
        ),
        *(
            f"IF(column_type = 'timestamp', {name}, NULL) AS {name}"
            for name in ("first_ts", "last_ts")
        ),
        "first_seen",
    )


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize variant columns as JSON with sorted object keys, for tools that do not support variants."""
    return df.withColumns(
        {name: to_json(quoted(name)) for name, dtype in df.dtypes if dtype == "variant"}
    )


def _cast_value(value: Column, column_type: str) -> Column:
    if column_type == "nested":
        return when(~is_variant_null(value), value)
    if column_type == "timestamp":
        text = value.cast("string")
        return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    return value.cast("string" if column_type == "empty" else column_type)
