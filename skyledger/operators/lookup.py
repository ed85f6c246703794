"""Helpers for joining large DataFrames to lookup tables."""

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, equal_null, isnull, when

from skyledger.functions.base import ColumnOrName, quoted
from skyledger.runtime.files import size_in_bytes
from skyledger.runtime.scratch import checkpointed_with

_MAX_BROADCAST_FILES = 64
# Files are compressed, so their size limit is lower than the limit for rows.
_MAX_BROADCAST_FILE_BYTES = 4 * 1024 * 1024
_MAX_BROADCAST_ROW_BYTES = 64 * 1024 * 1024


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, ColumnOrName],
    how: str = "left",
) -> DataFrame:
    """Join the non-key columns of `table` onto `df`.

    `on` lists the table's join keys, or maps each to the expression over `df` that it must equal. The join is
    null-safe; if nulls must not match, filter null keys out of the table first.

    Spark broadcasts the table if it is below the size threshold and shuffles it otherwise. Null-safe keys never reuse
    upstream partitioning, so both sides of a shuffle join sit directly on their own exchanges. That is the only plan
    shape in which adaptive query execution splits a skewed key.
    """
    join_keys = on if isinstance(on, Mapping) else {key: key for key in on}
    temp_names = {key: f"_lookup_{key}" for key in join_keys}
    conditions = (
        equal_null(left_key, temp_names[key]) for key, left_key in join_keys.items()
    )
    joined = df.join(
        table.withColumnsRenamed(temp_names),
        functools.reduce(operator.and_, conditions),
        how,
    )
    return joined.drop(*temp_names.values())


def lookup_complete_keys(
    df: DataFrame, table: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Run `lookup` against a table with no null keys. Rows with a null key never match and are salted to avoid skew."""

    def salt(key_cols: Iterable[str], hash_cols: Iterable[str]) -> Column:
        has_null_key = functools.reduce(operator.or_, map(isnull, key_cols))
        return when(has_null_key, F.hash(*map(quoted, hash_cols))).otherwise(0)

    salted = df.withColumn(
        "_salt",
        salt(on.values(), (name for name, dtype in df.dtypes if "map<" not in dtype)),
    )
    return lookup(
        salted, table.withColumn("_salt", salt(on, on)), {**on, "_salt": "_salt"}
    ).drop("_salt")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's input files are small. The table must not be larger than those files.

    Intended for small dimension tables such as airports, whose low-cardinality keys would otherwise shuffle a large
    table into a few tasks.
    """
    files = table.inputFiles()
    if not 0 < len(files) <= _MAX_BROADCAST_FILES:
        return table
    is_small = (
        sum(size_in_bytes(table.sparkSession, unquote(file)) for file in files)
        <= _MAX_BROADCAST_FILE_BYTES
    )
    return broadcast(table) if is_small else table


def computed_for_lookup(table: DataFrame) -> DataFrame:
    """Materialize a table eagerly and add a broadcast hint if the result is small.

    Spark overestimates the size of a table derived from a large input, and would shuffle the other side of the join
    before learning the actual size.
    """
    table, size_bytes = checkpointed_with(
        table, "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    )
    return broadcast(table) if size_bytes <= _MAX_BROADCAST_ROW_BYTES else table
