"""Helpers for normalizing DataFrames with different columns to a common schema."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, struct

from skyledger.functions.base import named_columns, quoted
from skyledger.functions.text import MISSING_TOKENS, finite, null_if_missing

Aliases = Mapping[str, Sequence[str]]


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], input_name: str) -> None:
    """Raise `MissingColumnsError`, naming `input_name`, if any required column is missing (case-insensitive)."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in existing]
    if missing:
        raise MissingColumnsError(f"Missing from {input_name}: {', '.join(missing)}")


def normalize_column_names(
    names: Sequence[str], aliases: Aliases, reserved: Iterable[str] = ()
) -> list[str]:
    """Return unique lower-case column names, mapping each known column's first matching alias to its canonical name.

    The first occurrence of a duplicate keeps its name. Later ones, and names in `reserved`, get their position as a
    suffix.
    """
    lowercase_names = [name.lower() or "unnamed" for name in names]
    name_by_position = {}
    for canonical_name, candidates in aliases.items():
        matches = [
            lowercase_names.index(alias.lower())
            for alias in candidates
            if alias.lower() in lowercase_names
        ]
        if matches:
            name_by_position[matches[0]] = canonical_name
    used_names = {*reserved, *name_by_position.values()}
    for position, name in enumerate(lowercase_names):
        if position not in name_by_position:
            while name in used_names:
                name = f"{name}_{position + 1}"
            used_names.add(name)
            name_by_position[position] = name
    return [name_by_position[position] for position in range(len(names))]


def normalize_columns(df: DataFrame, aliases: Aliases) -> DataFrame:
    """Rename the columns using `normalize_column_names`."""
    names = normalize_column_names(df.columns, aliases)
    return df if names == df.columns else df.toDF(*names)


def restore_column_names(df: DataFrame, original_names: Mapping[str, str]) -> DataFrame:
    """Undo `normalize_columns`, except where the original name was blank or would collide with another column."""
    names = df.columns
    for position, name in enumerate(names):
        other_names = {
            other.lower() for other in names[:position] + names[position + 1 :]
        }
        if original_names.get(name) and original_names[name].lower() not in other_names:
            names[position] = original_names[name]
    return df.toDF(*names)


def ensure_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing optional columns with their default values, leaving existing columns unchanged."""
    existing = {name.lower() for name in df.columns}
    missing = {
        name: value for name, value in defaults.items() if name.lower() not in existing
    }
    return df.withColumns(missing) if missing else df


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, keeping columns in first-seen order and filling missing ones with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def other_columns(df: DataFrame, *excluded: str) -> list[str]:
    return [name for name in df.columns if name not in excluded]


def with_columns_no_pushdown(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown. Use for expensive expressions that are filtered on.

    Catalyst pushes a filter through a projection by inlining the projected expressions, so each is re-evaluated for
    every reference. It cannot push the filter through a generator.
    """
    exploded = df.withColumn(
        "_parsed", explode(array(struct(*named_columns(**expressions))))
    )
    return exploded.withColumns(
        {name: expr(f"_parsed.{quoted(name)}") for name in expressions}
    ).drop("_parsed")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: finite(quoted(name)) for name, dtype in df.dtypes if dtype == "double"}
    )


def nullify_missing_tokens(
    df: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value placeholders with null in every string column."""
    return df.withColumns(
        {
            name: null_if_missing(quoted(name), tokens)
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )
