"""Helpers for comparing a job's output with its reference SQL query."""

import importlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.catalog import QUERIES


def get_reference_sql(name: str) -> str | None:
    """Return a query's reference SQL from its sibling `sql` module, or None if it has none."""
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), name.upper(), None)


def run_sql(statement: str, lake: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(lake).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(statement))


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    """Serialize list columns to strings so they are sortable, then sort rows by the non-float columns first."""
    for index, field in enumerate(table.schema):
        if pa.types.is_list(field.type):
            serialized = pc.binary_join(table[index].cast(pa.list_(pa.string())), "|")
            table = table.set_column(
                index, f"{field.name}<{field.type.value_type}>", serialized
            )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point error."""
    actual, expected = _normalize_for_comparison(
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    ), _normalize_for_comparison(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )
        assert not mismatches.size, (
            f"{field.name} differs in {mismatches.size} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()}, which should be\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_output_lines(output_dir: str | Path) -> list[str]:
    """Read the lines of all part files in a directory, in file name order."""
    return [
        line
        for part in sorted(Path(output_dir).glob("part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, omitting the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
