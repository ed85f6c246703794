"""Read and write CSV files with a header row."""

import csv
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    expr,
    from_csv,
    lower,
    regexp_replace,
    struct,
    when,
)

from skyledger.functions.base import named_columns, quoted
from skyledger.functions.documents import CSV_QUOTING
from skyledger.functions.paths import path_sort_key, decode_file_uri
from skyledger.functions.text import MISSING_TOKENS
from skyledger.operators.columns import with_columns_no_pushdown, nullify_missing_tokens
from skyledger.operators.lookup import computed_for_lookup, lookup
from skyledger.operators.sequences import id_blocks, with_running_aggregates
from skyledger.runtime.files import exists, require_inputs
from skyledger.runtime.scratch import checkpointed
from skyledger.sources.csv_records import (
    Multiline,
    ends_inside_quotes,
    read_records,
    unclosed_quote_error,
)
from skyledger.sources.outputs import overwrite_output

# Spark reads a quoted empty string as null unless `nullValue` is overridden. This sentinel never occurs in a field.
_NULL_SENTINEL = "\0null\0"
_CSV_OPTIONS = {"header": True, **CSV_QUOTING}
_NESTED_TYPES = ("struct", "array", "map")
_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
# A double represents integers of up to 15 digits exactly.
_DECIMAL_PATTERN = (
    r"(?i)^\s*[+-]?(?!\d{16,}\s*$)((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\s*$"
)


def read_csv(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    missing: tuple[str, ...] = MISSING_TOKENS,
    multiline: Multiline = None,
    order: str | None = None,
) -> DataFrame:
    """Read a file, or a directory of files with the same schema, with all columns as strings to keep leading zeros.

    `names` overrides the header by position. Empty fields and the `missing` tokens become null. `order` names an extra
    column that sorts the rows in source order.

    Large files are split across tasks. A file in which a line ends inside quotes is rejected unless `multiline`
    specifies whether the record continues on the next line. `multiline=False` also skips the scan for such lines.
    """
    _require_write_complete(spark, path)
    if multiline is not False and (
        unclosed_quote_file := _find_file_with_unclosed_quotes(spark, path)
    ):
        if not multiline:
            raise unclosed_quote_error(f"A line of {unclosed_quote_file}")
        with_position = read_csv_with_row_position(
            spark, path, order or "_place", names, missing
        )
        return with_position if order else with_position.drop("_place")
    scan_df = _scan_csv(spark, path, names)
    return nullify_missing_tokens(
        with_source_order(scan_df, order) if order else scan_df, missing
    )


def read_csv_with_row_position(
    spark: SparkSession,
    path: str,
    position_col: str,
    names: Sequence[str] | None = None,
    missing: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Like `read_csv`, but allow multiline fields and add each row's source position as the struct `position_col`.

    In the struct, `row_no` is the 1-based record number across all files in name order, `file_id` is the file's number
    in that order, and `first_line` is the line of that file on which the record starts.
    """
    _require_write_complete(spark, path)
    records = checkpointed(read_records(spark, [path], multiline=True))
    names = _parse_header_names(records, path) if names is None else names
    row_counts = records.groupBy("file_id").agg(*named_columns(rows="count(*) - 1"))
    cumulative_counts = with_running_aggregates(
        row_counts, [], ["file_id"], id_blocks("file_id")[:1], {"through": col("rows")}
    )
    joined = lookup(
        records.filter("filled_no > 1"),
        computed_for_lookup(cumulative_counts),
        ["file_id"],
    )
    fields = from_csv(
        "line",
        _build_string_schema(names or ["_none"]),
        {**CSV_QUOTING, "nullValue": _NULL_SENTINEL},
    )
    position_expr = f"struct(through - rows + filled_no - 1 AS row_no, file_id, line_no AS first_line) AS {quoted(position_col)}"
    parsed = with_columns_no_pushdown(joined, fields=fields).selectExpr(
        *(f"fields.{quoted(name)}" for name in names), position_expr
    )
    return nullify_missing_tokens(parsed, missing)


def _scan_csv(
    spark: SparkSession, path: str, names: Sequence[str] | None, **options: str | bool
) -> DataFrame:
    reader = spark.read.options(
        **_CSV_OPTIONS,
        **options,
        nullValue=_NULL_SENTINEL,
        enforceSchema=names is not None,
    )
    if names is not None:
        reader = reader.schema(_build_string_schema(names))
    return reader.csv(path)


def _parse_header_names(records: DataFrame, path: str) -> list[str]:
    """Parse the header shared by all files. Empty and duplicate names get an index suffix, as in Spark's CSV reader."""
    headers = records.filter("filled_no = 1").groupBy(
        lower(regexp_replace("line", '"', ""))
    )
    distinct_headers = headers.agg(*named_columns(line="min_by(line, file_id)")).take(2)
    if len(distinct_headers) > 1:
        raise ValueError(f"The files in {path} have different headers")
    names = next(csv.reader(header["line"] for header in distinct_headers), [])
    name_counts = Counter(name.lower() for name in names if name)
    return [
        name if name_counts[name.lower()] == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(names)
    ]


def _build_string_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{quoted(name)} string" for name in names)


def _require_write_complete(spark: SparkSession, path: str) -> None:
    require_inputs(spark, [path])
    if exists(spark, f"{path}/_temporary"):
        raise OSError(
            f"{path} is still being written, or the job that wrote it stopped"
        )


def _find_file_with_unclosed_quotes(spark: SparkSession, path: str) -> str | None:
    return (
        spark.read.text(path)
        .filter(ends_inside_quotes("value"))
        .agg(F.min("_metadata.file_path"))
        .first()[0]
    )


def with_source_order(scan_df: DataFrame, order_col: str) -> DataFrame:
    """Add a column that sorts a file scan by `path_sort_key`, then position in the file. Apply before any shuffle."""
    sort_fields = named_columns(
        file=path_sort_key(decode_file_uri("_metadata.file_path")),
        split="_metadata.file_block_start",
        row="monotonically_increasing_id()",
    )
    return scan_df.withColumn(order_col, struct(*sort_fields))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types. Values that cannot be cast become null."""
    casts = {
        name: expr(f"try_cast({quoted(name)} AS {dtype})")
        for name, dtype in types.items()
        if dtype != "string"
    }
    return df.withColumns(casts)


def infer_types(df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Infer each string column's type as the first of `bigint`, `double` and `string` that fits. Scans every row."""

    def infer_type(column: Column) -> Column:
        all_bigint = bool_and(column.rlike(_INTEGER_PATTERN)) & (
            count(column.try_cast("bigint")) == count(column)
        )
        return (
            when(all_bigint, "bigint")
            .when(bool_and(column.rlike(_DECIMAL_PATTERN)), "double")
            .otherwise("string")
        )

    return (
        dict(
            zip(
                names,
                df.agg(*(infer_type(col(quoted(name))) for name in names)).first(),
            )
        )
        if names
        else {}
    )


def write_csv(df: DataFrame, path: str) -> int:
    """Overwrite `path` with CSV part files, each with a header, and return the row count.

    Nulls are written as empty fields, empty strings as `""` and nested values as JSON. Leading and trailing whitespace
    is preserved.
    """

    def to_string_expr(name: str, dtype: str) -> str:
        return (
            f"to_json({name}) AS {name}"
            if dtype.startswith(_NESTED_TYPES)
            else f"CAST({name} AS string) AS {name}"
        )

    string_df = df.selectExpr(
        *(to_string_expr(quoted(name), dtype) for name, dtype in df.dtypes)
    )
    return overwrite_output(
        string_df,
        path,
        "csv",
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def stored_as_csv(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write `df` as CSV and return the reloaded DataFrame and row count. Nested values are reloaded as JSON strings."""
    row_count = write_csv(df, path)
    scalar_types = {
        name: dtype for name, dtype in df.dtypes if not dtype.startswith(_NESTED_TYPES)
    }
    # An explicit `lineSep` stops the parser from normalizing carriage returns inside fields.
    return (
        cast_columns(
            _scan_csv(df.sparkSession, path, df.columns, multiLine=True, lineSep="\n"),
            scalar_types,
        ),
        row_count,
    )
