"""Read on-time CSV extracts, whose headers are often corrupted during download."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, regexp_extract, to_date

from skyledger.functions.base import named_columns
from skyledger.functions.documents import parse_csv_fields
from skyledger.functions.text import whole_number
from skyledger.functions.times import flight_date, padded_clock
from skyledger.operators.columns import (
    normalize_columns,
    require_columns,
    nullify_non_finite,
)
from skyledger.operators.lookup import computed_for_lookup, lookup
from skyledger.sources.csv_records import Multiline, read_records
from skyledger.sources.lines import Files
from skyledger.sources.tables import read_parquet, get_single_parquet_path

# Schema of an on-time record, with fields in file order.
FLIGHT_SCHEMA = (
    "fl_date date, mkt_unique_carrier string, op_carrier_fl_num int, origin string, dest string, "
    "crs_dep_time string, dep_time string, wheels_off string, crs_arr_time string, arr_time string, wheels_on string, "
    "cancelled double, diverted double"
)
FLIGHT_COLUMNS = tuple(field.split()[0] for field in FLIGHT_SCHEMA.split(","))
CLOCK_COLUMNS = (
    "crs_dep_time",
    "dep_time",
    "wheels_off",
    "crs_arr_time",
    "arr_time",
    "wheels_on",
)
FLAG_COLUMNS = ("cancelled", "diverted")

# Two known header defects: a line break inside DEP_TIME, and the first record concatenated onto the header line.
SPLIT_HEADER_SUFFIX = "DEP_"
CONCATENATED_RECORD_PATTERN = r"(?sU)DIVERTED\s+([0-9]{4}/[0-9]{1,2}/[0-9]{1,2}.*)"


def extract_record_lines(lines: DataFrame) -> DataFrame:
    """Return each file's data lines with a 1-based `row_no`, recovering any record concatenated onto the header."""
    leading_lines = (
        lines.filter("filled_no <= 2")
        .groupBy("file_id")
        .agg(
            *named_columns(
                top="max(IF(line_no = 1, line, ''))",
                below="max(IF(line_no = 2, line, ''))",
            )
        )
        .withColumn("split", col("top").endswith(SPLIT_HEADER_SUFFIX))
        .withColumn("below", expr("IF(split, below, '')"))
    )
    headers = leading_lines.select(
        "file_id",
        *named_columns(
            header_end="IF(split, 2, 1)",
            header_filled="int(top != '') + int(below != '')",
            glued=regexp_extract(
                concat("top", "below"), CONCATENATED_RECORD_PATTERN, 1
            ),
        ),
    )
    return (
        lookup(lines, computed_for_lookup(headers), ["file_id"])
        .filter("IF(line_no = header_end, glued != '', line_no > header_end)")
        .selectExpr(
            "file_id",
            "filled_no - header_filled + int(glued != '') AS row_no",
            "IF(line_no = header_end, glued, line) AS line",
        )
    )


def normalize_records(
    records: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Convert `fl_date` to a date, pad clock times to `HHMM` and replace non-finite numbers with null."""
    require_columns(records, FLIGHT_COLUMNS, "the flights")
    is_string = dict(records.dtypes).get("fl_date") == "string"
    date_col = (
        flight_date("fl_date", *time_formats) if is_string else to_date("fl_date")
    )
    return nullify_non_finite(records).withColumns(
        {"fl_date": date_col, **{name: padded_clock(name) for name in CLOCK_COLUMNS}}
    )


def read_flight_files(
    spark: SparkSession,
    files: Files,
    time_formats: Sequence[str] = (),
    multiline: Multiline = None,
) -> DataFrame:
    """Read extracts into typed records with `file_id` and `row_no`. Fields are mapped by position, not by header name.

    Headers are repaired on read, so both clean and corrupted files are supported. The source files are not modified.
    See `read_records` for `multiline`.
    """
    lines = extract_record_lines(read_records(spark, files, multiline))
    parsed = lines.withColumn("fields", parse_csv_fields("line", len(FLIGHT_COLUMNS)))
    field_exprs = (
        f"get(fields, {index}) AS {name}" for index, name in enumerate(FLIGHT_COLUMNS)
    )
    records = parsed.selectExpr("file_id", "row_no", *field_exprs)
    flag_cols = {name: whole_number(name).cast("double") for name in FLAG_COLUMNS}
    numeric_cols = {"op_carrier_fl_num": whole_number("op_carrier_fl_num"), **flag_cols}
    return normalize_records(records, time_formats).withColumns(numeric_cols)


def read_flight_inputs(
    spark: SparkSession,
    inputs: Files,
    time_formats: Sequence[str] = (),
    multiline: Multiline = None,
) -> DataFrame:
    """Read normalized records from an ordered list of CSV extracts or from a single Parquet table."""
    parquet_path = get_single_parquet_path(inputs)
    if parquet_path is None:
        return read_flight_files(spark, inputs, time_formats, multiline)
    return normalize_records(
        normalize_columns(read_parquet(spark, parquet_path), {}), time_formats
    )
