"""Read segment CSV files whose headers vary in column order, case and naming across years and downloads."""

import csv
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit

from skyledger.functions.base import named_columns, quoted
from skyledger.functions.documents import parse_csv_fields
from skyledger.operators.columns import normalize_column_names, with_columns_no_pushdown
from skyledger.operators.lookup import computed_for_lookup, lookup
from skyledger.runtime.scratch import checkpointed
from skyledger.sources.csv_records import Multiline, read_records
from skyledger.sources.lines import Files

# Source header aliases for each canonical column, in priority order.
SEGMENT_ALIASES = {
    "unique_carrier": (
        "UNIQUE_CARRIER",
        "OP_UNIQUE_CARRIER",
        "MKT_UNIQUE_CARRIER",
        "REPORTING_AIRLINE",
        "CARRIER",
    ),
    "origin": ("ORIGIN", "ORIGIN_AIRPORT", "ORIGIN_AIRPORT_ID"),
    "dest": ("DEST", "DEST_AIRPORT", "DEST_AIRPORT_ID"),
    "flight_year": ("YEAR", "FLIGHT_YEAR"),
    "month_num": ("MONTH", "MONTH_NUM"),
    "aircraft_type": (
        "AIRCRAFT_TYPE",
        "AIRCRAFT_CONFIG",
        "AIRCRAFT_GROUP",
        "AIRCRAFT_TYPE_CODE",
    ),
}

FILE_ORDER = ("file_id", "row_no")
LAYOUT_COLUMN = "_layout"


@dataclass(frozen=True)
class SegmentFiles:
    """The `rows` of several files, aligned to the union of their columns.

    Each distinct header defines a layout, which maps canonical column names to the original header names. Both `rows`
    and `files` (keyed by `file_id`) store their index into `layouts` in `LAYOUT_COLUMN`.
    """

    rows: DataFrame
    files: DataFrame
    layouts: list[dict[str, str]]

    def having(self, columns: Sequence[str]) -> Column:
        """Return a predicate that is true when the row's source file has all the given columns."""
        return col(LAYOUT_COLUMN).isin(
            [
                i
                for i, layout in enumerate(self.layouts)
                if layout.keys() >= set(columns)
            ]
        )

    def all_have(self, columns: Sequence[str]) -> bool:
        return all(layout.keys() >= set(columns) for layout in self.layouts)

    def lacking(self, columns: Sequence[str]) -> DataFrame:
        """Return `file_id` and `missing_columns` for each file that is missing any of the given columns."""
        missing_by_layout = (
            array(*(lit(name) for name in columns if name not in layout))
            for layout in self.layouts
        )
        missing = array(*missing_by_layout).cast("array<array<string>>")[
            col(LAYOUT_COLUMN)
        ]
        return self.files.filter(~self.having(columns)).select(
            "file_id", missing.alias("missing_columns")
        )

    def written_names(self) -> dict[str, str]:
        """Map each canonical column name to its original name in the first file that contains it."""
        return {
            name: original_name
            for layout in reversed(self.layouts)
            for name, original_name in layout.items()
        }


def read_segment_files(
    spark: SparkSession, files: Files, multiline: Multiline = None
) -> SegmentFiles:
    """Read any number of files and layouts in a single scan, with every column as a string.

    Only the distinct headers are collected to the driver, to determine the schema. Each record is then split into
    fields, which are mapped to columns by position using its file's layout. See `read_records` for `multiline`.
    """
    lines = read_records(spark, files, multiline)
    file_headers = checkpointed(
        lines.filter("filled_no = 1").selectExpr(
            "file_id", "IF(line_no = 1, line, '') AS header"
        )
    )
    header_rows = (
        file_headers.groupBy("header")
        .agg(*named_columns(first="min(file_id)"))
        .select("first", "header")
        .collect()
    )
    headers = [header for _, header in sorted(header_rows)]
    layouts = [_layout(header) for header in headers]
    all_columns = list(dict.fromkeys(name for layout in layouts for name in layout))
    if not all_columns:
        metadata_df = lines.selectExpr(
            "file_id", "filled_no AS row_no", f"0 AS {LAYOUT_COLUMN}"
        )
        return SegmentFiles(
            metadata_df, file_headers.withColumn(LAYOUT_COLUMN, lit(0)), layouts
        )

    field_indices = [
        [list(layout).index(name) if name in layout else -1 for name in all_columns]
        for layout in layouts
    ]
    layouts_df = spark.createDataFrame(
        pa.table(
            {
                "header": headers,
                LAYOUT_COLUMN: range(len(headers)),
                "places": field_indices,
            }
        )
    )
    file_layouts = file_headers.join(layouts_df, "header").selectExpr(
        "file_id", LAYOUT_COLUMN, "places", "int(header != '') AS headed"
    )
    file_layouts = computed_for_lookup(file_layouts)
    data_lines = lookup(lines.filter("line_no > 1"), file_layouts, ["file_id"])
    fields = parse_csv_fields("line", max(map(len, layouts)))
    aligned_fields = expr("transform(places, place -> get(fields, int(place)))")
    rows = with_columns_no_pushdown(
        data_lines.withColumn("fields", fields), ordered=aligned_fields
    ).selectExpr(
        "file_id",
        "filled_no - headed AS row_no",
        LAYOUT_COLUMN,
        *(
            f"get(ordered, {index}) AS {quoted(name)}"
            for index, name in enumerate(all_columns)
        ),
    )
    return SegmentFiles(rows, file_layouts, layouts)


def _layout(header: str) -> dict[str, str]:
    raw_names = next(csv.reader([header]))
    return dict(
        zip(
            normalize_column_names(
                raw_names, SEGMENT_ALIASES, reserved=(*FILE_ORDER, LAYOUT_COLUMN)
            ),
            raw_names,
        )
    )
