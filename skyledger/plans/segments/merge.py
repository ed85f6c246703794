"""Merge segment files into one table, typically a route-month summary for a single carrier."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, upper, when

from skyledger.defaults import HOME_CARRIER, HUBS
from skyledger.functions.text import clean_value, cleaned
from skyledger.operators.columns import (
    MissingColumnsError,
    normalize_columns,
    normalize_column_names,
    require_columns,
    restore_column_names,
)
from skyledger.operators.dedupe import keep_first
from skyledger.plans.results import JobResult, finished
from skyledger.plans.segments.aircraft import decode_aircraft, read_aircraft_list
from skyledger.plans.segments.files import (
    FILE_ORDER,
    LAYOUT_COLUMN,
    SEGMENT_ALIASES,
    SegmentFiles,
    read_segment_files,
)
from skyledger.runtime.files import validate_job_paths
from skyledger.sources.csv_files import stored_as_csv
from skyledger.sources.csv_records import Multiline
from skyledger.sources.lines import Files, index_paths_by_id
from skyledger.sources.tables import read_ordered, get_single_parquet_path

SUMMARY_KEY = ("unique_carrier", "origin", "dest", "flight_year", "month_num")
SEGMENT_ORDER = ("segment_id",)
_MAX_FILES_IN_MESSAGE = 10


@dataclass(frozen=True)
class MergeOptions:
    """Configuration for the merge steps, each optional and independent of the others.

    `airports` keeps rows whose origin and destination are both listed. `dedupe_on` keeps the first row per key,
    comparing raw values. `minimal` keeps only the summary key and the description.
    """

    carrier: str | None = None
    airports: Sequence[str] | None = None
    dedupe_on: Sequence[str] = ()
    minimal: bool = False

    def required_columns(self) -> list[str]:
        if self.minimal:
            return list(SUMMARY_KEY)
        option_by_column = {
            "unique_carrier": self.carrier,
            "origin": self.airports,
            "dest": self.airports,
        }
        return [name for name, option in option_by_column.items() if option is not None]


def hub_summary_options(
    carrier: str = HOME_CARRIER, hubs: Sequence[str] = HUBS
) -> MergeOptions:
    """Return options that produce one row per hub-to-hub route and month for a carrier."""
    return MergeOptions(carrier, hubs, SUMMARY_KEY, minimal=True)


def filter_carrier(df: DataFrame, carrier: str) -> DataFrame:
    """Filter to one carrier's rows, ignoring case and surrounding whitespace."""
    return df.filter(cleaned("unique_carrier") == clean_value(carrier))


def filter_endpoints(
    df: DataFrame, airports: Sequence[str], strip: bool = True
) -> DataFrame:
    """Filter to rows whose origin and destination are both in `airports`.

    Matching ignores case and, if `strip` is set, surrounding whitespace.
    """
    allowed = [clean_value(airport) for airport in airports]
    normalize = cleaned if strip else upper
    return df.filter(
        normalize("origin").isin(allowed) & normalize("dest").isin(allowed)
    )


def project_minimal(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the required summary key columns and any `extra_columns`."""
    require_columns(df, SUMMARY_KEY, "the segments")
    return df.select(*SUMMARY_KEY, *extra_columns)


def merge_segments(
    segments: DataFrame,
    options: MergeOptions,
    aircraft: DataFrame | None = None,
    order_by: Sequence[str] = SEGMENT_ORDER,
    has_code: Column | None = None,
) -> DataFrame:
    """Filter, decode and deduplicate segments. The `order_by` columns determine which row is first, and are retained.

    Source values are left unchanged. `has_code` distinguishes rows from a source with no aircraft column, which get a
    null description, from rows with a blank code, which decode as `000`.
    """
    require_columns(segments, [*order_by, *options.required_columns()], "the segments")
    if options.carrier is not None:
        segments = filter_carrier(segments, options.carrier)
    if options.airports is not None:
        segments = filter_endpoints(segments, options.airports)
    should_decode = aircraft is not None and "aircraft_type" in segments.columns
    if should_decode:
        segments = decode_aircraft(segments, aircraft)
        if has_code is not None:
            segments = segments.withColumn(
                "description", when(has_code, col("description"))
            )
    if options.dedupe_on:
        segments = keep_first(
            segments,
            normalize_column_names(options.dedupe_on, SEGMENT_ALIASES),
            order_by,
        )
    if options.minimal:
        segments = project_minimal(
            segments, *(["description"] if should_decode else []), *order_by
        )
    return segments


def hub_summary(segments: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Return one row per hub-to-hub route and month for the home carrier, with its first-listed aircraft."""
    return merge_segments(segments, hub_summary_options(), aircraft)


def merge_files(
    files: SegmentFiles, options: MergeOptions, aircraft: DataFrame | None = None
) -> DataFrame:
    """Apply `merge_segments` in file order. Every file must have the columns that the options require."""
    if not files.all_have(options.required_columns()):
        invalid_files = (
            files.lacking(options.required_columns())
            .orderBy("file_id")
            .take(_MAX_FILES_IN_MESSAGE)
        )
        raise MissingColumnsError(
            f"Missing from the first unusable segment files, by file: {dict(invalid_files)}"
        )
    return merge_segments(
        files.rows, options, aircraft, FILE_ORDER, files.having(["aircraft_type"])
    ).drop(LAYOUT_COLUMN)


class MergeResult(NamedTuple):
    """Merged rows, their sort columns, and the original column names from the inputs."""

    rows: DataFrame
    order: Sequence[str]
    written_names: dict[str, str]


def merge_inputs(
    spark: SparkSession,
    inputs: Files,
    options: MergeOptions,
    aircraft: DataFrame | None = None,
    multiline: Multiline = None,
) -> MergeResult:
    """Merge an ordered list of CSV files, or a single Parquet table."""
    parquet_path = get_single_parquet_path(inputs)
    if parquet_path is None:
        files = read_segment_files(spark, inputs, multiline)
        return MergeResult(
            merge_files(files, options, aircraft), FILE_ORDER, files.written_names()
        )
    raw_df = read_ordered(spark, parquet_path, *SEGMENT_ORDER)
    segments = normalize_columns(raw_df, SEGMENT_ALIASES)
    original_names = dict(zip(segments.columns, raw_df.columns))
    return MergeResult(
        merge_segments(segments, options, aircraft), SEGMENT_ORDER, original_names
    )


def run_merge(
    spark: SparkSession,
    inputs: Files,
    output: str,
    options: MergeOptions = MergeOptions(),
    aircraft_list: str | None = None,
    keep_headers: bool = False,
    multiline: Multiline = None,
) -> JobResult:
    """Overwrite `output` with the merged inputs as CSV, preserving source order because enrichment depends on it.

    With `keep_headers`, the original column names are restored and the ordering columns are dropped. A file with a
    line that ends inside quotes is rejected unless `multiline` specifies whether the record continues on the next line.
    """
    validate_job_paths(
        spark, [*index_paths_by_id(inputs).values(), aircraft_list], output
    )
    aircraft = read_aircraft_list(spark, aircraft_list) if aircraft_list else None
    merged, order_by, original_names = merge_inputs(
        spark, inputs, options, aircraft, multiline
    )
    ordered = merged.orderBy(*order_by).drop(
        *(order_by if options.minimal or keep_headers else ())
    )
    table, row_count = stored_as_csv(
        restore_column_names(ordered, original_names) if keep_headers else ordered,
        output,
    )
    return finished("Segment merge", table, rows_written=row_count)
