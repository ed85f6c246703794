"""The persisted hub summary, loaded incrementally as new segment files are delivered."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyledger.operators.columns import ensure_columns
from skyledger.plans.segments.files import FILE_ORDER, read_segment_files
from skyledger.plans.segments.merge import (
    SUMMARY_KEY,
    hub_summary,
    hub_summary_options,
    merge_segments,
)
from skyledger.sources.csv_records import Multiline
from skyledger.sources.lines import Files
from skyledger.sources.stored import InsertOnlyTable, append_delivery

log = logging.getLogger(__name__)

SCHEMA = (
    "unique_carrier string, origin string, dest string, flight_year string, month_num string, "
    "description string, source_file_id bigint"
)


class SummaryStore:
    """Insert-only store for the `summary` and `rejected_files` tables under one directory."""

    def __init__(self, spark: SparkSession, base_dir: str, aircraft: DataFrame):
        self._spark = spark
        self._aircraft = aircraft
        self._table = InsertOnlyTable(spark, f"{base_dir}/summary", SCHEMA, ())
        self.rejected_path = f"{base_dir}/rejected_files"

    def start(self, segments: DataFrame) -> None:
        """Write the initial summary from the existing segments."""
        summary = hub_summary(segments, self._aircraft)
        self._table.append(
            "start",
            summary.selectExpr(
                *SUMMARY_KEY, "description", "bigint(NULL) AS source_file_id"
            ),
        )

    def add_files(
        self, delivery_id: str, files: Files, multiline: Multiline = None
    ) -> DataFrame:
        """Insert rows with new keys. Return the files that failed header validation, with their missing columns."""
        segment_files = read_segment_files(self._spark, files, multiline=multiline)
        rejected_files = segment_files.lacking(SUMMARY_KEY)
        if not segment_files.all_have(SUMMARY_KEY):
            append_delivery(rejected_files, self.rejected_path, delivery_id)
            log.warning(
                "Some segment files of %s lack columns; they are listed in %s",
                delivery_id,
                self.rejected_path,
            )
        if set(SUMMARY_KEY) <= set(segment_files.rows.columns):
            valid_df = segment_files.rows.filter(segment_files.having(SUMMARY_KEY))
            has_code = segment_files.having(["aircraft_type"])
            merged = merge_segments(
                valid_df, hub_summary_options(), self._aircraft, FILE_ORDER, has_code
            )
            with_description = ensure_columns(
                merged, {"description": expr("string(NULL)")}
            )
            rows = with_description.selectExpr(
                *SUMMARY_KEY, "description", "file_id AS source_file_id"
            )
            self._table.insert_new(delivery_id, rows, SUMMARY_KEY)
        return rejected_files

    def read(self) -> DataFrame:
        """Return the summary with each row's `source_file_id`, which is null for rows from the initial load."""
        return self._table.read().drop("delivery")
