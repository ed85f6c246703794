"""The persisted flight table, updated incrementally by upserting new extracts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyledger.functions.base import named_columns
from skyledger.functions.times import year_and_month
from skyledger.operators.dedupe import keep_last
from skyledger.plans.flights.extracts import (
    CLOCK_COLUMNS,
    FLAG_COLUMNS,
    read_flight_files,
    normalize_records,
)
from skyledger.plans.flights.legs import (
    HAS_FULL_KEY,
    LEG_KEY,
    LEG_KEY_SCHEMA,
    filter_incomplete_keys,
    with_leg_key,
)
from skyledger.runtime.scratch import checkpointed
from skyledger.sources.csv_records import Multiline
from skyledger.sources.stored import MergeTable, append_delivery

VALUE_COLUMNS = (*CLOCK_COLUMNS, *FLAG_COLUMNS)
_VALUE_SCHEMA = ", ".join(
    f"{name} {'double' if name in FLAG_COLUMNS else 'string'}" for name in VALUE_COLUMNS
)
SCHEMA = (
    f"{LEG_KEY_SCHEMA}, {_VALUE_SCHEMA}, "
    f"source_file_id bigint, source_row_no bigint, starting struct<{_VALUE_SCHEMA}>, flight_year int, month_num int"
)


class FlightStore:
    """Manages the `flights` table, partitioned by year and month, and the `quarantine` table under one directory.

    Each leg stores its source file and row, so redelivering an older file cannot overwrite newer data.
    It also stores its initial values, so updated legs can be distinguished from confirmed (unchanged) ones.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._table = MergeTable(
            spark, f"{base_dir}/flights", SCHEMA, ("flight_year", "month_num")
        )
        self.quarantine_path = f"{base_dir}/quarantine"

    def start(self, records: DataFrame) -> None:
        """Run the initial load, storing the latest lake record for each leg."""
        normalized = normalize_records(records).withColumnRenamed("record_id", "row_no")
        rows = self._admit(
            "start", normalized.withColumn("file_id", expr("bigint(NULL)"))
        )
        self._table.load("start", _get_latest_per_leg(rows))

    def add_files(
        self, delivery_id: str, files: Mapping[int, str], multiline: Multiline = None
    ) -> None:
        """Upsert the legs from the given extracts. Newer files must have higher IDs."""
        rows = self._admit(
            delivery_id,
            checkpointed(read_flight_files(self._spark, files, multiline=multiline)),
        )
        self._table.merge(delivery_id, rows, _get_latest_per_leg)

    def read(self) -> DataFrame:
        """Return all legs with their upsert `outcome`: kept, inserted, confirmed or updated."""
        outcome = f"""CASE WHEN source_file_id IS NULL THEN 'kept' WHEN starting IS NULL THEN 'inserted'
                           WHEN starting = struct({', '.join(VALUE_COLUMNS)}) THEN 'confirmed' ELSE 'updated' END"""
        return self._table.read().select(
            *LEG_KEY, *VALUE_COLUMNS, "source_file_id", *named_columns(outcome=outcome)
        )

    def _admit(self, delivery_id: str, records: DataFrame) -> DataFrame:
        """Quarantine records with an incomplete key and return the rest, conformed to the table schema."""
        append_delivery(
            filter_incomplete_keys(records), self.quarantine_path, delivery_id
        )
        lineage_cols = named_columns(
            source_file_id="file_id",
            source_row_no="row_no",
            starting=f"IF(file_id IS NULL, struct({', '.join(VALUE_COLUMNS)}), NULL)",
        )
        rows = (
            with_leg_key(records)
            .filter(HAS_FULL_KEY)
            .select("leg.*", *VALUE_COLUMNS, *lineage_cols)
        )
        return rows.withColumns(year_and_month("fl_date"))


def _get_latest_per_leg(rows: DataFrame) -> DataFrame:
    """Return the latest row per leg. Initial-load rows have a null file ID, so they sort before rows from any file."""
    initial_values = "max_by(starting, IF(starting IS NULL, NULL, source_row_no))"
    return keep_last(
        rows, LEG_KEY, ["source_file_id", "source_row_no"], starting=initial_values
    )
