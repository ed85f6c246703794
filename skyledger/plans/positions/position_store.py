"""Storage for the position archive, deduplicated by track and timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_date

from skyledger.operators.columns import nullify_non_finite
from skyledger.operators.dedupe import keep_first
from skyledger.plans.positions.records import (
    HAS_POSITION_KEY,
    POSITION_KEY,
    POSITION_SCHEMA,
    POSITION_TYPES,
)
from skyledger.sources.stored import InsertOnlyTable, append_delivery


class PositionStore:
    """An insert-only `positions` table, partitioned by UTC day, and a `quarantine` table under one directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = f"{POSITION_SCHEMA}, source string, utc_day date"
        self._table = InsertOnlyTable(
            spark, f"{base_dir}/positions", schema, ("utc_day",)
        )
        self.quarantine_path = f"{base_dir}/quarantine"

    def add(
        self, delivery_id: str, records: DataFrame, source: str, order_by: Sequence[str]
    ) -> None:
        """Insert the first record, by `order_by`, for each new key. Note that `records` is evaluated twice."""
        sort_key = struct(*order_by).alias("place")
        labelled = nullify_non_finite(records).select(
            *POSITION_TYPES, lit(source).alias("source"), sort_key
        )
        append_delivery(
            labelled.filter(f"NOT ({HAS_POSITION_KEY})").drop("place"),
            self.quarantine_path,
            delivery_id,
        )
        deduplicated = keep_first(
            labelled.filter(HAS_POSITION_KEY), POSITION_KEY, ["place"]
        ).drop("place")
        self._table.insert_new(
            delivery_id, deduplicated.withColumn("utc_day", to_date("ts")), POSITION_KEY
        )

    def read(self) -> DataFrame:
        """Return all stored positions with their `source`."""
        return self._table.read().select(*POSITION_TYPES, "source")
