"""Partitioned Parquet tables that ingest named batches (deliveries) exactly once.

Tables are plain directories that any Parquet reader can open. A delivery reads and writes only the partitions it
affects. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.operators.lookup import lookup
from skyledger.runtime.files import (
    entries,
    exists,
    make_directory,
    touch,
    working_folder,
)
from skyledger.runtime.scratch import checkpointed_with

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Matches the UUID in Spark part file names, which is shared by all files from the same write.
_WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")


@dataclass(frozen=True)
class StoredTable:
    """A table at `path`. `schema` is a DDL string and includes the partition columns, which are dates or integers."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions, as named by `touched_by`. A new table reads as empty."""
        make_directory(self.spark, self.path)
        reader = self.spark.read.schema(self._stored_schema()).option(
            "basePath", self.path
        )
        if partitions is None:
            return reader.parquet(self.path)
        # Pass the partition directories explicitly to avoid listing the whole table.
        return reader.parquet(
            *(
                folder
                for folder in map(self._folder, set(partitions))
                if exists(self.spark, folder)
            )
        )

    def touched_by(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Checkpoint `df` and return it with the names of the partitions it affects."""
        df, partitions = checkpointed_with(df, f"collect_set({self._partition_name()})")
        return df, list(partitions)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others unchanged."""
        _overwrite_partitions(
            _rebalance(df, self.partition_by), self.path, self.partition_by
        )

    def _stored_schema(self) -> str:
        return self.schema

    def _partition_name(self) -> str:
        values_sql = ", ".join(
            f"coalesce(string({name}), '{_NULL_PARTITION}')"
            for name in self.partition_by
        )
        return f"concat_ws('/', {values_sql})"

    def _folder(self, partition: str) -> str:
        segments = (
            f"{name}={value}"
            for name, value in zip(self.partition_by, partition.split("/"))
        )
        return "/".join([self.path, *segments])


def _rebalance(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance so that each small partition is written as one file and large ones are split across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    df.write.partitionBy(*partition_by).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def append_delivery(
    df: DataFrame, path: str, delivery: str, partition_by: Sequence[str] = ()
) -> None:
    """Write rows to their own `delivery` partition, so that a rerun overwrites them instead of duplicating them."""
    delivery_df = _rebalance(df, partition_by).withColumn("delivery", lit(delivery))
    _overwrite_partitions(delivery_df, path, [*partition_by, "delivery"])


class InsertOnlyTable(StoredTable):
    """A table whose rows are never updated. Reads include the `delivery` that inserted each row."""

    def append(self, delivery: str, df: DataFrame) -> None:
        """Append all rows. Rerunning the delivery overwrites them."""
        append_delivery(df, self.path, delivery, self.partition_by)

    def insert_new(self, delivery: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose key is in no other delivery. `keys` must be unique in `df` and determine the partition."""
        if exists(self.spark, self.path) and entries(self.spark, self.path):
            df, partitions = self.touched_by(df) if self.partition_by else (df, None)
            existing_df = self.read(partitions).filter(col("delivery") != delivery)
            df = lookup(df, existing_df.select(*keys), keys, "anti")
        self.append(delivery, df)

    def _stored_schema(self) -> str:
        return f"{self.schema}, delivery string"


class MergeTable(StoredTable):
    """A table whose rows are updated by merging in changes.

    Overwriting partitions is not atomic, so their new content is fully staged first. An interrupted merge is rerun
    if staging did not finish, and is otherwise completed from the staged rows.
    """

    def load(self, delivery: str, df: DataFrame) -> None:
        """Overwrite partitions once per delivery, for data independent of the stored rows, such as an initial load."""
        if not exists(self.spark, self._applied(delivery)):
            self.replace_partitions(df)
            touch(self.spark, self._applied(delivery))

    def merge(
        self,
        delivery: str,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        also: Sequence[str] = (),
    ) -> list[str]:
        """Overwrite the affected partitions with `merge_fn` applied to their rows plus `changes`; return their names.

        `also` lists additional partitions to pass through `merge_fn` even if they have no changes.
        """
        self._finish_stopped_merges()
        changes, affected_partitions = self.touched_by(changes)
        partitions = sorted({*affected_partitions, *also})
        if partitions and not exists(self.spark, self._applied(delivery)):
            merged_df = merge_fn(
                self.read(partitions).unionByName(changes, allowMissingColumns=True)
            )
            with working_folder(self.spark, self._staging(), delivery) as staging_dir:
                merged_df.write.parquet(f"{staging_dir}/rows")
                self._publish(delivery, staging_dir)
        return partitions

    def _finish_stopped_merges(self) -> None:
        make_directory(self.spark, self._staging())
        for name in entries(self.spark, self._staging()):
            staging_dir, (delivery, _) = f"{self._staging()}/{name}", name.rsplit(
                "-", 1
            )
            if exists(self.spark, f"{staging_dir}/rows/_SUCCESS"):
                self._publish(delivery, staging_dir)

    def _publish(self, delivery: str, staging_dir: str) -> None:
        self.load(
            delivery, self.spark.read.schema(self.schema).parquet(f"{staging_dir}/rows")
        )

    def _staging(self) -> str:
        return f"{self.path}/_deliveries/staged"

    def _applied(self, delivery: str) -> str:
        return f"{self.path}/_deliveries/applied/{delivery}"


@dataclass(frozen=True)
class VersionedTable(MergeTable):
    """A merge-on-read table that appends new row versions, so write cost is proportional to the size of the change.

    `current` reduces versions to one row per key. It must be idempotent and unaffected by duplicate versions, which
    makes it safe to replay a delivery. Once a partition contains files from `compact_after` deliveries, it is
    compacted to its current rows.
    """

    current: Callable[[DataFrame], DataFrame]
    compact_after: int = 32

    def add(
        self, delivery: str, versions: DataFrame, rebalance: bool = True
    ) -> tuple[DataFrame, list[str]]:
        """Append row versions and return the checkpointed versions and the affected partitions.

        Without `rebalance` there is no shuffle, and each task writes a file to every partition it has rows for.
        """
        self._finish_stopped_merges()
        versions, affected_partitions = self.touched_by(versions)
        if affected_partitions:
            output_df = (
                _rebalance(versions, self.partition_by) if rebalance else versions
            )
            output_df.write.parquet(self.path, "append", list(self.partition_by))
        if partitions_to_compact := [
            partition
            for partition in affected_partitions
            if self._writes(partition) >= self.compact_after
        ]:
            self.merge(
                delivery, versions.limit(0), self.current, also=partitions_to_compact
            )
        return versions, affected_partitions

    def read_current(self) -> DataFrame:
        """Return the current row for each key. Use `read` to get all versions."""
        return self.current(self.read())

    def _writes(self, partition: str) -> int:
        return len(
            set(
                _WRITE_ID_PATTERN.findall(
                    " ".join(entries(self.spark, self._folder(partition)))
                )
            )
        )
