"""Restore delivered files from the data lake's archive tables for reprocessing."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract, substring_index

from skyledger.functions.base import ColumnOrName, quoted
from skyledger.operators.columns import other_columns
from skyledger.operators.lookup import lookup
from skyledger.runtime.files import entries
from skyledger.runtime.scratch import checkpointed, make_scratch_path


def restore_line_files(lines: DataFrame) -> dict[int, str]:
    """Write archived (`file_id`, `line_no`, `line`) rows as files in scratch storage and return their paths by id.

    The sort range-partitions the lines, so several tasks write a large file as consecutive part files.
    """
    spark = lines.sparkSession
    output_dir = make_scratch_path(spark, "restored-lines")
    lines.orderBy("file_id", "line_no").select("file_id", "line").write.partitionBy(
        "file_id"
    ).text(output_dir)
    return dict(
        sorted(
            (int(name.removeprefix("file_id=")), f"{output_dir}/{name}")
            for name in entries(spark, output_dir)
        )
    )


def restored_file_id(path: ColumnOrName) -> Column:
    """Extract the archive `file_id` from a path written by `restore_line_files`."""
    return regexp_extract(path, r"file_id=(-?\d+)$", 1).cast("long")


@dataclass(frozen=True)
class RestoredFiles:
    """A directory of restored files, with a lookup from partition id (`task`) and file index (`place`) to `file_id`."""

    folder: str
    ids: DataFrame

    def with_file_id(
        self, df: DataFrame, path_col: str, name: str = "file_id"
    ) -> DataFrame:
        """Replace the restored file path in `path_col` with the archive file id, added as the first column, `name`."""
        file_name = substring_index(f"row.{quoted(path_col)}", "/", -1)
        partition_id, file_index = (
            regexp_extract(file_name, r"^part-(\d+)-.*c(\d+)\.txt$", group).cast("long")
            for group in (1, 2)
        )
        joined = lookup(
            df.selectExpr("struct(*) AS row"),
            self.ids,
            {"task": partition_id, "place": file_index},
        )
        return joined.selectExpr(
            f"file_id AS {quoted(name)}",
            *(f"row.{quoted(n)}" for n in other_columns(df, path_col)),
        )


def restore_whole_files(contents: DataFrame) -> RestoredFiles:
    """Write each archived (`file_id`, `content`) row as a file in scratch storage.

    The files share one directory and keep Spark's part file names, because thousands of directories are much slower
    to create and list.
    """
    spark = contents.sparkSession
    output_dir = make_scratch_path(spark, "restored-files")
    # The cost is per file rather than per byte, so repartition across all cores.
    repartitioned = contents.repartition(
        spark.sparkContext.defaultParallelism, "file_id"
    )
    # The low 33 bits of the id are the row index within the partition, which matches the writer's file counter.
    file_index_expr = f"monotonically_increasing_id() & {2**33 - 1} AS place"
    indexed = checkpointed(
        repartitioned.selectExpr(
            "file_id", "content", "spark_partition_id() AS task", file_index_expr
        )
    )
    indexed.select("content").write.option("maxRecordsPerFile", 1).text(output_dir)
    return RestoredFiles(output_dir, indexed.drop("content"))


def split_into_deliveries(
    files: Mapping[int, str], num_batches: int
) -> Iterator[tuple[str, dict[int, str]]]:
    """Split files, in id order, into at most `num_batches` deliveries, each named after its first and last id."""
    ids = sorted(files)
    for index in range(num_batches):
        batch = ids[
            len(ids) * index // num_batches : len(ids) * (index + 1) // num_batches
        ]
        if batch:
            yield f"files-{batch[0]}-to-{batch[-1]}", {
                file_id: files[file_id] for file_id in batch
            }
