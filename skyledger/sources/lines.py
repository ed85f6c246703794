"""Read text files as numbered lines, for CSV extracts with inconsistent or corrupt headers.

A logical file is either a plain file or, if it was too large for one task to write, a directory of ordered part files.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
)

from skyledger.functions.base import ColumnOrName, named_columns
from skyledger.functions.paths import path_sort_key, decode_file_uri
from skyledger.operators.columns import union_by_name
from skyledger.operators.lookup import computed_for_lookup, lookup
from skyledger.runtime.files import to_absolute_paths, require_inputs
from skyledger.runtime.scratch import checkpointed, checkpointed_with

# Paths keyed by file ID, or a list to be numbered from 1. In a list, a directory expands to its files in name order.
Files = Sequence[str] | Mapping[int, str] | Mapping[str, str]

# Matches the part files produced by Spark's text writer.
_PART_FILE_PATTERN = r"part-[^/]*\.txt"
_COUNTERS = ("line", "filled")


def index_paths_by_id(files: Files) -> dict:
    """Return the paths keyed by file ID, numbering them from 1 if no IDs are given."""
    if isinstance(files, str):
        return {1: files}
    return (
        dict(files) if isinstance(files, Mapping) else dict(enumerate(files, start=1))
    )


def logical_file_path(path: ColumnOrName) -> Column:
    """Return the parent directory for a part file, and any other path unchanged."""
    return regexp_replace(path, f"/{_PART_FILE_PATTERN}$", "")


def read_lines(
    spark: SparkSession, files: Files, line_end: str | None = None
) -> DataFrame:
    """Read each non-empty `line` with its `file_id`, `line_no`, and position among the non-empty lines (`filled_no`).

    Spark lists the directories, and file IDs are assigned by a join. Large files are split across tasks without
    shuffling lines: lines are numbered within each split, then offset by the sizes of the preceding splits. The scan is
    checkpointed so that both steps see the same splits. If `line_end` is unset, CR, LF and CRLF all terminate a line.
    """
    paths_by_id = index_paths_by_id(files)
    require_inputs(spark, paths_by_id.values())
    if not paths_by_id:
        return spark.range(0).selectExpr(
            "id AS file_id", "id AS line_no", "id AS filled_no", "'' AS line"
        )
    paths = to_absolute_paths(spark, paths_by_id.values())
    scan = checkpointed(
        spark.read.text(
            _remove_nested_paths(paths), lineSep=line_end, recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS line_place",
            "value AS line",
        )
    )
    non_empty_df = scan.filter("line != ''").withColumn(
        "filled_place", monotonically_increasing_id()
    )
    roots = spark.createDataFrame(
        pa.table({"root": paths, "file_id": list(paths_by_id)})
    )
    splits = _summarise_splits(
        union_by_name([non_empty_df, scan.filter("line = ''")]), roots
    )
    splits = (
        _require_one_file_per_id(splits)
        if isinstance(files, Mapping)
        else _assign_file_ids(checkpointed(splits), roots)
    )
    running_window = Window.partitionBy("file_id").orderBy("piece", "split")
    offsets = {
        f"{name}_shift": F.sum(f"{name}_count").over(running_window)
        - col(f"{name}_last")
        for name in _COUNTERS
    }
    offsets = computed_for_lookup(
        splits.select("file_id", "uri", "split", *named_columns(**offsets))
    )
    return lookup(non_empty_df, offsets, ["uri", "split"]).selectExpr(
        "file_id",
        "line_place + line_shift AS line_no",
        "filled_place + filled_shift AS filled_no",
        "line",
    )


def _remove_nested_paths(paths: Sequence[str]) -> list[str]:
    """Drop duplicate paths and paths nested under another, so that no file is scanned twice."""
    unique_paths = set(paths)
    return sorted(
        p
        for p in unique_paths
        if not any(p[:end] in unique_paths for end, char in enumerate(p) if char == "/")
    )


def _summarise_splits(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each split's line counts and maximum row IDs, once per input path that equals or contains its `file`."""
    split_stats_df = lines.groupBy("uri", "split").agg(
        *(count(f"{name}_place").alias(f"{name}_count") for name in _COUNTERS),
        *(F.max(f"{name}_place").alias(f"{name}_last") for name in _COUNTERS),
    )
    path_prefixes_sql = "transform(split(path, '/'), (name, depth) -> substring_index(path, '/', depth + 1))"
    exploded_df = split_stats_df.withColumn("path", decode_file_uri("uri")).withColumn(
        "root", expr(f"explode({path_prefixes_sql})")
    )
    return exploded_df.join(roots, "root").withColumns(
        {"file": logical_file_path("path"), "piece": path_sort_key("path")}
    )


def _require_one_file_per_id(splits: DataFrame) -> DataFrame:
    splits, nested_split_count = checkpointed_with(
        splits, "count_if(root NOT IN (file, path))"
    )
    if nested_split_count:
        raise ValueError(
            "A path with an id of its own must be one file, not a folder of files"
        )
    return splits


def _assign_file_ids(splits: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign file IDs from 1, ordered by list position and then by name. Every listed path uses at least one ID."""
    all_paths_df = roots.select("file_id").join(splits, "file_id", "left")
    file_rank = dense_rank().over(
        Window.partitionBy(lit(0)).orderBy("file_id", path_sort_key("file"))
    )
    return all_paths_df.withColumn("file_id", file_rank.cast("long"))
