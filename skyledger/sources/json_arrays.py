"""Split files containing a single JSON array of any size into smaller arrays that can be parsed in parallel.

Files are read in blocks that start at closing braces. Whether a comma separates two elements depends on all preceding
text, so each block is scanned twice: once assuming it starts outside a string, and once assuming it starts inside one.
Running totals over the scan statistics then determine which case applies and the block's initial nesting depth.

The same totals detect files that cannot be a single array before any of their text is shuffled. Such a file cannot be
split and would otherwise end up in a single row.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lead, length, row_number
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.functions.base import named_columns
from skyledger.operators.lookup import computed_for_lookup, lookup
from skyledger.runtime.files import get_input_files
from skyledger.runtime.scratch import checkpointed
from skyledger.runtime.shipping import ship_library

BLOCK_BYTES = 1 << 20
# Spark's size limit for a single variant value.
MAX_RECORD_BYTES = 128 << 20

_BLOCK_KEY = ["file", "split", "block_no"]
_SCAN_STAT_FIELDS = (
    "rise",
    "lowest",
    "first_comma",
    "last_comma",
    "comma_depth",
    "stray_quotes",
)
_SCAN_STATS_TYPE = pa.struct(dict.fromkeys(_SCAN_STAT_FIELDS, pa.int64()))
_COUNTS = dict.fromkeys(("size", "split", "block_no", "quotes", "opening"), pa.int64())
_BLOCK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "text": pa.binary(),
        "readings": pa.list_(_SCAN_STATS_TYPE),
        **_COUNTS,
    }
)
_DEPTH_SENTINEL = 2**60
_DEPTH_DELTA = np.zeros(256, np.int64)
_DEPTH_DELTA[list(b"[{")], _DEPTH_DELTA[list(b"]}")] = 1, -1
_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b'[{]},"'))
_MAY_FOLLOW_STRING = np.isin(np.arange(256), list(b":,]} \t\r\n"))


class JsonArrayChunks(NamedTuple):
    """Chunks of candidate array files (`parts`), and the `file` and `reason` of each rejected file (`set_aside`).

    Each chunk's `text` is an array about one block long, or one element if that is longer. `part` increases from 0
    within each `file`. A file is a well-formed array if and only if all of its chunks are and, when it has several,
    none is empty.
    """

    parts: DataFrame
    set_aside: DataFrame


def split_json_arrays(
    spark: SparkSession,
    path: str,
    block_bytes: int = BLOCK_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> JsonArrayChunks:
    """Split all files under `path` into chunks. Only elements that cross a block boundary are shuffled.

    Files with an element of roughly `max_record_bytes` or more are rejected, which bounds the size of any row.
    """
    ship_library(spark)
    # Spark can split the scan at any closing brace. It skips oversized fragments, which show up as unread bytes.
    reader = spark.read.option(
        "mapreduce.input.linerecordreader.line.maxlength", max_record_bytes
    )
    scan = reader.text(path, lineSep="}", recursiveFileLookup=True)
    metadata_columns = (
        "_metadata.file_path AS file",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS split",
    )
    fragments = scan.selectExpr(*metadata_columns, "binary(value) AS text")
    scanned_blocks = fragments.mapInArrow(
        lambda batches: _build_blocks(batches, block_bytes),
        from_arrow_schema(_BLOCK_SCHEMA),
    )
    blocks = checkpointed(scanned_blocks)
    split_plan = computed_for_lookup(
        _validate_blocks(_with_split_points(blocks), max_record_bytes)
    )

    file_status_df = split_plan.where("is_first").select("file", "is_first", "reason")
    reason_sql = "IF(is_first, reason, 'empty, or without any record of a readable length') AS reason"
    rejected_df = (
        get_input_files(scan)
        .join(file_status_df, "file", "left")
        .selectExpr("file", reason_sql)
        .dropna()
    )
    return JsonArrayChunks(
        _assemble_chunks(
            lookup(blocks, split_plan, _BLOCK_KEY, "inner").where("reason IS NULL")
        ),
        rejected_df,
    )


def _with_split_points(blocks: DataFrame) -> DataFrame:
    """Add each block's resolved scan stats (`reading`), initial `depth`, split flag (`is_cut`) and last `part`."""
    running_window = Window.partitionBy("file").orderBy("split", "block_no")
    file_window = Window.partitionBy("file")
    scan_stats = col("readings")[
        ((F.sum("quotes").over(running_window) - col("quotes")) % 2).cast("int")
    ]
    position_columns = {
        "depth": F.sum("reading.rise").over(running_window) - col("reading.rise"),
        "is_first": row_number().over(running_window) == 1,
        "is_last": lead("split").over(running_window).isNull(),
        "unread": col("size") - F.sum("bytes").over(file_window),
    }
    return (
        blocks.withColumn("bytes", length("text"))
        .drop("text")
        .withColumn("reading", scan_stats)
        .withColumns(position_columns)
        .withColumn(
            "is_cut",
            expr("depth + reading.comma_depth = 1 AND NOT (is_first AND is_last)"),
        )
        .withColumn("part", 2 * count_if("is_cut").over(running_window))
    )


def _validate_blocks(blocks: DataFrame, max_record_bytes: int) -> DataFrame:
    """Return each block's split offsets, with a rejection `reason` if the scan stats show its file is invalid."""
    window_sql = "OVER (PARTITION BY file ORDER BY split, block_no)"
    bytes_since_split_sql = (
        f"reached - coalesce(max(IF(is_cut, reached, NULL)) {window_sql}, 0)"
    )
    error_conditions = {
        "not an array": f"is_first AND opening != {ord('[')}",
        "a record is too long": f"greatest(unread, {bytes_since_split_sql}) >= {max_record_bytes}",
        "unbalanced quotes": f"reading.stray_quotes > 0 OR is_last AND sum(quotes) {window_sql} % 2 = 1",
        "unbalanced brackets": "is_last AND depth + reading.rise != 0",
        # The scan drops the byte order mark, as well as a closing brace at the end of the file.
        "text after the array": "depth + reading.lowest < 1 OR NOT is_first AND depth < 1 OR unread IN (1, 4)",
    }
    flags = {
        f"fault_{index}": condition
        for index, condition in enumerate(error_conditions.values())
    }
    when_clauses = " ".join(
        f"WHEN bool_or({flag}) OVER (PARTITION BY file) THEN '{reason}'"
        for flag, reason in zip(flags, error_conditions)
    )
    flagged_df = blocks.selectExpr("*", f"sum(bytes) {window_sql} AS reached").select(
        "*", *named_columns(**flags)
    )
    split_offsets = named_columns(
        first_cut="IF(is_cut, int(reading.first_comma), NULL)",
        last_cut="int(reading.last_comma)",
    )
    return flagged_df.select(
        *_BLOCK_KEY,
        "is_first",
        "is_last",
        "part",
        *split_offsets,
        *named_columns(reason=f"CASE {when_clauses} END"),
    )


def _assemble_chunks(blocks: DataFrame) -> DataFrame:
    """Build a chunk between each block's first and last split points, and merge the remainders with adjacent blocks."""
    middle_chunk_sql = "binary('[') || substr(text, first_cut + 2, last_cut - first_cut - 1) || binary(']')"
    segments_sql = f"""stack(4,
        part, IF(first_cut IS NULL, text, NULL), is_first AND is_last,
        part - 2, substr(text, 1, first_cut) || binary(']'), false,
        part - 1, IF(first_cut < last_cut, {middle_chunk_sql}, NULL), true,
        part, IF(first_cut IS NULL, NULL, binary('[') || substr(text, last_cut + 2)), false
    ) AS (part, text, is_whole)"""
    segments_df = (
        blocks.selectExpr(*_BLOCK_KEY, segments_sql)
        .where("text IS NOT NULL")
        .withColumn("text", expr("string(text)"))
    )
    concat_sql = (
        "concat_ws('', array_sort(collect_list(struct(split, block_no, text))).text)"
    )
    cross_block_df = (
        segments_df.where("NOT is_whole")
        .groupBy("file", "part")
        .agg(*named_columns(text=concat_sql))
    )
    return (
        segments_df.where("is_whole")
        .select("file", "part", "text")
        .union(cross_block_df)
    )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    previous_metadata, block_no = None, 0
    for batch in batches:
        rows = []
        for start, stop in _iter_block_ranges(batch, block_bytes):
            metadata = (
                batch.select(["file", "size", "split"]).slice(start, 1).to_pylist()[0]
            )
            previous_metadata, block_no = metadata, (
                block_no + 1 if metadata == previous_metadata else 0
            )
            fragments = pa.ListArray.from_arrays(
                [start, stop], batch["text"].cast(pa.binary())
            )
            text = (
                b"}" * bool(metadata["split"] or block_no)
                + pc.binary_join(fragments, b"}")[0].as_py()
            )
            rows.append(
                {
                    **metadata,
                    "block_no": block_no,
                    "text": text,
                    **_summarise_block(text),
                }
            )
        yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)


def _iter_block_ranges(
    batch: pa.RecordBatch, block_bytes: int
) -> Iterator[tuple[int, int]]:
    """Return (start, stop) ranges of consecutive fragments from the same split, each about `block_bytes` long."""
    block_indices = (
        np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1) // block_bytes
    )
    is_new_file = pc.not_equal(batch["file"][1:], batch["file"][:-1]).to_numpy(
        zero_copy_only=False
    )
    boundaries = 1 + np.flatnonzero(
        is_new_file
        | (np.diff(batch["split"].to_numpy()) != 0)
        | (np.diff(block_indices) != 0)
    )
    return zip([0, *boundaries], [*boundaries, len(batch)])


def _summarise_block(text: bytes) -> dict:
    """Return a block's quote count, first non-whitespace byte, and scan stats for starting outside and inside a string.

    The stats are the net depth change, the minimum depth before the last structural token, the depth and first and last
    offsets of the shallowest commas, and the number of closing quotes followed by a byte that cannot follow a string.
    """
    data = np.frombuffer(
        text.replace(b"\\\\", b"__").replace(b'\\"', b"__") + b" ", np.uint8
    )
    offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[data])
    tokens = data[offsets]
    is_quote, scan_stats = tokens == ord('"'), []
    parity = np.cumsum(is_quote) % 2
    has_invalid_next_byte = is_quote & ~_MAY_FOLLOW_STRING[data[offsets + 1]]
    for begins_in_string in (0, 1):
        outside_string = parity == begins_in_string
        depths = np.cumsum(_DEPTH_DELTA[tokens] * outside_string)
        comma_indices = np.flatnonzero(outside_string & (tokens == ord(",")))
        comma_depth = depths[comma_indices].min(initial=_DEPTH_SENTINEL)
        split_offsets = offsets[
            comma_indices[depths[comma_indices] == comma_depth]
        ].tolist() or [0]
        min_depth = depths[:-1].min(initial=_DEPTH_SENTINEL)
        stray_quotes = (has_invalid_next_byte & outside_string).sum()
        stat_values = (
            depths[-1:].sum(),
            min_depth,
            split_offsets[0],
            split_offsets[-1],
            comma_depth,
            stray_quotes,
        )
        scan_stats.append(dict(zip(_SCAN_STAT_FIELDS, map(int, stat_values))))
    return {
        "quotes": int(is_quote.sum()),
        "opening": ord(text.lstrip()[:1] or b" "),
        "readings": scan_stats,
    }
