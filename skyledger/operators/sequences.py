"""Ordered window calculations for keys that are too large for a single task.

A window partitioned by key sorts all of the key's rows in one task. These operators split each key into blocks, such
as days, process the blocks in parallel, and propagate only per-block summaries across the key. A block expression must
be non-decreasing in the sort order.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    shiftright,
    struct,
    when,
)

from skyledger.functions.base import named_columns
from skyledger.operators.columns import union_by_name


def id_blocks(id_col: str) -> list[Column]:
    """Return nested blocks for a unique 64-bit ID, each with at most 65,536 children regardless of gaps in the IDs."""
    return [shiftright(id_col, bits) for bits in (16, 32, 48)]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    own_row: bool = True,
) -> DataFrame:
    """Add running sums and maxima per key, including the current row if `own_row` is true.

    `blocks` lists one or more nested levels, finest first.
    """
    sums, maxima = sums or {}, maxima or {}
    block_exprs = {f"_block_{level}": block for level, block in enumerate(blocks)}
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    blocked_df = df.withColumns({**block_exprs, **sums, **maxima})
    return _accumulate(
        blocked_df, keys, order, list(block_exprs), agg_funcs, own_row
    ).drop(*block_exprs)


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_cols: list[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
    own_row: bool,
) -> DataFrame:
    """Compute running aggregates recursively, seeding each block with a row that aggregates all preceding blocks."""
    rows_df = df.withColumn("_real", lit(True))
    if block_cols:
        totals_df = df.groupBy(*keys, *block_cols).agg(
            *(func(name).alias(name) for name, func in agg_funcs.items())
        )
        seed_df = _accumulate(
            totals_df, keys, block_cols[:1], block_cols[1:], agg_funcs, own_row=False
        )
        rows_df = union_by_name([rows_df, seed_df.withColumn("_real", lit(False))])
    block_window = Window.partitionBy(*keys, *block_cols[:1]).orderBy("_real", *order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, 0 if own_row else -1
    )
    running_df = rows_df.withColumns(
        {name: func(name).over(running_window) for name, func in agg_funcs.items()}
    )
    return running_df.filter("_real").drop("_real")


def with_adjacent_rows(
    df: DataFrame, keys: Sequence[str], order: str, block: Column, fields: Sequence[str]
) -> DataFrame:
    """Add `previous` and `next` structs with the `fields` of the adjacent rows, or null at the boundaries of a key.

    Only the first and last row of each block go through the window over the entire key.
    """
    row_struct = struct(*fields)
    block_window = Window.partitionBy(*keys, block).orderBy(order)
    adjacent_df = df.withColumns(
        {
            "previous": lag(row_struct).over(block_window),
            "next": lead(row_struct).over(block_window),
        }
    )
    key_window = Window.partitionBy(*keys).orderBy(order)
    boundary_df = adjacent_df.filter("previous IS NULL OR next IS NULL").withColumns(
        {
            "previous": coalesce("previous", lag(row_struct).over(key_window)),
            "next": coalesce("next", lead(row_struct).over(key_window)),
        }
    )
    return adjacent_df.filter("previous IS NOT NULL AND next IS NOT NULL").unionByName(
        boundary_df
    )


def with_run_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    state: Column,
    is_same_run: Callable[[Column, Column], Column],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, numbering each key's runs of consecutive rows from 1 (gaps and islands).

    A row belongs to the previous row's run when `is_same_run(previous_state, current_state)` is true.
    """

    def flag_run_start(previous_state: Column, state_col: str) -> Column:
        return when(is_same_run(previous_state, col(state_col)), 0).otherwise(1)

    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    start_flag = when(
        row_number().over(block_window) > 1,
        flag_run_start(lag("_state").over(block_window), "_state"),
    )
    block_runs_df = (
        df.withColumns({"_block": block, "_state": state})
        .withColumn("_breaks", start_flag.otherwise(0))
        .withColumn(
            "_breaks",
            F.sum("_breaks").over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("_block")
    offsets_df = (
        block_runs_df.groupBy(*keys, "_block")
        .agg(
            *named_columns(
                _first=min_by("_state", order),
                _last=max_by("_state", order),
                _inner="max(_breaks)",
            )
        )
        .withColumn(
            "_starts",
            flag_run_start(lag("_last").over(key_window), "_first") + col("_inner"),
        )
        .select(
            *keys,
            "_block",
            (F.sum("_starts").over(key_window) - col("_inner")).alias("_first_run"),
        )
    )
    numbered_df = block_runs_df.join(offsets_df, [*keys, "_block"], "left").withColumn(
        output_col, expr("_first_run + _breaks")
    )
    return numbered_df.select(*df.columns, output_col)
