"""Deduplicate rows by key using an explicit ordering, so that results never depend on partitioning.

Null keys compare equal. Every operator reduces map-side first: however many duplicates a key has, it shuffles one row
per task (up to `limit` rows for `top_n_per_key`). Sorting uses a prefix of the first key column, so listing the
highest-cardinality key first is fastest.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, max_by, min_by, row_number, struct

from skyledger.functions.base import named_columns, quoted
from skyledger.operators.columns import other_columns, require_columns


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column | str
) -> DataFrame:
    """Return the entire first row for each key, with optional aggregates over all of the key's rows."""
    return _keep_one(df, keys, order, min_by, totals)


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column | str
) -> DataFrame:
    """Return the entire last row for each key, with optional aggregates over all of the key's rows."""
    return _keep_one(df, keys, order, max_by, totals)


def _keep_one(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
    totals: dict[str, Column | str],
) -> DataFrame:
    require_columns(df, keys, "the table to deduplicate")
    sort_key = order[0] if len(order) == 1 else struct(*order)
    row_struct = struct(*map(quoted, other_columns(df, *keys, *totals)))
    deduplicated = df.groupBy(*map(quoted, keys)).agg(
        *named_columns(_row=agg_func(row_struct, sort_key), **totals)
    )
    top_level_cols = {*keys, *totals}
    output_cols = dict.fromkeys([*df.columns, *totals])
    return deduplicated.selectExpr(
        *(
            quoted(name) if name in top_level_cols else f"_row.{quoted(name)}"
            for name in output_cols
        )
    )


def first_non_null(col_name: str, order: str) -> Column:
    """Return an aggregate expression for the first non-null value of a column, ordered by `order`."""
    quoted_name = quoted(col_name)
    return expr(
        f"min_by({quoted_name}, CASE WHEN {quoted_name} IS NOT NULL THEN {quoted(order)} END) AS {quoted_name}"
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows for each key, with their 1-based row number in `rank_col`.

    Spark applies limits up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000) before the shuffle. Increase
    that setting when using a higher limit.
    """
    if limit < 1:
        raise ValueError(f"The limit must be at least 1, not {limit}")
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= limit)
