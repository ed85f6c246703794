"""Count the points in a range, or the ranges covering a point, without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from skyledger.functions.base import named_columns
from skyledger.operators.columns import union_by_name
from skyledger.operators.dedupe import top_n_per_key


def count_in_range(
    ranges: DataFrame, points: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """For each distinct (`start`, `threshold`) of a key, count the key's points (`x`, `y`).

    `in_range` counts the points with integer `x` in [`start`, `start + width`), and `reaching` counts the subset whose
    `y` is at least the threshold. A null `y` or threshold never counts towards `reaching`.

    As in a segment tree, each range is decomposed into a few aligned blocks with power-of-two sizes, and each point
    belongs to one block of each size. Within a block, a single sort by `y` answers every threshold query. The cost is
    about log2(width) rows per range and per point, regardless of how many points a range contains.
    """
    point_blocks = _assign_points_to_blocks(
        points.groupBy(*keys, "x", "y").agg(*named_columns(points="count(*)")), width
    )
    query_blocks = _split_ranges_into_blocks(
        ranges.selectExpr(*keys, "start", "threshold AS y").distinct(), width
    )
    descending_window = Window.partitionBy(*keys, "level", "block").orderBy(desc("y"))
    block_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        union_by_name([query_blocks, point_blocks])
        .withColumns(
            {
                "inside": F.sum("points").over(block_window),
                "above": F.sum("points").over(descending_window),
            }
        )
        .filter("start IS NOT NULL")
        .groupBy(*keys, "start", col("y").alias("threshold"))
        .agg(
            *named_columns(
                in_range="coalesce(sum(inside), 0)",
                reaching="coalesce(sum(IF(y IS NULL, 0, above)), 0)",
            )
        )
    )


def first_in_box(
    boxes: DataFrame, points: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """For each distinct (`start`, `limit`) box of a key, find the lowest-id points (`x`, `y`, `id`, `owner`) inside it.

    A box contains the points with integer `x` in [`start`, `start + width`) and `y` at most the limit. `lowest` lists
    the id and owner of the lowest-id point, followed by those of the lowest-id point with a different owner. Empty boxes
    produce no row. See `count_in_range` for the algorithm and its cost.
    """
    location_cols = [*keys, "x", "y"]
    min_id_per_owner = points.groupBy(*location_cols, "owner").agg(
        *named_columns(id="min(id)")
    )
    top_points = top_n_per_key(
        min_id_per_owner, location_cols, ["id"], 2, "rank"
    ).select(*location_cols, *named_columns(point="struct(id, owner)"))
    query_blocks = _split_ranges_into_blocks(
        boxes.selectExpr(*keys, "start", "limit AS y").distinct(), width
    )
    # Points have a null start, so they sort before a box whose limit equals their y. This makes the limit inclusive.
    block_window = Window.partitionBy(*keys, "level", "block").orderBy("y", "start")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    # When a point and the running minimum have different owners, the larger is a candidate. The smallest is the runner-up.
    runner_up_candidate = expr(
        "IF(point.owner != first.owner, greatest(point, first), NULL)"
    )
    lowest_expr = "slice(filter(ranked, (point, place) -> place = 0 OR point.owner != ranked[0].owner), 1, 2) AS lowest"
    return (
        union_by_name([query_blocks, _assign_points_to_blocks(top_points, width)])
        .withColumn("first", F.min("point").over(preceding_window))
        .withColumn("second", F.min(runner_up_candidate).over(preceding_window))
        .filter("start IS NOT NULL AND first IS NOT NULL")
        .groupBy(*keys, "start", col("y").alias("limit"))
        .agg(
            *named_columns(
                ranked="sort_array(array_compact(flatten(collect_list(array(first, second)))))"
            )
        )
        .selectExpr("* EXCEPT (ranked)", lowest_expr)
    )


def count_covering(
    points: DataFrame, changes: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """For each distinct point (`x`, `y`) of a key, count the key's ranges that contain it, as `covering`.

    A range spans the integers in [`start`, `stop`) and is at most `width` long. It opens at the `y` of a row with a
    `change` of 1 and closes at the `y` of a row with -1. See `count_in_range` for the algorithm and its cost.
    """
    net_changes = changes.groupBy(*keys, "start", "stop", "y").agg(
        *named_columns(change="sum(change)")
    )
    change_blocks = (
        _split_ranges_into_blocks(net_changes, width, "stop")
        .groupBy(*keys, "level", "block", "y")
        .agg(*named_columns(change="sum(change)"))
    )
    query_blocks = _assign_points_to_blocks(
        points.select(*keys, "x", "y").distinct().withColumn("asked", col("x")), width
    )
    return (
        union_by_name([query_blocks, change_blocks])
        .withColumn(
            "open",
            F.sum("change").over(
                Window.partitionBy(*keys, "level", "block").orderBy("y")
            ),
        )
        .filter("asked IS NOT NULL")
        .groupBy(*keys, col("asked").alias("x"), "y")
        .agg(*named_columns(covering="coalesce(sum(open), 0)"))
    )


def _with_levels(df: DataFrame, width: int) -> DataFrame:
    return df.withColumn(
        "level", expr(f"explode(sequence(0, {width.bit_length() - 1}))")
    )


def _assign_points_to_blocks(points: DataFrame, width: int) -> DataFrame:
    """Assign each point to the `block` that contains it at every `level`."""
    return (
        _with_levels(points, width)
        .withColumn("block", expr("shiftright(x, level)"))
        .drop("x")
    )


def _split_ranges_into_blocks(
    ranges: DataFrame, width: int, stop: str | None = None
) -> DataFrame:
    """Decompose each range into aligned blocks. A range is `width` long unless the `stop` column gives an earlier end.

    At each level, the range fully contains the blocks in [`low`, `high`). Only an unpaired block at either end is
    emitted; the others combine with their siblings into blocks of the next level.
    """
    stop = stop or f"start + {width}"
    return (
        _with_levels(ranges, width)
        .selectExpr(
            "*",
            "shiftright(start - 1, level) + 1 AS low",
            f"shiftright({stop}, level) AS high",
        )
        .filter("low < high")
        .withColumn(
            "block",
            expr(
                "explode(array(IF(low & 1 = 1, low, NULL), IF(high & 1 = 1, high - 1, NULL)))"
            ),
        )
        .filter("block IS NOT NULL")
        .drop("low", "high")
    )
