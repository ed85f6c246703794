"""Proximity searches implemented as equi-joins on grid cells."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from skyledger.functions.base import named_columns
from skyledger.functions.geo import EARTH_RADIUS_NM, distance_nm, unit_vector
from skyledger.operators.columns import with_columns_no_pushdown
from skyledger.operators.lookup import computed_for_lookup, lookup
from skyledger.runtime.scratch import checkpointed

# At this ratio of cell size to search radius, a point is replicated to 1.25 cells per axis on average.
_CELL_TO_RADIUS_RATIO = 8
# Cells with more points than this are salted to spread them across several tasks.
_POINTS_PER_SALT = 1024
# Cell sizes in degrees for the nearest-place search. Each size evenly divides the previous one.
_SEARCH_CELL_SIZES = (32.0, 4.0, 0.5)


def close_pairs(
    points: DataFrame,
    reach: Mapping[str, float],
    others: DataFrame | None = None,
    gather_by: str | None = None,
) -> DataFrame:
    """Join each point to every row of `others` within `reach` on all given axes, adding the match as the struct `other`.

    `others` defaults to `points` (a self-join). Its rows are replicated to every cell their bounding box overlaps, so
    each point only searches its own cell. Skewed cells are salted, and their points are replicated to every salt.

    With `gather_by`, matches are returned in an array column `others`, one array per salt, so they can be aggregated
    without producing a row per pair. Matches with the same `gather_by` value are in the same array.
    """

    def build_cell_sql(axis: str, offset: float = 0) -> str:
        return f"floor(({axis} + {float(offset)}D) / {float(reach[axis] * _CELL_TO_RADIUS_RATIO)}D)"

    replicated_df = (points if others is None else others).selectExpr(
        "struct(*) AS other", *reach
    )
    for axis, radius in reach.items():
        replicated_df = replicated_df.withColumn(
            axis,
            expr(
                f"explode(sequence({build_cell_sql(axis, -radius)}, {build_cell_sql(axis, radius)}))"
            ),
        )
    replicated_df = replicated_df.select("other", xxhash64(*reach).alias("_cell"))
    join_keys = ["_cell", "_share"]
    skewed_df = replicated_df.groupBy("_cell").agg(
        *named_columns(_shares=f"int(count(*) DIV {_POINTS_PER_SALT}) + 1")
    )
    skewed_df = computed_for_lookup(skewed_df.filter("_shares > 1"))
    num_salts = coalesce("_shares", lit(1))
    salt = pmod(F.hash(f"other.{gather_by}" if gather_by else "other"), num_salts)
    salted_df = lookup(replicated_df, skewed_df, ["_cell"]).select(
        "other", "_cell", salt.alias("_share")
    )
    # Map-side collect_list would not reduce the data, so aggregate after the shuffle, where partitions are small enough to sort.
    candidates_df = (
        salted_df.repartition(*join_keys)
        .groupBy(*join_keys)
        .agg(*named_columns(_held="collect_list(other)"))
    )
    point_cells_df = lookup(
        points.withColumn(
            "_cell", xxhash64(*(expr(build_cell_sql(axis)) for axis in reach))
        ),
        skewed_df,
        ["_cell"],
    )
    probe_df = point_cells_df.withColumn(
        "_share", explode(sequence(lit(0), num_salts - 1))
    ).drop("_shares")
    in_range_sql = " AND ".join(
        f"abs({axis} - other.{axis}) <= {float(radius)}D"
        for axis, radius in reach.items()
    )
    # A sort-merge join emits an array for one point at a time. Broadcasting the points would copy it for all of them at once.
    matched_df = probe_df.join(candidates_df.hint("merge"), join_keys)
    matched_df = with_columns_no_pushdown(
        matched_df, others=expr(f"filter(_held, other -> {in_range_sql})")
    ).drop(*join_keys, "_held")
    if gather_by:
        return matched_df.filter("size(others) > 0")
    return matched_df.selectExpr("* EXCEPT (others)", "explode(others) AS other")


def with_nearest_place(points: DataFrame, places: DataFrame) -> DataFrame:
    """Add a `nearest` struct with the `code`, `lat` and `lon` of the closest place at any distance, breaking ties by code.

    Both inputs must have `lat` and `lon`. Each point is compared only with the few candidates for its grid cell.
    """
    finest_size = _SEARCH_CELL_SIZES[-1]
    cell_keys = {
        "row": floor(col("lat") / finest_size),
        "col": floor(col("lon") / finest_size),
    }
    occupied_cells_df = points.select(*named_columns(**cell_keys)).distinct()
    vector_cols = named_columns(**unit_vector())
    place_structs_df = places.select(
        struct("code", "lat", "lon", *vector_cols).alias("place")
    )
    candidates_df = _find_candidate_places(
        checkpointed(occupied_cells_df), place_structs_df
    )
    cell_candidates_df = candidates_df.groupBy("row", "col").agg(
        *named_columns(_places="collect_list(place)")
    )
    # Chord length gives the same ranking as great-circle distance without trigonometry. It is rounded to
    # micrometres so that floating-point noise does not break ties between equidistant places.
    squared_distance_sql = " + ".join(
        f"(p.{axis} - _own.{axis}) * (p.{axis} - _own.{axis})" for axis in "xyz"
    )
    chord_sql = f"rint(sqrt({squared_distance_sql}) * 1e12)"
    nearest_place = expr(
        f"array_min(transform(_places, p -> struct({chord_sql} AS chord, p AS place))).place"
    )
    joined_df = lookup(
        points, computed_for_lookup(cell_candidates_df), cell_keys
    ).withColumn("_own", struct(*vector_cols))
    return joined_df.withColumn("nearest", nearest_place).drop("_places", "_own")


def _find_candidate_places(occupied_cells: DataFrame, places: DataFrame) -> DataFrame:
    """Return, for each occupied cell, every `place` that could be the nearest to some point in that cell.

    By the triangle inequality, such a place is at most one cell diagonal further from the cell's centre than the
    place nearest to the centre is. Every place starts as a candidate in each of the globe's 72 coarsest cells, and
    each finer level prunes the candidates of its parent cell.
    """
    coarsest_size = _SEARCH_CELL_SIZES[0]
    finest_size = _SEARCH_CELL_SIZES[-1]
    candidates_df = places
    for axis, max_degrees in (("row", 90), ("col", 180)):
        cell_range_sql = f"sequence({int(-max_degrees // coarsest_size)}, {int(max_degrees // coarsest_size)})"
        candidates_df = candidates_df.withColumn(
            axis, expr(f"explode({cell_range_sql})")
        )
    for parent_size, size in zip(
        (coarsest_size, *_SEARCH_CELL_SIZES), _SEARCH_CELL_SIZES
    ):
        cells_df = occupied_cells.selectExpr(
            *(
                f"floor({axis} / {size / finest_size}D) AS {axis}"
                for axis in ("row", "col")
            )
        )
        parent_keys = {
            axis: floor(col(axis) / (parent_size / size)) for axis in ("row", "col")
        }
        centre_distance_nm = distance_nm(
            (col("row") + 0.5) * size,
            (col("col") + 0.5) * size,
            "place.lat",
            "place.lon",
        )
        diagonal_nm = math.radians(size) * math.sqrt(2) * EARTH_RADIUS_NM
        candidates_df = (
            lookup(cells_df.distinct(), candidates_df, parent_keys, "inner")
            .withColumn("nm", centre_distance_nm)
            .withColumn(
                "limit_nm",
                F.min("nm").over(Window.partitionBy("row", "col")) + diagonal_nm,
            )
            .filter("nm <= limit_nm")
            .select("row", "col", "place")
        )
    return candidates_df
