"""Route corridor detection and track anomaly scoring.

A path is summarized by its bow: the cross-track offset to the right of the great circle at the route's midpoint,
modeling the path as an arc that meets the great circle at both airports. A corridor is a peak in the density of a
route's bow values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from skyledger.functions.base import named_columns
from skyledger.functions.geo import EARTH_RADIUS_NM, bearing, distance_nm
from skyledger.functions.times import seconds_between
from skyledger.operators.lookup import lookup
from skyledger.plans.airports import with_route_coordinates
from skyledger.plans.tracks.fixes import with_track_columns
from skyledger.plans.tracks.paths import get_track_identities
from skyledger.runtime.scratch import checkpointed

ROUTE = ("origin", "dest")

# Bin width of the bow histogram as a fraction of route length, and the smoothing radius in bins.
BIN_SHARE = 0.005
SMOOTHING_BINS = 4
# Minimum track count and share of the route's tracks for a peak to be a corridor. The highest peak always qualifies.
MIN_CORRIDOR_TRACKS = 3
MIN_CORRIDOR_SHARE = 0.05

# Feature name -> (column, minimum spread). The minimum keeps small deviations on low-variance routes from scoring high.
ANOMALY_FEATURES = {
    "path": ("off_corridor_nm", 5),
    "height": ("top_alt", 1500),
    "duration": ("minutes", 12),
}
ANOMALY_SCORE_THRESHOLD = 4
MIN_ROUTE_TRACKS = 5
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_track_features(fixes: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each track's route, `route_nm`, `bow_nm`, `top_alt` and `minutes`.

    `bow_nm` is a median, so it is robust to position outliers.
    """
    tracks = with_route_coordinates(get_track_identities(fixes), airports)
    origin_cols = ("origin_lat", "origin_lon")
    fixes_with_geometry = with_track_columns(fixes.drop(*ROUTE), tracks).withColumns(
        {
            "arc": distance_nm(*origin_cols, "lat", "lon") / EARTH_RADIUS_NM,
            "turn": bearing(*origin_cols, "lat", "lon")
            - bearing(*origin_cols, "dest_lat", "dest_lon"),
            "minutes": seconds_between("first_ts", "last_ts").cast("double") / 60,
        }
    )
    projected_fixes = fixes_with_geometry.selectExpr(
        "*",
        f"asin(sin(arc) * sin(turn)) * {EARTH_RADIUS_NM} AS across_nm",
        f"try_divide(atan2(sin(arc) * cos(turn), cos(arc)) * {EARTH_RADIUS_NM}, route_nm) AS progress",
    )
    bow_expr = (
        "IF(progress BETWEEN 0.1 AND 0.9, across_nm / sin(pi() * progress), NULL)"
    )
    return projected_fixes.groupBy("track_id", *ROUTE, "route_nm", "minutes").agg(
        *named_columns(bow_nm=f"percentile_approx({bow_expr}, 0.5)", top_alt="max(alt)")
    )


def with_corridors(track_features: DataFrame) -> DataFrame:
    """Add the nearest `corridor` (1 is the route's busiest), its `corridor_bow_nm` and `off_corridor_nm`.

    `basis` records how the corridor was assigned: `measured` from the track's bow, `assumed` to be the route's main
    corridor if the track has no en-route fixes, or `unknown route`, in which case the corridor is null.
    """
    max_bin = round(1 / BIN_SHARE)
    bin_expr = f"greatest(-{max_bin}, least(round(bow_nm / route_nm / {BIN_SHARE}), {max_bin}))"
    track_features = checkpointed(track_features)
    histogram = (
        track_features.filter("bow_nm IS NOT NULL")
        .groupBy(*ROUTE, expr(f"int({bin_expr}) AS bin"))
        .agg(*named_columns(tracks="count(*)", bows="sum(bow_nm)"))
    )
    nearest_corridor_expr = "array_min(transform(corridors, (c, i) -> struct(abs(bow_nm - c.bow) AS off, i + 1 AS corridor, c.bow)))"
    assigned_tracks = lookup(
        track_features, _detect_corridors(histogram), ROUTE
    ).withColumn("own", expr(f"IF(bow_nm IS NULL, NULL, {nearest_corridor_expr})"))
    has_route = "origin IS NOT NULL AND dest IS NOT NULL"
    return assigned_tracks.selectExpr(
        *track_features.columns,
        f"IF({has_route}, coalesce(own.corridor, 1), NULL) AS corridor",
        "coalesce(own.bow, corridors[0].bow) AS corridor_bow_nm",
        "own.off AS off_corridor_nm",
        f"CASE WHEN own IS NOT NULL THEN 'measured' WHEN {has_route} THEN 'assumed' ELSE 'unknown route' END AS basis",
    )


def _detect_corridors(histogram: DataFrame) -> DataFrame:
    """Find each route's density peaks, busiest first. The bins per route are bounded regardless of track count."""
    smoothed_histogram = (
        histogram.withColumn(
            "shift", expr(f"explode(sequence(-{SMOOTHING_BINS}, {SMOOTHING_BINS}))")
        )
        .withColumn("weight", expr(f"{SMOOTHING_BINS + 1} - abs(shift)"))
        .groupBy(*ROUTE, expr("bin + shift AS bin"))
        .agg(
            *named_columns(
                density="sum(weight * tracks)",
                support="sum(tracks)",
                bows="sum(weight * bows)",
            )
        )
        .withColumn("bow", expr("bows / density"))
    )
    route_window = Window.partitionBy(*ROUTE)
    density_key = struct("density", "bin")
    flagged_bins = smoothed_histogram.withColumns(
        {
            "peak": density_key
            == F.max(density_key).over(
                route_window.orderBy("bin").rangeBetween(
                    -SMOOTHING_BINS, SMOOTHING_BINS
                )
            ),
            "highest": density_key == F.max(density_key).over(route_window),
            "route_tracks": F.sum("support").over(route_window)
            / (2 * SMOOTHING_BINS + 1),
        }
    )
    is_significant_peak = f"peak AND support >= greatest({MIN_CORRIDOR_TRACKS}, route_tracks * {MIN_CORRIDOR_SHARE})"
    corridors_expr = "sort_array(collect_list(struct(support, bin, bow)), false)"
    return (
        flagged_bins.filter(f"highest OR ({is_significant_peak})")
        .groupBy(*ROUTE)
        .agg(*named_columns(corridors=corridors_expr))
    )


def score_tracks(tracks: DataFrame) -> DataFrame:
    """Score corridor-assigned tracks by each feature's robust z-score relative to the route median.

    `score` is the Euclidean norm of the three z-scores, and `reason` names the feature that deviates most. Tracks on
    routes with fewer than `MIN_ROUTE_TRACKS` tracks are never flagged `unusual`, as the sample is too small.
    """
    quartile_exprs = {
        feature: f"percentile_approx({col_name}, array(0.25, 0.5, 0.75))"
        for feature, (col_name, _) in ANOMALY_FEATURES.items()
    }
    route_stats = (
        tracks.dropna(subset=list(ROUTE))
        .groupBy(*ROUTE)
        .agg(*named_columns(route_tracks="count(*)", **quartile_exprs))
    )
    z_scores = {
        f"{feature}_z": _robust_z_score(col_name, feature, min_spread)
        for feature, (col_name, min_spread) in ANOMALY_FEATURES.items()
    }
    feature_cols = (col_name for col_name, _ in ANOMALY_FEATURES.values())
    sum_of_squares = " + ".join(f"coalesce(pow({name}, 2), 0)" for name in z_scores)
    abs_z_structs = ", ".join(
        f"struct(abs({feature}_z) AS z, '{feature}' AS trait)"
        for feature in ANOMALY_FEATURES
    )
    return (
        lookup(tracks, route_stats, ROUTE)
        .withColumns(z_scores)
        .withColumn(
            "score", expr(f"IF(route_tracks IS NULL, NULL, sqrt({sum_of_squares}))")
        )
        .withColumn(
            "unusual",
            expr(
                f"(score > {ANOMALY_SCORE_THRESHOLD} AND route_tracks >= {MIN_ROUTE_TRACKS}) IS TRUE"
            ),
        )
        .withColumn(
            "reason", expr(f"IF(unusual, greatest({abs_z_structs}).trait, NULL)")
        )
        .select(
            "track_id",
            *ROUTE,
            "route_tracks",
            *feature_cols,
            *z_scores,
            "score",
            "unusual",
            "reason",
        )
    )


def _robust_z_score(value_col: str, quartiles_col: str, min_spread: float) -> Column:
    spread = f"greatest(({quartiles_col}[2] - {quartiles_col}[0]) / {_NORMAL_IQR}D, {min_spread})"
    return expr(f"({value_col} - {quartiles_col}[1]) / {spread}")
