"""Cluster weather observations into regimes with k-means."""

from collections.abc import Sequence
from itertools import combinations
from math import dist
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, greatest, least, lit

from skyledger.functions.base import named_columns
from skyledger.plans.models.learning import repartition_deterministically
from skyledger.runtime.scratch import checkpointed_with

MEASUREMENT_COLUMNS = ("temp_f", "dew_f", "wind_kt", "visibility_mi")
SEED = 1
# The initial fit clips features at this many standard deviations, so that sensor spikes do not attract the centroids.
MAX_Z_SCORE = 4.0
# A centroid is relocated to the farthest point only if that reduces the sum of squared distances by this fraction.
MIN_RELOCATION_GAIN = 0.1
_CONVERGENCE_TOLERANCE = 0.01

_FEATURES = {
    "warmth": "temp_f",
    "dryness": "temp_f - dew_f",
    "wind": "wind_kt",
    "clearness": "visibility_mi",
}


class _Cluster(NamedTuple):
    """Summary of the points assigned to the centroid `centre`.

    `cost` is the sum of their squared distances to their `mean`. `worst` holds the squared distance and coordinates of
    the point farthest from the centroid.
    """

    centre: Sequence[float]
    size: int
    mean: Sequence[float]
    cost: float
    worst: tuple[float, Sequence[float]]


def with_regimes(buckets: DataFrame, num_clusters: int) -> DataFrame:
    """Assign a `regime` to each bucket that has all `MEASUREMENT_COLUMNS`, numbered from 1 by descending cluster size.

    Clusters are scored on the squared distances of the unclipped values, so an outlier extreme enough to outweigh a
    whole cluster gets its own regime.
    """
    scaled = _standardise_features(buckets.dropna(subset=list(MEASUREMENT_COLUMNS)))
    points, num_points = repartition_deterministically(
        scaled.groupBy(*_FEATURES).agg(*named_columns(weight="count(*)")),
        list(_FEATURES),
    )
    if not num_points:
        return scaled.select(*buckets.columns, lit(1).alias("regime"))
    centroids = (
        points.select(*_FEATURES).collect()
        if num_points <= num_clusters
        else _fit_k_means(points, num_clusters)
    )
    assigned = _with_nearest_centroid(
        scaled,
        [cluster.centre for cluster in _improved(points, centroids, num_clusters)],
    )
    return assigned.select(*buckets.columns, F.expr("nearest.centre + 1 AS regime"))


def regime_means(regimes: DataFrame) -> DataFrame:
    """Return each regime's bucket count and mean measurements, in their original units."""
    return regimes.groupBy("regime").agg(
        *named_columns(
            buckets="count(*)", **{name: f"avg({name})" for name in MEASUREMENT_COLUMNS}
        )
    )


def _standardise_features(df: DataFrame) -> DataFrame:
    # Cast to single precision to mask summation-order differences, which would otherwise affect the seeded sampling.
    moments_sql = ", ".join(
        f"array(float(avg({expr})), float(stddev_pop({expr})))"
        for expr in _FEATURES.values()
    )
    df, moments = checkpointed_with(df, f"array({moments_sql})")
    z_scores = {
        name: (F.expr(expr) - mean) / stddev if stddev else lit(0.0)
        for (name, expr), (mean, stddev) in zip(_FEATURES.items(), moments)
    }
    return df.withColumns(z_scores)


def _fit_k_means(points: DataFrame, num_clusters: int) -> list[Sequence[float]]:
    clipped = array(
        *(
            greatest(least(name, lit(MAX_Z_SCORE)), lit(-MAX_Z_SCORE))
            for name in _FEATURES
        )
    )
    vectors = points.select(array_to_vector(clipped).alias("features"), "weight")
    model = KMeans(k=num_clusters, weightCol="weight", seed=SEED, tol=0.02).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _improved(
    points: DataFrame, centroids: list[Sequence[float]], num_clusters: int
) -> list[_Cluster]:
    """Repeatedly merge the cheapest cluster pair and seed a new cluster while the gain exceeds `MIN_RELOCATION_GAIN`."""
    best = _refine_clusters(points, centroids, num_clusters)
    while len(best) > 1:
        left, right = min(combinations(best, 2), key=lambda pair: _merge_cost(*pair))
        merged_centroid = [
            (a * left.size + b * right.size) / (left.size + right.size)
            for a, b in zip(left.mean, right.mean)
        ]
        candidate = _refine_clusters(
            points,
            [
                merged_centroid,
                *(cluster.mean for cluster in best if cluster not in (left, right)),
            ],
            num_clusters,
        )
        if _total_cost(candidate) >= (1 - MIN_RELOCATION_GAIN) * _total_cost(best):
            break
        best = candidate
    return best


def _refine_clusters(
    points: DataFrame, centroids: list[Sequence[float]], num_clusters: int
) -> list[_Cluster]:
    """Run Lloyd's algorithm, moving each centroid to its cluster's mean until the total cost converges."""
    clusters = _fill_missing_clusters(points, centroids, num_clusters)
    while True:
        previous, clusters = clusters, _fill_missing_clusters(
            points, [cluster.mean for cluster in clusters], num_clusters
        )
        if _total_cost(clusters) >= (1 - _CONVERGENCE_TOLERANCE) * _total_cost(
            previous
        ):
            return clusters


def _fill_missing_clusters(
    points: DataFrame, centroids: list[Sequence[float]], num_clusters: int
) -> list[_Cluster]:
    """Return the centroids' clusters, largest first. While there are too few, seed another at the farthest point."""
    cost_sql = " + ".join(
        f"sum(weight * {x} * {x}) - pow(sum(weight * {x}), 2) / sum(weight)"
        for x in _FEATURES
    )
    aggregates = named_columns(
        size="sum(weight)",
        mean=f"array({', '.join(f'float(sum(weight * {name}) / sum(weight))' for name in _FEATURES)})",
        cost=f"float(greatest({cost_sql}, 0))",
        worst=f"max(struct(nearest.squared, array({', '.join(_FEATURES)}) AS point))",
    )
    while True:
        rows = sorted(
            _with_nearest_centroid(points, centroids)
            .groupBy("nearest.centre")
            .agg(*aggregates)
            .collect()
        )
        clusters = sorted(
            (_Cluster(centroids[index], *stats) for index, *stats in rows),
            key=lambda cluster: -cluster.size,
        )
        max_squared_distance, farthest_point = max(
            cluster.worst for cluster in clusters
        )
        if len(clusters) >= num_clusters or not max_squared_distance:
            return clusters
        centroids = [*(cluster.centre for cluster in clusters), farthest_point]


def _total_cost(clusters: list[_Cluster]) -> float:
    return sum(cluster.cost for cluster in clusters)


def _merge_cost(left: _Cluster, right: _Cluster) -> float:
    return (
        dist(left.mean, right.mean) ** 2
        * left.size
        * right.size
        / (left.size + right.size)
    )


def _with_nearest_centroid(
    df: DataFrame, centroids: list[Sequence[float]]
) -> DataFrame:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({name} - ({float(value)!r}D), 2)"
            for name, value in zip(_FEATURES, centroid)
        )

    candidates = (
        f"struct({squared_distance_sql(centroid)} AS squared, {index} AS centre)"
        for index, centroid in enumerate(centroids)
    )
    return df.withColumn(
        "nearest", F.expr(f"array_min(array({', '.join(candidates)}))")
    )
