"""K-means that returns cluster assignments as a column expression, so labelling needs no join."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count,
    count_if,
    expr,
    get,
    lit,
    struct,
)

SEED = 42
MAX_ITERATIONS = 300
# Convergence tolerance for the MLlib fit. It can be loose because the centroids are refined later.
_INITIAL_FIT_TOLERANCE = 1e-3

Centroid = tuple[float, ...]


@dataclass(frozen=True)
class KMeansResult:
    """The result of a k-means fit.

    `member` evaluates to a row's cluster index into `centres` and `sizes`. `cost` is the sum of
    squared distances from the rows to their assigned centroids.
    """

    member: Column
    centres: list[Centroid]
    sizes: list[int]
    cost: float

    def rank_by(self, keys: Sequence) -> Column:
        """Return the zero-based rank of a row's cluster, ordered by `keys`, then by index."""
        order = sorted(range(len(keys)), key=keys.__getitem__)
        ranks = [order.index(cluster) for cluster in range(len(keys))]
        return get(lit(ranks).cast("array<long>"), self.member)


def fit_kmeans(
    points: DataFrame, features: Sequence[str], k: int, seed: int = SEED
) -> KMeansResult:
    """Fit `k` non-empty clusters, or one per distinct point if there are fewer than `k`.

    MLlib computes the initial centroids. It may leave a cluster empty when many points coincide;
    each such centroid is reinitialized at the point farthest from the remaining centroids.
    """
    distinct_points = sorted(
        map(tuple, points.select(*features).distinct().take(k + 1))
    )
    if not distinct_points:
        return KMeansResult(lit(None).cast("int"), [], [], 0.0)
    if len(distinct_points) <= k:
        return refine_kmeans(points, features, distinct_points)

    vectors = points.select(array_to_vector(array(*features)).alias("features"))
    model = KMeans(
        k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=_INITIAL_FIT_TOLERANCE
    ).fit(vectors)
    centroids = [tuple(map(float, centroid)) for centroid in model.clusterCenters()]
    while True:
        result = refine_kmeans(points, features, centroids)
        centroids = [
            centroid
            for centroid, size in zip(result.centres, result.sizes, strict=True)
            if size
        ]
        if len(centroids) < k and (
            outlier := _find_farthest_point(points, features, centroids)
        ):
            centroids.append(outlier)
        elif all(result.sizes):
            return result


def refine_kmeans(
    points: DataFrame,
    features: Sequence[str],
    initial_centroids: Sequence[Centroid],
    max_iterations: int = MAX_ITERATIONS,
) -> KMeansResult:
    """Run Lloyd's algorithm from `initial_centroids` until no cluster assignment changes.

    Ties go to the first centroid, and an empty cluster keeps its centroid. Each iteration runs one
    aggregation over `points`, which should be materialized, and collects one row per cluster.
    """
    result = KMeansResult(lit(-1), list(initial_centroids), [], 0.0)
    for _ in range(max_iterations):
        distances = _squared_distances(features, result.centres)
        assignment = (array_position(distances, array_min(distances)) - 1).cast("int")
        summary = points.groupBy(assignment.alias("cluster")).agg(
            array(*(_clamped_mean(feature) for feature in features)).alias("mean"),
            count("*").alias("size"),
            F.sum(array_min(distances)).alias("cost"),
            count_if(assignment != result.member).alias("newcomers"),
        )
        clusters = summary.collect()
        centroids = list(result.centres)
        sizes = [0] * len(initial_centroids)
        for row in clusters:
            centroids[row.cluster], sizes[row.cluster] = tuple(row.mean), row.size
        result = KMeansResult(
            assignment, centroids, sizes, sum(row.cost for row in clusters)
        )
        if not any(row.newcomers for row in clusters):
            break
    return result


def _clamped_mean(feature: str) -> Column:
    """Return the mean clamped to [min, max], so identical points match their centroid exactly."""
    return expr(
        f"greatest(min(`{feature}`), least(avg(`{feature}`), max(`{feature}`)))"
    )


def _squared_distances(
    features: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    # Use a SQL string: this is rebuilt on every iteration and each Column operation is a JVM call.
    def squared_distance_sql(centroid: Centroid) -> str:
        deltas = (
            f"(`{name}` - {coord!r}D)"
            for name, coord in zip(features, centroid, strict=True)
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    return expr(f"array({', '.join(map(squared_distance_sql, centroids))})")


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Centroid]
) -> Centroid | None:
    min_distance = array_min(_squared_distances(features, centroids))
    farthest = points.agg(F.max(struct(min_distance.alias("gap"), *features))).first()[
        0
    ]
    return tuple(farthest[1:]) if farthest.gap > 0 else None
