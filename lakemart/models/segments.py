"""Client segmentation using k-means on recency, frequency and revenue (RFM)."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from lakemart.errors import UnstableModelError
from lakemart.sources.scratch import Scratch

log = logging.getLogger(__name__)

# Convergence tolerance (centroid movement in standard deviations) and iteration limit for the first
# attempt. Each restart divides the tolerance by 10 and doubles the iteration limit.
_FIRST_TOLERANCE = 0.003
_FIRST_ITERATIONS = 200


def cluster_clients(
    activity: DataFrame,
    num_clusters: int = 5,
    seed: int = 1,
    min_stability: float = 0.98,
    most_spread: float = 0.5,
    starts: int = 8,
) -> DataFrame:
    """Add ``cluster`` to rows with ``order_count``, ``total_revenue`` and ``recency_days``.

    Counts and revenue are log-transformed so the largest clients do not form singleton clusters.
    Clusters are numbered by ascending revenue to keep labels comparable across runs.
    The input is materialized first, so the iterations never rescan the orders.

    Each result is validated: no cluster is empty, at least a fraction ``min_stability`` of clients
    are closest to their own centroid, and within-cluster variance is at most ``most_spread`` of the
    total. Raises ``UnstableModelError`` if none of the ``starts`` attempts passes.
    """
    clients = Scratch(activity.sparkSession).store(activity)
    measures = [
        log1p("order_count"),
        log1p(greatest(F.col("total_revenue").cast("double"), lit(0.0))),
        F.col("recency_days").cast("double"),
    ]
    k = clients.select(*measures).distinct().limit(num_clusters).count()
    if k < 2:
        return clients.withColumn("cluster", lit(0))
    features = _standardize_features(clients, measures)
    features_df = clients.withColumn("features", array_to_vector(array(*features)))

    for attempt in range(starts):
        kmeans = KMeans(
            k=k,
            predictionCol="cluster",
            initSteps=2 + 2 * attempt,
            tol=_FIRST_TOLERANCE / 10**attempt,
            maxIter=_FIRST_ITERATIONS * 2**attempt,
            seed=seed + attempt,
        )
        clustered = kmeans.fit(features_df).transform(features_df).drop("features")
        centroids = dict(
            clustered.groupBy("cluster").agg(array(*map(avg, features))).collect()
        )
        stability, spread = _evaluate_clustering(clustered, features, centroids)
        if len(centroids) == k and stability >= min_stability and spread <= most_spread:
            by_revenue = sorted(centroids, key=lambda cluster: centroids[cluster][1])
            label = array_position(lit(by_revenue), F.col("cluster")) - 1
            return clustered.withColumn("cluster", label.cast("int"))
        log.warning(
            "%s clusters, %.3f settled, spread %.3f", len(centroids), stability, spread
        )
    raise UnstableModelError(f"{starts} starts gave no {k} stable and tight clusters")


def _standardize_features(clients: DataFrame, measures: list[Column]) -> list[Column]:
    """Scale each measure to zero mean and unit variance. A constant measure becomes 0."""
    stats = clients.agg(*(array(avg(col), stddev_pop(col)) for col in measures)).first()
    return [
        (measure - mean) / stddev if stddev else lit(0.0)
        for measure, (mean, stddev) in zip(measures, stats, strict=True)
    ]


def _evaluate_clustering(
    clustered: DataFrame, features: list[Column], centroids: dict[int, list[float]]
) -> tuple[float, float]:
    """Return the fraction of rows nearest their own centroid and the within/total variance ratio."""
    points = clustered.select("cluster", array(*features).alias("point"))

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )

    distances = {
        cluster: squared_distance(centroid) for cluster, centroid in centroids.items()
    }
    assigned_distance = coalesce(
        *(when(F.col("cluster") == n, value) for n, value in distances.items())
    )
    is_stable = assigned_distance <= array_min(array(*distances.values()))
    spread = F.sum(assigned_distance) / F.sum(squared_distance([0.0] * len(features)))
    return tuple(points.agg(avg(is_stable.cast("double")), spread).first())
