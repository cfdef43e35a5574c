"""K-means clustering of cities by climate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
)

from skyledger.functions.readings import is_in_range
from skyledger.operators.observations import get_city_observations
from skyledger.scratch import materialize

_FEATURES = {
    "temp_mean": "temp",
    "humidity_mean": "humidity",
    "wind_mean": "wind_speed",
}
# Clustering has converged once at most this fraction of the cities is closer to another cluster's mean.
_CONVERGENCE_TOLERANCE = 0.005

Centroid = tuple[float, ...]


def cluster_cities(
    facts: DataFrame, n_clusters: int = 6, min_observations: int = 10, seed: int = 42
) -> DataFrame:
    """Cluster cities by their mean temperature, humidity and wind, numbering the clusters from cold to warm."""
    valid_observations = get_city_observations(facts).filter(
        is_in_range("temp") & is_in_range("humidity") & is_in_range("wind_speed")
    )
    means = (avg(reading).alias(feature) for feature, reading in _FEATURES.items())
    cities = valid_observations.groupBy("city_id").agg(
        *means, count("*").alias("observations")
    )
    points = materialize(
        cities.filter(col("observations") >= min_observations).drop("observations")
    )
    centroids = [
        tuple(row) for row in points.select(*_FEATURES).distinct().take(n_clusters + 1)
    ]
    if len(centroids) > n_clusters:
        vectors = points.select(array_to_vector(array(*_FEATURES)).alias("features"))
        model = KMeans(k=n_clusters, seed=seed, maxIter=100, tol=0.02).fit(vectors)
        centroids = _refine_centroids(
            points,
            [tuple(map(float, centroid)) for centroid in model.clusterCenters()],
            n_clusters,
        )
    else:
        centroids.sort()
    return points.withColumn(
        "cluster_no", _nearest_centroid(centroids)["number"] if centroids else lit(0)
    )


def _refine_centroids(
    points: DataFrame, centroids: list[Centroid], n_clusters: int
) -> list[Centroid]:
    """Continue Lloyd's algorithm until no cluster is empty and the assignments have converged.

    MLlib guarantees neither. Every iteration reduces the sum of squared distances, so the loop terminates.
    The centroids are returned sorted by their clusters' means.
    """
    while True:
        assignments = points.select("*", inline(array(_nearest_centroid(centroids))))
        clusters = (
            assignments.groupBy("number")
            .agg(*(avg(feature) for feature in _FEATURES))
            .collect()
        )
        clusters.sort(key=lambda cluster: cluster[1:])
        centroids, means = [centroids[cluster.number] for cluster in clusters], [
            tuple(cluster[1:]) for cluster in clusters
        ]
        if len(clusters) < n_clusters:
            centroids.append(
                tuple(
                    assignments.orderBy(desc("squared_distance"), "city_id")
                    .select(*_FEATURES)
                    .first()
                )
            )
            continue
        is_reassigned = (
            _nearest_centroid(means)["number"] != _nearest_centroid(centroids)["number"]
        )
        if (
            points.agg(avg(is_reassigned.cast("int"))).first()[0]
            <= _CONVERGENCE_TOLERANCE
        ):
            return centroids
        centroids = means


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    def build_candidate(index: int, centroid: Centroid) -> Column:
        squared_distance = sum(
            (col(feature) - value) ** 2 for feature, value in zip(_FEATURES, centroid)
        )
        return struct(
            squared_distance.alias("squared_distance"), lit(index).alias("number")
        )

    return array_min(
        array(
            *(
                build_candidate(index, centroid)
                for index, centroid in enumerate(centroids)
            )
        )
    )
