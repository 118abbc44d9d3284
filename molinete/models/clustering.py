"""Cluster routes by weekly ridership profile to distinguish commuter routes from leisure routes."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    element_at,
    forall,
    lit,
    transform,
    when,
    zip_with,
)

from molinete.functions.dates import SATURDAY, SUNDAY, WEEKDAYS, iso_weekday
from molinete.operators.totals import daily_trips_by_route
from molinete.schemas import ROUTE
from molinete.sources.scratch import materialize_with_metric

Centroids = Sequence[Sequence[float]]

_QUANTILE_RELATIVE_ERROR = 1e-4


def compute_weekly_profiles(ridership: DataFrame) -> DataFrame:
    """Compute each route's mean trips by day of week, normalized to sum to 1.

    Only routes with a positive mean on all seven days are included.
    """
    means = [avg(when(iso_weekday("fecha") == day, col("trips"))) for day in WEEKDAYS]
    routes = (
        daily_trips_by_route(ridership)
        .groupBy(*ROUTE)
        .agg(array(*means).alias("means"))
    )
    total = sum(element_at("means", day) for day in WEEKDAYS)
    weekend_share = element_at("profile", SATURDAY) + element_at("profile", SUNDAY)
    return (
        routes.filter(forall("means", lambda mean: mean > 0))
        .select(*ROUTE, transform("means", lambda mean: mean / total).alias("profile"))
        .withColumn("weekend_share", weekend_share)
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Add a `cluster` column to the output of `compute_weekly_profiles`.

    Clusters are numbered from 0 to k - 1 by ascending weekend share. K-means can converge to a poor
    local optimum, so its centroids are compared with the means of k equal-frequency bands of
    weekend share, and the set with the lower sum of squared distances is used.
    """
    profiles, n_routes = materialize_with_metric(profiles, count("*"))
    if not n_routes:
        return profiles.withColumn("cluster", lit(0))
    candidates = [
        _fit_kmeans_centroids(profiles, k, seed),
        _compute_band_centroids(profiles, n_routes, k),
    ]
    costs = profiles.agg(
        *(F.sum(array_min(_squared_distances(candidate))) for candidate in candidates)
    ).first()
    centroids = sorted(
        candidates[costs.index(min(costs))], key=lambda centroid: sum(centroid[-2:])
    )
    distances = _squared_distances(centroids)
    nearest = array_position(distances, array_min(distances)) - 1
    return profiles.withColumn("cluster", nearest.cast("int"))


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the number of `routes` and the mean `profile` for each cluster."""
    mean_profile = array(*(avg(element_at("profile", day)) for day in WEEKDAYS))
    return clustered.groupBy("cluster").agg(
        count("*").alias("routes"), mean_profile.alias("profile")
    )


def _squared_distances(centroids: Centroids) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with(
            "profile", centroid, lambda share, mean: (share - mean) ** 2
        )
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(lit([list(centroid) for centroid in centroids]), squared_distance)


def _fit_kmeans_centroids(profiles: DataFrame, k: int, seed: int) -> Centroids:
    distinct_profiles = profiles.select("profile").distinct().head(k + 1)
    if len(distinct_profiles) <= k:
        return [row.profile for row in distinct_profiles]
    vectors = profiles.select(array_to_vector(col("profile")).alias("features"))
    model = KMeans(k=k, initSteps=k, seed=seed).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _compute_band_centroids(profiles: DataFrame, n_routes: int, k: int) -> Centroids:
    """Return the mean profiles of k bands of weekend share, as equal in size as possible."""
    band_size, remainder = divmod(n_routes, k)
    probabilities = [
        (band * band_size + min(band, remainder) - 0.5) / n_routes
        for band in range(1, k)
    ]
    boundaries = profiles.approxQuantile(
        "weekend_share", probabilities, _QUANTILE_RELATIVE_ERROR
    )
    band = sum((col("weekend_share") > boundary).cast("int") for boundary in boundaries)
    banded = profiles.withColumn("cluster", band)
    return [row.profile for row in summarize_clusters(banded).collect()]
