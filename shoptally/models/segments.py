"""Cluster users into segments with similar activity."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.schemas import EVENT_TYPES
from shoptally.sources.storage import materialize

ACTIVITY_EVENT_TYPES = dict(
    zip(("view_events", "click_events", "cart_events", "purchase_events"), EVENT_TYPES)
)

Point = Sequence[float]


def user_activity(events: DataFrame) -> DataFrame:
    """Count each user's events by type."""
    return (
        events.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *(
                F.expr(f"count_if(event_type = '{event_type}') AS {name}")
                for name, event_type in ACTIVITY_EVENT_TYPES.items()
            )
        )
    )


def segment_users(events: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's activity counts and a 1-based ``segment``, using k-means on log counts.

    Many users share the same four counts, so the model is fitted on the distinct points, weighted
    by user count. Segments are numbered from least to most active.
    """
    users = materialize(user_activity(events))
    point = F.array(*(F.log1p(name) for name in ACTIVITY_EVENT_TYPES))
    points = materialize(
        users.groupBy(*ACTIVITY_EVENT_TYPES)
        .count()
        .select("count", point.alias("point"))
    )
    centroids = sorted(
        _fit_centroids(points, num_segments, seed),
        key=lambda centroid: (sum(centroid), centroid),
    )
    return users.withColumn("point", point).select(
        *users.columns, _nearest_centroid(centroids)
    )


def _fit_centroids(points: DataFrame, num_segments: int, seed: int) -> list[Point]:
    """Fit k-means centroids, or use the points themselves if there are at most ``num_segments``."""
    first_rows = points.take(num_segments + 1)
    if len(first_rows) <= num_segments:
        return [row.point for row in first_rows] or [[0.0] * len(ACTIVITY_EVENT_TYPES)]
    kmeans = KMeans(k=num_segments, weightCol="count", maxIter=100, tol=0.01, seed=seed)
    model = kmeans.fit(points.withColumn("features", array_to_vector("point")))
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the 1-based index of the centroid nearest to ``point``."""

    def squared_distance(centroid: Point) -> Column:
        squared_diffs = (
            f"pow(point[{axis}] - {value}D, 2)" for axis, value in enumerate(centroid)
        )
        return F.expr(" + ".join(squared_diffs))

    distances = F.array(*map(squared_distance, centroids))
    return (
        F.array_position(distances, F.array_min(distances)).cast("int").alias("segment")
    )
