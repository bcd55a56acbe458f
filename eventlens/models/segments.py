"""User segmentation by the share of each behavior type."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, col, count, count_if

from eventlens.analytics.behaviors import (
    ALL_BEHAVIORS,
    BUY,
    CART,
    FAVOURITE,
    is_behavior,
)
from eventlens.functions.nulls import known
from eventlens.session import checkpoint

_SHARE_FEATURES = {"cart_share": CART, "fav_share": FAVOURITE, "buy_share": BUY}


def visitor_segments(
    behaviors: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster users with k-means: ``(user_id, cart_share, fav_share, buy_share, segment)``.

    For training, users with identical shares are deduplicated into one point, weighted by their count. That
    is the same problem on far fewer rows, which makes it affordable to keep the best of ``num_runs`` runs.
    """
    user_features = checkpoint(
        behaviors.filter(known("user_id") & is_behavior(*ALL_BEHAVIORS))
        .groupBy("user_id")
        .agg(
            *[
                (count_if(is_behavior(code)) / count("*")).alias(name)
                for name, code in _SHARE_FEATURES.items()
            ]
        )
    )
    points = checkpoint(
        user_features.groupBy(*_SHARE_FEATURES)
        .agg(count("*").alias("shoppers"))
        .select(array_to_vector(array(*_SHARE_FEATURES)).alias("features"), "shoppers")
    )
    distance_cols = [
        sum(
            (col(name) - float(value)) ** 2
            for name, value in zip(_SHARE_FEATURES, centroid, strict=True)
        )
        for centroid in _fit_centroids(points, num_segments, num_runs)
    ]
    distances = array(*distance_cols).cast("array<double>")
    return user_features.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _fit_centroids(points: DataFrame, k: int, num_runs: int) -> list[tuple[float, ...]]:
    """Return at most ``k`` centroids, sorted by ascending total share of non-view behaviors."""
    centroids = [point.features for point in points.take(k + 1)]
    if len(centroids) > k:
        models = [
            KMeans(k=k, weightCol="shoppers", tol=1e-3, seed=seed).fit(points)
            for seed in range(num_runs)
        ]
        centroids = min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    return sorted(map(tuple, centroids), key=lambda centroid: (sum(centroid), centroid))
