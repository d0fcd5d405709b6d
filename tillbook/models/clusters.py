"""Customer segmentation by k-means on RFM features, as an alternative to fixed thresholds."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.statistics import exact_mean, sample_stddev
from tillbook.operators.ranking import top_n
from tillbook.scratch import materialize

_MAX_ITERATIONS = 100
_TOLERANCE = 3e-3


def _standardise_features(rfm: DataFrame) -> DataFrame:
    """Add the standardised RFM feature vector as ``point``.

    Frequency and spend are log-transformed so that the largest accounts do not dominate the scale.
    """
    features = [
        F.col("recency").cast("double"),
        F.log1p("frequency"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))),
    ]
    stats = rfm.agg(
        *(F.array(F.avg(col), sample_stddev(col)) for col in features)
    ).first()
    scaled_features = (
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(features, stats)
    )
    return rfm.withColumn("point", F.array(*scaled_features))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``group``)."""
    point = F.col("point")
    distances = (
        F.struct(
            sum((point[dim] - coord) ** 2 for dim, coord in enumerate(centroid)).alias(
                "distance"
            ),
            F.lit(cluster_id).alias("group"),
        )
        for cluster_id, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*distances))


def _refine_centroids(
    points: DataFrame, centroids: list[list[float]]
) -> list[list[float]]:
    """Refine the centroids with Lloyd's algorithm, dropping those of empty clusters."""
    mean = F.array(*(F.avg(F.col("point")[dim]) for dim in range(len(centroids[0]))))
    for _ in range(_MAX_ITERATIONS):
        means = sorted(
            points.groupBy(_nearest_centroid(centroids)["group"]).agg(mean).collect()
        )
        non_empty, centroids = [centroids[index] for index, _ in means], [
            mean for _, mean in means
        ]
        if max(map(math.dist, non_empty, centroids)) < 2 * _TOLERANCE:
            break
    return non_empty


def _run_kmeans(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Add the k-means cluster as ``group``, reseeding empty clusters at the farthest point."""
    k = points.select("point").distinct().limit(k).count()
    if k < 2:
        return points.withColumn("group", F.lit(0))
    kmeans = KMeans(
        k=k,
        seed=seed,
        initSteps=k,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        solver="row",
    )
    model = kmeans.fit(points.select(array_to_vector("point").alias("features")))
    centroids = _refine_centroids(
        points, [centroid.tolist() for centroid in model.clusterCenters()]
    )
    # Each reseed lowers the sum of squared distances, so the loop is guaranteed to terminate.
    while len(centroids) < k:
        farthest = points.agg(
            F.max(F.struct(_nearest_centroid(centroids)["distance"], "point"))["point"]
        )
        centroids = _refine_centroids(points, [*centroids, farthest.first()[0]])
    return points.withColumn("group", _nearest_centroid(centroids)["group"])


def assign_rfm_clusters(rfm: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Add each customer's ``cluster``, numbered from 1 in ascending order of mean spend.

    The number of clusters is ``k``, capped at the number of distinct feature vectors.
    """
    clustered = _run_kmeans(materialize(_standardise_features(rfm)), k, seed)
    mean_spend = clustered.groupBy("group").agg(
        exact_mean(F.col("monetary")).alias("spend")
    )
    cluster_ranks = top_n(mean_spend, ["spend", "group"], k)
    return clustered.join(F.broadcast(cluster_ranks), "group").select(
        *rfm.columns, F.col("position").alias("cluster")
    )
