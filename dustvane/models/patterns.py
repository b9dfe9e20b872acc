"""Cluster sites by daily PM2.5 profile, which can indicate traffic, heating or industry."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustvane.feeds import PM
from dustvane.functions.statistics import NOISE_TOLERANCE
from dustvane.functions.utc import DAY, period_number
from dustvane.operators.execution import run_concurrently
from dustvane.operators.history import filter_measured, site_means
from dustvane.sources.scratch import materialize

BLOCKS = 8

_CONVERGENCE_PARAMS = {"maxIter": 200, "tol": 1e-6}


def daily_profiles(pm: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return each site's mean PM2.5 per three-hour block, normalised by the mean of all eight."""
    block = F.pmod(period_number(F.col("event_time"), DAY // BLOCKS), F.lit(BLOCKS))
    ordered_means = F.sort_array(F.collect_list(F.struct("block", "pm2_5")))["pm2_5"]
    profile = F.transform("means", lambda mean: mean / F.col("level"))
    return (
        site_means(filter_measured(pm, PM), sensors, {"block": block}, [PM])
        .groupBy("site_id")
        .agg(ordered_means.alias("means"), F.avg("pm2_5").alias("level"))
        .where((F.size("means") == BLOCKS) & (F.col("level") > NOISE_TOLERANCE))
        .select("site_id", profile.alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Add each site's ``cluster_id`` and its ``squared_distance`` from the cluster centroid.

    K-means can converge to a poor local optimum, so the best fit over ``n_init`` seeds is used.
    """
    points = materialize(profiles).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    if points.isEmpty():
        assigned = points.withColumn("cluster_id", F.lit(0))
    else:
        estimators = [
            KMeans(k=n_clusters, seed=seed, **_CONVERGENCE_PARAMS)
            for seed in range(n_init)
        ]
        models = run_concurrently(
            points.sparkSession, lambda kmeans: kmeans.fit(points), estimators
        )
        assigned = (
            min(models, key=_clustering_cost)
            .setPredictionCol("cluster_id")
            .transform(points)
        )

    centroid = F.array(*[F.avg(F.col("profile")[i]) for i in range(BLOCKS)]).alias(
        "centre"
    )
    centroids = F.broadcast(assigned.groupBy("cluster_id").agg(centroid))
    squared_distance = sum(
        (F.col("profile")[i] - F.col("centre")[i]) ** 2 for i in range(BLOCKS)
    )
    return assigned.join(centroids, "cluster_id").select(
        "site_id", "profile", "cluster_id", squared_distance.alias("squared_distance")
    )


def _clustering_cost(model: KMeansModel) -> tuple[int, float]:
    return model.summary.clusterSizes.count(0), model.summary.trainingCost
