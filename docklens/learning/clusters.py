"""Cluster stations by their weekday occupancy profile."""

from __future__ import annotations

import functools

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.functions.clock import HOURS_PER_DAY, is_weekend
from docklens.functions.columns import clamp
from docklens.functions.occupancy import has_measured_rate
from docklens.runtime import reliable_checkpoint, run_concurrently

# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 12
_MAX_ITERATIONS = 100
# Centroids that move less than this, in percentage points, have converged.
_CONVERGENCE_TOLERANCE = 0.05


def build_weekday_profiles(report_df: DataFrame) -> DataFrame:
    """Compute each station's mean weekday occupancy (clamped to 0-100) by hour, dropping stations missing any hour."""
    return (
        report_df.filter(has_measured_rate() & ~is_weekend("hour_ts"))
        .groupBy("station_id", F.hour("hour_ts").alias("hour"))
        .agg(F.avg(clamp("occupancy_rate", 0, 100)).alias("rate"))
        .groupBy("station_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "rate")))["rate"].alias(
                "profile"
            )
        )
        .filter(F.array_size("profile") == HOURS_PER_DAY)
    )


def cluster_profiles(
    profiles_df: DataFrame,
    num_clusters: int = 4,
    num_initializations: int = NUM_INITIALIZATIONS,
) -> DataFrame:
    """Assign each station profile to a k-means cluster and compute its distance to the centroid."""
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    profiles_df = reliable_checkpoint(features_df.sortWithinPartitions("station_id"))
    if profiles_df.isEmpty():
        clustered_df = profiles_df.withColumn("cluster_id", F.lit(0))
    else:
        # Only the row solver handles fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=num_clusters,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
            solver="row",
            predictionCol="cluster_id",
        )
        fit_tasks = (
            functools.partial(kmeans.fit, profiles_df, {kmeans.seed: seed})
            for seed in range(num_initializations)
        )
        models = run_concurrently(profiles_df.sparkSession, *fit_tasks)
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(profiles_df)

    rates = [F.col("profile")[hour] for hour in range(HOURS_PER_DAY)]
    centroids_df = clustered_df.groupBy("cluster_id").agg(
        F.array(*map(F.avg, rates)).alias("centre")
    )
    deltas = [rate - F.col("centre")[hour] for hour, rate in enumerate(rates)]
    # The centroid table has one row per cluster, so it is safe to broadcast.
    return clustered_df.join(F.broadcast(centroids_df), "cluster_id").select(
        "station_id",
        (sum(rates) / HOURS_PER_DAY).alias("profile_mean"),
        "cluster_id",
        F.sqrt(sum(delta * delta for delta in deltas)).alias("centre_distance"),
    )
