"""Cluster series by their normalized daily intensity profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, struct, when

from blockflow.operators.readings import (
    MAX_PLAUSIBLE_INTENSITY,
    drop_incomplete_readings,
)
from blockflow.runtime import (
    checkpoint_to_shared_dir,
    resolve_output_dir,
    run_concurrently,
)
from blockflow.sinks.tables import publish
from blockflow.sources.inputs import read_input

SLOT_HOURS = 4
SLOTS = {f"shape_{hour:02d}": hour for hour in range(0, 24, SLOT_HOURS)}


def daily_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = 4,
    restarts: int = 8,
) -> DataFrame:
    """Cluster the series' daily profiles with k-means, and write the centroids to a table.

    K-means can converge to a poor local optimum, so it is run with several seeds and the model
    with the lowest training cost is kept.
    """
    profiles = checkpoint_to_shared_dir(
        build_daily_profiles(read_input(spark, data_dir, "grid_readings"))
    )
    points = profiles.withColumn("features", array_to_vector(array(*SLOTS)))
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster", lit(0))
    else:
        fit_tasks = [
            partial(_fit_kmeans, points, clusters, seed) for seed in range(restarts)
        ]
        best_model = min(
            run_concurrently(spark, *fit_tasks),
            key=lambda model: round(model.summary.trainingCost, 9),
        )
        assignments = best_model.transform(points).drop("features")
    cluster_means = assignments.groupBy("cluster").agg(
        *(avg(slot).alias(slot) for slot in SLOTS)
    )
    published_means = publish(
        cluster_means, f"{resolve_output_dir(spark, output_dir)}/shape_centres"
    )
    centroids = published_means.select("cluster", struct(*SLOTS).alias("centre"))
    squared_distance = sum((col(slot) - col("centre")[slot]) ** 2 for slot in SLOTS)
    return assignments.join(centroids, "cluster").select(
        "series_id", *SLOTS, "cluster", squared_distance.alias("distance")
    )


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return each series' mean intensity per time slot, normalized by the mean across its slots."""
    slot_start = F.hour("ts") - F.hour("ts") % SLOT_HOURS
    slot_means = [
        avg(when(col("slot_start") == hour, col("intensity"))).alias(slot)
        for slot, hour in SLOTS.items()
    ]
    raw_profiles = (
        drop_incomplete_readings(readings)
        .filter(col("intensity").between(1, MAX_PLAUSIBLE_INTENSITY))
        .withColumn("slot_start", slot_start)
        .groupBy("series_id")
        .agg(*slot_means)
        .dropna()
    )
    profile_mean = sum(map(col, SLOTS)) / len(SLOTS)
    return raw_profiles.select(
        "series_id", *((col(slot) / profile_mean).alias(slot) for slot in SLOTS)
    )


def _fit_kmeans(points: DataFrame, clusters: int, seed: int) -> KMeansModel:
    """Fit k-means to convergence, so that every series is closest to its own cluster's centroid.

    Unlike the default solver, the row solver handles having fewer distinct points than clusters.
    """
    estimator = KMeans(
        k=clusters, seed=seed, initSteps=4, tol=1e-9, maxIter=1000, solver="row"
    )
    return estimator.setPredictionCol("cluster").fit(points)
