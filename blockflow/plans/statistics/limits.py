"""Profile intensity distributions to derive per-series alert thresholds."""

from collections.abc import Sequence
from math import sqrt
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    pandas_udf,
    percentile_approx,
    struct,
    when,
)

from blockflow.operators.readings import current_readings
from blockflow.sources.inputs import read_input

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000

_CLIPPED_STATS_SCHEMA = "rounds int, kept bigint, removed bigint, mean_intensity double, std_intensity double"


class ClippedStats(NamedTuple):
    """Summary statistics for a series after outlier removal."""

    rounds: int
    kept: int
    removed: int
    mean_intensity: float
    std_intensity: float


def approx_intensity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate intensity quantiles per series and overall, using bounded-size sketches."""
    estimates = percentile_approx(
        "intensity", list(QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        read_input(spark, data_dir, "grid_readings")
        .filter(col("intensity").isNotNull())
        .rollup("series_id")
        .agg(F.count("*").alias("readings"), estimates.alias("estimates"))
        .filter(col("readings") > 0)
        .select(
            when(col("series_id").isNull(), "all").otherwise("series").alias("grain"),
            "series_id",
            "readings",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def clipped_alert_limits(
    spark: SparkSession, data_dir: str, *, num_stddevs: int = 3
) -> DataFrame:
    """Compute each series' upper alert threshold using iterative sigma clipping.

    Spark aggregates each series into an intensity histogram of at most 65,536 bins. Clipping runs
    on the histogram, so the readings are scanned once regardless of the number of iterations.
    """

    @pandas_udf(_CLIPPED_STATS_SCHEMA)
    def sigma_clip(batch_values: pd.Series, batch_counts: pd.Series) -> pd.DataFrame:
        results = [
            clip_outliers(values.tolist(), counts.tolist(), num_stddevs)
            for values, counts in zip(batch_values, batch_counts)
        ]
        return pd.DataFrame(results, columns=ClippedStats._fields)

    return (
        current_readings(read_input(spark, data_dir, "grid_readings"))
        .groupBy("series_id", "intensity")
        .count()
        .groupBy("series_id")
        .agg(collect_list(struct("intensity", "count")).alias("histogram"))
        .select(
            "series_id",
            sigma_clip("histogram.intensity", "histogram.count").alias("clipped"),
        )
        .select("series_id", "clipped.*")
        .withColumn(
            "upper_limit", col("mean_intensity") + num_stddevs * col("std_intensity")
        )
    )


def clip_outliers(
    values: Sequence[int], counts: Sequence[int], num_stddevs: int
) -> ClippedStats:
    """Sigma-clip a histogram until convergence. Integer arithmetic keeps boundary checks exact."""
    histogram = list(zip(values, counts))
    iterations = 0
    while True:
        n = sum(count for _, count in histogram)
        total = sum(value * count for value, count in histogram)
        scaled_variance = (
            n * sum(value * value * count for value, count in histogram) - total**2
        )
        threshold = num_stddevs**2 * scaled_variance
        inliers = [
            entry for entry in histogram if (entry[0] * n - total) ** 2 <= threshold
        ]
        if len(inliers) == len(histogram):
            return ClippedStats(
                iterations, n, sum(counts) - n, total / n, sqrt(scaled_variance) / n
            )
        histogram = inliers
        iterations += 1
