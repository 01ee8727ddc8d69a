"""Shard each zone's series into bounded-size matrices for numerical processing."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from blockflow.operators.days import build_daily_histories
from blockflow.operators.joins import enable_skew_join

SERIES_PER_SHARD = 256


def build_zone_histories(
    values: DataFrame, series: DataFrame, series_per_shard: int
) -> DataFrame:
    """Return the daily history of each series with a zone, plus `zone_id`, `shard` and `shards`.

    Each zone is hash-partitioned into `shards` shards of about `series_per_shard` series each.
    """
    series_zones = series.select("series_id", "zone_id").filter(
        col("zone_id").isNotNull()
    )
    shard_counts = series_zones.groupBy("zone_id").agg(
        ceil(count("*") / series_per_shard).alias("shards")
    )
    shard = pmod(xxhash64("series_id"), col("shards"))
    series_shards = series_zones.join(
        enable_skew_join(shard_counts), "zone_id"
    ).withColumn("shard", shard)
    return build_daily_histories(values).join(series_shards, "series_id")


def build_day_matrix(
    histories: pd.DataFrame, days: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the days in ascending order and a series-by-day matrix with NaN for missing values."""
    all_days = np.concatenate(histories["days"].tolist())
    if days is None:
        days = np.unique(all_days)
    row_indices = np.repeat(np.arange(len(histories)), histories["days"].map(len))
    matrix = np.full((len(histories), len(days)), np.nan)
    matrix[row_indices, np.searchsorted(days, all_days)] = np.concatenate(
        histories["values"].tolist()
    )
    return days, matrix
