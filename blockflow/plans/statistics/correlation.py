"""Correlate the series within each zone to identify fallbacks for a failed feed."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence, size

from blockflow.operators.days import day_values
from blockflow.operators.zones import (
    SERIES_PER_SHARD,
    build_day_matrix,
    build_zone_histories,
)
from blockflow.runtime import get_shuffle_partitions
from blockflow.sources.inputs import read_input

_PAIRS_SCHEMA = "zone_id bigint, series_a bigint, series_b bigint, common_days int, correlation double"


def zone_series_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    min_common_days: int = 30,
    series_per_shard: int = SERIES_PER_SHARD,
) -> DataFrame:
    """Compute the Pearson correlation of each pair of series in a zone over their common days.

    Each zone's correlation matrix is split into one tile per shard pair and computed with matrix
    products. This avoids a pairwise self-join on days and parallelises large zones across tiles.
    """
    daily_values = day_values(read_input(spark, data_dir, "stored_blocks"))
    series = read_input(spark, data_dir, "grid_series")
    tile_key = ["zone_id", "low_shard", "high_shard"]

    def correlate(histories: pd.DataFrame) -> pd.DataFrame:
        return _correlate_tile(histories, min_common_days)

    return (
        build_zone_histories(daily_values, series, series_per_shard)
        .filter(size("days") >= min_common_days)
        .withColumn("partner", explode(sequence(lit(0), col("shards") - 1)))
        .withColumn("low_shard", least("shard", "partner"))
        .withColumn("high_shard", greatest("shard", "partner"))
        .repartition(get_shuffle_partitions(spark), *tile_key)
        .groupBy(*tile_key)
        .applyInPandas(correlate, _PAIRS_SCHEMA)
    )


def _correlate_tile(histories: pd.DataFrame, min_common_days: int) -> pd.DataFrame:
    """Compute one tile's correlations. Integer sums give constant series exactly zero variance."""
    _, matrix = build_day_matrix(histories)
    mask = (~np.isnan(matrix)).astype(float)
    values = np.nan_to_num(matrix)
    common_days, sums, sum_squares, sum_products = (
        (left @ right.T).astype(np.int64)
        for left, right in (
            (mask, mask),
            (values, mask),
            (values**2, mask),
            (values, values),
        )
    )
    scaled_variance = (common_days * sum_squares - sums**2).astype(float)
    with np.errstate(invalid="ignore"):
        correlation = (common_days * sum_products - sums * sums.T) / np.sqrt(
            scaled_variance * scaled_variance.T
        )

    ids, shard, partner_shard = (
        histories[name].to_numpy() for name in ("series_id", "shard", "partner")
    )
    in_tile = (partner_shard[:, None] == shard) & (ids[:, None] < ids)
    a, b = np.nonzero(in_tile & (common_days >= min_common_days))
    return pd.DataFrame(
        {
            "zone_id": histories["zone_id"].iloc[0],
            "series_a": ids[a],
            "series_b": ids[b],
            "common_days": common_days[a, b],
            "correlation": correlation[a, b].clip(-1, 1),
        }
    )
