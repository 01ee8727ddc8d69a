"""Detect change points where a series has a sustained level shift."""

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, inline_outer, pandas_udf

from blockflow.operators.days import build_daily_histories, day_values
from blockflow.sources.inputs import read_input

# A split must reduce its segment's sum of squared deviations by more than this fraction.
MIN_COST_REDUCTION = Fraction(1, 5)


def level_shift_segments(
    spark: SparkSession, data_dir: str, *, min_days: int = 14
) -> DataFrame:
    """Split each series' daily values into constant-mean segments using binary segmentation.

    A series has at most one value per calendar day, so it is segmented in the partition where it
    was aggregated and the recursion needs no additional shuffle.
    """

    @pandas_udf("array<struct<start: int, size: int, mean: double>>")
    def segment_histories(histories: pd.Series) -> pd.Series:
        return histories.map(
            lambda values: segment_series(values.astype(np.int64), min_days)
        )

    def get_date_at(index: Column) -> Column:
        return date_from_unix_date(col("days")[index])

    start, size = col("start"), col("size")
    stored = read_input(spark, data_dir, "stored_blocks")
    return (
        build_daily_histories(day_values(stored))
        .select("series_id", "days", inline_outer(segment_histories("values")))
        .select(
            "series_id",
            get_date_at(start).alias("first_day"),
            get_date_at(start + size - 1).alias("last_day"),
            size.alias("value_days"),
            col("mean").alias("mean_value"),
        )
    )


def segment_series(values: np.ndarray, min_size: int) -> list[dict]:
    """Recursively split an integer array and return each segment's `start`, `size` and `mean`."""
    segments, pending = [], [(0, len(values))]
    while pending:
        start, stop = pending.pop()
        segment = values[start:stop]
        if split := _find_best_split(segment, min_size):
            pending += [(start + split, stop), (start, start + split)]
        else:
            segments.append(
                {"start": start, "size": len(segment), "mean": segment.mean()}
            )
    return segments


def _find_best_split(values: np.ndarray, min_size: int) -> int | None:
    """Return the split index with the largest cost reduction, or None if no split qualifies.

    Candidates are shortlisted in floating point; ties and the threshold check use exact fractions.
    """
    size, total = len(values), int(values.sum())
    splits = np.arange(min_size, size - min_size + 1)
    if not len(splits):
        return None
    # Both a split's gain (cost reduction) and the segment's cost are scaled by `size`.
    cusum = size * values.cumsum()[splits - 1] - splits * total
    gains = cusum.astype(float) ** 2 / (splits * (size - splits))
    is_candidate = gains >= gains.max() * (1 - 1e-9)
    exact_gains = {
        split: Fraction(deviation**2, split * (size - split))
        for split, deviation in zip(
            splits[is_candidate].tolist(), cusum[is_candidate].tolist()
        )
    }
    best_split = max(exact_gains, key=exact_gains.get)
    cost = size * int(values @ values) - total**2
    return best_split if exact_gains[best_split] > MIN_COST_REDUCTION * cost else None
