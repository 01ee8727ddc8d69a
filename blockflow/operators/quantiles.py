"""Exact percentiles of integer columns, for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_list, shiftright, struct

# Values are counted in buckets of 2 ** _RANGE_BITS consecutive integers.
_RANGE_BITS = 14


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each named percentile p per group as the value at ascending rank ceil(p * n / 100).

    Duplicate values are counted before the shuffle. Cumulative counts are then computed in two
    stages, within and across buckets, so a task handles at most one bucket of a group at a time, or
    one row per bucket.
    """
    bucket_keys = [*keys, "value_range"]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(value_col)
    group_window = Window.partitionBy(*keys).orderBy("value_range")
    histograms = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("value_range", shiftright(value_col, _RANGE_BITS))
        .withColumn("place", F.sum("count").over(bucket_window))
        .groupBy(*bucket_keys)
        .agg(
            F.sum("count").alias("size"),
            collect_list(struct("place", value_col)).alias("steps"),
        )
        .withColumn("before", F.sum("size").over(group_window) - col("size"))
        .withColumn("total", F.sum("size").over(Window.partitionBy(*keys)))
    )

    def compute_percentile(percent: int) -> Column:
        threshold = col("total") * percent
        candidates = F.filter(
            "steps", lambda entry: (col("before") + entry["place"]) * 100 >= threshold
        )
        return F.min(array_min(candidates[value_col]))

    return histograms.groupBy(*keys).agg(
        *(
            compute_percentile(percent).alias(name)
            for name, percent in percentiles.items()
        )
    )
