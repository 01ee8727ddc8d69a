"""Order-dependent operations that scale to skewed keys.

A window partitioned by key sends all of that key's rows to one task. These operators instead
range-partition the rows evenly, regardless of group boundaries. Each partition (`slice`) is
processed independently, and per-partition summaries propagate results across the boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from blockflow.runtime import checkpoint_to_shared_dir


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str = "row_index",
) -> DataFrame:
    """Add a zero-based row index per group, ascending by `order`, nulls first. Keys must be non-null."""
    partitioned = _sort_into_slices(df, keys, order)
    preceding_count = coalesce(
        F.sum("size").over(_preceding_slices_window(keys)), lit(0)
    )
    offsets = (
        partitioned.groupBy(*keys, "slice")
        .agg(count("*").alias("size"), F.min("place").alias("first_place"))
        .select(*keys, "slice", (preceding_count - col("first_place")).alias("shift"))
    )
    return partitioned.join(offsets, [*keys, "slice"]).select(
        *df.columns, (col("place") + col("shift")).alias(output_col)
    )


def fill_forward(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Forward-fill nulls in `value_col` within each group. Keys must be non-null."""
    partitioned = _sort_into_slices(df, keys, order)
    last_non_null = max_by(value_col, when(col(value_col).isNotNull(), col("place")))
    preceding_value = last("last_known", ignorenulls=True).over(
        _preceding_slices_window(keys)
    )
    boundary_values = (
        partitioned.groupBy(*keys, "slice")
        .agg(last_non_null.alias("last_known"))
        .select(*keys, "slice", preceding_value.alias("carried"))
        .filter(col("carried").isNotNull())
    )
    running_window = _slice_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partitioned.withColumn(
            value_col, last(value_col, ignorenulls=True).over(running_window)
        )
        .join(boundary_values, [*keys, "slice"], "left")
        .withColumn(value_col, coalesce(value_col, "carried"))
        .select(*df.columns)
    )


def versions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tracked_cols: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Build an SCD Type 2 history per key, with a new version for each change in `tracked_cols`.

    Returns the keys and tracked columns with `version_no` (one-based), `valid_from` (`time_col` of
    the version's first row) and `valid_to` (the next version's `valid_from`, or null).
    """
    states = df.withColumns(
        {"state": struct(*tracked_cols), "valid_from": col(time_col)}
    )
    partitioned = _sort_into_slices(
        states.select(*keys, *order, "state", "valid_from"), keys, order
    )
    window = _slice_window(keys)
    changes = (
        partitioned.withColumn("previous", lag("state").over(window))
        .filter(~col("state").eqNullSafe(col("previous")))
        .withColumns(
            {
                "local_no": row_number().over(window),
                "local_end": lead("valid_from").over(window),
            }
        )
    )
    return (
        changes.join(
            _link_versions_across_slices(changes, keys), [*keys, "slice"], "left"
        )
        .fillna(0, ["continued", "versions_before"])
        .filter(col("local_no") > col("continued"))
        .select(
            *keys,
            "state.*",
            (col("versions_before") + col("local_no") - col("continued"))
            .cast("int")
            .alias("version_no"),
            "valid_from",
            coalesce("local_end", "next_opening").alias("valid_to"),
        )
    )


def _link_versions_across_slices(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute version offsets and next-version start times for the few keys that span partitions.

    `continued` is 1 if a partition's first state equals the previous partition's last state.
    """
    is_first = col("local_no") == 1
    is_second = col("local_no") == 2
    summaries = changes.groupBy(*keys, "slice").agg(
        count("*").alias("changes"),
        min_by("state", "local_no").alias("first_state"),
        max_by("state", "local_no").alias("last_state"),
        F.max(when(is_first, col("valid_from"))).alias("first_time"),
        F.max(when(is_second, col("valid_from"))).alias("second_time"),
    )
    window = Window.partitionBy(*keys).orderBy("slice")
    is_continuation = (
        col("first_state").eqNullSafe(lag("last_state").over(window)).cast("int")
    )
    new_version_count = col("changes") - col("continued")
    first_valid_from = when(col("continued") == 1, col("second_time")).otherwise(
        col("first_time")
    )
    following_window = _preceding_slices_window(keys).orderBy(desc("slice"))
    return (
        summaries.withColumn("continued", is_continuation)
        .select(
            *keys,
            "slice",
            "continued",
            F.sum(new_version_count)
            .over(_preceding_slices_window(keys))
            .alias("versions_before"),
            last(first_valid_from, ignorenulls=True)
            .over(following_window)
            .alias("next_opening"),
        )
        .dropna(how="all", subset=["versions_before", "next_opening"])
    )


def _sort_into_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sort rows, adding a partition ID (`slice`) and a row ID that is consecutive within it (`place`).

    The source partition ID acts as a salt, so large runs of duplicates are split too. Each action
    resamples the range boundaries, so the result is checkpointed to keep them stable for all readers.
    """
    return checkpoint_to_shared_dir(
        df.withColumn("origin", spark_partition_id())
        .repartitionByRange(*keys, *order, "origin")
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
        )
        .drop("origin")
    )


def _slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "slice").orderBy("place")


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
