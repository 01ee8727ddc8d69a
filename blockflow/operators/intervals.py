"""Expand schedules, split request ranges, and find streaks, sessions and overlapping intervals."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    lit,
    posexplode,
    sequence,
    unix_date,
    when,
)

from blockflow.functions.evaluation import evaluate_once
from blockflow.functions.times import (
    DAY,
    to_utc_date,
    date_sequence,
    utc_timestamp_literal,
    time_bucket_index,
)
from blockflow.runtime import get_shuffle_partitions


def expand_scheduled_days(
    series: DataFrame, as_of: date, *extra_cols: str
) -> DataFrame:
    """Return one row per series and `run_date`, for each day from `start_date` complete by `as_of`.

    The series are repartitioned first, since a few input files explode into a large number of rows.
    """
    last_day = date_sub(to_utc_date(utc_timestamp_literal(as_of)), 1)
    run_dates = date_sequence("start_date", last_day)
    repartitioned = series.repartition(
        get_shuffle_partitions(series.sparkSession), "series_id"
    )
    return repartitioned.select(
        "series_id", *extra_cols, explode(run_dates).alias("run_date")
    )


def split_period(
    periods: DataFrame, start: Column, end: Column, span_days: int = 30
) -> DataFrame:
    """Split each period into numbered date ranges: `chunk_no`, `first_day` and `last_day`.

    Each range ends `span_days` after its first day, even if that is past the period's end, and the
    next starts the following day. Periods that are empty, reversed or have a null bound are dropped.
    """
    chunk_starts = when(start < end, sequence(start, end, lit((span_days + 1) * DAY)))
    return (
        periods.select("*", posexplode(chunk_starts).alias("chunk_no", "beginning"))
        .filter(col("beginning") < end)
        .withColumn("first_day", to_utc_date("beginning"))
        .withColumn("last_day", date_add("first_day", span_days))
        .drop("beginning")
    )


def with_streaks(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Add a `streak` ID for each run of consecutive days. Dates must be unique per key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    return df.withColumn("streak", unix_date(date_col) - row_number)


def with_max_previous_end(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add `reach`, the maximum end of a key's preceding intervals (null for the first).

    Each key is processed in a single task, so pre-aggregate to a calendar grain to bound its size.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(start_col, end_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn("reach", F.max(end_col).over(preceding_window))


def sessionize_intervals(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, max_gap: timedelta
) -> DataFrame:
    """Add `chain`, a per-key session ID that increments after each gap longer than `max_gap`."""
    gap_count = count_if(col(start_col) > col("reach") + lit(max_gap))
    session_id = gap_count.over(Window.partitionBy(*keys).orderBy(start_col, end_col))
    return (
        with_max_previous_end(df, keys, start_col, end_col)
        .withColumn("chain", session_id)
        .drop("reach")
    )


def find_equal_length_overlaps(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find pairs of distinct, overlapping blocks with the same key and length.

    Start times are bucketed by block length. The later block of a pair must start in the earlier
    block's bucket or the next one, so the self-join only compares those buckets.
    """
    bucketed = (
        blocks.filter(col("to_date") > col("from_date"))
        .select(*keys, "from_date", "to_date")
        .distinct()
        .select("*", evaluate_once(length=col("to_date") - col("from_date")))
        .select("*", evaluate_once(cell=time_bucket_index("from_date", col("length"))))
    )
    earlier = bucketed.withColumnsRenamed(
        {"from_date": "first_from", "to_date": "first_to"}
    )
    later = bucketed.withColumnsRenamed(
        {"from_date": "second_from", "to_date": "second_to"}
    )
    candidate_buckets = explode(array(col("cell"), col("cell") + 1))
    second_from = col("second_from")
    return (
        earlier.withColumn("cell", candidate_buckets)
        .join(later, [*keys, "length", "cell"])
        .filter((col("first_from") < second_from) & (second_from < col("first_to")))
        .select(*keys, "first_from", "first_to", "second_from", "second_to")
    )
