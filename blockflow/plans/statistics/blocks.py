"""Compute block statistics from raw readings, matching the statistics service."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from blockflow.functions.times import to_utc_date, utc_timestamp_literal
from blockflow.operators.joins import enable_skew_join
from blockflow.operators.readings import (
    STATISTICS_SCHEMA,
    compute_block_statistics,
    current_readings,
    compute_daily_statistics,
    get_latest_versions,
    compute_range_statistics,
    filter_by_date_range,
)
from blockflow.operators.requests import filter_valid_requests
from blockflow.runtime import cached, checkpoint_to_shared_dir, resolve_output_dir
from blockflow.schemas import SERIES_DAY
from blockflow.sinks.tables import Table, partition_by_period, publish
from blockflow.sources.inputs import read_input

DAILY_BLOCKS_SCHEMA = {"series_id": "bigint", "block_day": "date", **STATISTICS_SCHEMA}


def block_stats(
    spark: SparkSession, data_dir: str, *, block_hours: Sequence[int] = (4, 24)
) -> DataFrame:
    """Compute each series' max, average and min per block, for each length in `block_hours`."""
    return compute_block_statistics(
        read_input(spark, data_dir, "grid_readings"), block_hours
    )


def range_block_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw readings using each valid request's date range and block length."""
    ranges = filter_valid_requests(
        read_input(spark, data_dir, "range_requests")
    ).select(
        "range_id",
        "series_id",
        "block_hours",
        to_utc_date("start_utc").alias("first_day"),
        to_utc_date("end_utc").alias("last_day"),
    )
    stats = compute_range_statistics(
        checkpoint_to_shared_dir(ranges), read_input(spark, data_dir, "grid_readings")
    )
    return stats.select("range_id", "from_date", "to_date", *STATISTICS_SCHEMA)


def late_reading_recompute(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime = datetime(2024, 1, 8),
) -> DataFrame:
    """Update daily blocks with readings received at or after `since` and return the changes.

    A new table is first seeded from the readings received before `since`. Only the series and days
    affected by late-arriving readings are recomputed. Days whose readings were all retracted are
    deleted, so the table matches a full rebuild.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    readings = read_input(spark, data_dir, "grid_readings")
    is_late = col("received_at") >= utc_timestamp_literal(since)
    table = Table(
        spark,
        f"{base_dir}/daily_blocks",
        DAILY_BLOCKS_SCHEMA,
        partition_by_period(spark, "block_day"),
    )
    table.seed(compute_daily_statistics(current_readings(readings.filter(~is_late))))
    affected_readings = _filter_affected_days(readings, readings.filter(is_late))
    with cached(
        compute_daily_statistics(get_latest_versions(affected_readings))
    ) as recomputed:
        partitions = table.partitions_of(recomputed)
        changes = publish(
            _diff_daily_blocks(table.read(partitions), recomputed),
            f"{base_dir}/changed_blocks",
        )
        table.merge(recomputed, _replace_days, partitions)
    return changes


def _replace_days(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    unaffected = stored.join(recomputed, list(SERIES_DAY), "left_anti")
    return unaffected.unionByName(recomputed.filter(col("readings") > 0))


def _filter_affected_days(readings: DataFrame, late_readings: DataFrame) -> DataFrame:
    """Filter readings to the (series, day) keys present in `late_readings`."""
    in_range = filter_by_date_range(
        readings,
        *late_readings.agg(to_utc_date(F.min("ts")), to_utc_date(F.max("ts"))).first(),
    )
    affected_keys = enable_skew_join(
        late_readings.select(
            "series_id", to_utc_date("ts").alias("block_day")
        ).distinct()
    )
    return in_range.withColumn("block_day", to_utc_date("ts")).join(
        affected_keys, list(SERIES_DAY), "left_semi"
    )


def _diff_daily_blocks(old: DataFrame, new: DataFrame) -> DataFrame:
    metrics = ("readings", "max", "average", "min")
    old_columns, new_columns = (
        [f"{prefix}_{metric}" for metric in metrics] for prefix in ("old", "new")
    )
    action = (
        when(col("old_readings") == 0, "added")
        .when(col("new_readings") == 0, "removed")
        .otherwise("revised")
    )
    return (
        new.toDF(*SERIES_DAY, *new_columns)
        .join(old.toDF(*SERIES_DAY, *old_columns), list(SERIES_DAY), "left")
        .fillna(0, ["old_readings"])
        .filter(array(*old_columns) != array(*new_columns))
        .select(*SERIES_DAY, action.alias("action"), *old_columns, *new_columns)
    )
