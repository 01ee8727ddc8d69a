"""Build the daily schedule, detect gaps in the fact table and plan backfill requests."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_diff,
    explode,
    least,
    lit,
    sequence,
)

from blockflow.defaults import AS_OF, AS_OF_DAY, LOOKBACK_DAYS
from blockflow.functions.times import (
    format_day_end,
    to_utc_date,
    format_day_start,
    utc_timestamp_literal,
    start_of_day,
)
from blockflow.functions.urls import build_stats_url
from blockflow.operators.days import get_stored_days
from blockflow.operators.intervals import expand_scheduled_days, with_streaks
from blockflow.operators.joins import prevent_broadcast
from blockflow.operators.requests import MAX_REQUEST_RANGE
from blockflow.schemas import SERIES_RUN
from blockflow.sources.inputs import read_input


def run_intervals(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List each series' elapsed daily intervals since its start date, with their request bounds.

    Each run also requests the following day, so consecutive requests overlap by one day.
    """
    return expand_scheduled_days(
        read_input(spark, data_dir, "grid_series"), as_of
    ).select(
        "series_id",
        start_of_day("run_date").alias("run_start"),
        start_of_day(_next_day()).alias("run_end"),
        format_day_start("run_date").alias("request_from"),
        format_day_end(_next_day()).alias("request_to"),
    )


def missing_intervals(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the scheduled days for which the fact table has no daily block."""
    expected = expand_scheduled_days(read_input(spark, data_dir, "grid_series"), as_of)
    stored_days = get_stored_days(read_input(spark, data_dir, "stored_blocks"))
    return expected.join(stored_days, list(SERIES_RUN), "left_anti").select(
        "series_id",
        start_of_day("run_date").alias("from_date"),
        start_of_day(_next_day()).alias("to_date"),
    )


def gap_refetch_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF_DAY,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Plan backfill requests for only the days in the lookback window with no stored average."""
    series = read_input(spark, data_dir, "grid_series")
    return plan_refetch(
        series, read_input(spark, data_dir, "stored_blocks"), as_of, lookback_days
    )


def plan_refetch(
    series: DataFrame, stored: DataFrame, as_of: date, lookback_days: int
) -> DataFrame:
    """Split each gap of consecutive missing days into requests within the service's range limit."""
    lookback_start = to_utc_date(
        utc_timestamp_literal(as_of - timedelta(days=lookback_days))
    )
    expected = expand_scheduled_days(
        series.withColumn("start_date", lookback_start), as_of
    )
    is_recent = col("from_date") >= start_of_day(lookback_start)
    stored_days = get_stored_days(
        stored.filter(is_recent & col("intensity_average").isNotNull())
    )
    missing = expected.join(stored_days, list(SERIES_RUN), "left_anti")
    gaps = (
        with_streaks(missing, ["series_id"], "run_date")
        .groupBy("series_id", "streak")
        .agg(F.min("run_date").alias("gap_start"), F.max("run_date").alias("gap_end"))
    )
    chunk_starts = sequence("gap_start", "gap_end", lit(MAX_REQUEST_RANGE))
    return (
        prevent_broadcast(gaps.withColumn("first_day", explode(chunk_starts)))
        .withColumn(
            "last_day",
            least(date_add("first_day", MAX_REQUEST_RANGE.days - 1), "gap_end"),
        )
        .join(series.select("series_id", "base_url"), "series_id")
        .select(
            "series_id",
            "first_day",
            "last_day",
            (date_diff("last_day", "first_day") + 1).alias("missing_days"),
            build_stats_url("first_day", "last_day").alias("url"),
        )
    )


def _next_day() -> Column:
    return date_add("run_date", 1)
