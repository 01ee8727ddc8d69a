"""Aggregate stored blocks to one row per series and day.

The fact table may contain any number of duplicates for a day. Aggregating bounds each series' row
count by the number of calendar days, which makes it safe to partition a window by series.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, unix_date

from blockflow.functions.alerts import DEFAULT_ALERT_RULE, AlertRule
from blockflow.functions.times import to_utc_date, is_whole_day
from blockflow.schemas import SERIES_DAY


def daily_blocks(blocks: DataFrame, *required_cols: str) -> DataFrame:
    """Filter to midnight-to-midnight blocks with non-null `required_cols` and add `block_day`."""
    daily_df = blocks.filter(is_whole_day()).withColumn(
        "block_day", to_utc_date("from_date")
    )
    for measure in required_cols:
        daily_df = daily_df.filter(col(measure).isNotNull())
    return daily_df


def day_values(blocks: DataFrame) -> DataFrame:
    """Compute `day_value`, the maximum stored average per series and day."""
    grouped = daily_blocks(blocks, "intensity_average").groupBy(*SERIES_DAY)
    return grouped.agg(F.max("intensity_average").alias("day_value"))


def compute_daily_alerts(
    blocks: DataFrame, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Compute `peak` per series and day, setting `is_alert` if any daily block triggers `rule`."""
    grouped = daily_blocks(blocks, "intensity_max").groupBy(*SERIES_DAY)
    return grouped.agg(
        F.max("intensity_max").alias("peak"), F.max(rule.alerts()).alias("is_alert")
    )


def get_stored_days(blocks: DataFrame) -> DataFrame:
    """Return each distinct series and `run_date` with a daily block, regardless of its measures."""
    return (
        daily_blocks(blocks)
        .select("series_id", col("block_day").alias("run_date"))
        .distinct()
    )


def lookback_window(max_days_back: int, min_days_back: int) -> WindowSpec:
    """Return a per-series window from `max_days_back` to `min_days_back` days before `block_day`."""
    series_window = Window.partitionBy("series_id").orderBy(unix_date("block_day"))
    return series_window.rangeBetween(-max_days_back, -min_days_back)


def build_daily_histories(daily_values: DataFrame) -> DataFrame:
    """Collect each series' history into date-ordered arrays: `days` (epoch days) and `values`."""
    entry = struct(unix_date("block_day").alias("day"), "day_value")
    histories = daily_values.groupBy("series_id").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return histories.select(
        "series_id",
        col("entries.day").alias("days"),
        col("entries.day_value").alias("values"),
    )
