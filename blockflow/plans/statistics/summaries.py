"""Trends, rankings and summaries of the stored daily blocks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    grouping,
    grouping_id,
    lag,
    lit,
    percentile,
    row_number,
    trunc,
    when,
)

from blockflow.functions.alerts import DEFAULT_ALERT_RULE, AlertRule
from blockflow.operators.days import (
    daily_blocks,
    compute_daily_alerts,
    day_values,
    lookback_window,
)
from blockflow.schemas import SERIES_DAY
from blockflow.sources.inputs import read_input

# Summary grains, indexed by Spark's `grouping_id` over zone and month.
_GRAINS = ["zone_month", "zone", "month", "total"]


def rolling_daily_trend(
    spark: SparkSession, data_dir: str, *, periods: Sequence[int] = (7, 30)
) -> DataFrame:
    """Return daily values with their day-over-day change and a rolling mean for each period."""
    value = col("day_value")
    change = value.cast("int") - F.max(value).over(lookback_window(1, 1))
    rolling_columns = []
    for days in periods:
        window = lookback_window(days - 1, 0)
        rolling_columns.append(avg(value).over(window).alias(f"mean_{days}"))
        rolling_columns.append(
            count(value).over(window).cast("int").alias(f"days_{days}")
        )
    daily_values = day_values(read_input(spark, data_dir, "stored_blocks"))
    return daily_values.select(
        *SERIES_DAY, value, change.alias("day_change"), *rolling_columns
    )


def worst_days(spark: SparkSession, data_dir: str, *, top_n: int = 10) -> DataFrame:
    """Return the `top_n` series-days with the highest peak intensity in each zone.

    Spark pushes the limit down, so each task keeps at most `top_n` rows per zone before the shuffle.
    """
    zones = _read_series_zones(spark, data_dir).filter(col("zone_id").isNotNull())
    rank_window = Window.partitionBy("zone_id").orderBy(
        desc("peak"), "block_day", "series_id"
    )
    return (
        compute_daily_alerts(read_input(spark, data_dir, "stored_blocks"))
        .join(zones, "series_id")
        .select(
            "zone_id",
            row_number().over(rank_window).alias("place"),
            *SERIES_DAY,
            "peak",
        )
        .filter(col("place") <= top_n)
    )


def zone_month_summary(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Summarise daily intensity and alerts by zone and month, with subtotals and a grand total.

    Rows are pre-aggregated by average, a low-cardinality integer, which keeps the cube's exact
    median cheap. Each series is counted on its first day, overall or in the month, to avoid a
    distinct count.
    """
    month_start = trunc("block_day", "month")
    previous_day = lag("block_day").over(
        Window.partitionBy("series_id").orderBy("block_day")
    )
    is_first_day = col("previous_day").isNull()
    stored = read_input(spark, data_dir, "stored_blocks")
    counts = (
        daily_blocks(stored, "intensity_max", "intensity_average")
        .groupBy(*SERIES_DAY)
        .agg(
            F.max("intensity_max").alias("peak"),
            F.max("intensity_average").alias("average"),
            F.max(rule.alerts()).alias("is_alert"),
        )
        .withColumns({"previous_day": previous_day, "month_start": month_start})
        .join(_read_series_zones(spark, data_dir), "series_id", "left")
        .groupBy("zone_id", "month_start", "average")
        .agg(
            count("*").alias("days"),
            count_if("is_alert").alias("alerts"),
            count_if(is_first_day).alias("first_days"),
            count_if(is_first_day | (col("previous_day") < month_start)).alias(
                "first_in_month"
            ),
            F.max("peak").alias("peak"),
        )
    )
    is_all_months = grouping("month_start") == 1
    series_count = when(is_all_months, F.sum("first_days")).otherwise(
        F.sum("first_in_month")
    )
    summary = counts.cube("zone_id", "month_start").agg(
        get(lit(_GRAINS), grouping_id().cast("int")).alias("grain"),
        series_count.alias("series"),
        F.sum("days").alias("series_days"),
        F.sum("alerts").alias("alert_days"),
        (F.sum(col("average") * col("days")) / F.sum("days")).alias("mean_average"),
        percentile("average", 0.5, col("days")).alias("median_average"),
        F.max("peak").alias("peak"),
    )
    return summary.select(
        "grain", *(name for name in summary.columns if name != "grain")
    )


def _read_series_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "grid_series").select("series_id", "zone_id")
