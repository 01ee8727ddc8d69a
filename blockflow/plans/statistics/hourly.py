"""Hourly aggregations of the corrected readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from blockflow.functions.times import hour_start
from blockflow.operators.readings import (
    current_readings,
    compute_hourly_totals,
    round_half_up,
)
from blockflow.schemas import SERIES_DAY
from blockflow.sources.inputs import read_input


def hourly_resample(
    spark: SparkSession, data_dir: str, *, max_gap_hours: int = 6
) -> DataFrame:
    """Resample each series to hourly means, linearly interpolating gaps up to `max_gap_hours`."""
    series_window = Window.partitionBy("series_id").orderBy("hour")
    hours_to_next = col("distance")
    step = col("step")
    last_step = when(hours_to_next <= max_gap_hours + 1, hours_to_next - 1).otherwise(0)
    delta = when(
        step > 0, (col("next_mean") - col("mean")) * step / hours_to_next
    ).otherwise(0)
    return (
        _compute_hourly_means(spark, data_dir)
        .withColumns(
            {
                "distance": lead("hour").over(series_window) - col("hour"),
                "next_mean": lead("mean").over(series_window),
            }
        )
        .withColumn("step", explode(sequence(lit(0), last_step)))
        .select(
            "series_id",
            hour_start(col("hour") + step).alias("hour_start"),
            when(step == 0, col("readings")).otherwise(0).alias("readings"),
            (col("mean") + delta).alias("intensity"),
        )
    )


def lowest_intensity_window(
    spark: SparkSession, data_dir: str, *, hours: int = 4
) -> DataFrame:
    """Find the window with the lowest mean intensity per series and day, the earliest if tied."""
    forward_window = (
        Window.partitionBy(*SERIES_DAY).orderBy("hour").rangeBetween(0, hours - 1)
    )
    window_mean = when(
        count("value").over(forward_window) == hours, avg("value").over(forward_window)
    )
    candidate = when(col("window_mean").isNotNull(), struct("window_mean", "hour"))
    block_day = date_from_unix_date(floor(col("hour") / 24).cast("int"))
    return (
        _compute_hourly_means(spark, data_dir)
        .withColumns({"block_day": block_day, "value": round_half_up(col("mean"))})
        .withColumn("window_mean", window_mean)
        .groupBy(*SERIES_DAY)
        .agg(F.min(candidate).alias("best"), avg("value").alias("day_mean"))
        .filter(col("best").isNotNull())
        .select(
            *SERIES_DAY,
            hour_start("best.hour").alias("window_start"),
            "best.window_mean",
            "day_mean",
        )
    )


def _compute_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = compute_hourly_totals(
        current_readings(read_input(spark, data_dir, "grid_readings"))
    )
    mean = col("total") / col("readings")
    return totals.select("series_id", "hour", "readings", mean.alias("mean"))
