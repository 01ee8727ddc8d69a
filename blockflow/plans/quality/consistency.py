"""Reconcile stored values against reference data, rollups and raw readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_count,
    bit_or,
    col,
    expr,
    lit,
    size,
    trunc,
    try_divide,
    when,
    year,
)

from blockflow.functions.times import HOUR, to_utc_date, is_whole_day, start_of_day
from blockflow.operators.bands import with_band_label
from blockflow.operators.days import day_values
from blockflow.operators.readings import current_readings, compute_daily_statistics
from blockflow.schemas import BLOCK_KEY, SERIES_DAY
from blockflow.sources.inputs import read_input


def index_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored block by its average intensity, using the band limits for its year."""
    stored = read_input(spark, data_dir, "stored_blocks").select(
        *BLOCK_KEY, "intensity_average"
    )
    bands = read_input(spark, data_dir, "band_limits")
    return with_band_label(stored, bands, "from_date", "band_label")


def index_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the service's index labels with labels derived from each year's band limits."""
    year_start = trunc(to_utc_date("from_date"), "year").alias("year_start")
    stored = read_input(spark, data_dir, "stored_blocks")
    counts = stored.groupBy(year_start, "intensity_index", "intensity_average").count()
    bands = read_input(spark, data_dir, "band_limits")
    return (
        with_band_label(counts, bands, "year_start", "band_label")
        .groupBy(year("year_start").alias("yr"), "intensity_index", "band_label")
        .agg(
            F.sum("count").alias("blocks"),
            F.min("intensity_average").alias("least_average"),
            F.max("intensity_average").alias("greatest_average"),
        )
        .withColumn(
            "agrees", (col("intensity_index") == col("band_label")).eqNullSafe(True)
        )
    )


def intraday_rollup_check(
    spark: SparkSession, data_dir: str, *, hours: int = 4
) -> DataFrame:
    """Roll up stored intraday blocks by day and compare their min and max with the daily blocks.

    A day has few slots, so each is aggregated separately to deduplicate without a second shuffle.
    """
    if hours not in (1, 2, 3, 4, 6, 8, 12):
        raise ValueError(f"blocks of {hours} hours don't divide a day")
    start = col("from_date")
    slot_hours = range(0, 24, hours)
    is_aligned = (start - start_of_day(start)).isin(
        [hour * HOUR for hour in slot_hours]
    )
    slot = when(
        is_aligned & (col("to_date") == start + lit(hours * HOUR)), F.hour(start)
    )
    is_intraday = col("slot").isNotNull()
    max_col = col("intensity_max")
    avg_col = col("intensity_average")
    min_col = col("intensity_min")
    slot_means = [F.max(when(col("slot") == hour, avg_col)) for hour in slot_hours]
    non_null_means = array_compact(array(*slot_means))
    total = aggregate(non_null_means, lit(0), lambda acc, value: acc + value)
    daily_rollup = (
        read_input(spark, data_dir, "stored_blocks")
        .withColumn("slot", slot)
        .filter(is_whole_day() | is_intraday)
        .groupBy("series_id", to_utc_date(start).alias("block_day"))
        .agg(
            bit_count(bit_or(expr("shiftleft(1, slot)"))).alias("blocks"),
            F.max(when(is_intraday, max_col)).alias("rolled_max"),
            try_divide(total, size(non_null_means)).alias("rolled_average"),
            F.min(when(is_intraday, min_col)).alias("rolled_min"),
            F.max(when(~is_intraday, max_col)).alias("daily_max"),
            F.min(when(~is_intraday, min_col)).alias("daily_min"),
        )
    )
    same_max = col("rolled_max") == col("daily_max")
    same_min = col("rolled_min") == col("daily_min")
    is_comparable = (
        (col("blocks") == 24 // hours) & same_max.isNotNull() & same_min.isNotNull()
    )
    return daily_rollup.filter(col("blocks") > 0).withColumn(
        "extremes_match", when(is_comparable, same_max & same_min)
    )


def stored_readings_reconcile(
    spark: SparkSession, data_dir: str, *, tolerance: int = 5
) -> DataFrame:
    """Reconcile stored daily averages with raw readings over the date range the readings cover."""
    readings = current_readings(read_input(spark, data_dir, "grid_readings"))
    computed = compute_daily_statistics(readings).select(
        *SERIES_DAY, col("intensity_average").alias("computed_average")
    )
    stored = day_values(read_input(spark, data_dir, "stored_blocks")).withColumnRenamed(
        "day_value", "stored_average"
    )
    computed_avg = col("computed_average")
    stored_avg = col("stored_average")
    measured_day = when(computed_avg.isNotNull(), col("block_day"))
    series_window = Window.partitionBy("series_id")
    in_date_range = col("block_day").between(
        F.min(measured_day).over(series_window), F.max(measured_day).over(series_window)
    )
    status = (
        when(stored_avg.isNull(), "not_stored")
        .when(computed_avg.isNull(), "no_readings")
        .when(F.abs(computed_avg.cast("int") - stored_avg) <= tolerance, "close")
        .otherwise("differs")
    )
    return (
        stored.join(computed, list(SERIES_DAY), "full")
        .withColumn("in_span", in_date_range)
        .filter("in_span")
        .select(*SERIES_DAY, stored_avg, computed_avg, status.alias("verdict"))
    )
