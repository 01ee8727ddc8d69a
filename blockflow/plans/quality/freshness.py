"""Monitor feed freshness and ingestion latency."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from blockflow.functions.times import DAY, utc_timestamp_literal, elapsed_whole_seconds
from blockflow.operators.quantiles import exact_percentiles
from blockflow.sources.inputs import read_input


def feed_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = datetime(2024, 1, 15),
    max_delay: timedelta = DAY,
) -> DataFrame:
    """Report each series' latest reading timestamp and ingestion delay in seconds.

    A reading is late if its delay exceeds `max_delay`. A series is stale if it has no reading
    within `max_delay` of `as_of`. Duplicate deliveries are counted once.
    """
    delays = (
        read_input(spark, data_dir, "grid_readings")
        .filter(
            col("ts").isNotNull() & (col("received_at") < utc_timestamp_literal(as_of))
        )
        .select("reading_id", "series_id", "ts", "received_at")
        .distinct()
        .withColumn("delay", elapsed_whole_seconds("ts", "received_at"))
    )
    totals = delays.groupBy("series_id").agg(
        count("*").alias("readings"),
        F.max("ts").alias("newest_ts"),
        count_if(col("delay") > max_delay.total_seconds()).alias("late_readings"),
    )
    percentiles = {"delay_p50": 50, "delay_p95": 95}
    is_fresh = (
        col("newest_ts") >= utc_timestamp_literal(as_of - max_delay)
    ).eqNullSafe(True)
    return (
        read_input(spark, data_dir, "grid_series")
        .join(totals, "series_id", "left")
        .join(
            exact_percentiles(delays, ["series_id"], "delay", percentiles),
            "series_id",
            "left",
        )
        .select("series_id", "readings", "newest_ts", *percentiles, "late_readings")
        .fillna(0, ["readings", "late_readings"])
        .withColumn("is_stale", ~is_fresh)
    )
