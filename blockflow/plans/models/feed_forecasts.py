"""Evaluate and calibrate the forecasts that the feeds publish with their readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    trunc,
)

from blockflow.functions.alerts import DEFAULT_ALERT_RULE
from blockflow.functions.times import to_utc_date, utc_timestamp_literal
from blockflow.operators.readings import MAX_PLAUSIBLE_INTENSITY, current_readings
from blockflow.sources.inputs import read_input


def forecast_accuracy(
    spark: SparkSession, data_dir: str, *, limit: int = DEFAULT_ALERT_RULE.limit
) -> DataFrame:
    """Compute each feed's weekly forecast errors and its breach hits, misses and false alarms."""
    error = col("forecast").cast("bigint") - col("intensity")
    predicted_breach = col("forecast") > limit
    actual_breach = col("intensity") > limit
    return (
        _load_forecast_readings(spark, data_dir)
        .groupBy("series_id", trunc(to_utc_date("ts"), "week").alias("week_start"))
        .agg(
            count("*").alias("readings"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            count_if(predicted_breach & actual_breach).alias("hits"),
            count_if(~predicted_breach & actual_breach).alias("misses"),
            count_if(predicted_breach & ~actual_breach).alias("false_alarms"),
        )
    )


def forecast_calibration(
    spark: SparkSession, data_dir: str, *, test_from: datetime = datetime(2024, 1, 8)
) -> DataFrame:
    """Fit a linear regression of intensity on forecast per feed, and evaluate it on later readings.

    Test readings are pre-aggregated to counts per forecast and intensity before being joined to
    the coefficients, which keeps the join small for high-volume series.
    """
    is_plausible = col("intensity").between(0, MAX_PLAUSIBLE_INTENSITY)
    readings = _load_forecast_readings(spark, data_dir).filter(is_plausible)
    is_test = col("ts") >= utc_timestamp_literal(test_from)
    coefficients = (
        readings.filter(~is_test)
        .groupBy("series_id")
        .agg(
            count("*").alias("train_rows"),
            regr_slope("intensity", "forecast").alias("slope"),
            regr_intercept("intensity", "forecast").alias("intercept"),
            (F.min("forecast") < F.max("forecast")).alias("varies"),
        )
        .filter("varies")
    )
    test_counts = (
        readings.filter(is_test).groupBy("series_id", "forecast", "intensity").count()
    )
    predictions = {
        "raw_mae": col("forecast").cast("double"),
        "calibrated_mae": col("slope") * col("forecast") + col("intercept"),
    }
    mae_columns = [
        (
            F.sum(F.abs(predicted - col("intensity")) * col("count")) / F.sum("count")
        ).alias(name)
        for name, predicted in predictions.items()
    ]
    return (
        coefficients.join(test_counts, "series_id", "left")
        .groupBy("series_id", "train_rows", "slope", "intercept")
        .agg(coalesce(F.sum("count"), lit(0)).alias("test_rows"), *mae_columns)
        .select(
            "series_id", "train_rows", "test_rows", "slope", "intercept", *predictions
        )
    )


def _load_forecast_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    current = current_readings(read_input(spark, data_dir, "grid_readings"), "forecast")
    return current.filter(col("forecast").isNotNull())
