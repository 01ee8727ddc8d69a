"""Select the best model from a set of candidates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnan, least, lit, struct, when

from blockflow.defaults import FIRST_TEST_DAY
from blockflow.operators.days import day_values, lookback_window
from blockflow.operators.readings import round_half_up
from blockflow.sources.inputs import read_input


def best_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest candidate accuracy for each model run, ignoring null and NaN scores."""
    score = when(~isnan("score"), col("score"))
    runs = read_input(spark, data_dir, "model_scores").groupBy("run_id")
    return runs.agg(F.max(score).alias("best_score"), count(score).alias("scores"))


def best_forecast_model(
    spark: SparkSession, data_dir: str, *, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Backtest three baseline forecasts per series and select the one with the lowest MAE.

    `A` predicts the value from two days earlier, `B` the value from seven days earlier, and `C`
    the rounded mean of the training period (the days before `first_test_day`).
    """
    value = col("day_value")
    is_test_day = col("block_day") >= first_test_day
    training_mean = avg(when(~is_test_day, value)).over(Window.partitionBy("series_id"))
    candidates = {
        "A": F.max(value).over(lookback_window(2, 2)),
        "B": F.max(value).over(lookback_window(7, 7)),
        "C": round_half_up(training_mean),
    }
    errors = {name: avg(F.abs(col(name).cast("int") - value)) for name in candidates}
    scores = [
        struct(mae.alias("mae"), lit(name).alias("name"))
        for name, mae in errors.items()
    ]
    return (
        day_values(read_input(spark, data_dir, "stored_blocks"))
        .withColumns(candidates)
        .filter(is_test_day)
        .dropna(subset=list(candidates))
        .groupBy("series_id")
        .agg(
            count("*").cast("int").alias("test_days"),
            *(mae.alias(f"mae_{name.lower()}") for name, mae in errors.items()),
            least(*scores)["name"].alias("best"),
        )
    )
