"""Forecast daily values and alert risk with linear models trained across all series.

Features are relative to each series' own recent history, so one model applies to every series,
including those not seen in training.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    rint,
    transform,
    weekday,
    when,
)

from blockflow.defaults import FIRST_TEST_DAY
from blockflow.folders import claim_output_dir
from blockflow.functions.alerts import DEFAULT_ALERT_RULE, AlertRule
from blockflow.operators.days import compute_daily_alerts, day_values, lookback_window
from blockflow.operators.readings import MAX_PLAUSIBLE_INTENSITY
from blockflow.runtime import checkpoint_to_shared_dir, resolve_output_dir
from blockflow.schemas import SERIES_DAY
from blockflow.sources.inputs import read_input

# Floating-point sums vary slightly between runs, so round risk scores well above that noise.
_RISK_DECIMALS = 6


def two_day_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Train a two-day-ahead forecast of each series' daily average, and predict the test days.

    A ridge regression predicts the deviation from the series' eight-week rolling mean, using recent
    deviations and the weekday. Days with implausible values are predicted but never trained on.
    The features are integer-valued, so their sums are exact and training is deterministic.
    """
    plausible_value = when(
        col("day_value").between(1, MAX_PLAUSIBLE_INTENSITY), col("day_value")
    )
    rolling_mean = col("level")
    deviations = [_lagged_mean(max_lag) - rolling_mean for max_lag in (2, 3, 8, 22)]
    features = [*deviations, *(flag * rolling_mean for flag in _one_hot_weekday())]
    daily_features = checkpoint_to_shared_dir(
        day_values(read_input(spark, data_dir, "stored_blocks"))
        .withColumn("value", plausible_value)
        .withColumn("baseline", F.max("day_value").over(lookback_window(2, 2)))
        .withColumn("level", _lagged_mean(57))
        .withColumns({"inputs": array(*features), "label": col("value") - rolling_mean})
        .filter(col("baseline").isNotNull())
    )
    is_test_day = col("block_day") >= first_test_day
    training_set = _build_training_set(
        daily_features.filter(~is_test_day), len(features), neutral_labels=(-1.0, 1.0)
    )
    estimator = LinearRegression(solver="normal", regParam=0.01, fitIntercept=False)
    model_path = f"{resolve_output_dir(spark, output_dir)}/forecast_model"
    model = _save_and_reload(spark, estimator.fit(training_set), model_path)
    predicted = coalesce(
        rolling_mean + col("prediction"), col("baseline").cast("double")
    )
    return model.transform(_with_features(daily_features.filter(is_test_day))).select(
        *SERIES_DAY,
        col("day_value").alias("actual"),
        "baseline",
        predicted.alias("predicted"),
    )


def alert_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_test_day: date = FIRST_TEST_DAY,
    rule: AlertRule = DEFAULT_ALERT_RULE,
) -> DataFrame:
    """Train a model of each series' next-day alert probability, and score the test days.

    The logistic regression uses the weekday, plus the mean log peak-to-limit ratio and the alert
    rate over the previous 1, 7 and 28 days.
    """
    # Clip the peak-to-limit ratio to [0.25, 4] to reduce the influence of faulty values.
    log_peak_ratio = log(least(greatest(col("peak") / rule.limit, lit(0.25)), lit(4.0)))
    label = col("is_alert").cast("double")
    windows = [lookback_window(max_lag, 1) for max_lag in (1, 7, 28)]
    features = [
        *(
            avg(col_name).over(window)
            for col_name in ("nearness", "label")
            for window in windows
        ),
        *_one_hot_weekday()[1:],
    ]
    daily_features = checkpoint_to_shared_dir(
        compute_daily_alerts(read_input(spark, data_dir, "stored_blocks"), rule)
        .withColumns({"nearness": log_peak_ratio, "label": label})
        .withColumn("inputs", array(*features))
        .withColumn("follows_known_day", count("label").over(windows[0]) > 0)
        .filter("follows_known_day")
    )
    is_test_day = col("block_day") >= first_test_day
    training_set = _build_training_set(
        daily_features.filter(~is_test_day), len(features), neutral_labels=(0.0, 1.0)
    )
    estimator = LogisticRegression(regParam=1e-3, maxIter=20, tol=1e-4)
    model_path = f"{resolve_output_dir(spark, output_dir)}/risk_model"
    model = _save_and_reload(spark, estimator.fit(training_set), model_path)
    risk = F.round(vector_to_array(col("probability"))[1], _RISK_DECIMALS)
    scored = model.transform(_with_features(daily_features.filter(is_test_day)))
    return scored.select(*SERIES_DAY, "is_alert", risk.alias("risk"))


def _lagged_mean(max_lag: int) -> Column:
    """Return the rounded mean of `value` over lags of 2 to `max_lag` days.

    Lag 2 is the most recent day available at forecast time.
    """
    return rint(avg("value").over(lookback_window(max_lag, 2)))


def _one_hot_weekday() -> list[Column]:
    return [(weekday("block_day") == day).cast("double") for day in range(7)]


def _with_features(df: DataFrame) -> DataFrame:
    filled_inputs = transform("inputs", lambda x: coalesce(x, lit(0.0)))
    return df.withColumn("features", array_to_vector(filled_inputs))


def _build_training_set(
    df: DataFrame, num_features: int, neutral_labels: Sequence[float]
) -> DataFrame:
    """Return the labelled rows, plus a weak prior that yields a neutral model if there are none."""
    prior = df.sparkSession.range(1, numPartitions=1).select(
        lit([0.0] * num_features).alias("inputs"),
        explode(lit(list(neutral_labels))).alias("label"),
    )
    labelled = df.filter(col("label").isNotNull()).select("inputs", "label")
    return _with_features(labelled.unionByName(prior))


def _save_and_reload(spark: SparkSession, model: Model, path: str) -> Model:
    """Save and reload a model, so that scoring uses the same artifact that consumers will load."""
    model_path = claim_output_dir(spark, path, type(model).__name__)
    model.write().overwrite().save(model_path)
    return type(model).load(model_path)
