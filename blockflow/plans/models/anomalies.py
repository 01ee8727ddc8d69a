"""Detect anomalous readings in each series, whether or not they exceed the alert limit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    floor,
    get,
    greatest,
    hour,
    lit,
    log,
    month,
    percentile,
    struct,
)

from blockflow.functions.alerts import DEFAULT_ALERT_RULE
from blockflow.functions.times import to_utc_date, epoch_hour
from blockflow.operators.joins import enable_skew_join
from blockflow.operators.readings import current_readings
from blockflow.runtime import cached, checkpoint_to_shared_dir, resolve_output_dir
from blockflow.sinks.tables import publish
from blockflow.sources.inputs import read_input

CONTEXT_KEYS = ("series_id", "season", "hour_of_day")

# A baseline uses the first grouping level with enough readings, falling back to all readings.
BASELINE_LEVELS = {
    "series_season_hour": CONTEXT_KEYS,
    "series_hour": ("series_id", "hour_of_day"),
    "series": ("series_id",),
    "zone": ("zone_id",),
}

# Meteorological seasons, beginning with December to February.
SEASONS = ["winter", "spring", "summer", "autumn"]

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Floor the spread at about 5% of the median, so small changes in a flat feed are not flagged.
_MIN_SPREAD = 0.05


def reading_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = 4.0,
    min_readings: int = 10,
    limit: int = DEFAULT_ALERT_RULE.limit,
) -> DataFrame:
    """Fit a baseline per series, season and hour, and return the anomalous readings.

    Every reading is scored. Contexts with fewer than `min_readings` fall back to a coarser
    grouping level, recorded in `basis`.

    Intensity varies in proportion to its level, so `spread` is computed on a log scale and `score`
    is a robust z-score on that scale. `missed_by_limit` flags anomalies that do not exceed the
    fixed limit. `unusual_in_zone` counts the zone's series with an anomaly in the same hour: a
    high count suggests weather, while a single series suggests a faulty feed.
    """
    output_path = resolve_output_dir(spark, output_dir)
    current = current_readings(read_input(spark, data_dir, "grid_readings"))
    zones = read_input(spark, data_dir, "grid_series").select("series_id", "zone_id")
    with cached(current.select("series_id", "ts", "intensity")) as readings:
        baselines = publish(
            fit_baselines(readings, zones, min_readings), f"{output_path}/reading_norms"
        )
        outliers = score_readings(readings, baselines).filter(
            F.abs("score") > threshold
        )
        anomalies = publish(
            outliers.join(zones, "series_id", "left"), f"{output_path}/unusual_readings"
        )
    anomalies = anomalies.withColumn("hour", epoch_hour("ts"))
    zone_hour_counts = anomalies.groupBy("zone_id", "hour").agg(
        count_distinct("series_id").alias("unusual_in_zone")
    )
    return anomalies.join(
        enable_skew_join(zone_hour_counts), ["zone_id", "hour"], "left"
    ).select(
        "series_id",
        "zone_id",
        "ts",
        "intensity",
        "basis",
        "usual",
        "spread",
        "score",
        (col("intensity") <= limit).alias("missed_by_limit"),
        "unusual_in_zone",
    )


def fit_baselines(
    readings: DataFrame, zones: DataFrame, min_readings: int
) -> DataFrame:
    """Return the median (`usual`), `spread` and grouping level (`basis`) per observed context.

    The median and quartiles are robust to the outliers being detected. They are computed from
    counts per intensity, so memory per group is bounded regardless of the number of readings.
    """
    counts = (
        readings.withColumns(_context_columns())
        .groupBy(*CONTEXT_KEYS, "intensity")
        .count()
    )
    counts = checkpoint_to_shared_dir(
        enable_skew_join(counts).join(zones, "series_id", "left")
    )
    contexts = counts.select(*CONTEXT_KEYS, "zone_id").distinct()
    for level, keys in BASELINE_LEVELS.items():
        eligible_baselines = _compute_baselines(counts, keys).filter(
            col("readings") >= min_readings
        )
        baseline = struct(lit(level).alias("basis"), "usual", "spread").alias(level)
        contexts = contexts.join(
            enable_skew_join(eligible_baselines.select(*keys, baseline)),
            list(keys),
            "left",
        )
    global_baseline = _compute_baselines(counts, ()).first()
    fallback = struct(
        lit("all").alias("basis"),
        *(
            lit(global_baseline[name]).cast("double").alias(name)
            for name in ("usual", "spread")
        ),
    )
    return contexts.withColumn("norm", coalesce(*BASELINE_LEVELS, fallback)).select(
        *CONTEXT_KEYS, "norm.*"
    )


def score_readings(readings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add `basis`, `usual`, `spread` and `score`; all are null if the context has no baseline."""
    score = (_log_intensity(col("intensity")) - _log_intensity(col("usual"))) / col(
        "spread"
    )
    joined = readings.withColumns(_context_columns()).join(
        baselines, list(CONTEXT_KEYS), "left"
    )
    return joined.select(
        *readings.columns, "basis", "usual", "spread", score.alias("score")
    )


def _compute_baselines(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    spread = greatest(
        (_log_intensity(q3) - _log_intensity(q1)) / _IQR_PER_STDDEV, lit(_MIN_SPREAD)
    )
    return (
        counts.groupBy(*keys)
        .agg(
            F.sum("count").alias("readings"),
            percentile("intensity", [0.25, 0.5, 0.75], col("count")).alias("quartiles"),
        )
        .select(*keys, "readings", median.alias("usual"), spread.alias("spread"))
    )


def _log_intensity(intensity: Column) -> Column:
    return log(greatest(intensity, lit(1.0)))


def _context_columns() -> dict[str, Column]:
    season_index = floor(month(to_utc_date("ts")) % 12 / 3).cast("int")
    return {"season": get(lit(SEASONS), season_index), "hour_of_day": hour("ts")}
