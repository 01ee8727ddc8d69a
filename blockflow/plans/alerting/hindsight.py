"""Analyze historical alerts: duration, changes after notification, and rule backtesting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    max_by,
    struct,
    unix_date,
    when,
)

from blockflow.functions.alerts import DEFAULT_ALERT_RULE, AlertRule
from blockflow.operators.days import daily_blocks, compute_daily_alerts
from blockflow.operators.intervals import with_streaks
from blockflow.operators.joins import enable_skew_join
from blockflow.operators.ordering import fill_forward
from blockflow.operators.tasks import NOTIFY, filter_daily_attempts, is_success
from blockflow.schemas import SERIES_DAY, SERIES_RUN
from blockflow.sources.inputs import read_input

SWEPT_LIMITS = range(100, 401, 20)
SWEPT_LEVELS = {"none": (), "high": ("high",), "high_and_above": ("high", "very high")}


def alert_episodes(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Group a series' consecutive alert days into episodes, split by non-alert or missing days."""
    alert_days = compute_daily_alerts(
        read_input(spark, data_dir, "stored_blocks"), rule
    ).filter("is_alert")
    highest_then_earliest = struct("peak", -unix_date("block_day"))
    return (
        with_streaks(alert_days, ["series_id"], "block_day")
        .groupBy("series_id", "streak")
        .agg(
            F.min("block_day").alias("first_day"),
            F.max("block_day").alias("last_day"),
            count("*").cast("int").alias("alert_days"),
            F.max("peak").alias("peak"),
            max_by("block_day", highest_then_earliest).alias("peak_day"),
        )
        .drop("streak")
    )


def alert_limit_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Sequence[int] = SWEPT_LIMITS,
    level_sets: Mapping[str, Sequence[str]] = SWEPT_LEVELS,
    rule: AlertRule = DEFAULT_ALERT_RULE,
) -> DataFrame:
    """Backtest every combination of limit and level set against the baseline `rule`.

    Days and series are pre-aggregated into counts by the attributes that rules depend on. Rules
    are evaluated on this small aggregate, so additional rules add little cost.
    """
    level_rules = {
        f"at_{name}": AlertRule(levels=labels) for name, labels in level_sets.items()
    }
    group_columns = ["peak", "alerts_today", *level_rules]
    rollup = (
        daily_blocks(read_input(spark, data_dir, "stored_blocks"), "intensity_max")
        .groupingSets([SERIES_DAY, ["series_id"]], *SERIES_DAY)
        .agg(
            F.max("intensity_max").alias("peak"),
            F.max(rule.alerts()).alias("alerts_today"),
            *(
                F.max(level_rule.by_index()).alias(name)
                for name, level_rule in level_rules.items()
            ),
        )
    )
    counts = rollup.groupBy(
        col("block_day").isNotNull().alias("is_day"), *group_columns
    ).count()
    # A zero-count placeholder row ensures that every rule appears even when the input is empty.
    placeholder = spark.range(1, numPartitions=1).select(col("id").alias("count"))
    level_matches = map_from_arrays(lit(list(level_sets)), array(*level_rules))
    is_alert = (col("peak") > col("max_limit")) | col("at_level")
    is_day = col("is_day")
    is_baseline_alert = col("alerts_today")
    return (
        counts.unionByName(placeholder, allowMissingColumns=True)
        .select("*", explode(level_matches).alias("levels", "at_level"))
        .withColumn("max_limit", explode(lit(sorted(set(limits)))))
        .groupBy("max_limit", "levels")
        .agg(
            _count_where(is_day & is_alert).alias("alert_days"),
            _count_where(~is_day & is_alert).alias("alert_series"),
            _count_where(is_day & is_alert & ~is_baseline_alert).alias(
                "newly_alerting"
            ),
            _count_where(is_day & ~is_alert & is_baseline_alert).alias(
                "no_longer_alerting"
            ),
        )
    )


def values_at_notification(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Return the values as of each sent notification, and whether the final alert status differs.

    Loads and notifications are unioned into one timeline per day to avoid a many-to-many join.
    Loads sort first on timestamp ties because their `attempt_id` is null.
    """
    loads = daily_blocks(read_input(spark, data_dir, "staged_blocks")).select(
        "series_id",
        col("block_day").alias("run_date"),
        col("loaded_at").alias("moment"),
        "load_id",
        "pos",
        struct(col("intensity_max").alias("max"), rule.alerts().alias("alert")).alias(
            "known"
        ),
    )
    notifications = (
        filter_daily_attempts(read_input(spark, data_dir, "task_runs"), NOTIFY)
        .filter(is_success() & col("started_at").isNotNull())
        .select("attempt_id", *SERIES_RUN, col("started_at").alias("moment"))
    )
    timeline = loads.unionByName(notifications, allowMissingColumns=True)
    final_values = loads.groupBy(*SERIES_RUN).agg(
        max_by("known", struct("moment", "load_id", "pos")).alias("final")
    )
    known, final = col("known"), col("final")
    return (
        fill_forward(
            timeline, SERIES_RUN, ["moment", "attempt_id", "load_id", "pos"], "known"
        )
        .filter(col("attempt_id").isNotNull())
        .join(enable_skew_join(final_values), list(SERIES_RUN), "left")
        .select(
            "attempt_id",
            *SERIES_RUN,
            known["max"].alias("known_max"),
            final["max"].alias("final_max"),
            known["alert"].alias("known_alert"),
            final["alert"].alias("final_alert"),
            (known["alert"] != final["alert"]).eqNullSafe(True).alias("flipped"),
        )
    )


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))
