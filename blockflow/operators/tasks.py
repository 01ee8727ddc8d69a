"""Filter and aggregate task attempts for the daily workflow."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from blockflow.schemas import SERIES_RUN

# The daily workflow and its two tasks, in execution order.
DAILY_WORKFLOW = "grid_daily"
LOAD, NOTIFY = "load", "notify"


def is_success() -> Column:
    """Return whether an attempt succeeded. The status must match `success` exactly."""
    return col("status") == "success"


def filter_daily_attempts(task_runs: DataFrame, *task_keys: str) -> DataFrame:
    """Return the daily workflow's attempts for the given tasks, excluding null `series_id`s."""
    is_selected_task = (col("workflow") == DAILY_WORKFLOW) & col("task_key").isin(
        *task_keys
    )
    return task_runs.filter(is_selected_task & col("series_id").isNotNull())


def aggregate_run_states(task_runs: DataFrame) -> DataFrame:
    """Return each task's attempt count and whether any attempt succeeded, per daily run."""
    is_load = col("task_key") == LOAD
    return (
        filter_daily_attempts(task_runs, LOAD, NOTIFY)
        .groupBy(*SERIES_RUN)
        .agg(
            count_if(is_load).alias("load_tries"),
            count_if(~is_load).alias("notify_tries"),
            (count_if(is_load & is_success()) > 0).alias("loaded"),
            (count_if(~is_load & is_success()) > 0).alias("notified"),
        )
    )
