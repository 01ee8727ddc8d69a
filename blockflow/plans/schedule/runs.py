"""Derive catch-up runs, silent load failures and notifications from the task attempt history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from blockflow.defaults import AS_OF
from blockflow.functions.alerts import build_completion_notice
from blockflow.functions.times import to_utc_date, start_of_day
from blockflow.operators.days import get_stored_days
from blockflow.operators.intervals import expand_scheduled_days
from blockflow.operators.tasks import LOAD, NOTIFY, is_success, aggregate_run_states
from blockflow.runtime import resolve_output_dir
from blockflow.schemas import SERIES_RUN, TASK_RUNS_SCHEMA, select_fields
from blockflow.sinks.tables import Table, partition_by_period
from blockflow.sources.inputs import read_input
from blockflow.sources.services import is_http_ok

ATTEMPT_SCHEMA = select_fields(TASK_RUNS_SCHEMA, "attempt_id", "series_id", "run_date")
NOTIFICATIONS_SCHEMA = {**ATTEMPT_SCHEMA, "subject": "string", "body": "string"}


def catchup_runs(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List runs that are due but incomplete, with the task to resume from and its attempt count."""
    due_runs = expand_scheduled_days(read_input(spark, data_dir, "grid_series"), as_of)
    run_states = aggregate_run_states(read_input(spark, data_dir, "task_runs"))
    is_loaded = col("loaded")
    attempts = when(is_loaded, col("notify_tries")).otherwise(col("load_tries"))
    return (
        due_runs.join(run_states, list(SERIES_RUN), "left")
        .filter(~(is_loaded & col("notified")).eqNullSafe(True))
        .select(
            *SERIES_RUN,
            when(is_loaded, NOTIFY).otherwise(LOAD).alias("resume_at"),
            coalesce(attempts, lit(0)).alias("tries"),
        )
    )


def silent_load_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose load reported success but whose day is missing from the fact table.

    `ok_responses` distinguishes data that was never delivered from data lost during ingestion.
    """
    loaded_runs = aggregate_run_states(read_input(spark, data_dir, "task_runs")).filter(
        "loaded"
    )
    stored_days = get_stored_days(read_input(spark, data_dir, "stored_blocks"))
    is_daily_run = (col("job") == "daily") & (
        col("run_start") == start_of_day("run_start")
    )
    ok_response_counts = (
        read_input(spark, data_dir, "stats_responses")
        .filter(is_http_ok() & is_daily_run)
        .groupBy("series_id", to_utc_date("run_start").alias("run_date"))
        .count()
    )
    return (
        loaded_runs.join(stored_days, list(SERIES_RUN), "left_anti")
        .join(ok_response_counts, list(SERIES_RUN), "left")
        .select(
            *SERIES_RUN, "notified", coalesce("count", lit(0)).alias("ok_responses")
        )
    )


def run_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a completion notification to the outbox for each successful attempt without one."""
    base_dir = resolve_output_dir(spark, output_dir)
    outbox = Table(
        spark,
        f"{base_dir}/notices",
        NOTIFICATIONS_SCHEMA,
        partition_by_period(spark, "run_date"),
    )
    successes = read_input(spark, data_dir, "task_runs").filter(is_success())
    outbox.append_new(
        successes.select(*ATTEMPT_SCHEMA, *build_completion_notice()), ["attempt_id"]
    )
    return outbox.read().drop("run_date")
