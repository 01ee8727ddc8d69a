"""Track state between runs so that the daily jobs can process data incrementally."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    least,
    struct,
)

from blockflow.functions.times import (
    DAY,
    to_utc_date,
    date_sequence,
    utc_timestamp_literal,
)
from blockflow.operators.intervals import sessionize_intervals, with_max_previous_end
from blockflow.operators.joins import enable_skew_join
from blockflow.operators.merge import filter_by_batch_keys
from blockflow.runtime import get_shuffle_partitions
from blockflow.sinks.tables import DoubleBufferedTable

_DATE_RANGES_SCHEMA = {"series_id": "bigint", "first_day": "date", "last_day": "date"}


class FinishedRuns:
    """Track finished runs as contiguous date ranges per series.

    A run is finished once it has its message. Each series stores one range more than it has gaps
    of unfinished runs, so state size does not depend on the length of its history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._stretches = DoubleBufferedTable(spark, path, _DATE_RANGES_SCHEMA)

    def still_due(self, series: DataFrame, as_of: date) -> DataFrame:
        """Expand `series` to one row per unfinished `run_date` that ended by `as_of`."""
        as_of_date = to_utc_date(utc_timestamp_literal(as_of))
        scheduled = series.dropna(subset="start_date")
        ranges_with_sentinel = self._stretches.read().union(
            scheduled.select("series_id", as_of_date, as_of_date)
        )
        # Repartition before the explode, since a few ranges can expand into many rows.
        repartitioned = ranges_with_sentinel.repartition(
            get_shuffle_partitions(series.sparkSession), "series_id"
        )
        pending_dates = date_sequence(
            greatest("start_date", date_add("reach", 1)),
            date_sub(least("first_day", as_of_date), 1),
        )
        return (
            with_max_previous_end(repartitioned, ["series_id"], "first_day", "last_day")
            .join(scheduled, "series_id")
            .select(*series.columns, explode(pending_dates).alias("run_date"))
        )

    def add(self, runs: DataFrame) -> None:
        """Mark runs, identified by `series_id` and `run_start`, as finished."""
        new_ranges = runs.select(
            "series_id", to_utc_date("run_start"), to_utc_date("run_start")
        )
        all_ranges = self._stretches.read().union(new_ranges)
        self._stretches.replace(
            sessionize_intervals(
                all_ranges, ["series_id"], "first_day", "last_day", DAY
            )
            .groupBy("series_id", "chain")
            .agg(
                F.min("first_day").alias("first_day"),
                F.max("last_day").alias("last_day"),
            )
        )


def drop_superseded(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Drop rows from `batch` whose key has a newer version in `existing`, compared by `order`."""
    version = struct(*order)
    latest_versions = (
        filter_by_batch_keys(existing, batch, keys)
        .groupBy(*keys)
        .agg(F.max(version).alias("newest"))
    )
    joined = batch.join(enable_skew_join(latest_versions), list(keys), "left")
    return joined.filter(col("newest").isNull() | (version >= col("newest"))).drop(
        "newest"
    )
