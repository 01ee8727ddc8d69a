"""Streaming jobs that derive current readings and block statistics from raw readings."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from blockflow.operators.merge import keep_latest, upsert
from blockflow.operators.readings import (
    READING_KEY,
    STATISTICS_SCHEMA,
    drop_incomplete_readings,
    statistics_aggregates,
)
from blockflow.runtime import run_concurrently
from blockflow.schemas import (
    BLOCK_KEY,
    BLOCKS_SCHEMA,
    READINGS_SCHEMA,
    RECEIPT_ORDER,
    create_empty_df,
    select_fields,
)
from blockflow.sinks.tables import (
    BatchLog,
    Table,
    partition_by_day,
    partition_by_period,
)
from blockflow.streaming.job import StreamJob

BLOCK_KEY_SCHEMA = select_fields(BLOCKS_SCHEMA, *BLOCK_KEY)
FINALIZED_BLOCKS_SCHEMA = {
    **BLOCK_KEY_SCHEMA,
    "readings": "bigint",
    "late_readings": "bigint",
    **STATISTICS_SCHEMA,
}


class DailyBlockStats(StreamJob):
    """Maintains daily statistics for each series.

    Spark's state store holds one running aggregate per series and day, and each batch emits those
    that changed. They are totals rather than deltas, so the upsert is idempotent.
    """

    inputs = ("grid_readings",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        partitioning = partition_by_period(spark, "from_date")
        self.blocks = Table(
            spark,
            f"{self.folder}/daily_stats",
            {**BLOCK_KEY_SCHEMA, **STATISTICS_SCHEMA},
            partitioning,
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        daily_groups = drop_incomplete_readings(readings).groupBy(
            "series_id", window("ts", "1 day")
        )
        return _with_bounds(daily_groups.agg(*statistics_aggregates()))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.blocks.merge(batch, partial(upsert, keys=BLOCK_KEY))

    def result(self) -> DataFrame:
        return self.blocks.read()


class CurrentReadings(StreamJob):
    """Maintains the most recently received reading for each series and timestamp.

    A retraction is stored as a tombstone (a row with null intensity), so an older version that
    arrives out of order cannot restore the reading.

    With late data, every batch of a backlog would rewrite weeks of daily partitions. A replay
    therefore stages all batches after the first in `waiting` and merges each day once at the end.
    """

    inputs = ("grid_readings",)

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        schema = {**select_fields(READINGS_SCHEMA, *READING_KEY), **READINGS_SCHEMA}
        self.versions = Table(
            spark, f"{self.folder}/current_readings", schema, partition_by_day("ts")
        )
        self.quarantine = BatchLog(
            spark, f"{self.folder}/untimed_readings", READINGS_SCHEMA
        )
        unshuffled_partitioning = replace(partition_by_day("ts"), gathered=False)
        self.waiting = Table(
            spark, f"{self.folder}/waiting_readings", schema, unshuffled_partitioning
        )
        # Days affected by each batch of the current replay; None outside a replay.
        self._replayed: list[Sequence[date]] | None = None

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        has_timestamp = col("ts").isNotNull()
        run_concurrently(
            self.spark,
            lambda: self._keep(batch.filter(has_timestamp)),
            lambda: self.quarantine.put(batch_id, batch.filter(~has_timestamp)),
        )

    def result(self) -> DataFrame:
        return drop_incomplete_readings(self.versions.read())

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        # Merge readings staged by an interrupted replay, as its checkpoint is already past them.
        self._merge_waiting()
        return super().start(*streams, every=every)

    def replay(self, data_dir: str, batch_bytes: int | None = None) -> DataFrame:
        self._replayed = []
        try:
            result = super().replay(data_dir, batch_bytes)
            return self.result() if self._merge_waiting(self._replayed) else result
        finally:
            self._replayed = None

    def _keep(self, readings: DataFrame) -> None:
        days = self.versions.partitions_of(readings)
        if self._replayed:
            self.waiting.append(readings)
        else:
            self._merge(readings, days)
        if self._replayed is not None:
            self._replayed.append(days)

    def _merge(self, readings: DataFrame, days: Sequence[date]) -> None:
        keep_latest_received = partial(
            keep_latest, keys=READING_KEY, order=RECEIPT_ORDER
        )
        self.versions.merge(readings, keep_latest_received, days)

    def _merge_waiting(self, days_by_batch: Sequence[Sequence[date]] = ()) -> bool:
        """Merge staged readings into `versions` and return whether there were any.

        Days are grouped by the last batch in `days_by_batch` that affected them, so no merge
        covers more partitions than that batch did.
        """
        pending_days = set(self.waiting.periods_between(date.min, date.max))
        if not pending_days:
            return False
        for days in (*reversed(days_by_batch), sorted(pending_days)):
            if days_to_merge := sorted(pending_days.intersection(days)):
                self._merge(self.waiting.read(days_to_merge), days_to_merge)
                pending_days.difference_update(days_to_merge)
        self.waiting.replace(create_empty_df(self.spark, READINGS_SCHEMA))
        return True


class FinalizedBlocks(StreamJob):
    """Maintains block statistics that are finalized once a grace period after the block has passed.

    Lateness is based on `received_at` rather than a watermark, so it is independent of arrival
    order. Each reading is stored once, in `on_time` or `late`, and affected days are recomputed.
    """

    inputs = ("grid_readings",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        block_hours: int = 4,
        grace: timedelta = timedelta(hours=48),
    ):
        if block_hours < 1 or 24 % block_hours:
            raise ValueError(f"blocks of {block_hours} hours don't divide a day")
        super().__init__(spark, output_dir)
        self.block = window("ts", f"{block_hours} hours")
        self.grace = grace
        on_time_schema = select_fields(
            READINGS_SCHEMA, "reading_id", "series_id", "ts", "intensity"
        )
        self.on_time = Table(
            spark,
            f"{self.folder}/on_time_readings",
            on_time_schema,
            partition_by_day("ts"),
        )
        self.late = Table(
            spark,
            f"{self.folder}/late_readings",
            READINGS_SCHEMA,
            partition_by_day("ts"),
        )
        self.blocks = Table(
            spark,
            f"{self.folder}/sealed_blocks",
            FINALIZED_BLOCKS_SCHEMA,
            partition_by_day("from_date"),
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        late_cutoff = self.block["end"] + lit(self.grace)
        return drop_incomplete_readings(readings).withColumn(
            "is_late", col("received_at") >= late_cutoff
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_late = col("is_late")
        on_time_days, late_days = run_concurrently(
            self.spark,
            lambda: self.on_time.append_new(batch.filter(~is_late), ["reading_id"]),
            lambda: self.late.append_new(batch.filter(is_late), ["reading_id"]),
        )
        days = sorted({*on_time_days, *late_days})
        # Union late readings with null intensity so they are counted but don't affect the statistics.
        readings = self.on_time.read(days).unionByName(
            self.late.read(days).select(*READING_KEY), allowMissingColumns=True
        )
        blocks = readings.groupBy("series_id", self.block).agg(
            *statistics_aggregates(),
            count_if(col("intensity").isNull()).alias("late_readings"),
        )
        self.blocks.replace_partitions(_with_bounds(blocks))

    def result(self) -> DataFrame:
        return self.blocks.read()


def stream_block_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each series' daily maximum, average and minimum as readings arrive."""
    return DailyBlockStats(spark, output_dir).replay(data_dir)


def stream_current_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the current readings from a stream with duplicates, corrections and retractions."""
    return CurrentReadings(spark, output_dir).replay(data_dir)


def stream_sealed_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate 4-hour blocks with a two-day grace period, storing late readings separately."""
    return FinalizedBlocks(spark, output_dir).replay(data_dir)


def _with_bounds(windowed: DataFrame) -> DataFrame:
    bounds = {"from_date": col("window.start"), "to_date": col("window.end")}
    return windowed.withColumns(bounds).drop("window")
