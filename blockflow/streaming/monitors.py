"""Streaming monitors for threshold breaches, feed outages and missing responses."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lead,
    lit,
    sequence,
    sort_array,
    stack,
    struct,
)

from blockflow.functions.alerts import DEFAULT_ALERT_RULE
from blockflow.functions.times import (
    DAY,
    to_utc_date,
    utc_timestamp_literal,
    time_bucket_index,
)
from blockflow.operators.intervals import sessionize_intervals
from blockflow.operators.merge import filter_by_batch_keys
from blockflow.operators.readings import drop_incomplete_readings
from blockflow.operators.tasks import LOAD, filter_daily_attempts
from blockflow.runtime import cached, run_concurrently
from blockflow.schemas import READINGS_SCHEMA, to_ddl, select_fields
from blockflow.sinks.tables import (
    DoubleBufferedTable,
    Table,
    partition_by_day,
    partition_by_period,
)
from blockflow.streaming.job import StreamJob

SPAN_SCHEMA = {
    "series_id": "bigint",
    "first_ts": "timestamp_ntz",
    "last_ts": "timestamp_ntz",
}
INCIDENTS_SCHEMA = {**SPAN_SCHEMA, "breaches": "bigint", "peak": "smallint"}
OUTAGES_SCHEMA = {
    "series_id": "bigint",
    "last_seen": "timestamp_ntz",
    "resumed_at": "timestamp_ntz",
}
MATCHES_SCHEMA = {
    "attempt_id": "bigint",
    "request_id": "bigint",
    "series_id": "bigint",
    "task_status": "string",
    "http_status": "int",
}


class BreachSessions(StreamJob):
    """Sessionizes readings above the limit into incidents. A late reading may merge two incidents.

    Each row of `incidents` also stores per-day aggregates in `days`. A batch recomputes only the
    series and days it contains and merges them with the remaining days of adjacent incidents, so
    even an incident spanning months needs no full recomputation.
    """

    inputs = ("grid_readings",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        limit: int = DEFAULT_ALERT_RULE.limit,
        max_gap: timedelta = timedelta(hours=2),
    ):
        if not timedelta(seconds=1) <= max_gap <= DAY:
            raise ValueError("max_gap lies between a second and a day")
        super().__init__(spark, output_dir)
        self.limit = limit
        self.max_gap = max_gap
        breaches_schema = select_fields(
            READINGS_SCHEMA, "reading_id", "series_id", "ts", "intensity"
        )
        self.breaches = Table(
            spark, f"{self.folder}/breaches", breaches_schema, partition_by_day("ts")
        )
        incidents_schema = {
            **INCIDENTS_SCHEMA,
            "days": f"array<struct<{to_ddl(INCIDENTS_SCHEMA)}>>",
        }
        self.incidents = Table(
            spark,
            f"{self.folder}/incidents",
            incidents_schema,
            partition_by_day("last_ts"),
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        return drop_incomplete_readings(readings).filter(col("intensity") > self.limit)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        affected_days = self.breaches.append_new(batch, ["reading_id"])
        if not affected_days:
            return
        key_cols = ("series_id", "day")
        batch_keys = batch.select(
            "series_id", to_utc_date("ts").alias("day")
        ).distinct()
        breaches = self.breaches.read(affected_days).withColumn(
            "day", to_utc_date("ts")
        )
        aggs = [count("*").alias("breaches"), F.max("intensity").alias("peak")]
        updated_spans = _aggregate_bucket_spans(
            filter_by_batch_keys(breaches, batch_keys, key_cols), self.max_gap, *aggs
        )

        padded_days = sequence(to_utc_date("first_ts") - 1, to_utc_date("last_ts") + 1)
        candidates = self.incidents.read_from(affected_days[0] - DAY).filter(
            col("first_ts") < utc_timestamp_literal(affected_days[-1]) + lit(2 * DAY)
        )
        candidate_days = candidates.select(
            "series_id", "first_ts", explode(padded_days).alias("day")
        )
        matched_days = filter_by_batch_keys(candidate_days, batch_keys, key_cols)
        affected_incidents = filter_by_batch_keys(
            candidates, matched_days, ["series_id", "first_ts"]
        )
        unchanged_days = (
            affected_incidents.select(inline("days"))
            .withColumn("day", to_utc_date("last_ts"))
            .join(batch_keys, list(key_cols), "left_anti")
        )
        self.incidents.revise(
            affected_incidents,
            self._incidents(updated_spans.unionByName(unchanged_days.drop("day"))),
        )

    def result(self) -> DataFrame:
        return self.incidents.read().select(*INCIDENTS_SCHEMA)

    def _incidents(self, spans: DataFrame) -> DataFrame:
        aggs = [
            *_span_bounds_aggs(),
            F.sum("breaches").alias("breaches"),
            F.max("peak").alias("peak"),
        ]
        return (
            sessionize_intervals(
                spans, ["series_id"], "first_ts", "last_ts", self.max_gap
            )
            .groupBy("series_id", "chain", to_utc_date("last_ts").alias("day"))
            .agg(*aggs)
            .groupBy("series_id", "chain")
            .agg(
                *aggs, sort_array(collect_list(struct(*INCIDENTS_SCHEMA))).alias("days")
            )
        )


class FeedSilences(StreamJob):
    """Detects outages: gaps in a series' readings that last longer than `patience`.

    The state consists of each series' first and last timestamps and the closed outages between
    them (`silences`), partitioned by end date. A batch updates only the outages it overlaps.
    Ongoing outages are stored in `open_silences`.
    """

    inputs = ("grid_readings",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        patience: timedelta = timedelta(hours=6),
    ):
        super().__init__(spark, output_dir)
        self.patience = patience
        self.extents = DoubleBufferedTable(
            spark, f"{self.folder}/series_extents", SPAN_SCHEMA
        )
        self.silences = Table(
            spark,
            f"{self.folder}/silences",
            OUTAGES_SCHEMA,
            partition_by_day("resumed_at"),
        )
        self.open_silences = Table(
            spark, f"{self.folder}/open_silences", OUTAGES_SCHEMA
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        return drop_incomplete_readings(readings).select("series_id", "ts")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        min_ts, max_ts = batch.agg(F.min("ts"), F.max("ts")).first()
        if not min_ts:
            return
        with cached(_aggregate_bucket_spans(batch, self.patience)) as spans:
            extents, batch_extents = self.extents.read(), spans.groupBy(
                "series_id"
            ).agg(*_span_bounds_aggs())
            overlapping_outages = (
                self.silences.read_from(min_ts.date())
                .filter(col("last_seen") < utc_timestamp_literal(max_ts))
                .join(batch_extents, "series_id")
                .filter("last_seen < last_ts AND resumed_at > first_ts")
            )
            covered_spans = spans.unionByName(
                filter_by_batch_keys(extents, batch_extents, ["series_id"])
            )
            self.silences.revise(
                overlapping_outages, self._uncovered(covered_spans, overlapping_outages)
            )
            self.extents.replace(
                extents.union(batch_extents)
                .groupBy("series_id")
                .agg(*_span_bounds_aggs())
            )
        extents = self.extents.read()
        (max_ts,) = extents.agg(F.max("last_ts")).first()
        stale_series = extents.filter(
            col("last_ts") < utc_timestamp_literal(max_ts) - lit(self.patience)
        )
        open_outage_cols = {"last_seen": col("last_ts"), "resumed_at": lit(None)}
        self.open_silences.replace(stale_series.withColumns(open_outage_cols))

    def result(self) -> DataFrame:
        return self.silences.read().union(self.open_silences.read())

    def _uncovered(self, spans: DataFrame, known_gaps: DataFrame) -> DataFrame:
        """Find coverage gaps longer than `patience` using a sweep line.

        Each span adds one to the coverage count over its interval, and each known gap subtracts one.
        """

        def to_coverage_deltas(
            df: DataFrame, increment_col: str, decrement_col: str
        ) -> DataFrame:
            deltas = stack(
                lit(2), col(increment_col), lit(1), col(decrement_col), lit(-1)
            )
            return df.select("series_id", deltas.alias("last_seen", "step"))

        series_window = Window.partitionBy("series_id").orderBy("last_seen")
        exceeds_threshold = col("resumed_at") - col("last_seen") > lit(self.patience)
        return (
            to_coverage_deltas(spans, "first_ts", "last_ts")
            .union(to_coverage_deltas(known_gaps, "resumed_at", "last_seen"))
            .withColumn("covers", F.sum("step").over(series_window))
            .withColumn("resumed_at", lead("last_seen").over(series_window))
            .filter((col("covers") == 0) & exceeds_threshold)
        )


class TaskResponseJoin(StreamJob):
    """Joins each daily load attempt to the responses fetched shortly after it started.

    Spark's stream-stream outer join withholds unmatched rows until the watermark passes and then
    drops late matches. This job instead stores both streams in one `events` table and recomputes
    the join for the partitions a batch affects, so an attempt appears immediately and its response
    can arrive arbitrarily late.
    """

    inputs = ("task_runs", "stats_responses")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        within: timedelta = timedelta(seconds=60),
    ):
        if not timedelta(seconds=1) <= within <= DAY:
            raise ValueError("within lies between a second and a day")
        super().__init__(spark, output_dir)
        self.within = within
        partitioning = partition_by_period(spark, "moment")
        matches_schema = {**MATCHES_SCHEMA, "moment": "timestamp_ntz"}
        events_schema = {**matches_schema, "is_try": "boolean", "event_id": "bigint"}
        self.events = Table(
            spark, f"{self.folder}/tries_and_responses", events_schema, partitioning
        )
        self.matches = Table(
            spark, f"{self.folder}/matches", matches_schema, partitioning
        )

    def prepare(self, task_runs: DataFrame, responses: DataFrame) -> DataFrame:
        attempts = filter_daily_attempts(task_runs, LOAD).select(
            "attempt_id",
            "series_id",
            col("status").alias("task_status"),
            col("started_at").alias("moment"),
        )
        daily_responses = responses.filter(col("job") == "daily").select(
            "request_id",
            "series_id",
            col("status").alias("http_status"),
            col("fetched_at").alias("moment"),
        )
        event_key_cols = {
            "is_try": col("attempt_id").isNotNull(),
            "event_id": coalesce("attempt_id", "request_id"),
        }
        events = attempts.unionByName(daily_responses, allowMissingColumns=True)
        return events.filter(col("moment").isNotNull()).withColumns(event_key_cols)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # A response may match an attempt in the previous partition.
        lookback_times = batch.filter(~col("is_try")).select(
            (col("moment") - lit(self.within)).alias("moment")
        )
        batch_periods, lookback_periods = run_concurrently(
            self.spark,
            lambda: self.events.append_new(batch, ["is_try", "event_id"]),
            lambda: self.events.partitions_of(lookback_times),
        )
        if periods := sorted({*batch_periods, *lookback_periods}):
            attempts = self.events.read(periods).filter("is_try")
            responses = self.events.read_with_next(periods).filter("NOT is_try")
            self.matches.replace_partitions(self._match(attempts, responses))

    def result(self) -> DataFrame:
        return self.matches.read().select(*MATCHES_SCHEMA)

    def _match(self, attempts: DataFrame, responses: DataFrame) -> DataFrame:
        """Range join attempts to responses, using series and time bucket as the join keys.

        A matching attempt starts in either the response's bucket or the previous one.
        """
        bucket = time_bucket_index("moment", self.within)
        candidates = responses.select(
            "request_id",
            "http_status",
            col("series_id").alias("answering_series"),
            col("moment").alias("fetched_at"),
            explode(array(bucket, bucket - 1)).alias("try_cell"),
        )
        latency = col("fetched_at") - col("moment")
        join_condition = (
            (col("series_id") == col("answering_series"))
            & (bucket == col("try_cell"))
            & (latency >= lit(timedelta(0)))
            & (latency < lit(self.within))
        )
        return attempts.drop("request_id", "http_status").join(
            candidates, join_condition, "left"
        )


def stream_breach_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize streamed readings above the alert limit into incidents per series."""
    return BreachSessions(spark, output_dir).replay(data_dir)


def stream_feed_silences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect feed outages in which a series stops reporting for more than six hours."""
    return FeedSilences(spark, output_dir).replay(data_dir)


def stream_task_response_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Left join load attempts to their responses, keeping attempts with no response."""
    return TaskResponseJoin(spark, output_dir).replay(data_dir)


def _aggregate_bucket_spans(
    readings: DataFrame, max_gap: timedelta, *aggs: Column
) -> DataFrame:
    """Aggregate readings into one span per series, day and time bucket.

    A bucket is too narrow to contain a gap longer than `max_gap`. Pre-aggregating limits the input
    of the downstream window function to a few spans per series and day, regardless of volume.
    """
    bucket_cols = [
        to_utc_date("ts").alias("day"),
        time_bucket_index("ts", max_gap).alias("cell"),
    ]
    return (
        readings.groupBy("series_id", *bucket_cols)
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *aggs)
        .drop("day", "cell")
    )


def _span_bounds_aggs() -> list[Column]:
    return [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
