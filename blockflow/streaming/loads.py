"""Stream responses and staged blocks into the records, fact and outbox tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from blockflow.functions.alerts import MESSAGE, DEFAULT_ALERT_RULE, AlertRule
from blockflow.functions.times import is_whole_day
from blockflow.operators.merge import keep_latest, get_latest_rows
from blockflow.operators.records import (
    REJECTION_SCHEMA,
    is_valid_record,
    get_rejections,
    validate_responses,
    get_valid_records,
)
from blockflow.runtime import run_concurrently, get_shuffle_partitions
from blockflow.schemas import (
    BLOCK_KEY,
    BLOCKS_SCHEMA,
    LOAD_ORDER,
    SERIES_RUN,
    STAGED_BLOCKS_SCHEMA,
    STATS_RESPONSES_SCHEMA,
    select_fields,
)
from blockflow.sinks.facts import (
    REJECTED_BLOCKS_SCHEMA,
    has_bounds,
    get_rejected_blocks,
)
from blockflow.sinks.stores import open_store
from blockflow.sinks.tables import BatchLog, Table, partition_by_period
from blockflow.sources.feeds import STATS_FEED
from blockflow.sources.inputs import read_seed_blocks
from blockflow.streaming.job import StreamJob

STAGED_ROW_KEY = ("load_id", "pos")
RECORDS_SCHEMA = {
    "request_id": "bigint",
    "pos": "int",
    "fetched_at": "timestamp_ntz",
    **BLOCKS_SCHEMA,
}
OUTBOX_SCHEMA = {
    **select_fields(STAGED_BLOCKS_SCHEMA, *SERIES_RUN, *LOAD_ORDER),
    "status": "string",
    **MESSAGE,
}


class ResponseIngest(StreamJob):
    """Appends each valid record from the raw responses exactly once and quarantines the rest."""

    inputs = ("stats_responses",)

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.records = BatchLog(spark, f"{self.folder}/records", RECORDS_SCHEMA)
        self.quarantine = BatchLog(
            spark,
            f"{self.folder}/ingest_quarantine",
            {**STATS_RESPONSES_SCHEMA, **REJECTION_SCHEMA},
        )

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        # Repartition so that parsing uses all cores even when a micro-batch is a single file.
        repartitioned_df = responses_df.repartition(
            get_shuffle_partitions(self.spark), "request_id"
        )
        validated_df = validate_responses(repartitioned_df, STATS_FEED)
        # Micro-batches are cached, so null out quarantine-only fields on valid rows to save memory.
        quarantine_fields = struct(
            *(name for name in validated_df.columns if name not in RECORDS_SCHEMA)
        )
        return validated_df.select(
            *RECORDS_SCHEMA,
            when(~is_valid_record(), quarantine_fields).alias("evidence"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = batch_df.select(*RECORDS_SCHEMA, "evidence.*")
        run_concurrently(
            self.spark,
            lambda: self.records.put(batch_id, get_valid_records(validated_df)),
            lambda: self.quarantine.put(batch_id, get_rejections(validated_df)),
        )

    def result(self) -> DataFrame:
        return self.records.read()


class FactUpsert(StreamJob):
    """Upserts staged blocks into the fact table.

    The fact table does not store load order, so `winners` tracks the latest load per key. A
    late-arriving older load then reapplies the latest values instead of writing stale ones.
    """

    inputs = ("staged_blocks",)

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.store = open_store(spark, self.folder)
        partitioning = partition_by_period(spark, "from_date")
        self.winners = Table(
            spark, f"{self.folder}/winning_loads", STAGED_BLOCKS_SCHEMA, partitioning
        )
        self.quarantine = BatchLog(
            spark, f"{self.folder}/upsert_quarantine", REJECTED_BLOCKS_SCHEMA
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(has_bounds())
        keep_latest_load = partial(keep_latest, keys=BLOCK_KEY, order=LOAD_ORDER)
        affected_partitions, _ = run_concurrently(
            self.spark,
            lambda: self.winners.merge(valid_df, keep_latest_load),
            lambda: self.quarantine.put(batch_id, get_rejected_blocks(batch_df)),
        )
        keys_df = valid_df.select(*BLOCK_KEY).distinct()
        latest_df = self.winners.read(affected_partitions).join(
            keys_df, list(BLOCK_KEY), "left_semi"
        )
        self.store.merge(latest_df, affected_partitions)

    def result(self) -> DataFrame:
        return self.store.read()


class RunAlerts(StreamJob):
    """Maintains one message per daily run, based on the first daily block of its latest load.

    If that block's `intensity_max` is null, the run's outbox row has no message and the status
    `undecided`. This supersedes any message from an earlier load, and a later load may resolve it.
    """

    inputs = ("staged_blocks",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        rule: AlertRule = DEFAULT_ALERT_RULE,
    ):
        super().__init__(spark, output_dir)
        self.rule = rule
        partitioning = partition_by_period(spark, "run_date")
        self.blocks = Table(
            spark, f"{self.folder}/run_blocks", STAGED_BLOCKS_SCHEMA, partitioning
        )
        self.outbox = Table(
            spark, f"{self.folder}/run_outbox", OUTBOX_SCHEMA, partitioning
        )

    def prepare(self, staged_df: DataFrame) -> DataFrame:
        return staged_df.filter(is_whole_day())

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_partitions = self.blocks.append_new(batch_df, STAGED_ROW_KEY)
        blocks_df = self.blocks.read(affected_partitions).withColumn(
            "earliness", -col("pos").cast("bigint")
        )
        runs_df = get_latest_rows(
            blocks_df, SERIES_RUN, ["loaded_at", "load_id", "earliness"]
        )
        status = when(col("intensity_max").isNull(), "undecided").otherwise("judged")
        messages_df = runs_df.select("*", status.alias("status"), *self.rule.message())
        self.outbox.replace_partitions(messages_df)

    def result(self) -> DataFrame:
        return (
            self.outbox.read().filter("status = 'judged'").select(*SERIES_RUN, *MESSAGE)
        )

    def undecided(self) -> DataFrame:
        """Return the runs that cannot be evaluated yet, each with the staged row responsible."""
        return (
            self.outbox.read()
            .filter("status = 'undecided'")
            .select(*SERIES_RUN, *LOAD_ORDER)
        )


def stream_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the raw responses, ingesting each valid record exactly once across restarts."""
    return ResponseIngest(spark, output_dir).replay(data_dir)


def stream_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of staged blocks into the fact table, however late they arrive."""
    job = FactUpsert(spark, output_dir)
    job.store.seed(read_seed_blocks(spark, data_dir))
    return job.replay(data_dir)


def stream_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain exactly one alert or all-clear message per daily run as its loads arrive."""
    return RunAlerts(spark, output_dir).replay(data_dir)
