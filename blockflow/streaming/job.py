"""Base class for streaming jobs: startup, checkpoint recovery and input table replay."""

import logging
import math
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blockflow.runtime import cached, default_settings, resolve_output_dir
from blockflow.sources.inputs import stream_table

log = logging.getLogger(__name__)

_BATCH_BYTES_PER_CORE = 128 << 20

# Keep state off-heap in RocksDB and checkpoint only each micro-batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Incrementally updates tables in an output directory from the streams named in `inputs`.

    Spark commits a micro-batch only after `apply_batch` returns, and reprocesses it after a
    failure, so `apply_batch` must be idempotent.
    """

    inputs: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = resolve_output_dir(spark, output_dir)
        self._batches_until_pause: float = math.inf

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the single stream that feeds `apply_batch`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result from its tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one.

        `every` is the trigger interval. If omitted, the query processes available input and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_cached)
            .option(
                "checkpointLocation", f"{self.folder}/checkpoints/{type(self).__name__}"
            )
            .trigger(**trigger)
        )
        with default_settings(self.spark, _ROCKSDB_STATE_SETTINGS):
            return writer.start()

    def replay(self, data_dir: str, batch_bytes: int | None = None) -> DataFrame:
        """Stream the input tables through the job and return its result.

        Each micro-batch reads about `batch_bytes` per table, by default enough to use all cores.
        The job stops after its first batch and resumes from the checkpoint, as it would between
        scheduled runs, so recovery bugs surface immediately rather than during an outage.
        """
        max_bytes = (
            batch_bytes
            or _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        streams = [
            stream_table(self.spark, data_dir, name, max_bytes) for name in self.inputs
        ]
        self._batches_until_pause = 1
        try:
            self.start(*streams).awaitTermination()
        except StreamingQueryException:
            if self._batches_until_pause >= 0:
                raise
        finally:
            self._batches_until_pause = math.inf
        self.start(*streams).awaitTermination()
        return self.result()

    def _apply_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        self._batches_until_pause -= 1
        if self._batches_until_pause < 0:
            # Unlike stopping the query externally, raising here cannot interrupt a batch mid-write.
            raise InterruptedError(f"pausing as planned before batch {batch_id}")
        with cached(batch_df):
            self.apply_batch(batch_df, batch_id)
        log.info("%s applied batch %d", type(self).__name__, batch_id)
