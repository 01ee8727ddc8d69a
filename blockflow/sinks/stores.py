"""Select the block storage backend for load jobs: Parquet or a SQL warehouse."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from blockflow.sinks.facts import FactStore
from blockflow.sinks.warehouse import Warehouse, WarehouseConfig


class BlockStore(Protocol):
    """A fact table and its staging table. All writes except `append` are idempotent."""

    def seed(self, blocks_df: DataFrame) -> None:
        """Provide the initial blocks for a new table."""

    def append(self, blocks_df: DataFrame) -> None:
        """Append blocks without deduplicating, matching columns by name."""

    def restage(self, batch_df: DataFrame) -> None:
        """Overwrite the staging table with a batch."""

    def read_stage(self) -> DataFrame:
        """Read the staging table."""

    def merge_stage(self) -> None:
        """Upsert staged rows into the fact table. Keys must be unique."""

    def merge(
        self, batch_df: DataFrame, affected_partitions: Sequence | None = None
    ) -> None:
        """Upsert a batch with unique keys using the backend's most direct method.

        `affected_partitions` optionally lists the batch's time partitions.
        """

    def load(self, batch_df: DataFrame) -> None:
        """Stage a batch, then upsert it. Keys must be unique."""

    def backfill(self, records_df: DataFrame, order: Sequence[str]) -> None:
        """Load historical records, which may have duplicate keys; `order` determines recency."""

    def read(self) -> DataFrame:
        """Read the full fact table."""


def open_store(spark: SparkSession, output_dir: str) -> BlockStore:
    """Open the session's warehouse if configured, otherwise Parquet tables in `output_dir`.

    Missing tables are created.
    """
    config = WarehouseConfig.from_session(spark)
    return Warehouse(spark, config) if config else FactStore(spark, output_dir)
