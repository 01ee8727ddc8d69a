"""The block fact table and the staging table used to load batches into it."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from blockflow.operators.merge import upsert
from blockflow.schemas import BLOCK_KEY, BLOCKS_SCHEMA, STAGED_BLOCKS_SCHEMA
from blockflow.sinks.tables import Table, partition_by_period

REJECTED_BLOCKS_SCHEMA = {**STAGED_BLOCKS_SCHEMA, "reason": "string"}


def has_bounds() -> Column:
    """Return a predicate that both interval bounds are non-null, as the block key requires."""
    return col("from_date").isNotNull() & col("to_date").isNotNull()


def get_rejected_blocks(staged_df: DataFrame) -> DataFrame:
    """Return staged rows with a null interval bound, in `REJECTED_BLOCKS_SCHEMA`."""
    return staged_df.filter(~has_bounds()).withColumn("reason", lit("null_bound"))


class FactStore:
    """The `facts` and `stage` Parquet tables in an output directory, created if missing."""

    def __init__(self, spark: SparkSession, folder: str):
        partitioning = partition_by_period(spark, "from_date")
        self.facts = Table(
            spark,
            f"{folder}/facts",
            BLOCKS_SCHEMA,
            partitioning,
            ("to_date", "series_id"),
        )
        self.stage = Table(spark, f"{folder}/stage", BLOCKS_SCHEMA)

    def seed(self, blocks_df: DataFrame) -> None:
        """Initialize the fact table with `blocks_df`, unless it is already populated."""
        self.facts.seed(blocks_df)

    def append(self, blocks_df: DataFrame) -> None:
        """Append blocks without deduplicating."""
        self.facts.append(blocks_df)

    def restage(self, batch_df: DataFrame) -> None:
        """Overwrite the staging table with a batch."""
        self.stage.replace(batch_df)

    def read_stage(self) -> DataFrame:
        """Read the staging table."""
        return self.stage.read()

    def merge_stage(self, affected_partitions: Sequence | None = None) -> None:
        """Upsert staged rows. Keys must be unique and within `affected_partitions`, if given."""
        self.merge(self.stage.read(), affected_partitions)

    def load(self, batch_df: DataFrame) -> None:
        """Overwrite the staging table with a batch, then upsert it. Keys must be unique."""
        affected_partitions = self.facts.partitions_during(self.restage, batch_df)
        self.merge_stage(affected_partitions)

    def backfill(self, records_df: DataFrame, order: Sequence[str]) -> None:
        """Append records not written by an earlier attempt, preserving duplicate counts."""
        blocks_df = records_df.select(*BLOCKS_SCHEMA)
        if not self.facts.is_empty():
            blocks_df = blocks_df.exceptAll(
                self.facts.read(self.facts.partitions_of(blocks_df))
            )
        self.facts.append(blocks_df)

    def read(self) -> DataFrame:
        """Read the full fact table."""
        return self.facts.read()

    def merge(
        self, batch_df: DataFrame, affected_partitions: Sequence | None = None
    ) -> None:
        """Upsert a batch. Keys must be unique and within `affected_partitions`, if given."""
        self.facts.merge(batch_df, partial(upsert, keys=BLOCK_KEY), affected_partitions)
