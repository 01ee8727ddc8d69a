"""Limit Python worker memory usage, which comes on top of the executor's JVM heap."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from blockflow.runtime import limit_batch_bytes

Batches = Iterator[pa.RecordBatch]


def release_memory() -> None:
    """Return unused memory to the OS, since the allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` on small batches and release unused worker memory after each partition."""

    def run_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(run_and_release, schema)
