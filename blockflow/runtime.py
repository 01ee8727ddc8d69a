"""Helpers for Spark sessions, shared directories, caching, checkpointing and concurrent actions."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8

# Number of active contexts using each default, keyed by session and setting name.
_default_ref_counts = Counter()
_defaults_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the launcher's setting."""
    builder = SparkSession.builder.appName("blockflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="blockflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a unique path under the shared directory."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_shared_dir(spark)}/blockflow-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across writes within the context. Lost cache blocks are recomputed.

    The cache is materialized up front; otherwise concurrent writes would each populate it on
    their own executors.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to `repartition` stops AQE from coalescing partitions that are small
    but expensive to process, such as those that open files or fit models.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless a size is already configured.

    A worker holds several copies of a batch, and Spark's default allows large batches of text.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "4m")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that the user has not configured.

    Session config is shared across threads, so each default is reference counted and stays set
    until the last context using it exits.
    """
    session, acquired_names = spark._jsparkSession, []
    try:
        with _defaults_lock:
            for name, value in settings.items():
                if spark.conf.get(name, None) is None:
                    spark.conf.set(name, value)
                elif not _default_ref_counts[session, name]:
                    continue
                _default_ref_counts[session, name] += 1
                acquired_names.append(name)
        yield
    finally:
        with _defaults_lock:
            for name in acquired_names:
                _default_ref_counts[session, name] -= 1
                if not _default_ref_counts[session, name]:
                    del _default_ref_counts[session, name]
                    spark.conf.unset(name)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which partition discovery uses one task per core, not per directory."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_settings(
        spark, {setting: str(spark.sparkContext.defaultParallelism)}
    )
