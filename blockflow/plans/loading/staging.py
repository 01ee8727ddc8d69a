"""Load typed batches into the staging and fact tables by append, reload or upsert."""

from pyspark.sql import DataFrame, SparkSession

from blockflow.operators.merge import get_latest_rows, classify_upsert_actions
from blockflow.runtime import resolve_output_dir, run_concurrently
from blockflow.schemas import BLOCK_KEY, BLOCKS_SCHEMA, LOAD_ORDER
from blockflow.sinks.facts import (
    REJECTED_BLOCKS_SCHEMA,
    FactStore,
    has_bounds,
    get_rejected_blocks,
)
from blockflow.sinks.stores import BlockStore, open_store
from blockflow.sinks.tables import Table, publish
from blockflow.sources.inputs import read_input, read_seed_blocks


def ensure_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the typed fact and staging tables, seeding a new fact table from the stored blocks.

    Existing tables keep their rows. Returns the fact table.
    """
    store = open_store(spark, resolve_output_dir(spark, output_dir))
    store.seed(read_seed_blocks(spark, data_dir))
    return store.read()


def bulk_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the staged blocks to the fact table without deduplicating, and return the table."""
    output_path = resolve_output_dir(spark, output_dir)
    staged = read_input(spark, data_dir, "staged_blocks")
    store = open_store(spark, output_path)
    run_concurrently(
        spark,
        lambda: store.seed(read_seed_blocks(spark, data_dir)),
        lambda: _quarantine_missing_bounds(staged, output_path),
    )
    store.append(staged.filter(has_bounds()))
    return store.read()


def stage_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with each series' latest load, and return the table.

    An empty staging table is first populated with all staged blocks to simulate the earlier loads.
    """
    output_path = resolve_output_dir(spark, output_dir)
    staged = read_input(spark, data_dir, "staged_blocks")
    store = open_store(spark, output_path)
    _quarantine_missing_bounds(staged, output_path)
    if store.read_stage().isEmpty():
        store.restage(staged.filter(has_bounds()))
    load_keys = ["series_id", "loaded_at", "load_id"]
    latest_loads = get_latest_rows(
        staged.select(*load_keys), ["series_id"], ["loaded_at", "load_id"]
    )
    store.restage(
        staged.filter(has_bounds()).join(latest_loads, load_keys, "left_semi")
    )
    return store.read_stage()


def upsert_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each staged block's latest version into the fact table, and return the table."""
    output_path = resolve_output_dir(spark, output_dir)
    store = open_store(spark, output_path)
    _stage_latest_blocks(store, spark, data_dir, output_path)
    store.merge_stage()
    return store.read()


def merge_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each staged block's latest version into the fact table, and report the actions taken.

    Returns each merged key with its current measures, its row count before the merge, and whether
    it was `inserted`, `updated` or `unchanged`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    store = FactStore(spark, output_path)
    _stage_latest_blocks(store, spark, data_dir, output_path)
    batch = store.stage.read()
    affected_partitions = store.facts.partitions_of(batch)
    planned_actions = classify_upsert_actions(
        store.facts.read(affected_partitions), batch, BLOCK_KEY
    )
    actions = publish(planned_actions, f"{output_path}/merge_actions")
    store.merge(batch, affected_partitions)
    return (
        store.facts.read(affected_partitions).join(actions, list(BLOCK_KEY)).distinct()
    )


def union_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and staged blocks; load metadata columns are null for stored blocks."""
    stored = read_input(spark, data_dir, "stored_blocks")
    staged = read_input(spark, data_dir, "staged_blocks")
    return stored.unionByName(staged, allowMissingColumns=True)


def _stage_latest_blocks(
    store: BlockStore, spark: SparkSession, data_dir: str, output_path: str
) -> None:
    staged = read_input(spark, data_dir, "staged_blocks")
    versions = staged.filter(has_bounds()).select(*BLOCKS_SCHEMA, *LOAD_ORDER)
    run_concurrently(
        spark,
        lambda: store.seed(read_seed_blocks(spark, data_dir)),
        lambda: store.restage(get_latest_rows(versions, BLOCK_KEY, LOAD_ORDER)),
        lambda: _quarantine_missing_bounds(staged, output_path),
    )


def _quarantine_missing_bounds(staged: DataFrame, output_path: str) -> None:
    quarantine_table = Table(
        staged.sparkSession, f"{output_path}/unbounded_blocks", REJECTED_BLOCKS_SCHEMA
    )
    quarantine_table.replace(get_rejected_blocks(staged))
