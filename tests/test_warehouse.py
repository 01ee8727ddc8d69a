"""Tests for warehouse loads, using an embedded SQL database."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from blockflow.plans.loading.backfill import history_backfill
from blockflow.plans.loading.staging import (
    bulk_append,
    ensure_tables,
    stage_reload,
    upsert_sink,
)
from blockflow.schemas import BLOCKS_SCHEMA, to_ddl
from blockflow.sinks.warehouse import (
    SETTINGS_PREFIX,
    Warehouse,
    WarehouseConfig,
    embedded_database,
)
from blockflow.streaming.loads import stream_upsert
from tests.building import block, jan, make_staged_block, to_tuples
from tests.comparing import assert_rows

STORED_BLOCK = block(jan(1))


@pytest.fixture
def url(spark):
    with embedded_database(spark) as url:
        yield url


@pytest.fixture
def batch(spark):
    return lambda *blocks: spark.createDataFrame(
        to_tuples(*blocks), to_ddl(BLOCKS_SCHEMA)
    )


@pytest.fixture
def warehouse(spark, url, batch):
    warehouse = Warehouse(spark, WarehouseConfig(url, "my schema", 'odd"name', "Stage"))
    warehouse.load(batch(STORED_BLOCK))
    return warehouse


def test_repeated_load_preserves_strings_and_nulls(spark, warehouse, batch):
    labels = [None, "", "high ", "😀" * 50]
    blocks = [block(jan(day), None, index=label) for day, label in enumerate(labels, 1)]
    for _ in range(2):
        Warehouse(spark, warehouse.address).load(batch(*blocks))
    assert_rows(warehouse.read(), to_tuples(*blocks))


@pytest.mark.parametrize(
    "culprit",
    [block(None), block(jan(2))],
    ids=["refused by the stage", "refused by the merge"],
)
def test_failed_load_leaves_target_unchanged(warehouse, batch, culprit):
    with pytest.raises(Py4JJavaError):
        warehouse.load(batch(block(jan(1), 999), block(jan(2)), culprit))
    assert_rows(warehouse.read(), to_tuples(STORED_BLOCK))


def test_load_restages_rows_duplicated_by_task_retry(warehouse, batch, monkeypatch):
    original_insert = warehouse._insert

    def duplicate_first_insert(blocks_df):
        monkeypatch.undo()
        original_insert(blocks_df)
        original_insert(blocks_df)

    monkeypatch.setattr(warehouse, "_insert", duplicate_first_insert)
    warehouse.load(batch(block(jan(2))))
    assert_rows(warehouse.read(), to_tuples(STORED_BLOCK, block(jan(2))))


def test_staging_jobs_write_to_configured_warehouse(spark, url, settings, inputs):
    settings(f"{SETTINGS_PREFIX}url", url)
    settings(f"{SETTINGS_PREFIX}enforceKey", "false")
    block_v1, block_v2, block_v3 = (
        block(jan(1), max_intensity) for max_intensity in (1, 2, 3)
    )
    data_dir = inputs(
        staged_blocks=[
            make_staged_block(block_v1, jan(2)),
            make_staged_block(block_v2, jan(3)),
        ]
    )
    target = Warehouse(spark, WarehouseConfig.from_session(spark))
    bulk_append(spark, data_dir)
    assert_rows(ensure_tables(spark, data_dir), to_tuples(block_v1, block_v2))
    stage_reload(spark, data_dir)
    assert_rows(target.read_stage(), to_tuples(block_v2))
    upsert_sink(spark, data_dir)
    assert_rows(target.read(), to_tuples(block_v2, block_v2))
    stream_upsert(spark, inputs(staged_blocks=[make_staged_block(block_v3, jan(4))]))
    assert_rows(target.read(), to_tuples(block_v3, block_v3))
