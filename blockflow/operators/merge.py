"""Deduplicate row versions and merge batches into fact and dimension tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the latest full row per key by `order`, plus any aggregates in `extra_aggs`.

    Uses an aggregation instead of a window so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = F.max(struct(*order, *value_cols)).alias("latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *(expr.alias(name) for name, expr in extra_aggs.items()))
        .select(*keys, "latest.*", *extra_aggs)
        .select(*df.columns, *extra_aggs)
    )


def keep_latest(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge `batch` into `target`, keeping the latest version of each key from either side."""
    return get_latest_rows(
        target.unionByName(batch.select(*target.columns)), keys, order
    )


def filter_by_batch_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is in `batch`. A small batch requires no shuffle."""
    return target.join(batch.select(*keys), list(keys), "left_semi")


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert a batch with unique keys: overwrite matching rows, even with nulls, and insert the rest.

    No rows are deleted, so duplicate keys in the target remain. Unlike a full outer join, the left
    join supports skew handling and avoids a shuffle if the batch is small enough to broadcast.
    """
    keys = list(keys)
    values = struct(*(name for name in target.columns if name not in keys))
    updated = (
        target.join(batch.select(*keys, values.alias("incoming")), keys, "left")
        .select(*keys, coalesce("incoming", values).alias("merged"))
        .select(*keys, "merged.*")
    )
    # With identical join keys, all three joins would run in one task and hold their sort buffers
    # at the same time. Wrapping the key in a struct puts them in separate tasks.
    join_key = struct(*keys)
    existing_keys = (
        filter_by_batch_keys(target, batch, keys)
        .select(join_key.alias("known_key"))
        .distinct()
    )
    inserted = batch.join(existing_keys, join_key == col("known_key"), "left_anti")
    return updated.select(*target.columns).unionByName(inserted.select(*target.columns))


def classify_upsert_actions(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each batch key's upsert `action` and its count of matching target rows, `stored_rows`."""
    values = struct(*(name for name in target.columns if name not in keys))
    matched = filter_by_batch_keys(target, batch, keys)
    match_stats = matched.groupBy(*keys).agg(
        count("*").alias("stored_rows"),
        F.min(values).alias("least"),
        F.max(values).alias("greatest"),
    )
    action = (
        when(col("stored_rows").isNull(), "inserted")
        .when((col("least") == values) & (col("greatest") == values), "unchanged")
        .otherwise("updated")
    )
    return batch.join(match_stats, list(keys), "left").select(
        *keys,
        coalesce("stored_rows", lit(0)).alias("stored_rows"),
        action.alias("action"),
    )


def compact_changes(
    changes: DataFrame,
    key: str,
    update_cols: Sequence[str],
    insert_only_cols: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Compact a dimension's change records into one row per key with the same net effect.

    `insert_only_cols` and `created_at` come from the first record; `update_cols` and `updated_at`
    come from the last. The first column in `order` is the change timestamp.
    """
    time_col = order[0]
    compacted = changes.groupBy(key).agg(
        F.min(struct(*order, *insert_only_cols)).alias("first"),
        F.max(struct(*order, *update_cols)).alias("last"),
    )
    return compacted.select(
        key,
        *(f"first.{name}" for name in insert_only_cols),
        *(f"last.{name}" for name in update_cols),
        col("first")[time_col].alias("created_at"),
        col("last")[time_col].alias("updated_at"),
    )


def upsert_columns(
    target: DataFrame, batch: DataFrame, key: str, update_cols: Sequence[str]
) -> DataFrame:
    """Update only `update_cols` on matches and insert new rows. Keys must be unique on both sides."""
    value_cols = [name for name in target.columns if name != key]
    stored = target.select(key, struct(*value_cols).alias("stored"))
    incoming = batch.select(key, struct(*value_cols).alias("incoming"))
    latest = coalesce("incoming", "stored")
    original = coalesce("stored", "incoming")
    return stored.join(incoming, key, "full").select(
        key,
        *(
            (latest if name in update_cols else original)[name].alias(name)
            for name in value_cols
        ),
    )
