"""Tiled pairwise comparison within candidate groups, without materializing pairs or whole groups.

Each group is split into slices of bounded size, and a tile contains one or two slices. Every pair
to be compared appears in exactly one tile, with one member on the left and one on the right.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from blockflow.llm.arrays import run_offsets
from blockflow.llm.frames import join_salted
from blockflow.runtime import checkpoint_to_shared_dir, get_shuffle_partitions

TILE_KEY = ("group", "low_slice", "high_slice")


def assign_tiles(members: DataFrame, payloads: DataFrame, slice_size: int) -> DataFrame:
    """Assign `members` (`group, id, size, active`) to tiles and join them to `payloads` on id.

    Active members are paired with all others in their group; inactive members are not paired with
    each other. The sizes in a slice sum to about `slice_size`. The result adds `is_left` and
    `is_right`, both true when a slice is paired with itself, and is partitioned and sorted for
    `iter_complete_tiles`. Groups with identical members are deduplicated to the smallest group id.
    """
    active, size = col("active"), col("size")
    groups = members.groupBy("group").agg(
        count("*").alias("n_rows"),
        count_if(active).alias("n_active"),
        ceil(F.sum(when(active, size).otherwise(0)) / slice_size).alias(
            "active_slices"
        ),
        ceil(F.sum(when(active, 0).otherwise(size)) / slice_size).alias("other_slices"),
        struct(F.min("id"), bit_xor(xxhash64("id", active))).alias("roster"),
    )
    groups = groups.filter("n_rows > 1 AND n_active > 0")
    distinct_groups = groups.groupBy(*groups.columns[1:]).agg(
        F.min("group").alias("group")
    )
    groups = checkpoint_to_shared_dir(distinct_groups.drop("roster"))
    active_slices = col("active_slices")
    other_slices = col("other_slices")
    member_slice = when(active, pmod(xxhash64("id"), active_slices)).otherwise(
        active_slices + pmod(xxhash64("id"), other_slices)
    )
    n_partner_slices = active_slices + when(active, other_slices).otherwise(0)
    partner_slice = col("partner")
    assignments = (
        join_salted(members, groups, "group", spread_by="id")
        .withColumn("partner", explode(sequence(lit(0), n_partner_slices - 1)))
        .filter((member_slice != partner_slice) | (col("n_active") > 1))
        .select(
            *members.drop("size", "active").columns,
            least(member_slice, partner_slice).alias("low_slice"),
            greatest(member_slice, partner_slice).alias("high_slice"),
            (member_slice <= partner_slice).alias("is_left"),
            (member_slice >= partner_slice).alias("is_right"),
        )
    )
    return (
        assignments.join(payloads, "id")
        .repartition(get_shuffle_partitions(members.sparkSession), *TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "id")
    )


def iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch an `assign_tiles` partition on tile boundaries, yielding tables and tile offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        offsets = run_offsets(*(table[name].to_numpy() for name in TILE_KEY))[:-1]
        if offsets[-1]:
            yield table[: offsets[-1]], offsets
        pending = table[offsets[-1] :].to_batches()
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, np.array([0, len(table)])
