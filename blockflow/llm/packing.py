"""Pack tokenized pieces into training sequences using multi-dimensional bin packing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, pmod, sort_array, struct, xxhash64
from pyspark.sql.types import StructType

from blockflow.llm.arrays import (
    byte_view,
    list_array,
    list_view,
    concat_ranges,
    segment_sums,
)
from blockflow.llm.frames import unique_column_name
from blockflow.llm.word_encoder import ID_TYPE
from blockflow.llm.workers import map_batches
from blockflow.runtime import checkpoint_to_shared_dir, get_shuffle_partitions


def pack_pieces(
    pieces: DataFrame,
    *,
    id_col: str = "doc_id",
    max_tokens: int = 1_024,
    max_segments: int = 32,
    max_loss_tokens: int | None = None,
    pieces_per_group: int = 4_096,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, placing pieces contiguously from 0.

    `pieces` needs an id, `start`, `length` and `loss_tokens`, as returned by
    `tokenize_into_pieces`. No sequence exceeds the token, segment or loss-token limit. Pieces are
    hash-partitioned into groups of about `pieces_per_group` and each group is packed by
    `fill_bins`, so the result is independent of cluster configuration and row order. Sequence ids
    are unique but not consecutive.

    Null lengths are treated as 0, and duplicate rows are each packed. A piece that exceeds a limit
    raises an error. Existing `sequence_id` and `offset` columns are overwritten and all other
    columns are preserved. Empty input returns an empty DataFrame.
    """
    limits = np.array([max_tokens, max_segments, max_loss_tokens or max_tokens])
    pieces = checkpoint_to_shared_dir(pieces.drop("sequence_id", "offset"))
    n_groups = pieces.count() // pieces_per_group + 1
    group_col = unique_column_name(pieces)

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in (id_col, "start", "length")]
        )
        lengths, loss_tokens = (
            table[name].fill_null(0).to_numpy() for name in ("length", "loss_tokens")
        )
        bins = list(
            fill_bins(
                np.array([lengths, np.ones_like(lengths), loss_tokens], np.int64),
                limits,
            )
        )
        bin_ids = np.repeat(np.arange(len(bins)), list(map(len, bins)))
        offsets = [lengths[items].cumsum() - lengths[items] for items in bins]
        return (
            table.drop_columns(group_col)
            .take(np.concatenate(bins))
            .append_column(
                "sequence_id",
                pa.array(bin_ids * n_groups + table[group_col][0].as_py()),
            )
            .append_column("offset", pa.array(np.concatenate(offsets), pa.int64()))
        )

    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        pieces.withColumn(group_col, pmod(xxhash64(id_col, "start"), lit(n_groups)))
        .repartition(get_shuffle_partitions(pieces.sparkSession), group_col)
        .groupBy(group_col)
        .applyInArrow(pack_group, schema)
    )


def fill_bins(demands: np.ndarray, limits: np.ndarray) -> Iterator[list[int]]:
    """Pack items (columns of `demands`) with the dot-product heuristic (Panigrahy et al., 2011).

    Bins are filled one at a time. Among the items that still fit, each step picks the one whose
    demands have the largest dot product with the remaining capacity, breaking ties by lowest
    index. Both vectors are normalized by the limits, and each dimension is weighted by its mean
    normalized demand.
    """
    if (demands > limits[:, None]).any():
        raise ValueError(f"a piece exceeds the limits {limits.tolist()} on its own")
    weights = demands.mean(axis=1) / limits.astype(float) ** 3
    is_unassigned = np.ones(demands.shape[1], bool)
    # All empty bins have the same capacity, so candidates for the first item are ranked only once.
    for first_item in np.argsort(
        -((weights * limits) @ demands), kind="stable"
    ).tolist():
        if not is_unassigned[first_item]:
            continue
        items = [first_item]
        remaining_capacity = limits - demands[:, first_item]
        is_unassigned[first_item] = False
        while len(
            candidates := np.flatnonzero(
                is_unassigned & (demands <= remaining_capacity[:, None]).all(axis=0)
            )
        ):
            best_item = int(
                candidates[
                    ((weights * remaining_capacity) @ demands[:, candidates]).argmax()
                ]
            )
            items.append(best_item)
            remaining_capacity -= demands[:, best_item]
            is_unassigned[best_item] = False
        yield items


def assemble_sequences(
    packed: DataFrame, max_tokens: int = 1_024, pad_id: int = 0
) -> DataFrame:
    """Build rows of `sequence_id`, `input_ids`, `segment_ids` and `loss_mask` from packed pieces.

    Segment ids start at 1; padding has segment id 0 and is masked from the loss. Sequences are
    padded to `max_tokens` unless their length is a power of two, which already batches well.
    """

    def pad_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                yield _pad_sequences(batch[start : start + 512], max_tokens, pad_id)

    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "loss_tokens", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    schema = "sequence_id long, input_ids array<int>, segment_ids array<int>, loss_mask array<boolean>"
    columns = ("sequence_id", "parts.length", "parts.loss_tokens", "parts.ids")
    return map_batches(sequences.select(*columns), pad_batches, schema)


def _pad_sequences(
    sequences: pa.RecordBatch, max_tokens: int, pad_id: int
) -> pa.RecordBatch:
    lengths, piece_offsets = list_view(sequences["length"])
    loss_tokens = list_view(sequences["loss_tokens"])[0]
    unpadded_lengths = segment_sums(lengths, piece_offsets)
    offsets = np.append(
        0,
        np.where(
            np.bitwise_count(unpadded_lengths) == 1, unpadded_lengths, max_tokens
        ).cumsum(),
    )
    token_positions = concat_ranges(offsets[:-1], unpadded_lengths)

    def pad_values(values: np.ndarray, fill_value: np.generic) -> pa.Array:
        padded = np.full(offsets[-1], fill_value)
        padded[token_positions] = values
        return list_array(padded, offsets)

    token_ids = byte_view(sequences["ids"].flatten())[0].view(ID_TYPE)
    segment_ids = np.repeat(concat_ranges(1, np.diff(piece_offsets)), lengths)
    return pa.record_batch(
        {
            "sequence_id": sequences["sequence_id"],
            "input_ids": pad_values(token_ids, np.int32(pad_id)),
            "segment_ids": pad_values(segment_ids, np.int32(0)),
            "loss_mask": pad_values(
                concat_ranges(loss_tokens - lengths, lengths) >= 0, np.False_
            ),
        }
    )
