"""A count-min sketch with sharded counters, so it can scale with the corpus."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blockflow.llm.arrays import mix, run_offsets
from blockflow.llm.blocks import pack_sorted, unpack_sorted

PARTIAL_SCHEMA = "shard long, block long, cells binary"
REPLY_SCHEMA = "block long, row long, cells binary"

_MAX_SHARD_CELLS = 1 << 25


@dataclass(frozen=True)
class CountMin:
    """Sketch dimensions: `depth` rows of `shards_per_row * shard_cells` counters each.

    The sketch only tests whether a key occurs at least twice, so counters saturate at 2. Hash
    collisions can only increase a counter, so there are no false negatives.
    """

    depth: int
    shards_per_row: int
    shard_cells: int

    @classmethod
    def sized(cls, width: int, depth: int, min_shards: int) -> "CountMin":
        """Size a sketch with at least `width` counters per row and shards that fit in one task."""
        shards_per_row = max(width // _MAX_SHARD_CELLS, min_shards // depth) + 1
        return cls(depth, shards_per_row, width // shards_per_row + 1)

    def partial(self, block_id: int, keys: np.ndarray) -> pa.Table:
        """Build a block's sparse sketch, split by shard. A cell listed twice has a count of 2."""
        shards, messages = [], []
        for row in range(self.depth):
            cells = np.sort(self._cells(keys, row))
            cells = np.concatenate([cells[:2], cells[2:][cells[2:] != cells[:-2]]])
            shard_indices = cells // self.shard_cells
            for start, end in pairwise(run_offsets(shard_indices)):
                shards.append(row * self.shards_per_row + shard_indices[start])
                messages.append(pack_sorted(cells[start:end]))
        return pa.table(
            {
                "shard": np.array(shards, np.int64),
                "block": np.full(len(shards), block_id),
                "cells": pa.array(messages, pa.binary()),
            }
        )

    def merge(self, partials: pa.Table) -> pa.Table:
        """Merge one shard's partial sketches and return each block's saturated cells."""
        row, shard_index = divmod(partials["shard"][0].as_py(), self.shards_per_row)
        first_cell = shard_index * self.shard_cells
        counters = np.zeros(self.shard_cells, np.uint8)
        messages = partials["cells"].to_pylist()
        for cells in map(unpack_sorted, messages):
            cells -= first_cell
            np.add.at(counters, cells, np.uint8(1))
            counters[cells] = np.minimum(counters[cells], 2)
        replies = [
            pack_sorted(cells[counters[cells - first_cell] == 2])
            for cells in map(unpack_sorted, messages)
        ]
        return pa.table(
            {
                "block": partials["block"],
                "row": np.full(len(replies), row),
                "cells": replies,
            }
        )

    def estimated_repeats(self, keys: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Return the indices of a block's keys whose counters are saturated in every row."""
        indices = np.arange(len(keys))
        for row in range(self.depth):
            messages = (
                replies["cells"].filter(pc.equal(replies["row"], row)).to_pylist()
            )
            saturated_cells = pa.chunked_array(
                list(map(unpack_sorted, messages)), pa.int64()
            )
            is_saturated = pc.is_in(self._cells(keys[indices], row), saturated_cells)
            indices = indices[is_saturated.to_numpy(zero_copy_only=False)]
        return indices

    def _cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        return (mix(keys + row) % (self.shards_per_row * self.shard_cells)).view(
            np.int64
        )
