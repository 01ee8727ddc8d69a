"""Partition documents into blocks that exchange compact messages with the shards of a large table.

Emitting one row per word would shuffle many times the corpus size. Instead, each block sends one
message per shard, and the replies are cogrouped with the block's compressed texts. Block assignment
depends only on the document id, so a retried task sends the same messages.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from blockflow.llm.arrays import CHUNK_BYTES, byte_lengths, chunk_bounds
from blockflow.llm.workers import map_batches
from blockflow.runtime import get_shuffle_partitions


@dataclass(frozen=True)
class TextBlocks:
    """Compressed documents partitioned by `block`. All uses in a query plan reuse one shuffle."""

    rows: DataFrame
    n_blocks: int
    n_bytes: int

    @classmethod
    def of(
        cls,
        documents_df: DataFrame,
        block_bytes: int,
        prepare: Callable[[bytes], bytes] = bytes,
    ) -> "TextBlocks":
        """Hash-partition `id, text` rows into blocks of about `block_bytes`.

        `prepare` is applied to each text before compression.
        """
        spark = documents_df.sparkSession
        n_bytes = documents_df.select(F.sum(octet_length("text"))).first()[0] or 0
        n_blocks = max(
            n_bytes // block_bytes + 1, spark.sparkContext.defaultParallelism
        )

        def compress_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            compress = zstandard.ZstdCompressor().compress
            for batch in batches:
                sizes = byte_lengths(batch["text"]).astype(np.int64)
                for start, end in chunk_bounds(sizes):
                    texts = (
                        batch["text"][start:end]
                        .cast(pa.binary())
                        .fill_null(b"")
                        .to_pylist()
                    )
                    packed = pa.array(
                        [compress(prepare(text)) for text in texts], pa.binary()
                    )
                    ids = batch["id"][start:end]
                    yield pa.record_batch(
                        {"id": ids, "size": sizes[start:end], "packed": packed}
                    )

        blocks_df = (
            map_batches(
                documents_df, compress_batches, "id long, size long, packed binary"
            )
            .withColumn("block", pmod(xxhash64("id"), lit(n_blocks)))
            .repartition(get_shuffle_partitions(spark), "block")
        )
        return cls(blocks_df, n_blocks, n_bytes)

    def send(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each block as an Arrow table."""
        return self.rows.groupBy("block").applyInArrow(func, schema)

    def receive(
        self,
        replies_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with `replies_df` on `block` and apply `func` to each group."""
        partitioned_df = replies_df.repartition(
            get_shuffle_partitions(replies_df.sparkSession), "block"
        )
        cogrouped = self.rows.groupBy("block").cogroup(partitioned_df.groupBy("block"))
        return cogrouped.applyInArrow(func, schema)


def iter_block_texts(
    block: pa.Table, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield chunks of a block's document ids and decompressed UTF-8 bytes, sorted by id."""
    block = block.sort_by("id")
    decompress = zstandard.ZstdDecompressor().decompress
    for start, end in chunk_bounds(block["size"].to_numpy(), chunk_bytes):
        texts = map(decompress, block["packed"][start:end].to_pylist())
        yield block["id"][start:end].combine_chunks(), pa.array(texts, pa.binary())


def pack_sorted(values: np.ndarray) -> bytes:
    """Compress ascending integers using delta encoding, byte shuffling and Zstandard."""
    deltas = np.diff(values, prepend=0).astype("<i8")
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decode integers compressed by `pack_sorted`."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return byte_planes.T.ravel().view("<i8").cumsum()


def unpack_all(messages: pa.ChunkedArray) -> np.ndarray:
    """Decode packed messages and concatenate their integers."""
    return np.concatenate(
        [np.empty(0, np.int64), *map(unpack_sorted, messages.to_pylist())]
    )
