"""Deduplicate passages across the corpus, using a count-min sketch as a prefilter."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blockflow.llm.arrays import (
    Words,
    binary_array,
    byte_lengths,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
    split_words,
    struct_array,
    hash_windows,
    hash_words,
)
from blockflow.llm.blocks import TextBlocks, iter_block_texts, pack_sorted, unpack_all
from blockflow.llm.count_min import PARTIAL_SCHEMA, REPLY_SCHEMA, CountMin
from blockflow.llm.frames import deduplicate_by_id
from blockflow.runtime import get_shuffle_partitions

_CANDIDATES_SCHEMA = (
    "shard long, block long, keys binary, ids binary, starts binary, repeats binary"
)


def remove_repeated_passages(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = 20,
    counters_per_byte: float = 1.5,
    sketch_depth: int = 2,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each document's id, `n_words`, `n_removed`, `removed_spans` and `kept_text`.

    Words are split on ASCII whitespace. A word and its trailing whitespace are removed if it is in
    a window of `window_words` words that also occurs in a document with a smaller id or earlier in
    the same document. Spans are 0-based, end-exclusive word offsets.

    The first pass builds a sketch of the windows in each block of documents and merges the
    sketches. The second groups only the estimated duplicates by 128-bit fingerprint, shuffling each
    once per block. The sketch has `sketch_depth` rows, each with `counters_per_byte` counters per
    byte of text. Its size affects only how many false positives are shuffled.

    Null text is treated as empty, and text is never truncated. Rows with a null id are dropped,
    rows are deduplicated by id (keeping the greatest text), and other columns are ignored.
    Empty input produces empty output.
    """
    df = documents.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    )
    blocks = TextBlocks.of(deduplicate_by_id(df, "id", "text"), block_bytes)
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    sketch = CountMin.sized(
        int(blocks.n_bytes * counters_per_byte), sketch_depth, n_partitions
    )
    n_shards = max(blocks.n_blocks, n_partitions)

    def sketch_block(block: pa.Table) -> pa.Table:
        keys = [
            keys for _, _, (keys,) in _iter_window_hashes(block, window_words, lanes=1)
        ]
        return sketch.partial(block["block"][0].as_py(), np.concatenate(keys))

    def merge_sketches(partials: pa.Table) -> pa.Table:
        return sketch.merge(partials)

    def emit_candidates(block: pa.Table, replies: pa.Table) -> pa.Table:
        chunks = _iter_window_hashes(block, window_words, lanes=2)
        ids, starts, keys = map(np.hstack, zip(*chunks, strict=True))
        indices = sketch.estimated_repeats(keys[0], replies)
        block_id = block["block"][0].as_py()
        return _shard_candidates(
            block_id, ids[indices], starts[indices], keys[:, indices], n_shards
        )

    def deduplicate_block(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        starts = np.sort(unpack_all(duplicates["repeats"]))
        return pa.Table.from_batches(list(_remove_windows(block, starts, window_words)))

    partials = blocks.send(sketch_block, PARTIAL_SCHEMA).repartition(
        n_partitions, "shard"
    )
    replies = partials.groupBy("shard").applyInArrow(merge_sketches, REPLY_SCHEMA)
    candidates = blocks.receive(
        replies, emit_candidates, _CANDIDATES_SCHEMA
    ).repartition(n_partitions, "shard")
    duplicates = candidates.groupBy("shard").applyInArrow(
        _find_duplicate_windows, "block long, repeats binary"
    )
    schema = (
        "id long, n_words long, n_removed long, "
        "removed_spans array<struct<start: long, end: long>>, kept_text binary"
    )
    return (
        blocks.receive(duplicates, deduplicate_block, schema)
        .withColumn("kept_text", col("kept_text").cast("string"))
        .withColumnRenamed("id", id_col)
    )


def _iter_word_chunks(
    block: pa.Table,
) -> Iterator[tuple[pa.Array, pa.Array, Words, int]]:
    """Yield each chunk's ids, texts, words and starting word offset within the block."""
    word_offset = 0
    for ids, texts in iter_block_texts(block):
        words = split_words(texts)
        yield ids, texts, words, word_offset
        word_offset += len(words.starts)


def _iter_window_hashes(
    block: pa.Table, window_words: int, lanes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each window's document id, word offset in the block and `lanes` hashes, by chunk."""
    for ids, _, words, word_offset in _iter_word_chunks(block):
        counts = np.maximum(np.diff(words.offsets) - window_words + 1, 0)
        starts, hashes = concat_ranges(words.offsets[:-1], counts), hash_words(words)
        keys = np.array(
            [hash_windows(hashes, window_words, lane)[starts] for lane in range(lanes)]
        )
        yield np.repeat(ids.to_numpy(), counts), word_offset + starts, keys


def _shard_candidates(
    block_id: int, ids: np.ndarray, starts: np.ndarray, keys: np.ndarray, n_shards: int
) -> pa.Table:
    """Assign the first occurrence of each window in the block to a shard by hash.

    Later occurrences are known duplicates, so they are passed through as a single `repeats` list.
    """
    is_duplicate = _duplicate_mask(keys, starts)
    first_indices = np.flatnonzero(~is_duplicate)
    shard_ids = (keys[1, first_indices] % n_shards).view(np.int64)
    order = np.argsort(shard_ids, kind="stable")
    shard_offsets = run_offsets(shard_ids[order])
    parts = np.split(first_indices[order], shard_offsets[1:])
    return pa.table(
        {
            "shard": np.append(shard_ids[order][shard_offsets[:-1]], block_id),
            "block": np.full(len(parts), block_id),
            "keys": [keys[:, part].T.tobytes() for part in parts],
            "ids": [pack_sorted(ids[part]) for part in parts],
            "starts": [pack_sorted(starts[part]) for part in parts],
            "repeats": [None] * (len(parts) - 1) + [pack_sorted(starts[is_duplicate])],
        }
    )


def _find_duplicate_windows(suspects: pa.Table) -> pa.Table:
    """Group a shard's windows by fingerprint and return all but the first occurrences, per block."""
    packed_keys = suspects["keys"].to_pylist()
    keys = np.frombuffer(b"".join(packed_keys), np.uint64).reshape(-1, 2).T
    is_duplicate = _duplicate_mask(keys, unpack_all(suspects["ids"]))
    starts = unpack_all(suspects["starts"])
    bounds = pairwise(sizes_to_offsets([len(packed) // 16 for packed in packed_keys]))
    duplicates = [
        local_duplicates or pack_sorted(starts[low:high][is_duplicate[low:high]])
        for local_duplicates, (low, high) in zip(
            suspects["repeats"].to_pylist(), bounds, strict=True
        )
    ]
    return pa.table({"block": suspects["block"], "repeats": duplicates})


def _duplicate_mask(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    order = np.lexsort((ranks, *keys))
    is_duplicate = np.ones(len(ranks), bool)
    is_duplicate[order[run_offsets(*keys[:, order])[:-1]]] = False
    return is_duplicate


def _remove_windows(
    block: pa.Table, duplicate_starts: np.ndarray, window_words: int
) -> Iterator[pa.RecordBatch]:
    """Remove the windows at the word offsets in `duplicate_starts`, which must be sorted."""
    for ids, texts, words, word_offset in _iter_word_chunks(block):
        low, high = np.searchsorted(
            duplicate_starts, [word_offset, word_offset + len(words.starts)]
        )
        starts = duplicate_starts[low:high] - word_offset
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        gaps_before = np.cumsum(np.diff(starts, prepend=0) > window_words)
        runs = run_offsets(rows, gaps_before)
        rows = rows[runs[:-1]]
        span_starts = starts[runs[:-1]]
        span_ends = starts[runs[1:] - 1] + window_words
        span_offsets = np.searchsorted(rows, np.arange(len(ids) + 1))
        spans = struct_array(
            start=span_starts - words.offsets[rows], end=span_ends - words.offsets[rows]
        )
        yield pa.record_batch(
            {
                "id": ids,
                "n_words": np.diff(words.offsets),
                "n_removed": segment_sums(span_ends - span_starts, span_offsets),
                "removed_spans": list_array(spans, span_offsets),
                "kept_text": _remove_spans(texts, words, rows, span_starts, span_ends),
            }
        )


def _remove_spans(
    texts: pa.Array,
    words: Words,
    rows: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
) -> pa.Array:
    offsets = sizes_to_offsets(byte_lengths(texts))
    next_word_starts = np.append(words.starts, offsets[-1])[span_ends]
    sizes = np.minimum(next_word_starts, offsets[rows + 1]) - words.starts[span_starts]
    removed_before = sizes_to_offsets(sizes)[
        np.searchsorted(rows, np.arange(len(offsets)))
    ]
    remaining_bytes = np.delete(
        words.data, concat_ranges(words.starts[span_starts], sizes)
    )
    return binary_array(remaining_bytes, offsets - removed_before)
