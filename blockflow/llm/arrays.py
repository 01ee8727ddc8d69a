"""NumPy and Arrow helpers for vectorized text processing inside tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier that spreads counters over all 64 bits.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

CHUNK_BYTES = 1 << 19
ROW_OVERHEAD_BYTES = 64


class Words(NamedTuple):
    """A batch of tokenized texts. Text `t` contains words `offsets[t]:offsets[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum consecutive segments along the first axis. Empty segments sum to 0."""
    is_nonempty = offsets[1:] > offsets[:-1]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def chunk_bounds(
    sizes: np.ndarray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Split rows into `(start, end)` ranges that exceed `chunk_bytes` by at most one row."""
    start_offsets = sizes_to_offsets(sizes + ROW_OVERHEAD_BYTES)[:-1]
    return pairwise(run_offsets(start_offsets // chunk_bytes).tolist())


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of whole texts to keep intermediate arrays small."""
    return (
        texts[start:end]
        for start, end in chunk_bounds(byte_lengths(texts), chunk_bytes)
    )


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_view(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of all lists and their offsets. Nulls are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), sizes_to_offsets(
        sizes
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of `list_view`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace."""
    data, offsets = byte_view(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def hash_words(words: Words) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading eight bytes at a time."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    lengths = words.ends - words.starts
    lane_counts = (lengths + 7) >> 3
    lane_offsets = concat_ranges(0, lane_counts) << 3
    excess_bytes = np.maximum(
        8 + lane_offsets - np.repeat(lengths, lane_counts), 0
    ).view(np.uint64)
    values = uint64_view[np.repeat(words.starts, lane_counts) + lane_offsets] << (
        excess_bytes << 3
    )
    lane_hashes = mix(values + lane_offsets.view(np.uint64) * GOLDEN_RATIO_64)
    return mix(
        segment_sums(lane_hashes, sizes_to_offsets(lane_counts))
        + lengths.view(np.uint64)
    )


def hash_windows(hashes: np.ndarray, window_size: int, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window. Different seeds give independent hashes."""
    seeded_hashes = mix(hashes + seed) if seed else hashes
    n_windows = max(len(seeded_hashes) - window_size + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += seeded_hashes[offset : offset + n_windows]
    return mix(window_hashes)
