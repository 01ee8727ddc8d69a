"""Tokenize training examples with a `tokenizers` model and split long examples into pieces.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column, so training code
can memory-map them directly.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8

from blockflow.llm.arrays import (
    binary_array,
    byte_lengths,
    byte_view,
    chunk_bounds,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from blockflow.llm.frames import deduplicate_by_id
from blockflow.llm.word_encoder import ID_TYPE, WordEncoder
from blockflow.llm.workers import map_batches, release_memory

_CHUNK_BYTES = 5 << 20


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    end_id: int = 0,
    max_tokens: int = 1_024,
    max_loss_tokens: int | None = None,
) -> DataFrame:
    """Return each piece's document id, `start`, `length`, `loss_tokens`, `doc_tokens` and `ids`.

    An example consists of an optional prompt, the text and the EOS token `end_id`. The prompt is
    masked from the loss, so only the last `loss_tokens` of a piece contribute to it. Examples that
    exceed either limit are split into pieces using the smaller limit. Tokenization needs no
    shuffle. The tokenizer file is read on the driver and broadcast to the executors.

    A null text or prompt is treated as empty, so every example yields at least one piece. Text is
    never truncated. Rows with a null id are dropped, rows are deduplicated by id (keeping the
    greatest text), and other columns are ignored. Empty input produces empty output.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    loss_limit = min(max_tokens, max_loss_tokens or max_tokens)
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or WordEncoder(tokenizer_json.value)
            sizes = byte_lengths(batch["prompt"]) + byte_lengths(batch["text"])
            for start, end in chunk_bounds(sizes, _CHUNK_BYTES):
                prompts = encoder.encode(batch["prompt"][start:end])
                texts = encoder.encode(batch["text"][start:end])
                examples = pc.binary_join_element_wise(prompts, texts, eos_bytes, b"")
                prompt_lengths = byte_lengths(prompts) // ID_TYPE.itemsize
                yield _split_into_pieces(
                    batch["id"][start:end],
                    examples,
                    prompt_lengths,
                    max_tokens,
                    loss_limit,
                )
            release_memory()

    df = documents.select(
        col(id_col).cast("long").alias("id"),
        (make_valid_utf8(prompt_col) if prompt_col else lit("")).alias("prompt"),
        make_valid_utf8(text_col).alias("text"),
    )
    schema = "id long, start long, length long, loss_tokens long, doc_tokens long, ids binary"
    pieces = map_batches(
        deduplicate_by_id(df, "id", "text", "prompt"), tokenize, schema
    )
    return pieces.withColumnRenamed("id", id_col)


def _split_into_pieces(
    doc_ids: pa.Array,
    examples: pa.Array,
    prompt_lengths: np.ndarray,
    max_tokens: int,
    loss_limit: int,
) -> pa.RecordBatch:
    data, offsets = byte_view(examples)
    n_tokens = np.diff(offsets) // ID_TYPE.itemsize
    within_limits = (n_tokens <= max_tokens) & (n_tokens - prompt_lengths <= loss_limit)
    strides = np.where(within_limits, max_tokens, loss_limit)
    n_pieces = -(-n_tokens // strides)
    rows = sizes_to_segment_ids(n_pieces)
    starts = concat_ranges(0, n_pieces) * strides[rows]
    lengths = np.minimum(strides[rows], n_tokens[rows] - starts)
    return pa.record_batch(
        {
            "id": doc_ids.take(rows),
            "start": starts,
            "length": lengths,
            "loss_tokens": np.clip(starts + lengths - prompt_lengths[rows], 0, lengths),
            "doc_tokens": n_tokens[rows],
            "ids": binary_array(data, sizes_to_offsets(lengths) * ID_TYPE.itemsize),
        }
    )
