"""Deduplicate lines across documents by probing a sharded minimal perfect hash."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    floor,
    getbit,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from blockflow.llm.arrays import byte_lengths, chunk_bounds
from blockflow.llm.frames import (
    broadcast_if_small,
    deduplicate_by_id,
    unique_column_name,
    expand_struct,
)
from blockflow.llm.line_index import LineIndex
from blockflow.llm.workers import map_batches
from blockflow.runtime import checkpoint_to_shared_dir
from blockflow.schemas import quoted

# Each bitmask is a long: a line block's index in the high bits, one flag per line in the low bits.
_LINES_PER_BITMASK = 32
_BITMASKS_PER_BUCKET = 32
# Number of packed bitmasks that use as much memory as one value broadcast in its own row.
_BITMASKS_PER_VALUE = 4


def remove_repeated_lines(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = 20,
    min_documents: int = 3,
    lines_per_task: int = 1_000_000,
) -> DataFrame:
    """Add `kept_text` (the text with boilerplate lines removed), `n_lines` and `n_dropped`.

    Text is split on line feeds, and lines are compared by a 128-bit hash, ignoring ASCII case and
    surrounding whitespace. A line of at least `min_length` characters that occurs in at least
    `min_documents` documents is kept only in the document with the largest id.

    Individual lines are never shuffled or joined as text. Their hashes are looked up in a
    `LineIndex`, and the lines to drop are encoded as bitmasks. The bitmasks are broadcast if small
    enough; otherwise the join shuffles the full documents once.

    Null or empty text counts as one empty line, and text is never truncated. Rows with a null id
    are dropped, and rows are deduplicated by id, keeping the greatest text. Existing output
    columns are replaced and all others pass through. Empty input produces empty output.
    """
    documents = deduplicate_by_id(documents, id_col, text_col)
    texts = make_valid_utf8(text_col)
    df = documents.select(col(id_col).cast("long").alias("id"), texts.alias("text"))
    lines = checkpoint_to_shared_dir(hash_document_lines(df, min_length))
    boilerplate = LineIndex.build(lines, lines_per_task).probe(lines, min_documents)
    lines_to_drop = boilerplate.filter(col("id") != col("keeper"))
    masks_col = unique_column_name(documents)
    flagged_df = _with_line_bitmasks(documents, id_col, lines_to_drop, masks_col)
    lines_col = unique_column_name(flagged_df)
    full_text = coalesce(texts, lit(""))
    split_df = flagged_df.withColumn(lines_col, split(full_text, "\n"))
    return expand_struct(
        split_df, _drop_marked_lines(col(lines_col), col(masks_col))
    ).drop(masks_col, lines_col)


def hash_document_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Hash each line of at least `min_length` characters in the `id, text` rows.

    `is_first` flags the first occurrence of a hash within its document.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(byte_lengths(batch["text"])):
                yield _hash_lines_batch(batch[start:end], min_length)

    schema = "id long, line_no int, is_first boolean, high long, low long"
    return map_batches(documents, hash_lines, schema)


def _hash_lines_batch(documents: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    positions, digests = [], []
    for row, lines in enumerate(_split_lines(documents["text"])):
        first_seen = {}
        for line_no, line in enumerate(map(bytes.strip, lines)):
            if len(line) >= 4 * min_length or len(line.decode()) >= min_length:
                digest = xxhash.xxh3_128_digest(line.lower())
                digests.append(digest)
                positions.append((row, line_no, first_seen.setdefault(digest, line_no)))
    rows, line_nos, first_line_nos = np.array(positions, np.int32).reshape(-1, 3).T
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    ids = documents["id"].take(rows)
    return pa.record_batch(
        {
            "id": ids,
            "line_no": line_nos,
            "is_first": line_nos == first_line_nos,
            "high": high,
            "low": low,
        }
    )


def _with_line_bitmasks(
    documents: DataFrame, id_col: str, lines: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, an array of bitmasks encoding each document's `id, line_no` rows.

    Per-row overhead is several times a bitmask's size, so documents are bucketed into shared rows.
    """
    block_index = floor(col("line_no") / _LINES_PER_BITMASK)
    bit = expr(f"shiftleft(1L, line_no % {_LINES_PER_BITMASK})")
    mask = bit_or(shiftleft(block_index, _LINES_PER_BITMASK) + bit).alias("mark")
    masks = checkpoint_to_shared_dir(
        lines.groupBy("id", block_index).agg(mask).select("id", "mark")
    )
    n_masks = masks.count()

    def hash_to_bucket(ids: Column) -> Column:
        return pmod(xxhash64(ids), lit(n_masks // _BITMASKS_PER_BUCKET + 1))

    doc_id = col(id_col).cast("long")
    bucket_col = f"{output_col}bucket"
    doc_ids_col = f"{output_col}owners"
    buckets = (
        masks.groupBy(hash_to_bucket(col("id")).alias(bucket_col))
        .agg(collect_list(struct("id", "mark")).alias("entries"))
        .select(
            bucket_col,
            col("entries.id").alias(doc_ids_col),
            col("entries.mark").alias(output_col),
        )
    )
    doc_masks = F.filter(output_col, lambda _, index: col(doc_ids_col)[index] == doc_id)
    other_cols = map(quoted, documents.drop(id_col).columns)
    return (
        documents.withColumn(bucket_col, hash_to_bucket(doc_id))
        .join(
            broadcast_if_small(buckets, n_masks // _BITMASKS_PER_VALUE),
            bucket_col,
            "left",
        )
        .select(id_col, *other_cols, coalesce(doc_masks, array()).alias(output_col))
    )


def _drop_marked_lines(lines: Column, masks: Column) -> Column:
    n_lines = size(lines)

    def decode_line_numbers(mask: Column) -> Column:
        start = shiftright(mask, _LINES_PER_BITMASK).cast("int") * _LINES_PER_BITMASK
        line_nos = sequence(start, least(start + _LINES_PER_BITMASK, n_lines) - 1)
        return F.filter(line_nos, lambda line_no: getbit(mask, line_no - start) == 1)

    def add_bit_count(total: Column, mask: Column) -> Column:
        return total + bit_count(mask % 2**_LINES_PER_BITMASK)

    dropped_line_nos = flatten(transform(masks, decode_line_numbers))
    kept_line_nos = array_except(sequence(lit(0), n_lines - 1), dropped_line_nos)
    kept_lines = when(
        size(masks) > 0, transform(kept_line_nos, lambda line_no: lines[line_no])
    )
    return struct(
        concat_ws("\n", kept_lines.otherwise(lines)).alias("kept_text"),
        n_lines.cast("long").alias("n_lines"),
        aggregate(masks, lit(0).cast("long"), add_bit_count).alias("n_dropped"),
    )


def _split_lines(texts: pa.Array) -> list[list[bytes]]:
    return [
        text.split(b"\n") for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
    ]
