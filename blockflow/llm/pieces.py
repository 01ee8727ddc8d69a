"""Encode documents to SentencePiece token ids using a relational lattice, and decode them."""

import json
from base64 import b64encode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    flatten,
    from_json,
    get,
    lit,
    make_valid_utf8,
    size,
    split,
    struct,
    substr,
    transform,
)

from blockflow.llm.arrays import (
    Words,
    binary_array,
    byte_view,
    list_array,
    list_view,
    run_offsets,
    hash_words,
)
from blockflow.llm.blocks import TextBlocks, iter_block_texts
from blockflow.llm.expressions import let
from blockflow.llm.frames import deduplicate_by_id
from blockflow.llm.lattice import segment_words
from blockflow.llm.vocabulary import SPACE_MARK, Vocabulary
from blockflow.runtime import get_shuffle_partitions

_BLOCKS_PER_REGION = 256
_CHUNK_BYTES = 1 << 20

# A lattice is about 500 times the size of its word, so each shard covers a small amount of text.
_SHARDS_PER_BLOCK = 16


def encode_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_lattice_length: int = 128,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each document's id and token `ids`, matching the output of `sentencepiece`.

    Normalized text is split into words wherever no piece contains both adjacent characters. Each
    block of documents requests its distinct words once, and each region of 256 blocks segments a
    word once (see `segment_words`), so frequent words do not become hot keys. Lattice size is
    quadratic in word length, so the rare words longer than `max_lattice_length` fall back to the
    `sentencepiece` encoder. User-defined symbols are treated as ordinary pieces.

    Null and empty texts produce no tokens, and texts are never truncated. Ties between unigram
    paths of equal cost are broken in favor of longer final pieces. Rows with a null id are
    dropped, duplicate ids keep the maximum text value, and other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    normalizer = vocabulary.processor()
    fallback_encoder = vocabulary.processor(normalise=False)
    inner_pairs = vocabulary.inner_pairs
    space_mark_bytes = SPACE_MARK.encode()
    docs = documents.select(
        col(id_col).cast("long").alias("id"), make_valid_utf8(text_col).alias("text")
    )
    blocks = TextBlocks.of(
        deduplicate_by_id(docs, "id", "text"),
        block_bytes,
        prepare=lambda text: text
        and normalizer.normalize(text).replace(space_mark_bytes, b" "),
    )
    n_regions = (blocks.n_blocks - 1) // _BLOCKS_PER_REGION + 1
    n_shards = blocks.n_bytes * _SHARDS_PER_BLOCK // block_bytes
    shards_per_region = (
        max(n_shards, get_shuffle_partitions(docs.sparkSession)) - 1
    ) // n_regions + 1

    def build_word_requests(block: pa.Table) -> pa.Table:
        chunks = iter_block_texts(block, _CHUNK_BYTES)
        words = pa.chunked_array(
            _split_into_words(texts, inner_pairs)[0].dictionary for _, texts in chunks
        )
        words = pc.unique(
            words.filter(pc.less_equal(pc.utf8_length(words), max_lattice_length))
        )
        block_id = block["block"][0].as_py()
        return _build_shard_requests(
            block_id, words, block_id % n_regions * shards_per_region, shards_per_region
        )

    def encode_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        lookup_words = pc.list_flatten(
            pc.split_pattern(responses["words"], SPACE_MARK)
        ).combine_chunks()
        end_offsets = np.cumsum(list_view(responses["lengths"])[0])
        lookup_encodings = list_array(
            list_view(responses["ids"])[0], np.append(0, end_offsets)
        )
        chunks = [
            (doc_ids, *_split_into_words(texts, inner_pairs))
            for doc_ids, texts in iter_block_texts(block, _CHUNK_BYTES)
        ]
        lookup_indices = pc.index_in(
            pa.concat_arrays(words.dictionary for _, words, _ in chunks), lookup_words
        )
        batches = []
        for doc_ids, words, text_offsets in chunks:
            word_encodings = lookup_encodings.take(
                lookup_indices[: len(words.dictionary)]
            )
            lookup_indices = lookup_indices[len(words.dictionary) :]
            if word_encodings.null_count:
                long_words = pc.if_else(
                    word_encodings.is_null(), words.dictionary, None
                ).to_pylist()
                fallback_encodings = [
                    word and fallback_encoder.encode(word) for word in long_words
                ]
                word_encodings = pc.coalesce(
                    word_encodings, pa.array(fallback_encodings, word_encodings.type)
                )
            token_ids, word_offsets = list_view(word_encodings.take(words.indices))
            doc_encodings = list_array(token_ids, word_offsets[text_offsets])
            batches.append(pa.record_batch({"id": doc_ids, "ids": doc_encodings}))
        return pa.Table.from_batches(batches)

    requests = blocks.send(build_word_requests, "shard int, block long, words string")
    responses = _encode_shard_requests(
        requests.repartitionById(n_regions * shards_per_region, "shard"), vocabulary
    )
    return blocks.receive(responses, encode_block, "id long, ids array<int>").toDF(
        id_col, "ids"
    )


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, stripping the leading space added during encoding.

    Null input returns null. Control, null and out-of-vocabulary ids are skipped, and invalid UTF-8
    is replaced with U+FFFD. The model treats U+2581 as a space, so it decodes to a space.
    """
    surfaces_json = json.dumps(
        [b64encode(surface).decode() for surface in vocabulary.surfaces]
    )
    # Spark constant-folds this expression. The strings may be partial UTF-8 until concatenated.
    surfaces = from_json(lit(surfaces_json), "array<binary>").cast("array<string>")
    joined = array_join(transform(ids, lambda token_id: get(surfaces, token_id)), "")
    text = make_valid_utf8(joined)
    if vocabulary.processor().normalize("a").startswith(SPACE_MARK):
        text = let(
            text, lambda text: substr(text, 1 + text.startswith(" ").cast("int"))
        )
    return text.alias("text")


def _split_into_words(
    texts: pa.Array, inner_pairs: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts and each text's offset into that array."""
    data, offsets = byte_view(texts)
    is_char_boundary = np.append((data & 0xC0) != 0x80, True)
    last_bytes = data[is_char_boundary[1:]].astype(np.uint16)
    can_split = np.ones(len(last_bytes) + 1, bool)
    can_split[1:-1] = ~inner_pairs.take(last_bytes[:-1] << 8 | last_bytes[1:])
    is_word_boundary = np.zeros(len(is_char_boundary), bool)
    is_word_boundary[is_char_boundary] = can_split
    is_word_boundary[offsets] = True
    word_boundaries = np.flatnonzero(is_word_boundary)
    words = binary_array(data, word_boundaries).view(pa.string())
    return words.dictionary_encode(), np.searchsorted(word_boundaries, offsets)


def _build_shard_requests(
    block_id: int, words: pa.Array, first_shard: int, n_shards: int
) -> pa.Table:
    """Hash-partition a block's words across its region's shards, one row per non-empty shard."""
    words = words.sort()
    data, offsets = byte_view(words)
    shard_indices = (
        hash_words(Words(data, offsets[:-1], offsets[1:], np.arange(len(offsets))))
        % n_shards
    )
    order = np.argsort(shard_indices, kind="stable")
    shard_offsets = run_offsets(shard_indices[order])
    return pa.table(
        {
            "shard": first_shard
            + shard_indices[order][shard_offsets[:-1]].astype(np.int32),
            "block": np.full(len(shard_offsets) - 1, block_id),
            "words": pc.binary_join(
                list_array(words.take(order), shard_offsets), SPACE_MARK
            ),
        }
    )


def _encode_shard_requests(requests: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each shard's distinct words. Every groupBy includes `shard` to avoid a shuffle."""
    words = (
        requests.select(
            "shard", "block", explode(split("words", SPACE_MARK)).alias("word")
        )
        .groupBy("shard", "word")
        .agg(collect_list("block").alias("blocks"))
    )
    return (
        segment_words(words, vocabulary)
        .select("shard", "word", "ids", explode("blocks").alias("block"))
        .groupBy("shard", "block")
        .agg(collect_list(struct("word", "ids")).alias("solved"))
        .select(
            "block",
            array_join("solved.word", SPACE_MARK).alias("words"),
            transform("solved.ids", lambda ids: size(ids).cast("short")).alias(
                "lengths"
            ),
            flatten("solved.ids").alias("ids"),
        )
    )
