import hashlib
import inspect
import random
import struct

import pytest
from pyspark.sql.functions import col

from blockflow.llm.lattice import segment_words
from blockflow.llm.pieces import decode_pieces, encode_pieces
from blockflow.llm.queries import PIECE_MODEL, piece_encodings, resolve_tokenizer_path
from blockflow.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path(PIECE_MODEL))


def make_unigram_vocabulary():
    """Build a vocabulary from a synthetic unigram model in SentencePiece's protobuf wire format."""

    def encode_field(tag, payload):
        return bytes([tag << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )

    rng = random.Random(0)
    texts = [
        "▁",
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "ca",
        "abc",
        "bca",
        "▁a",
        "▁ab",
        "▁c",
        "cab",
    ]
    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(f"<0x{value:02X}>", 0, 6) for value in range(256)),
    ]
    pieces += [serialize_piece(text, -rng.uniform(1, 9), 1) for text in texts]
    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    return Vocabulary(b"".join(pieces) + unigram_with_byte_fallback)


def assert_matches_sentencepiece(spark, vocabulary, texts, **options):
    encoded_df = encode_pieces(documents(spark, texts), vocabulary, **options)
    actual = collect_by_id(
        encoded_df.withColumn("text", decode_pieces(col("ids"), vocabulary))
    )
    processor = vocabulary.processor()
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].ids == processor.encode(text or ""), text
        assert actual[doc_id].text == processor.decode(actual[doc_id].ids)
    return [actual[doc_id].text for doc_id in range(len(texts))]


def test_bpe_ids_match_sentencepiece_and_round_trip(spark, vocabulary):
    rng = random.Random(1)
    pieces = vocabulary.pieces["piece"].to_pylist()
    texts = [
        *EDGE_CASE_TEXTS,
        inspect.getsource(random),
        "<s> and <0x41> are plain text",
    ]
    texts += [symbol * count + "x" for symbol in " a=-.*é" for count in range(1, 40)]
    texts += [
        "".join(rng.choices(pieces[:limit], k=40)) for limit in (200, 3_000, None) * 60
    ]
    decoded = assert_matches_sentencepiece(
        spark, vocabulary, texts, block_bytes=100_000
    )
    assert decoded == [text or "" for text in texts]


def test_unigram_ids_match_sentencepiece(spark):
    texts = ["abc", "cab  abca", " bca é abcb ", "acb ba c", "ccab"]
    assert_matches_sentencepiece(
        spark, make_unigram_vocabulary(), texts, max_lattice_length=4
    )


def test_handles_edge_case_ids_column_collisions_and_empty_input(spark, vocabulary):
    schema = f"{DOCUMENTS_SCHEMA}, ids string, block string"
    rows = [
        (None, "gone", "x", "x"),
        (4, "a", "x", None),
        (4, "the", None, "x"),
        (5, None, "x", "x"),
    ]
    result_df = encode_pieces(spark.createDataFrame(rows, schema), vocabulary)
    assert sorted(result_df.collect()) == [
        (4, vocabulary.processor().encode("the")),
        (5, []),
    ]
    assert encode_pieces(spark.createDataFrame([], schema), vocabulary).collect() == []


def test_decode_handles_null_special_and_invalid_token_ids(spark, vocabulary):
    word_id, byte_id = vocabulary.processor().piece_to_id(["▁the", "<0xFF>"])
    id_lists = [None, [], [1, word_id, None, -1, 10**6, word_id, 2], [byte_id]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = df.select(decode_pieces(col("ids"), vocabulary)).collect()
    assert [text for (text,) in decoded] == [None, "", "the the", "�"]


def test_lattice_segmentation_uses_no_python_udfs(spark, vocabulary):
    segmented_df = segment_words(spark.sql("SELECT ' wordiness' AS word"), vocabulary)
    assert segmented_df.first().ids == vocabulary.processor().encode("wordiness")
    assert "BroadcastHashJoin" in get_executed_plan(
        segmented_df
    ) and "Python" not in get_executed_plan(segmented_df)


def test_sample_documents_round_trip(spark, small_data, vocabulary):
    docs = collect_by_id(spark.read.parquet(f"{small_data}/documents.parquet"))
    result_df = piece_encodings(spark, small_data)
    processor = vocabulary.processor()
    actual = collect_by_id(result_df)
    assert actual.keys() == docs.keys()
    for doc_id, row in actual.items():
        assert row.ids == processor.encode(docs[doc_id].text)
        assert (
            row.decoded_sha256 == hashlib.sha256(docs[doc_id].text.encode()).hexdigest()
        )
    final_plan = get_executed_plan(result_df).partition("== Initial Plan ==")[0]
    assert (final_plan.count("ReusedExchange"), final_plan.count("- Exchange")) == (
        1,
        3,
    )
