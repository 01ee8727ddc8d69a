import inspect
import random
import string
import zlib
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from blockflow.llm.arrays import iter_text_chunks
from blockflow.llm.packing import assemble_sequences, fill_bins, pack_pieces
from blockflow.llm.queries import (
    BYTE_PAIR_TOKENIZER,
    packed_sequences,
    resolve_tokenizer_path,
)
from blockflow.llm.tokens import tokenize_into_pieces
from blockflow.llm.word_encoder import WordEncoder
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)


def make_encoder(name=BYTE_PAIR_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def extract_sequences(rows):
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(pieces) for _, pieces in groupby(sorted_rows, lambda row: row.sequence_id)
    ]
    for pieces in sequences:
        assert [row.offset for row in pieces] == [
            0,
            *accumulate(row.length for row in pieces),
        ][:-1]
    return sequences


@pytest.mark.parametrize("name", [BYTE_PAIR_TOKENIZER, "word_bpe_49k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        "\n",
        " ",
        " ",
        "a",
        "é",
        "'s",
        "'",
        "1",
        "!",
        "<|endoftext|>",
        "\x1c",
    ]
    texts = [*EDGE_CASE_TEXTS, inspect.getsource(random)]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1_000)
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, texts), resolve_tokenizer_path(name), max_tokens=64
    )
    ids_by_doc, encode = {}, make_encoder(name)
    for row in sorted(pieces_df.collect()):
        ids = ids_by_doc.setdefault(row.doc_id, [])
        assert row.start == len(ids) and 0 < row.length == row.loss_tokens <= 64
        ids += np.frombuffer(row.ids, "<u4").tolist()
    assert list(ids_by_doc.values()) == [encode(text) + [0] for text in texts]


def test_word_encoder_matches_reference_tokenizer(monkeypatch):
    monkeypatch.setattr("blockflow.llm.word_encoder._MAX_REMEMBERED_BYTES", 100_000)
    rng, encode = random.Random(2), make_encoder()
    fragments = [
        *string.printable,
        *"   \n\n\nab'.",
        "'ll",
        "'t",
        "<|endoftext|>",
        "\x85",
        "\xa0",
        "é",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    texts += [f"a{chr(code_point)}b {chr(code_point)}" for code_point in range(0x600)]
    word_encoder = WordEncoder(
        Path(resolve_tokenizer_path(BYTE_PAIR_TOKENIZER)).read_text(encoding="utf-8")
    )
    for chunk in iter_text_chunks(pa.array(texts), 200_000):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in word_encoder.encode(chunk).to_pylist()
        ]
        assert actual == list(map(encode, chunk.to_pylist()))


def test_dot_product_heuristic_pairs_complementary_items():
    demands = np.array([[7, 7, 3, 3], [1, 1, 1, 1], [2, 6, 8, 4]])
    bins = fill_bins(demands, np.array([10, 4, 10]))
    assert sorted(map(sorted, bins)) == [[0, 2], [1, 3]]
    with pytest.raises(ValueError, match="exceeds"):
        list(fill_bins(demands, np.array([10, 4, 7])))


def test_instruction_packing_respects_limits_and_preserves_loss_masks(spark):
    # Prompts and responses are synthetic.
    rng, encode = random.Random(1), make_encoder()
    rows = [
        (
            n,
            generate_text(rng.choice([0, 1, 4, 30]), n),
            generate_text(rng.randint(0, 12), -n),
        )
        for n in range(300)
    ]
    df = spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, prompt string")
    limits = {"max_tokens": 128, "max_loss_tokens": 48}
    path = resolve_tokenizer_path(BYTE_PAIR_TOKENIZER)
    pieces_df = tokenize_into_pieces(df, path, prompt_col="prompt", **limits)
    packed_df = pack_pieces(pieces_df, max_segments=3, pieces_per_group=100, **limits)
    assembled = collect_by_id(assemble_sequences(packed_df, 128, pad_id=9))
    for pieces in extract_sequences(packed_df.collect()):
        expected = []
        for segment, piece in enumerate(pieces, 1):
            _, text, prompt = rows[piece.doc_id]
            example = [(token, segment, False) for token in encode(prompt)]
            example += [(token, segment, True) for token in encode(text) + [0]]
            expected += example[piece.start : piece.start + piece.length]
        assert (
            len(pieces) <= 3
            and len(expected) <= 128
            and sum(x[2] for x in expected) <= 48
        )
        if len(expected).bit_count() > 1:
            expected += [(9, 0, False)] * (128 - len(expected))
        assert list(zip(*assembled[pieces[0].sequence_id][1:], strict=True)) == expected
    repacked_df = pack_pieces(
        pieces_df.repartition(3), max_segments=3, pieces_per_group=100, **limits
    )
    assert sorted(repacked_df.collect()) == sorted(packed_df.collect())
    assert packed_df.count() == pieces_df.count()


def test_handles_edge_case_ids_column_collisions_and_empty_input(spark):
    schema = f"{DOCUMENTS_SCHEMA}, length string, ids string"
    path = resolve_tokenizer_path(BYTE_PAIR_TOKENIZER)
    rows = [
        (None, "gone", "x", "x"),
        (3, None, "x", None),
        (3, None, "x", None),
        (4, "", "", ""),
    ]
    pieces_df = tokenize_into_pieces(spark.createDataFrame(rows, schema), path)
    packed_df = pack_pieces(pieces_df.withColumn("offset", pieces_df.ids))
    assert sorted(
        packed_df.select("doc_id", "length", "sequence_id", "offset").collect()
    ) == [
        (3, 1, 0, 0),
        (4, 1, 0, 1),
    ]
    empty_df = tokenize_into_pieces(spark.createDataFrame([], schema), path)
    assert pack_pieces(empty_df).collect() == []


def test_packs_sample_documents_without_truncation_or_excess_padding(
    spark, medium_data
):
    rows = packed_sequences(spark, medium_data).collect()
    encode = make_encoder()
    docs = collect_by_id(spark.read.parquet(f"{medium_data}/documents.parquet"))
    ids = {
        doc_id: np.array(encode(row.text) + [0], "<u4") for doc_id, row in docs.items()
    }
    for row in rows:
        assert row.doc_tokens == len(ids[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
    lengths = [sum(row.length for row in pieces) for pieces in extract_sequences(rows)]
    assert max(lengths) <= 1_024 and sum(lengths) == sum(map(len, ids.values()))
    assert sum(lengths) / (1_024 * len(lengths)) > 0.99
