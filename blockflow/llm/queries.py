"""Queries that run each corpus operator on a full input table and return row-level results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from blockflow.llm.embedding_duplicates import group_similar_vectors
from blockflow.llm.language import identify_languages, train_language_model
from blockflow.llm.lines import remove_repeated_lines
from blockflow.llm.near_duplicates import group_near_duplicates
from blockflow.llm.packing import pack_pieces
from blockflow.llm.pieces import decode_pieces, encode_pieces
from blockflow.llm.quality import score_quality, train_quality_model
from blockflow.llm.search import quantize_vectors, top_k_search
from blockflow.llm.secrets import PATTERNS, RANDOM_KIND, scan_secrets
from blockflow.llm.substrings import remove_repeated_passages
from blockflow.llm.tokens import tokenize_into_pieces
from blockflow.llm.vocabulary import Vocabulary

BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all of them."""
    documents = _read(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out()
    )
    model = train_language_model(documents.filter(~col("held_out")))
    predictions = identify_languages(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by at least three documents and hash each document's remaining text."""
    cleaned = remove_repeated_lines(_read(spark, data_dir, "documents"))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Find the top `k` neighbors by inner product for each id divisible by `query_step`."""
    candidates = quantize_vectors(_read(spark, data_dir, "embeddings"))
    queries = candidates.filter(col("id") % query_step == 0)
    return top_k_search(queries, candidates, k).withColumnRenamed("id", "vec_id")


def similar_embeddings(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.98
) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity."""
    embeddings = _read(spark, data_dir, "embeddings")
    return group_similar_vectors(embeddings, scope_col="label", min_cosine=min_cosine)


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and hash the decoded text."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_pieces(_read(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_pieces"),
        "ids",
        sha2(decode_pieces(col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word windows and hash the remaining text with whitespace normalized."""
    cleaned = remove_repeated_passages(_read(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("kept_text", r"\s(?:\s+|(?<! ))", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels and score every document."""
    documents = _read(spark, data_dir, "documents")
    labels = _read(spark, data_dir, "labels").filter(~_is_held_out())
    model = train_quality_model(documents, labels, metadata_cols=["n_chars"])
    scored = score_quality(documents, model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts and spans, plus a hash of the regex-matched spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def count_by_kind(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return scan_secrets(_read(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_by_kind, PATTERNS),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_by_kind(RANDOM_KIND),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece's sequence and offset."""
    documents = _read(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        documents, resolve_tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizer_dir)
    )
    packed = pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return group_near_duplicates(_read(spark, data_dir, "documents"))


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
