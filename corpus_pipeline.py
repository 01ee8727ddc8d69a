"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, regardless of name, and allow nulls in
passthrough columns. Text is never truncated, and empty input produces empty output.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, explode, length, lit, struct, when

from blockflow.folders import Location
from blockflow.llm.frames import filter_by_ids, deduplicate_by_id
from blockflow.llm.language import identify_languages, train_language_model
from blockflow.llm.lines import remove_repeated_lines
from blockflow.llm.near_duplicates import group_near_duplicates
from blockflow.llm.packing import pack_pieces
from blockflow.llm.queries import BYTE_PAIR_TOKENIZER, resolve_tokenizer_path
from blockflow.llm.secrets import redact, scan_secrets
from blockflow.llm.tokens import tokenize_into_pieces
from blockflow.runtime import resolve_output_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop the documents it rejects.

    Documents with null text or no letters are dropped. If no document has a language label, all
    are dropped. Duplicate rows and rows with a null id are classified like any other row.
    """
    classified = identify_languages(
        _pack_extra_columns(docs), train_language_model(docs)
    )
    return _unpack_extra_columns(classified.filter(~col("rejected")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, dropping a document only if all of its lines are removed.

    Null and empty texts are unchanged. Rows with a null id are dropped, and rows that share an id
    are deduplicated to the one whose text sorts last.
    """
    cleaned = remove_repeated_lines(_pack_extra_columns(docs))
    text = when(col("n_dropped") > 0, col("kept_text")).otherwise(col("text"))
    # Use explode instead of a filter so Spark doesn't evaluate the text rewrite twice.
    retained_text = when(col("n_dropped") < col("n_lines"), array(text))
    return _restore_with_text(cleaned, docs, explode(retained_text))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    All null texts are kept, and texts with no words count as duplicates of each other. Rows with a
    null id are dropped, and rows that share an id are deduplicated to the one whose text sorts last.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicate_ids = group_near_duplicates(docs).filter(~col("kept")).select("doc_id")
    return filter_by_ids(docs, duplicate_ids, "left_anti").select(docs["*"])


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping all rows, even duplicate, null or empty ones."""
    scanned = scan_secrets(_pack_extra_columns(docs))
    return _restore_with_text(scanned, docs, redact(col("text"), col("secrets")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    A null or empty text yields only the end token. Rows with a null id are dropped, and rows that
    share an id are deduplicated to the one whose text sorts last.
    """
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(BYTE_PAIR_TOKENIZER))
    return pack_pieces(pieces).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to `{sf_dir}/documents.parquet`, and return the last one's result.

    Each result is written as Parquet below `output_dir`, or else in a new folder below
    `spark.checkpoint.dir`, and read back for the next stage. A run on the same `output_dir`
    resumes behind the stages that have finished there. Nothing is ever replaced: a stage that
    failed while writing `name` is written to `name-2` next, and so on.
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path, is_complete = _resolve_stage_output(spark, f"{output_root}/{name}")
        if not is_complete:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _resolve_stage_output(spark: SparkSession, first_path: str) -> tuple[str, bool]:
    """Return a stage's first completed or unused output path, and whether it is complete."""
    for attempt in count(1):
        path = first_path if attempt == 1 else f"{first_path}-{attempt}"
        is_complete = Location(spark, f"{path}/_SUCCESS").exists()
        if is_complete or not Location(spark, path).exists():
            return path, is_complete


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest passthrough columns in a struct to avoid name collisions with an operator's columns."""
    passthrough = struct("*").withField("text", lit("")).alias("rest")
    return docs.select("doc_id", "text", passthrough)


def _unpack_extra_columns(packed_df: DataFrame) -> DataFrame:
    row_struct = col("rest").withField("text", col("text"))
    return packed_df.select(row_struct.alias("row")).select("row.*")


def _restore_with_text(
    packed_df: DataFrame, docs: DataFrame, text: Column
) -> DataFrame:
    """Restore the schema of `docs` with the new text, recomputing `n_chars` if present."""
    restored = _unpack_extra_columns(packed_df.withColumn("text", text))
    if "n_chars" not in docs.columns:
        return restored
    return restored.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
