"""Score document quality from word, structure and metadata features and pairwise interactions."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asinh, col, lit, pmod, rint, size, xxhash64
from pyspark.sql.types import NumericType

from blockflow.llm.arrays import (
    Words,
    byte_lengths,
    chunk_bounds,
    list_array,
    list_view,
    sizes_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    split_words,
    struct_array,
    hash_windows,
    hash_words,
)
from blockflow.llm.factorization import FactorizationMachine, SparseRows
from blockflow.llm.frames import sample_training_labels
from blockflow.runtime import checkpoint_to_shared_dir, limit_batch_bytes

# ASCII character classes whose frequencies are used as features. Other bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_N_STATISTICS = len(_BYTE_CLASSES) + 7
_METADATA_BUCKETS = 1 << 12
_HASH_BITS = 48


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine with its feature scaling parameters and metadata columns."""

    machine: FactorizationMachine
    centres: np.ndarray
    spreads: np.ndarray
    word_buckets: int
    metadata_cols: tuple[str, ...]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    metadata_cols: Sequence[str] = (),
    max_examples: int = 8_000,
    max_values: int = 8_000_000,
    word_buckets: int = 1 << 16,
    rank: int = 8,
    steps: int = 1_000,
    learning_rate: float = 0.5,
    penalty: float = 1e-3,
    seed: int = 0,
) -> QualityModel:
    """Fit a factorization machine on a sample of the documents labeled 0 or 1 in `labels`.

    Documents are sampled by a hash of the id. The sample holds at most `max_examples` untruncated
    texts and at most `max_values` feature values of eight bytes each. Numeric metadata is binned
    by order of magnitude, other metadata is categorical, and null is a separate category.

    Rows with a null id or label and ids with conflicting labels are excluded, and duplicate ids
    count once. With no training examples, the model scores every text 0.5.
    """

    @arrow_udf("features array<int>, values array<float>")
    def featurize(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        chunks = []
        for start, end in chunk_bounds(byte_lengths(texts)):
            rows = _extract_features(
                texts[start:end], metadata[start:end], word_buckets
            )
            features, values = (list_array(array, rows.offsets) for array in rows[:2])
            chunks.append(struct_array(features=features, values=values))
        return pa.concat_arrays(chunks)

    limit_batch_bytes(documents.sparkSession)
    doc_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    examples = checkpoint_to_shared_dir(
        documents.select(
            col(id_col).alias("id"),
            col(text_col).alias("text"),
            _metadata(documents, metadata_cols).alias("metadata"),
        )
        .join(
            sample_training_labels(
                doc_labels.filter("label IN (0, 1)"), max_examples, balanced=False
            ),
            "id",
        )
        .select("draw", "label", featurize("text", "metadata").alias("row"))
        .groupBy("draw", "label")
        .agg(F.max("row").alias("row"))
        .select("draw", "label", "row.*")
    )
    sizes = (
        examples.select("draw", size("values").alias("size")).toArrow().sort_by("draw")
    )
    draws_within_budget = sizes["draw"].to_numpy()[
        sizes["size"].to_numpy().cumsum() <= max_values
    ]
    sample = examples.filter(
        col("draw") <= float(draws_within_budget.max(initial=-1))
    ).toArrow()
    sample = sample.sort_by("draw")

    rows = SparseRows(list_view(sample["features"])[0], *list_view(sample["values"]))
    means = np.zeros(_N_STATISTICS)
    scales = np.ones(_N_STATISTICS)
    if len(sample):
        statistics = rows.values[rows.features < _N_STATISTICS].reshape(
            -1, _N_STATISTICS
        )
        means = statistics.mean(axis=0)
        scales = statistics.std(axis=0) + 0.02
    classifier = FactorizationMachine.fit(
        _scale_features(rows, means, scales),
        sample["label"].to_numpy(),
        _N_STATISTICS + _METADATA_BUCKETS + word_buckets,
        rank=rank,
        steps=steps,
        learning_rate=learning_rate,
        penalty=penalty,
        seed=seed,
    )
    return QualityModel(classifier, means, scales, word_buckets, tuple(metadata_cols))


def score_quality(
    documents: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if `score >= 0.5`, else 0).

    Every row, including duplicates, is scored on its full text and metadata without a shuffle.
    Null text is treated as empty. Existing `score` and `predicted` columns are overwritten and all
    other columns are preserved. Empty input returns an empty DataFrame.
    """

    @arrow_udf("double")
    def predict_quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        scores = []
        for start, end in chunk_bounds(byte_lengths(texts)):
            rows = _extract_features(
                texts[start:end], metadata[start:end], model.word_buckets
            )
            scores.append(
                model.machine.probabilities(
                    _scale_features(rows, model.centres, model.spreads)
                )
            )
        return pa.array(np.concatenate(scores))

    limit_batch_bytes(documents.sparkSession)
    score = predict_quality(text_col, _metadata(documents, model.metadata_cols))
    scored = documents.withColumn("score", score)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _metadata(documents: DataFrame, metadata_cols: Sequence[str]) -> Column:
    """Return an array with one hashed feature index per metadata column."""
    buckets = []
    for name in metadata_cols:
        value = col(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = rint(asinh(value))
        buckets.append(pmod(xxhash64(lit(name), value), lit(_METADATA_BUCKETS)))
    return F.array(*buckets).cast("array<int>")


def _extract_features(
    texts: pa.Array, metadata: pa.Array, word_buckets: int
) -> SparseRows:
    """Build sparse rows of text statistics, metadata, and an L2-normalized hashed bag of words."""
    words = split_words(texts)
    hashes = hash_words(split_words(pc.ascii_lower(texts)))
    n_words = np.diff(words.offsets)
    row_indices, buckets, counts = _count_values_by_segment(
        hashes % word_buckets, n_words
    )
    term_frequencies = counts / n_words[row_indices]
    max_frequencies = np.zeros(len(texts))
    np.maximum.at(max_frequencies, row_indices, term_frequencies)
    statistics = np.column_stack(
        [
            *_compute_structure_features(words, hashes, byte_lengths(texts)),
            max_frequencies,
        ]
    )

    categories = list_view(metadata)[0].reshape(len(texts), -1)
    leading_features = np.hstack(
        [np.indices(statistics.shape)[1], _N_STATISTICS + categories]
    )
    leading_values = np.hstack([statistics, np.ones(categories.shape)])
    word_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    insert_positions = np.repeat(word_offsets[:-1], leading_features.shape[1])
    word_features = _N_STATISTICS + _METADATA_BUCKETS + buckets
    return SparseRows(
        np.insert(word_features, insert_positions, leading_features.ravel()).astype(
            np.int32
        ),
        np.insert(
            np.sqrt(term_frequencies), insert_positions, leading_values.ravel()
        ).astype(np.float32),
        word_offsets + leading_features.shape[1] * np.arange(len(texts) + 1),
    )


def _compute_structure_features(
    words: Words, hashes: np.ndarray, n_bytes: np.ndarray
) -> list[np.ndarray]:
    """Compute character class ratios, length statistics, and word and n-gram repetition rates."""
    n_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1)
    for class_index, characters in enumerate(_BYTE_CLASSES):
        byte_to_class[list(characters.encode())] = class_index
    flat_indices = np.repeat(
        np.arange(len(n_bytes)) * n_classes, n_bytes
    ) + byte_to_class.take(words.data)
    class_counts = np.bincount(
        flat_indices, minlength=len(n_bytes) * n_classes
    ).reshape(-1, n_classes)

    n_words = np.diff(words.offsets)
    lengths = words.ends - words.starts

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.offsets) / np.maximum(n_words, 1)

    def compute_repetition_rate(width: int) -> np.ndarray:
        n_windows = np.maximum(n_words - width + 1, 0)
        ngram_hashes = hash_windows(hashes, width)[
            concat_ranges(words.offsets[:-1], n_windows)
        ]
        row_indices = _count_values_by_segment(
            ngram_hashes >> (64 - _HASH_BITS), n_windows
        )[0]
        return (
            n_windows - np.bincount(row_indices, minlength=len(n_words))
        ) / np.maximum(n_windows, 1)

    repeats_previous = np.append(np.diff(hashes, prepend=np.uint64(0)) == 0, False)
    repeats_previous[words.offsets] = False
    return [
        *(class_counts.T[:-1] / np.maximum(n_bytes, 1)),
        np.log1p(n_words),
        np.log1p(average_over_words(lengths)),
        average_over_words(lengths <= 3),
        average_over_words(repeats_previous[:-1]),
        compute_repetition_rate(1),
        compute_repetition_rate(3),
    ]


def _count_values_by_segment(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `(segment_ids, values, counts)` for the distinct values in each segment."""
    keys = np.sort(sizes_to_segment_ids(sizes) << _HASH_BITS | values.view(np.int64))
    runs = run_offsets(keys)
    return (
        keys[runs[:-1]] >> _HASH_BITS,
        keys[runs[:-1]] & ((1 << _HASH_BITS) - 1),
        np.diff(runs),
    )


def _scale_features(
    rows: SparseRows, means: np.ndarray, scales: np.ndarray
) -> SparseRows:
    """Standardize each row's leading statistics and apply tanh so that no feature dominates."""
    stat_indices = rows.offsets[:-1, None] + np.arange(_N_STATISTICS)
    values = rows.values.copy()
    values[stat_indices] = np.tanh((values[stat_indices] - means) / (2 * scales))
    return rows._replace(values=values)
