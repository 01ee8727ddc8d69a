"""Identify languages from averaged hashed-subword embeddings, rejecting low-confidence results."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from blockflow.llm.arrays import (
    list_view,
    sizes_to_offsets,
    segment_sums,
    struct_array,
    iter_text_chunks,
)
from blockflow.llm.frames import sample_training_labels, expand_struct
from blockflow.llm.workers import release_memory
from blockflow.runtime import limit_batch_bytes

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_HASH_FACTOR = 0x9E3779B1
_SUBWORDS_PER_CHUNK = 1 << 14

# Each training text is represented by evenly spaced runs of consecutive subwords.
_RUNS, _RUN_LENGTH = 6, 64
_BATCH_SIZE = 32
_CALIBRATION_SHARE = 0.2
_EXCERPT_LENGTHS = (8, 16, 32, 64, 128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with subword embeddings, a softmax layer and calibration parameters.

    Logits for a text with `n` subwords are scaled by `sharpness * n / (n + half_trust)`, since an
    average of few embeddings is unreliable. Top probabilities at or below `threshold` are rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    softmax: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0
    threshold: float = 0.5

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang_pred`, `score` and `rejected`; see `identify_languages`."""

        @arrow_udf("lang_pred string, score double, rejected boolean")
        def predict_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._predict(chunk) for chunk in iter_text_chunks(texts)]
            )

        return predict_language(make_valid_utf8(text))

    def _predict(self, texts: pa.Array) -> pa.Array:
        bags = list(_hash_subwords(texts, len(self.embeddings)))
        counts = np.array([len(bag) for bag in bags])
        labels = np.full(len(bags), UNDETERMINED, object)
        scores = np.zeros(len(bags))
        nonempty = np.flatnonzero(counts)
        if self.languages and len(nonempty):
            logits = (
                np.array([self._average(bags[row]) for row in nonempty]) @ self.softmax
            )
            probs = _calibrated_softmax(
                logits, counts[nonempty], self.sharpness, self.half_trust
            )
            labels[nonempty] = np.array(self.languages, object)[probs.argmax(axis=1)]
            scores[nonempty] = probs.max(axis=1)
        return struct_array(
            lang_pred=pa.array(labels, pa.string()),
            score=scores,
            rejected=scores <= self.threshold,
        )

    def _average(self, bag: np.ndarray) -> np.ndarray:
        total = np.zeros(self.embeddings.shape[1])
        for start in range(0, len(bag), _SUBWORDS_PER_CHUNK):
            vectors = self.embeddings.take(
                bag[start : start + _SUBWORDS_PER_CHUNK], axis=0
            )
            total += np.ones(len(vectors), np.float32) @ vectors
        return total / len(bag)


def train_language_model(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    max_examples: int = 10_000,
    buckets: int = 1 << 17,
    dimensions: int = 16,
    steps: int = 2_000,
    learning_rate: float = 2.0,
    target_precision: float = 0.99,
    max_rejected: float = 0.002,
    seed: int = 0,
) -> LanguageModel:
    """Fit the model by stochastic gradient descent on at most `max_examples` labelled documents.

    The sample is balanced across languages, and each example uses 1.5 kB regardless of text length.
    A 20% holdout is used to calibrate the probabilities and to find the lowest threshold between
    0.5 and 0.9 at which accepted excerpts reach `target_precision`. Label noise from mixed-language
    texts can make that unattainable, so the threshold also stops increasing before the rejection
    rate on full holdout examples exceeds `max_rejected`.

    Rows with a null id, a null language or no letters are ignored, and rows are deduplicated by id.
    With no training examples, the model predicts `und` for every text.
    """

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        bags = (
            bag
            for chunk in iter_text_chunks(texts)
            for bag in _hash_subwords(chunk, buckets)
        )
        return pa.array([_sample_subwords(bag) for bag in bags], pa.list_(pa.int32()))

    limit_batch_bytes(documents.sparkSession)
    df = documents.select(
        col(id_col).alias("id"),
        col(language_col).cast("string").alias("label"),
        col(text_col).alias("text"),
    )
    sample = (
        df.join(
            sample_training_labels(df.drop("text"), max_examples, balanced=True),
            ["id", "label"],
        )
        .select(
            "id", "label", extract_features(make_valid_utf8("text")).alias("subwords")
        )
        .groupBy("id", "label")
        .agg(F.max("subwords").alias("subwords"))
        .dropna()
        .toArrow()
        .sort_by("id")
    )
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    examples = list_view(sample["subwords"])[0].reshape(-1, _RUNS * _RUN_LENGTH)
    rng = np.random.default_rng(seed)
    # Zero-initialize embeddings so that subwords unseen in training do not favor any language.
    embeddings = np.zeros((buckets, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
        np.float32
    )
    is_holdout = _select_calibration_holdout(labels, rng)
    calibration = ()
    if len(labels):
        lr_schedule = np.linspace(learning_rate, 0, steps, endpoint=False)
        _run_sgd(
            embeddings,
            weights,
            examples[~is_holdout],
            labels[~is_holdout],
            lr_schedule,
            rng,
        )
    if is_holdout.any():
        subword_logits = embeddings @ weights
        calibration = _calibrate(
            subword_logits,
            examples[is_holdout],
            labels[is_holdout],
            target_precision,
            max_rejected,
        )
    del sample, examples
    release_memory()
    return LanguageModel(tuple(languages), embeddings, weights, *calibration)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred`, its probability `score`, and a `rejected` flag.

    Each row, including duplicates, is scored independently on its full text, without a shuffle.
    Text that is null or has no letters is labelled `und`, scores 0 and is rejected. Existing output
    columns are replaced and all others pass through. Empty input produces empty output.
    """
    limit_batch_bytes(documents.sparkSession)
    return expand_struct(documents, model.predict(col(text_col)))


def _hash_subwords(texts: pa.Array, buckets: int) -> Iterator[np.ndarray]:
    """Yield hashed character n-grams per text, including word boundaries; empty if no letters."""
    texts = texts.fill_null("")
    joined = " " + " ".join(texts.to_pylist()) + " " * _MAX_SUBWORD_LENGTH
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp)
    offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    size = offsets[-1]

    lowercase = np.zeros(code_points.max() + 1, np.uint32)
    is_letter = np.zeros(code_points.max() + 1, bool)
    for code in np.flatnonzero(np.bincount(code_points)):
        if (category := unicodedata.category(chr(code))[0]) in "LM":
            lowercase[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                category == "L",
            )
    symbols = lowercase[code_points]
    in_word = symbols != 0

    hashes = np.ones(size, np.uint32)
    ngrams = np.empty((size, _MAX_SUBWORD_LENGTH), np.int32)
    valid = np.empty((size, _MAX_SUBWORD_LENGTH), bool)
    valid[:, 0], valid[:, 1] = in_word[:size], in_word[:size] | in_word[1 : size + 1]
    for last in range(_MAX_SUBWORD_LENGTH):
        hashes = (hashes + symbols[last : size + last]) * _HASH_FACTOR
        hashes ^= hashes >> 15
        ngrams[:, last] = hashes - hashes // buckets * buckets
        if last > 1:
            valid[:, last] = valid[:, last - 1] & in_word[last - 1 : size + last - 1]
    letter_counts = segment_sums(is_letter[code_points[:size]], offsets)
    for (start, end), n_letters in zip(pairwise(offsets), letter_counts, strict=True):
        yield ngrams[start:end][valid[start:end]] if n_letters else ngrams[:0, 0]


def _sample_subwords(bag: np.ndarray) -> np.ndarray | None:
    if not len(bag):
        return None
    midpoints = (2 * np.arange(_RUNS) + 1) * len(bag) // (2 * _RUNS)
    indices = np.roll(midpoints, _RUNS // 2)[:, None] + np.arange(_RUN_LENGTH)
    return bag[indices.ravel() % len(bag)]


def _select_calibration_holdout(
    labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    is_holdout = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        rows = rng.permutation(np.flatnonzero(labels == label))
        is_holdout[rows[: int(len(rows) * _CALIBRATION_SHARE)]] = True
    return is_holdout


def _run_sgd(
    embeddings: np.ndarray,
    weights: np.ndarray,
    examples: np.ndarray,
    labels: np.ndarray,
    lr_schedule: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy in place, varying excerpt length so the model handles short texts."""
    dimensions = embeddings.shape[1]
    for lr in lr_schedule.tolist():
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        length = int(rng.choice(_EXCERPT_LENGTHS))
        start = rng.integers(examples.shape[1] - length + 1)
        bags = examples[batch, start : start + length]
        hidden = embeddings[bags].mean(axis=1)
        errors = _softmax(hidden @ weights)
        errors[np.arange(_BATCH_SIZE), labels[batch]] -= 1
        updates = np.repeat(errors @ weights.T * (lr / length), length, axis=0)
        flat_indices = bags.reshape(-1, 1) * dimensions + np.arange(dimensions)
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        weights -= hidden.T @ errors * (lr / _BATCH_SIZE)


def _calibrate(
    subword_logits: np.ndarray,
    examples: np.ndarray,
    labels: np.ndarray,
    target_precision: float,
    max_rejected: float,
) -> tuple[float, float, float]:
    """Return the logit scaling that minimizes holdout log loss, and the rejection threshold."""
    logits = np.array(
        [
            subword_logits[bag[:length]].mean(axis=0)
            for length in _EXCERPT_LENGTHS
            for bag in examples
        ]
    )
    counts = np.repeat(_EXCERPT_LENGTHS, len(labels))
    targets = np.tile(labels, len(_EXCERPT_LENGTHS))

    def log_loss(scaling: tuple[float, float]) -> float:
        probs = _calibrated_softmax(logits, counts, *scaling)[
            np.arange(len(targets)), targets
        ]
        return -np.log(probs + 1e-4).mean()

    scaling = min(
        product(np.geomspace(0.25, 8, 16).tolist(), (0, 4, 16, 64)), key=log_loss
    )
    probs = _calibrated_softmax(logits, counts, *scaling)
    scores = probs.max(axis=1)
    correct = probs.argmax(axis=1) == targets
    full_logits = np.array([subword_logits[bag].mean(axis=0) for bag in examples])
    full_scores = _calibrated_softmax(
        full_logits, np.array(examples.shape[1:]), *scaling
    ).max(axis=1)
    max_threshold = np.quantile(full_scores, max_rejected, method="lower") - 0.01
    for threshold in np.linspace(0.5, np.clip(max_threshold, 0.5, 0.9), 41).tolist():
        accepted = scores > threshold
        if correct[accepted].sum() >= target_precision * accepted.sum():
            break
    return *scaling, threshold


def _calibrated_softmax(
    logits: np.ndarray, counts: np.ndarray, sharpness: float, pseudocount: float
) -> np.ndarray:
    return _softmax(logits * (sharpness * counts / (counts + pseudocount))[:, None])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
