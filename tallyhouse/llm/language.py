"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is represented as a TF-IDF vector of hashed character n-grams of length one to three. The
weights are trained with follow-the-regularized-leader (FTRL) using L1 and L2 penalties (McMahan et al.,
2013), which leaves most of them exactly zero. Temperature scaling, fitted on held-out examples, then
converts the scores to calibrated probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    RaggedArray,
    code_points,
    ragged_from_arrow,
    find_run_starts,
)
from tallyhouse.llm.sampling import sample_training_documents
from tallyhouse.llm.steps import make_text_udf
from tallyhouse.llm.stored_arrays import load_arrays, save_arrays

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 17

_LETTER = r"\p{L}"
_SNIPPET_LENGTH = 40
_CALIBRATION_INTERVAL = 5
# Small chunks fit in the CPU cache and let a row index and a bucket be packed into 32 bits.
_CHUNK_BYTES = 1 << 17


class _NgramVectors(NamedTuple):
    """Sparse vectors: each text's distinct hash ``buckets``, with their values in ``amounts``."""

    buckets: RaggedArray
    amounts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has one row per language and one column per hash bucket."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model written by ``save``."""
        arrays = load_arrays(spark, folder)
        weights = arrays["weights"].reshape(-1, 1 << BUCKET_BITS)
        return cls(
            arrays["languages"].tolist(),
            arrays["idf"],
            weights,
            arrays["temperature"].item(),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        languages = np.array(self.languages, str)
        save_arrays(
            spark,
            folder,
            languages=languages,
            idf=self.idf,
            weights=self.weights,
            temperature=self.temperature,
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the most likely ``language`` of the whole text and its ``probability``.

        Ties go to the language that sorts first. Returns ``und`` with probability 0 if the text is null
        or contains no letters, or if the model had no training examples.
        """
        return make_text_udf(
            self._predict, "struct<language: string, probability: double>", _CHUNK_BYTES
        )(text)

    def _predict(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(self.languages))
        probability = np.zeros(len(texts))
        if self.languages:
            rows_with_letters = pc.indices_nonzero(
                pc.match_substring_regex(texts, _LETTER)
            ).to_numpy()
            logits = self._logits(self._tf_idf(_count_ngrams(texts)))[rows_with_letters]
            predictions[rows_with_letters] = logits.argmax(axis=1)
            probability[rows_with_letters] = _softmax(logits / self.temperature).max(
                axis=1
            )
        names = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays(
            [names, pa.array(probability)], ["language", "probability"]
        )

    def _tf_idf(self, counts: _NgramVectors) -> _NgramVectors:
        buckets = counts.buckets
        tf_idf = (1 + np.log(counts.amounts, dtype=np.float32)) * self.idf.take(
            buckets.values
        )
        norms = np.sqrt(buckets.sums(tf_idf**2)).astype(np.float32)
        return _NgramVectors(buckets, tf_idf / np.repeat(norms, buckets.sizes))

    def _logits(self, vectors: _NgramVectors) -> np.ndarray:
        buckets = vectors.buckets
        columns = buckets.values.astype(np.intp)
        return np.column_stack(
            [buckets.sums(row.take(columns) * vectors.amounts) for row in self.weights]
        )


def fit_language_model(
    documents: DataFrame,
    max_examples: int = 4_000,
    epochs: int = 2,
    learning_rate: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.05,
) -> LanguageModel:
    """Fit a model on a sample of at most ``max_examples`` documents, balanced by ``lang``.

    Features come only from ``text``; ``doc_id`` is used for sampling. Each document is used both in full
    and as a snippet, so the model also learns short texts. N-grams are counted in Spark and only the counts
    are collected to the driver. Every fifth document of each language is held out for calibration.

    Rows with no id, no language or no letters are ignored, and duplicate ids count once.
    """
    sample = sample_training_documents(
        documents.select("doc_id", "text"),
        documents.select("doc_id", F.col("lang").alias("label")),
        max_examples,
        balanced=True,
    )
    snippet = F.substring("text", (F.length("text") / 2).cast("int"), _SNIPPET_LENGTH)
    augmented = sample.select(
        "label", "turn", F.posexplode(F.array("text", snippet)).alias("view", "text")
    )
    count_udf = make_text_udf(
        _count_ngrams_arrow,
        "struct<buckets: array<int>, amounts: array<int>>",
        _CHUNK_BYTES,
    )
    featurized = augmented.filter(F.col("text").rlike(_LETTER)).withColumn(
        "text", count_udf("text")
    )
    examples = featurized.select("label", "turn", "view", "text.*").toArrow()
    examples = examples.sort_by([("turn", "ascending"), ("view", "ascending")])

    languages, labels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    counts = _NgramVectors(
        ragged_from_arrow(examples["buckets"]),
        ragged_from_arrow(examples["amounts"]).values,
    )
    doc_frequencies = np.bincount(counts.buckets.values, minlength=1 << BUCKET_BITS)
    idf = (1 + np.log((1 + len(labels)) / (1 + doc_frequencies))).astype(np.float32)
    model = LanguageModel(languages.tolist(), idf, np.zeros((0, len(idf)), np.float32))
    if not model.languages:
        return model

    vectors = model._tf_idf(counts)
    is_holdout = _calibration_mask(labels, examples["view"].to_numpy() == 0)
    rng = np.random.default_rng(0)
    train_order = np.concatenate(
        [rng.permutation(np.flatnonzero(~is_holdout)) for _ in range(epochs)]
    )
    model = replace(
        model, weights=_fit_ftrl(vectors, labels, train_order, learning_rate, l1, l2)
    )
    return replace(
        model,
        temperature=_fit_temperature(
            model._logits(vectors)[is_holdout], labels[is_holdout]
        ),
    )


def _calibration_mask(labels: np.ndarray, is_document_start: np.ndarray) -> np.ndarray:
    doc_number = np.empty(len(labels), np.int64)
    for label in range(labels.max() + 1):
        doc_number[labels == label] = np.cumsum(is_document_start[labels == label])
    return doc_number % _CALIBRATION_INTERVAL == 0


def _fit_ftrl(
    vectors: _NgramVectors,
    labels: np.ndarray,
    train_order: np.ndarray,
    learning_rate: float,
    l1: float,
    l2: float,
) -> np.ndarray:
    """Fit weights with online FTRL-Proximal. Each update touches only the current example's buckets."""
    shape = (1 << BUCKET_BITS, labels.max() + 1)
    adjusted_sums = np.zeros(shape, np.float32)
    gradient_norms = np.zeros(shape, np.float32)
    feature_values = RaggedArray(vectors.amounts, vectors.buckets.bounds)

    def solve_weights(sums: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return (sums.clip(-l1, l1) - sums) / (norms / learning_rate + l2)

    for example in train_order:
        buckets = vectors.buckets.row(example)
        vector = feature_values.row(example)
        sums, norms = adjusted_sums.take(buckets, axis=0), gradient_norms.take(
            buckets, axis=0
        )
        weights = solve_weights(sums, norms)
        error = _softmax(vector @ weights)
        error[labels[example]] -= 1
        gradient = np.outer(vector, error)
        gradient_norms[buckets] = new_norms = np.sqrt(norms**2 + gradient**2)
        adjusted_sums[buckets] = (
            sums + gradient - (new_norms - norms) / learning_rate * weights
        )
    return np.ascontiguousarray(solve_weights(adjusted_sums, gradient_norms).T)


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if the calibration set is empty.

    Labels are smoothed as if one extra example had been misclassified. Otherwise a perfectly classified
    set would drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def log_loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=log_loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _count_ngrams(texts: pa.Array) -> _NgramVectors:
    """Count each lowercased text's n-grams by hash bucket. Trailing n-grams are padded with spaces."""
    chars = code_points(pc.utf8_lower(texts), after=" " * MAX_NGRAM_LENGTH)
    rows = np.repeat(np.arange(len(texts), dtype=np.uint32), chars.sizes)
    # N-grams that start in the padding would span into the next text, so assign them to a sentinel row.
    rows[chars.bounds[1:, None] - np.arange(1, MAX_NGRAM_LENGTH + 1)] = len(texts)
    rows <<= BUCKET_BITS

    hashes, keys = np.ones(len(rows), np.uint32), []
    for shift in range(MAX_NGRAM_LENGTH):
        hashes[: len(rows) - shift] += chars.values[shift:]
        hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        keys.append(rows | hashes >> (32 - BUCKET_BITS))
    sorted_keys = np.sort(np.concatenate(keys))[
        : MAX_NGRAM_LENGTH * (len(rows) - MAX_NGRAM_LENGTH * len(texts))
    ]

    run_starts = find_run_starts(sorted_keys)
    unique_keys = sorted_keys[run_starts]
    bounds = np.searchsorted(
        unique_keys, np.arange(len(texts) + 1, dtype=np.uint32) << BUCKET_BITS
    )
    buckets = (unique_keys & ((1 << BUCKET_BITS) - 1)).view(np.int32)
    return _NgramVectors(
        RaggedArray(buckets, bounds),
        np.diff(run_starts, append=len(sorted_keys)).astype(np.int32),
    )


def _count_ngrams_arrow(texts: pa.Array) -> pa.Array:
    buckets, counts = _count_ngrams(texts)
    list_arrays = [buckets.to_arrow(), RaggedArray(counts, buckets.bounds).to_arrow()]
    return pa.StructArray.from_arrays(list_arrays, _NgramVectors._fields)
