"""Quality classifier using a factorization machine over word, structure and metadata features (Rendle, 2010).

Each feature has a weight and a short vector of latent factors, and each pairwise interaction is the
dot product of two such vectors. The model can learn, for example, that many digits indicate low quality
in a long text but not in a short one. Pairs are never enumerated, because their sum is half of
(the square of the sum minus the sum of the squares), so scoring is linear in a document's feature count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    ragged_from_arrow,
    concat_ranges,
    find_run_starts,
    utf8_bytes,
    word_hashes,
)
from tallyhouse.llm.sampling import sample_training_documents
from tallyhouse.llm.steps import make_text_udf
from tallyhouse.llm.stored_arrays import load_arrays, save_arrays

WORD_BUCKETS = 1 << 14
METADATA_BUCKETS = 1 << 10

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = [
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"#$%&*+<=>@\\^_`|~",
    b"\"'()-/[]{}",
]
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    np.float64,
)
_WINDOW_WORDS = 128
_N_STATISTICS = len(_BYTE_CLASSES) + 5
_N_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + _N_STATISTICS

_TEXT_FEATURES_TYPE = (
    "struct<buckets: array<int>, weights: array<float>, statistics: array<double>>"
)


class _TextFeatures(NamedTuple):
    """Per-text features: hashed word ``buckets``, their ``weights``, and a row of structural ``statistics``."""

    buckets: RaggedArray
    weights: np.ndarray
    statistics: np.ndarray


class _FeatureMatrix(NamedTuple):
    """A sparse matrix in CSR layout, with feature indices in ``numbers`` and values in ``amounts``."""

    numbers: RaggedArray
    amounts: np.ndarray

    def take(self, rows: np.ndarray) -> _FeatureMatrix:
        sizes = self.numbers.sizes[rows]
        positions = concat_ranges(self.numbers.bounds[rows], sizes)
        return _FeatureMatrix(
            RaggedArray(self.numbers.values[positions], sizes_to_bounds(sizes)),
            self.amounts[positions],
        )


class _FeatureScaler(NamedTuple):
    """The minimum, maximum, mean and standard deviation of each statistic in the training set."""

    lowest: np.ndarray
    highest: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, statistics: np.ndarray) -> _FeatureScaler:
        return cls(
            *[
                agg_fn(statistics, axis=0)
                for agg_fn in (np.min, np.max, np.mean, np.std)
            ]
        )

    def standardise(self, statistics: np.ndarray) -> np.ndarray:
        """Standardize values, clipping them to the training range because feature interactions extrapolate poorly."""
        return np.clip(
            (statistics.clip(self.lowest, self.highest) - self.mean)
            / (self.spread + 0.02),
            -4,
            4,
        )


@dataclass
class QualityModel:
    """A factorization machine. ``parameters`` has one row per feature: its weight, then its latent factors."""

    bias: float
    parameters: np.ndarray
    scale: _FeatureScaler

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by ``save``."""
        arrays = load_arrays(spark, path)
        scaler = _FeatureScaler(*arrays["scale"].reshape(-1, _N_STATISTICS))
        return cls(
            arrays["bias"].item(), arrays["parameters"].reshape(_N_FEATURES, -1), scaler
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        save_arrays(
            spark, path, bias=self.bias, parameters=self.parameters, scale=self.scale
        )

    def score(self, text: Column | str, metadata: Sequence[Column] = ()) -> Column:
        """Return the probability that the full text is high quality. Pass the same ``metadata`` as in training.

        Null text is scored as empty, and a null metadata value is treated as its own category.
        """

        def predict_batch(texts: pa.Array, categories: pa.Array) -> pa.Array:
            logits, _ = self._forward(
                self._features(_extract_features(texts), ragged_from_arrow(categories))
            )
            return pa.array(_sigmoid(logits))

        return make_text_udf(predict_batch, "double")(text, _hash_metadata(metadata))

    def _features(
        self, text_features: _TextFeatures, categories: RaggedArray
    ) -> _FeatureMatrix:
        """Concatenate each document's word features, categories and standardized statistics into a sparse row."""
        scaled = self.scale.standardise(text_features.statistics)
        n_rows = len(scaled)
        stat_indices = RaggedArray(
            np.tile(np.arange(_N_STATISTICS), n_rows),
            np.arange(n_rows + 1) * _N_STATISTICS,
        )
        fields = [
            (text_features.buckets, 0, text_features.weights),
            (categories, WORD_BUCKETS, 1),
            (stat_indices, WORD_BUCKETS + METADATA_BUCKETS, scaled.ravel()),
        ]
        bounds = sum(field.bounds for field, _, _ in fields)
        indices = np.empty(bounds[-1], np.intp)
        values = np.empty(bounds[-1], np.float32)
        starts = bounds[:-1]
        for field, index_offset, field_values in fields:
            positions = concat_ranges(starts, field.sizes)
            indices[positions], values[positions] = (
                index_offset + field.values,
                field_values,
            )
            starts = starts + field.sizes
        return _FeatureMatrix(RaggedArray(indices, bounds), values)

    def _forward(self, features: _FeatureMatrix) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and the weighted sum of its latent factors."""
        indices, values = features
        sums = indices.sums(
            self.parameters.take(indices.values, axis=0) * values[:, None]
        )
        squared_norms = np.square(self.parameters[:, 1:]).sum(axis=1)
        sum_of_squares = indices.sums(squared_norms[indices.values] * values**2)
        pairwise = (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2
        return self.bias + sums[:, 0] + pairwise, sums[:, 1:]

    def _gradients(
        self, features: _FeatureMatrix, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias and the parameters."""
        logits, factor_sums = self._forward(features)
        errors = (_sigmoid(logits) - labels) / len(labels)
        rows = features.numbers.rows()
        weighted_errors = errors[rows] * features.amounts

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(features.numbers.values, values, _N_FEATURES)

        factor_grad = np.column_stack(
            [sum_by_feature(weighted_errors * total[rows]) for total in factor_sums.T]
        )
        factor_grad -= (
            self.parameters[:, 1:]
            * sum_by_feature(weighted_errors * features.amounts)[:, None]
        )
        return errors.sum(), np.column_stack(
            [sum_by_feature(weighted_errors), factor_grad]
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    max_examples: int = 10_000,
    rank: int = 4,
    steps: int = 400,
    batch_size: int = 64,
    learning_rate: float = 0.2,
    l2_penalty: float = 1e-3,
) -> QualityModel:
    """Fit the model with Adagrad on at most ``max_examples`` documents labeled good (1) or bad (0).

    ``documents`` has ``doc_id`` and ``text``, and ``labels`` has ``doc_id`` and ``quality``.
    ``metadata`` holds categorical expressions over the documents; other columns are ignored. Features are
    extracted in Spark, and at most ``WORD_BUCKETS`` word features per example are collected to the driver.

    Null labels and ids are skipped, and duplicate ids count once. With no training examples, the model
    scores every text 0.5.
    """
    sample = sample_training_documents(
        documents.select(
            "doc_id", "text", _hash_metadata(metadata).alias("categories")
        ),
        labels.select("doc_id", F.col("quality").alias("label")),
        max_examples,
        balanced=False,
    )
    featurized = sample.withColumn(
        "text", make_text_udf(_extract_features_arrow, _TEXT_FEATURES_TYPE)("text")
    )
    examples = (
        featurized.select("turn", "label", "categories", "text.*")
        .toArrow()
        .sort_by("turn")
    )
    parameters = np.zeros((_N_FEATURES, 1 + rank), np.float32)
    if not examples.num_rows:
        return QualityModel(
            0.0, parameters, _FeatureScaler.of(np.zeros((1, _N_STATISTICS)))
        )

    rng = np.random.default_rng(0)
    parameters[:, 1:] = rng.normal(0, 0.02, (_N_FEATURES, rank))
    targets = examples["label"].to_numpy()
    statistics = ragged_from_arrow(examples["statistics"]).values.reshape(
        -1, _N_STATISTICS
    )
    prior_log_odds = np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    model = QualityModel(prior_log_odds, parameters, _FeatureScaler.of(statistics))
    text_features = _TextFeatures(
        ragged_from_arrow(examples["buckets"]),
        ragged_from_arrow(examples["weights"]).values,
        statistics,
    )
    features = model._features(text_features, ragged_from_arrow(examples["categories"]))

    # Initialize the Adagrad accumulator above zero so a rare word does not take a full step on its first example.
    squared_grad_sum = np.full_like(parameters, 0.01)
    for _ in range(steps):
        batch = rng.integers(len(targets), size=batch_size)
        bias_grad, param_grad = model._gradients(features.take(batch), targets[batch])
        param_grad += l2_penalty * model.parameters
        squared_grad_sum += param_grad**2
        model.parameters -= learning_rate * param_grad / np.sqrt(squared_grad_sum)
        model.bias -= learning_rate * bias_grad
    return model


def length_bucket() -> Column:
    """Return the log2 length bucket of ``text``, a metadata feature available for every document."""
    return F.floor(F.log2(F.greatest(F.length("text"), F.lit(1))))


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = [
        F.xxhash64(F.lit(field_idx), value) for field_idx, value in enumerate(metadata)
    ]
    return F.array(*[F.pmod(value, METADATA_BUCKETS) for value in hashes]).cast(
        "array<int>"
    )


def _extract_features(texts: pa.Array) -> _TextFeatures:
    """Extract word and structural features. Word weights are sqrt(term frequency), giving each text unit L2 norm."""
    text_bytes = utf8_bytes(texts)
    words = word_hashes(texts)
    n_words = np.maximum(words.sizes, 1)
    byte_counts = [
        np.bincount(text_bytes.row(row)[:-1], minlength=256)
        for row in range(len(texts))
    ]
    byte_class_freqs = (
        np.reshape(byte_counts, (-1, 256))
        @ _BYTE_CLASS_MATRIX
        / text_bytes.sizes[:, None]
    )

    bucket_ids = words.values.view(np.int64) & (WORD_BUCKETS - 1)
    doc_keys = words.rows() * WORD_BUCKETS + bucket_ids
    is_consecutive_repeat = np.diff(doc_keys, prepend=-1) == 0
    doc_keys.sort()
    run_starts = find_run_starts(doc_keys)
    counts = np.diff(run_starts, append=len(doc_keys))
    buckets = RaggedArray(
        (doc_keys[run_starts] % WORD_BUCKETS).astype(np.int32),
        np.searchsorted(run_starts, words.bounds),
    )

    # Any long text repeats most of its words, so count repeats within fixed-size windows.
    window_offsets = (
        concat_ranges(np.zeros_like(words.sizes), words.sizes) % _WINDOW_WORDS
    )
    window_keys = np.sort(
        (np.arange(len(doc_keys)) - window_offsets) * WORD_BUCKETS + bucket_ids
    )

    statistics = [
        np.sqrt(byte_class_freqs),
        np.log(n_words),
        np.log(text_bytes.sizes / n_words),
        words.sums(np.diff(window_keys, prepend=-1) == 0) / n_words,
        words.sums(is_consecutive_repeat) / n_words,
        np.sqrt(buckets.sums(counts * (counts - 1))) / n_words,
    ]
    weights = np.sqrt(counts / np.repeat(n_words, buckets.sizes)).astype(np.float32)
    return _TextFeatures(buckets, weights, np.column_stack(statistics))


def _extract_features_arrow(texts: pa.Array) -> pa.Array:
    buckets, weights, statistics = _extract_features(texts)
    stat_rows = RaggedArray(
        statistics.ravel(), np.arange(len(texts) + 1) * _N_STATISTICS
    )
    columns = [buckets, RaggedArray(weights, buckets.bounds), stat_rows]
    return pa.StructArray.from_arrays(
        [column.to_arrow() for column in columns], _TextFeatures._fields
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
