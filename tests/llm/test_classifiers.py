from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import quality
from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.language import LanguageModel, fit_language_model
from tallyhouse.llm.sampling import sample_training_documents
from tests.llm.corpus import BLANK_TEXTS, apply_to_texts, documents, generate_text
from tests.support import values

# Alphabets of three synthetic languages. They overlap enough to make one- or two-word texts ambiguous.
ALPHABETS = {"aa": "aeinorst", "bb": "aeinorsü", "cc": "aeinoñst"}


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_forward_matches_pairwise_sum_and_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    model = quality.QualityModel(
        0.3, rng.normal(0, 0.4, (quality._N_FEATURES, 4)), scale=None
    )
    feature_indices = np.array([3, 70, 900, 17_000])
    feature_values = rng.normal(size=4)
    features = quality._FeatureMatrix(
        RaggedArray(feature_indices, np.array([0, 4])), feature_values
    )

    def reference_logit():
        scaled_params = model.parameters[feature_indices] * feature_values[:, None]
        return (
            model.bias
            + scaled_params[:, 0].sum()
            + sum(a[1:] @ b[1:] for a, b in combinations(scaled_params, 2))
        )

    assert model._forward(features)[0] == pytest.approx([reference_logit()])
    gradient = model._gradients(features, np.array([1]))[1]
    initial_loss = np.logaddexp(0, -reference_logit())
    model.parameters[70, 2] += 1e-6
    assert (np.logaddexp(0, -reference_logit()) - initial_loss) / 1e-6 == pytest.approx(
        gradient[70, 2], rel=1e-3
    )


def test_quality_model_learns_nonlinear_feature_interaction(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            (str.upper if n % 2 else str.lower)(generate_text(rng, 30)),
            "xy"[n // 2 % 2],
        )
        for n in range(400)
    ]
    label_rows = [(n, int(n % 2 == n // 2 % 2)) for n in range(400)]
    docs = documents(spark, rows)
    model = quality.fit_quality_model(
        docs, labels(spark, label_rows[:300]), [F.col("lang")]
    )
    predictions = docs.select("doc_id", F.round(model.score("text", [F.col("lang")])))
    assert values(predictions)[300:] == label_rows[300:]


def test_quality_model_handles_edge_case_rows(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 40) if n % 2 else (generate_text(rng, 1) + " ") * 40)
        for n in range(100)
    ]
    label_rows = [(n, n % 2) for n in range(101)] + [
        (1, 1),
        (None, 1),
        (5, None),
        (999, 0),
    ]
    docs = documents(spark, [*rows, rows[0], (None, "no id"), (100, None)])
    model = quality.fit_quality_model(docs, labels(spark, label_rows))
    good_text = generate_text(rng, 40)
    scores = apply_to_texts(
        spark,
        [
            *BLANK_TEXTS,
            good_text,
            good_text,
            good_text + " spam" * 300_000,
            generate_text(rng, 300_000),
        ],
        model.score,
    )
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[1]
        and scores[3] == scores[4] > 0.9
        and scores[5] < 0.3 < scores[6]
    )


def test_empty_training_set_gives_neutral_quality_and_undetermined_language(spark):
    empty_docs = documents(spark, [])
    quality_model = quality.fit_quality_model(empty_docs, labels(spark, []))
    language_model = fit_language_model(empty_docs)
    assert apply_to_texts(spark, ["words", None], quality_model.score) == [0.5, 0.5]
    assert apply_to_texts(spark, ["words"], language_model.predict) == [("und", 0)]
    assert (
        apply_to_texts(spark, [], quality_model.score)
        == apply_to_texts(spark, [], language_model.predict)
        == []
    )


@pytest.fixture(scope="module")
def linguist(spark):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, rng.randint(1, 8), ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 500)
    ]
    edge_case_rows = [
        rows[0],
        (None, "no id", "dd"),
        (-1, None, "ee"),
        (-2, "123", "ff"),
        (-3, "no language", None),
    ]
    return fit_language_model(documents(spark, rows + edge_case_rows))


def test_language_predictions_are_accurate_and_calibrated(spark, linguist):
    rng = random.Random(3)
    expected_langs = [*ALPHABETS] * 400
    predictions = apply_to_texts(
        spark,
        [
            generate_text(rng, rng.randint(1, 8), ALPHABETS[lang])
            for lang in expected_langs
        ],
        linguist.predict,
    )
    accuracy = np.mean(
        [
            prediction.language == lang
            for prediction, lang in zip(predictions, expected_langs)
        ]
    )
    assert linguist.languages == list(ALPHABETS) and accuracy > 0.8
    assert np.mean(
        [prediction.probability for prediction in predictions]
    ) == pytest.approx(accuracy, abs=0.05)


def test_save_and_load_preserves_predictions(spark, linguist, tmp_path):
    rng = random.Random(6)
    texts = [
        None,
        *(generate_text(rng, 4, alphabet) for alphabet in ALPHABETS.values()),
    ]
    quality_model = quality.fit_quality_model(
        documents(spark, enumerate(texts)), labels(spark, [(0, 0), (1, 1), (2, 1)])
    )
    quality_model.save(spark, f"{tmp_path}/judge")
    loaded_model = quality.QualityModel.load(spark, f"{tmp_path}/judge")
    assert apply_to_texts(spark, texts, loaded_model.score) == apply_to_texts(
        spark, texts, quality_model.score
    )

    for name, model in {
        "fitted": linguist,
        "untaught": fit_language_model(documents(spark, [])),
    }.items():
        model.save(spark, f"{tmp_path}/{name}")
        loaded_model = LanguageModel.load(spark, f"{tmp_path}/{name}")
        assert apply_to_texts(spark, texts, loaded_model.predict) == apply_to_texts(
            spark, texts, model.predict
        )


def test_l1_penalty_produces_sparse_weights(spark):
    rng = random.Random(4)
    docs = documents(
        spark,
        [
            (n, generate_text(rng, 30, ALPHABETS[lang]), lang)
            for n, lang in enumerate([*ALPHABETS] * 30)
        ],
    )
    dense_nnz, sparse_nnz = (
        np.count_nonzero(fit_language_model(docs, l1=l1).weights) for l1 in (0, 0.1)
    )
    assert 0 < sparse_nnz < dense_nnz / 3


def test_language_model_handles_edge_case_texts(spark, linguist):
    rng = random.Random(5)
    long_text = generate_text(rng, 2000, ALPHABETS["bb"]) + generate_text(
        rng, 100_000, ALPHABETS["cc"]
    )
    predictions = apply_to_texts(
        spark, [*BLANK_TEXTS, "12 + 3 🙂", long_text, "ж"], linguist.predict
    )
    assert predictions[:4] == [("und", 0)] * 4
    assert predictions[4].language == "cc" and predictions[5].language in ALPHABETS


def test_balanced_sample_respects_limit_and_keeps_minority_class(spark):
    docs = documents(
        spark, [(n, "text", "rare" if n < 10 else "common") for n in range(2000)] * 2
    )
    labels_df = docs.select("doc_id", F.col("lang").alias("label"))
    sampled_labels = values(
        sample_training_documents(
            docs.select("doc_id", "text"), labels_df, 60, balanced=True
        ),
        "label",
    )
    assert len(sampled_labels) == 60 and sampled_labels.count("rare") == 10
