from __future__ import annotations

import random
import shutil
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest

from tallyhouse.llm import hash_arrays
from tallyhouse.llm.hash_arrays import ShufflePlan, ShardedHashTable
from tallyhouse.llm.kneser_ney import KneserNeyModel
from tests.llm.corpus import BLANK_TEXTS, apply_to_texts, documents, split_words
from tests.support import to_local_path, values

START, END = object(), object()


def extract_trigrams(text):
    tokens = [START, START, *split_words(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def build_reference_model(texts):
    """Return a function that computes a text's log10 probability using the published Kneser-Ney formulas."""
    counts = {
        3: Counter(trigram for text in texts for trigram in extract_trigrams(text))
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    discounts = {}
    context_totals = Counter()
    backoff_mass = defaultdict(float)
    for order, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        y = n[1] / (n[1] + 2 * n[2])
        discounts[order] = [0] + [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
        for ngram, count in ngram_counts.items():
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[order][min(count, 3)]

    def probability(ngram):
        lower_order_prob = (
            probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(counts[1]) + 1)
        )
        count = counts[len(ngram)][ngram]
        total = context_totals[ngram[:-1]]
        return (
            (
                count
                - discounts[len(ngram)][min(count, 3)]
                + backoff_mass[ngram[:-1]] * lower_order_prob
            )
            / total
            if total
            else lower_order_prob
        )

    return lambda text: sum(
        log10(probability(ngram)) for ngram in extract_trigrams(text)
    )


def generate_pareto_text(rng, n_words):
    return " ".join(
        f"{rng.choice('wW')}{int(rng.paretovariate(0.5))}" for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    texts = [generate_pareto_text(rng, rng.randint(0, 60)) for _ in range(300)]
    return [*texts, *texts[:9], *BLANK_TEXTS, "w1 w2 " * 40_000]


@pytest.fixture(scope="module")
def model(spark, training):
    return KneserNeyModel.train(documents(spark, [(None, text) for text in training]))


def test_scores_match_reference_model(spark, model, training):
    rng = random.Random(1)
    texts = (
        training[-40:]
        + [generate_pareto_text(rng, 30) for _ in range(40)]
        + ["never seen w1 before"]
    )
    scores = apply_to_texts(spark, texts, model.score)
    assert [row.log10 for row in scores] == pytest.approx(
        list(map(build_reference_model(training), texts)), rel=1e-9
    )

    unigram_counts = Counter(
        ngram[-1] for text in training for ngram in extract_trigrams(text)
    )
    for text, row in zip(texts, scores):
        token_counts = [unigram_counts[ngram[-1]] for ngram in extract_trigrams(text)]
        assert row[:3] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            unigram_counts.total(),
        )
        assert row.unigram_log10 == pytest.approx(
            sum(
                log10((n + 1) / (row[2] + len(unigram_counts) + 1))
                for n in token_counts
            )
        )
        assert row.perplexity == pytest.approx(10 ** (-row.log10 / len(token_counts)))


def test_scores_match_when_executors_fetch_saved_model(spark, model, training):
    fetched_model = KneserNeyModel.load(spark, model.folder, fetch=True)
    assert apply_to_texts(spark, training[:5], fetched_model.score) == apply_to_texts(
        spark, training[:5], model.score
    )
    with pytest.raises(FileExistsError):
        KneserNeyModel.train(documents(spark, []), model.folder)


def test_load_accepts_renamed_copy_and_rejects_incomplete_copy(
    spark, model, training, tmp_path
):
    copied_model = KneserNeyModel.load(
        spark, str(shutil.copytree(to_local_path(model.folder), tmp_path / "copy"))
    )
    assert apply_to_texts(spark, training[:5], copied_model.score) == apply_to_texts(
        spark, training[:5], model.score
    )
    shutil.copytree(
        to_local_path(model.folder),
        tmp_path / "unfinished",
        ignore=shutil.ignore_patterns("*-unigrams"),
    )
    with pytest.raises(FileNotFoundError):
        KneserNeyModel.load(spark, str(tmp_path / "unfinished"))


def test_lookups_match_when_shard_count_exceeds_mmap_limit(model):
    unigram_dir = str(next(to_local_path(model.folder).glob("*-unigrams")))
    word_ids = np.arange(2000)
    fully_mapped, partially_mapped = (
        ShardedHashTable(unigram_dir, model.shard_bits, 5, max_mapped_shards)
        for max_mapped_shards in (1000, 1)
    )
    assert fully_mapped.look_up(word_ids).any()
    assert np.array_equal(
        partially_mapped.look_up(word_ids), fully_mapped.look_up(word_ids)
    )
    assert np.array_equal(partially_mapped.summary, fully_mapped.summary)


def test_model_over_mmap_limit_gives_same_scores_without_distributing_files(
    spark, model, training, monkeypatch
):
    added_files = []
    monkeypatch.setattr(
        spark.sparkContext, "addFile", lambda path, recursive: added_files.append(path)
    )
    unmapped_model = KneserNeyModel.load(
        spark, model.folder, fetch=True, most_mapped_bytes=1000
    )
    with pytest.raises(ValueError, match="too large"):
        unmapped_model.score("text")

    rows = [
        *enumerate(training),
        *[(7, training[-1])] * 9,
        (None, "never seen w1 before"),
    ]
    actual, expected = (
        scorer.with_scores(documents(spark, rows), "score")
        for scorer in (unmapped_model, model)
    )
    assert actual.columns == expected.columns
    assert Counter(actual.collect()) == Counter(expected.collect())
    assert not added_files


def test_multi_stage_shuffle_without_mapped_vocabulary_trains_same_model(
    spark, model, training, monkeypatch
):
    assert [ShufflePlan.to_shards(bits).steps for bits in (1, 10, 13, 24)] == [
        [1],
        [10],
        [7, 13],
        [8, 16, 24],
    ]
    monkeypatch.setattr(hash_arrays, "FAN_OUT_BITS", max(model.shard_bits // 3, 1))
    unmapped_model = KneserNeyModel.train(
        documents(spark, [(None, text) for text in training]), most_mapped_bytes=0
    )
    assert not unmapped_model.is_mapped
    reloaded_model = KneserNeyModel.load(spark, unmapped_model.folder)
    assert apply_to_texts(spark, training, reloaded_model.score) == apply_to_texts(
        spark, training, model.score
    )


def test_corpus_too_small_to_estimate_discounts(spark, tmp_path):
    model = KneserNeyModel.train(
        documents(spark, [(1, "a")]), str(tmp_path / "tiny model")
    )
    expected_prob = 0.5 + 0.5 * (0.5 + 0.5 * (0.5 + 1 / 3) / 2)
    assert apply_to_texts(spark, ["a"], model.score)[0].log10 == pytest.approx(
        2 * log10(expected_prob)
    )


def test_empty_corpus(spark):
    model = KneserNeyModel.train(documents(spark, []))
    assert apply_to_texts(spark, ["two words"], model.score) == [
        (3, 0, 0, 0.0, 0.0, 1.0)
    ]
    assert apply_to_texts(spark, [], model.score) == []
    assert not values(
        KneserNeyModel.load(spark, model.folder, most_mapped_bytes=0).with_scores(
            documents(spark, [])
        )
    )
