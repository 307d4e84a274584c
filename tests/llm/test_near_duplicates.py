from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.arrays import RaggedArray, sizes_to_bounds
from tallyhouse.llm.metric_join import MetricJoin, _Region
from tallyhouse.llm.near_duplicates import NearDuplicateDetector
from tallyhouse.llm.steps import Workspace
from tests.llm.corpus import (
    BLANK_TEXTS,
    documents,
    generate_text,
    replace_random_words,
    split_words,
)
from tests.support import values


def brute_force_near_duplicates(rows, threshold=Fraction(4, 5)):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {()}
    components = {doc_id: {doc_id} for doc_id in shingles}
    n_links = dict.fromkeys(shingles, 0)
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            if components[a] is not components[b]:
                components.update(
                    dict.fromkeys(
                        components[a] | components[b], components[a] | components[b]
                    )
                )
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), n_links[doc_id])
        for doc_id in shingles
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    frequent_text = generate_text(rng, 120)
    shared_passage = generate_text(rng, 60)
    long_text = generate_text(rng, 50_000)
    texts = [
        *BLANK_TEXTS * 2,
        "a",
        "A",
        "a a",
        "a b c d",
        "A  b\nc D",
        "É",
        "é",
        "x " * 9,
        "x " * 500,
    ]
    # The first two texts have a Jaccard similarity of exactly 4/5.
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c d e f g h j k",
        long_text,
        replace_random_words(rng, long_text, 500),
    ]
    texts += [frequent_text] * 40 + [
        replace_random_words(rng, frequent_text, rng.randint(1, 4)) for _ in range(150)
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 40))} {shared_passage}" for _ in range(60)
    ]
    for _ in range(3):
        texts.append(generate_text(rng, 100))
        for _ in range(40):
            texts.append(replace_random_words(rng, texts[-1], rng.randint(1, 2)))
    texts += [generate_text(rng, rng.randint(1, 50)) for _ in range(50)]
    return list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize(
    "join",
    [
        MetricJoin(Fraction(4, 5)),
        MetricJoin(Fraction(1, 2)),
        MetricJoin(Fraction(4, 5), region_sets=40, n_pivots=5),
    ],
    ids=["usual", "loose", "divided among tasks"],
)
def test_components_and_links_match_brute_force(spark, rows, join):
    components_df = NearDuplicateDetector(join=join).components(documents(spark, rows))
    assert values(components_df.drop("n_rows")) == brute_force_near_duplicates(
        rows, join.threshold
    )


@pytest.fixture
def n_placed(monkeypatch):
    """Record the row count of each DataFrame of set-to-region assignments produced by the join."""
    row_counts, original_keep = [], Workspace.keep

    def keep_and_count(workspace, df):
        materialized_df = original_keep(workspace, df)
        row_counts.extend([materialized_df.count()] if "side" in df.columns else [])
        return materialized_df

    monkeypatch.setattr(Workspace, "keep", keep_and_count)
    return row_counts


def test_large_near_duplicate_cluster_avoids_row_explosion(spark, n_placed):
    rng = random.Random(3)
    original = generate_text(rng, 120)
    texts = [replace_random_words(rng, original, 1) for _ in range(6000)] + [
        f"{original} {generate_text(rng, 14)}"
    ]
    components_df = NearDuplicateDetector().components(
        documents(spark, enumerate(texts))
    )
    assert set(values(components_df, "component_id", "n_links")) == {(0, 6000)}
    assert max(n_placed) < 1.01 * len(texts)


def test_long_revision_chain_is_not_replicated_to_every_window(spark, n_placed):
    words = generate_text(random.Random(4), 8056).split()
    texts = [" ".join(words[start : start + 60]) for start in range(0, 8000, 4)]
    join = MetricJoin(Fraction(4, 5), region_sets=64)
    components_df = NearDuplicateDetector(join=join).components(
        documents(spark, enumerate(texts))
    )
    assert (
        values(components_df, "component_id", "n_links")
        == [(0, 1)] * 2 + [(0, 2)] * 1998
    )
    assert max(n_placed) < 5 * len(texts)


@pytest.mark.parametrize("same", [True, False])
def test_pivot_pruning_reduces_comparisons_and_finds_each_link_once(same, monkeypatch):
    rng = random.Random(1)
    starts = np.array(rng.sample(range(1500), 400))
    sets = RaggedArray(
        (starts[:, None] + np.arange(500)).ravel(), sizes_to_bounds(np.full(400, 500))
    )
    region = _Region(sets, Fraction(9, 10))
    comparison_counts = []
    original_overlaps = _Region._overlaps
    monkeypatch.setattr(
        _Region,
        "_overlaps",
        lambda self, a, b: comparison_counts.append(len(a) * len(b))
        or original_overlaps(self, a, b),
    )
    left, right = (np.arange(400),) * 2 if same else np.split(np.arange(400), 2)
    actual = [
        tuple(sorted(link))
        for links in region.links(left, right, same)
        for link in links.T.tolist()
    ]
    assert sorted(actual) == [
        (a, b)
        for a in left
        for b in right
        if a < b and abs(starts[a] - starts[b]) <= 26
    ]
    assert sum(comparison_counts) < 0.6 * len(left) * len(right)


def test_handles_duplicate_and_null_ids(spark):
    rng = random.Random(2)
    text = generate_text(rng, 50)
    other_text = generate_text(rng, 40)
    docs_df = documents(
        spark,
        [
            (1, text),
            (1, text),
            (1, other_text),
            (2, text),
            (3, None),
            (3, None),
            (None, text),
        ],
    )
    assert values(NearDuplicateDetector().components(docs_df)) == [
        (1, 46, 1, 1, 3),
        (2, 46, 1, 1, 1),
        (3, 0, 3, 0, 2),
    ]
    deduplicated_df = NearDuplicateDetector().keep_one_of_each(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (1, text),
        (3, None),
    ]


def test_handles_empty_input(spark):
    assert not values(NearDuplicateDetector().keep_one_of_each(documents(spark, [])))
