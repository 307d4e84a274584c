from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import mix_sources, permute_index
from tallyhouse.llm.queries import rotating_weight
from tests.llm.corpus import BLANK_TEXTS, documents, generate_text, split_words
from tests.support import settings, values


def compute_expected_targets(source_sizes):
    """Allocate words by cyclic weights 1, 2, 3, capping each source at 3x its size and redistributing the excess."""
    weights = {
        name: i % 3 + 1
        for i, name in enumerate(
            sorted(source_sizes, key=lambda name: (name is None, name))
        )
    }
    targets = {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            name: 3 * source_sizes[name]
            for name in weights
            if weights[name] * words_per_weight > 3 * source_sizes[name]
        }
        if not capped:
            return targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = (
        ["hot"] * 200
        + ["Z"] * 40
        + ["é"] * 25
        + [None] * 30
        + ["tiny", "", "\U0001f642", "￿"]
    )
    records = [
        (i, generate_text(rng, rng.randint(1, 90)), None, source)
        for i, source in enumerate(sources)
    ]
    records += [(1000 + i, text, None, "blank") for i, text in enumerate(BLANK_TEXTS)]
    return [
        *records,
        (None, generate_text(rng, 30_000).replace("a ", "a\n"), None, "hot"),
    ]


def build_mix_plan(spark, rows, seed=0):
    return mix_sources(
        documents(spark, rows),
        rotating_weight(),
        block_words=16,
        shard_blocks=50,
        seed=seed,
    )


@pytest.fixture(scope="module")
def mix(spark, rows):
    return build_mix_plan(spark, rows + rows[:5])


def test_each_source_is_sampled_to_its_capped_target(mix, rows):
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = compute_expected_targets(source_sizes)
    actual = mix.words_taken().collect()
    assert targets["tiny"] == 3 * source_sizes["tiny"] and len(actual) == len(rows)
    for row in actual:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = row.target / max(row.source_size, 1)
        assert np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_blocks_are_fully_packed_and_match_document_words(spark, mix, rows):
    words_by_doc_id = {doc_id: split_words(text) for doc_id, text, _, _ in rows}
    blocks = defaultdict(list)
    for chunk in sorted(
        mix.render(documents(spark, rows + rows[:5])).collect(),
        key=lambda row: row.offset,
    ):
        block = blocks[chunk.shard, chunk.slot]
        assert chunk.offset == len(block)
        assert (
            split_words(chunk.text)
            == words_by_doc_id[chunk.doc_id][chunk.first_word :][: chunk.n_words]
        )
        block += [chunk.source] * chunk.n_words
    assert all(len(set(block)) == 1 and len(block) <= 16 for block in blocks.values())
    assert (
        max(Counter(block[0] for block in blocks.values() if len(block) < 16).values())
        <= 3
    )

    # A source's block count per shard should have the mean and variance of a binomial distribution.
    hot_fraction = np.mean([block[0] == "hot" for block in blocks.values()])
    counts = [
        sum(
            block[0] == "hot"
            for (block_shard, _), block in blocks.items()
            if block_shard == shard
        )
        for shard in range(45)
    ]
    assert np.mean(counts) == pytest.approx(50 * hot_fraction, rel=0.05)
    assert np.var(counts) == pytest.approx(
        50 * hot_fraction * (1 - hot_fraction), rel=0.6
    )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mix, rows):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert set(build_mix_plan(spark, rows[::-1]).pieces.collect()) == set(
            mix.pieces.collect()
        )
    assert set(build_mix_plan(spark, rows, seed=1).pieces.collect()) != set(
        mix.pieces.collect()
    )


def test_permute_index_returns_permutation_for_any_size(spark):
    for size in (1, 2, 7, 1000):
        permutation = [
            row[0]
            for row in spark.range(size)
            .select(permute_index(F.col("id"), F.lit(size), F.lit(5)))
            .collect()
        ]
        assert sorted(permutation) == list(range(size))
    assert (
        abs(np.corrcoef(permutation, range(size))[0, 1]) < 0.1
        and len(set(np.diff(permutation))) > 500
    )


def test_handles_empty_input_and_null_text(spark):
    empty_plan = build_mix_plan(spark, [])
    assert not values(empty_plan.words_taken()) and not values(
        empty_plan.render(documents(spark, []))
    )
    assert values(build_mix_plan(spark, [(1, None)]).words_taken()) == [
        (1, 0, 0, 0.0, 0, None)
    ]
