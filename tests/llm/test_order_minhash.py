from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyhouse.llm.order_minhash import OrderMinHash
from tests.llm.corpus import apply_to_texts, generate_text, replace_random_words


def likeness(spark, minhash, pairs):
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    return [
        row[0]
        for row in pairs_df.select(
            minhash.likeness(*map(minhash.fingerprint, "ab"))
        ).collect()
    ]


def exact_collision_probability(a, b, k):
    """Return the probability that two random occurrence-indexed k-mers appear in both texts in the same order."""

    def get_kmer_positions(text):
        occurrences, positions = Counter(), {}
        for i in range(len(text)):
            occurrences[text[i : i + k]] += 1
            positions[text[i : i + k], occurrences[text[i : i + k]]] = i
        return positions

    pos_a = get_kmer_positions(a)
    pos_b = get_kmer_positions(b)
    n_concordant = sum(
        (pos_a[x] < pos_a[y]) == (pos_b[x] < pos_b[y])
        for x, y in combinations(pos_a.keys() & pos_b, 2)
    )
    union_size = len(pos_a.keys() | pos_b)
    return n_concordant / (union_size * (union_size - 1) / 2)


def test_similarity_approximates_exact_collision_probability(spark):
    rng = random.Random(0)
    head = generate_text(rng, 50)
    tail = generate_text(rng, 50)
    text = f"{head} {tail}"
    candidates = [
        text,
        replace_random_words(rng, text, 3),
        replace_random_words(rng, text, 20),
        f"{tail} {head}",
        text * 3,
        generate_text(rng, 100),
    ]
    similarities = likeness(
        spark,
        OrderMinHash(n_signatures=2000),
        [(text, candidate) for candidate in candidates],
    )
    assert similarities == pytest.approx(
        [exact_collision_probability(text, candidate, 8) for candidate in candidates],
        abs=0.04,
    )
    # The swapped and repeated texts score low despite having nearly the same k-mer set as the original.
    assert similarities[0] == 1 and similarities[3] < 0.55 and similarities[4] < 0.15


def test_fingerprint_is_deterministic_and_covers_full_text(spark):
    long_text = generate_text(random.Random(1), 200_000)
    distinct_texts = [
        "",
        "a",
        "b",
        "ab",
        "ba",
        "🙂",
        "aaaaaaaaaaaa",
        "a" * 40,
        long_text,
        long_text[: len(long_text) // 2],
    ]
    texts = [*distinct_texts, *reversed(distinct_texts), None]
    fingerprints = apply_to_texts(spark, texts, OrderMinHash().fingerprint)
    assert {len(fingerprint) for fingerprint in fingerprints} == {256}
    assert len({bytes(fingerprint) for fingerprint in fingerprints}) == len(
        distinct_texts
    )
    assert (
        fingerprints[:10] == fingerprints[19:9:-1]
        and fingerprints[-1] == fingerprints[0]
    )


def test_handles_empty_input(spark):
    assert apply_to_texts(spark, [], OrderMinHash().fingerprint) == []
