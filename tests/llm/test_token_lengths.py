from __future__ import annotations

import math
import os
import random
from fractions import Fraction

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tallyhouse.llm.token_lengths import (
    length_histogram,
    length_quantiles,
    token_count,
    truncated_totals,
)
from tests.llm.corpus import BLANK_TEXTS, apply_to_texts, documents, generate_text
from tests.support import values

EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "it's  <|endoftext|> 1234\n\n ünï 你好 🙂",
    "twice",
    "twice",
]


def vocabulary(file_name):
    return f"{os.environ['TOKENIZER_DIR']}/{file_name}"


@pytest.fixture(scope="module")
def length():
    """Return a reference token counter that uses the default vocabulary with a different tokenizer library."""
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_histogram_statistics_match_brute_force(spark, length):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, rng.randint(1, 80)) for _ in range(194)
    ]
    lengths = sorted(map(length, texts))
    histogram = length_histogram(documents(spark, [(None, text) for text in texts]))

    def count_retained_tokens(limit):
        return sum(min(n, limit) for n in lengths)

    assert [row[:5] for row in values(histogram)] == [
        (
            n,
            lengths.count(n),
            sum(m >= n for m in lengths),
            sum(m for m in lengths if m >= n),
            count_retained_tokens(n),
        )
        for n in sorted(set(lengths))
    ]
    limits = [0, 1, 37, lengths[100], lengths[-1], 10**12]
    assert values(truncated_totals(histogram, limits)) == [
        (
            limit,
            count_retained_tokens(limit),
            sum(lengths) - count_retained_tokens(limit),
            sum(n > limit for n in lengths),
        )
        for limit in limits
    ]
    quantiles = [0.0, 0.07, 0.5, 0.999, 1.0]
    assert values(length_quantiles(histogram, quantiles)) == [
        (quantile, lengths[max(math.ceil(Fraction(str(quantile)) * 200) - 1, 0)])
        for quantile in quantiles
    ]


def test_token_count_handles_long_whitespace_run(spark, length):
    text = "some words" + " " * 1_100_000 + "and it's over"
    assert apply_to_texts(spark, [text], token_count) == [length(text)]


def test_token_count_selects_tokenizer_by_file_extension(spark, length):
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary("piece_bpe_32k.model")
    )
    counters = {
        "byte_bpe_50k.json": length,
        "piece_bpe_32k.model": lambda text: len(sp_tokenizer.encode(text or "")),
    }
    for file_name, counter in counters.items():
        token_counts = apply_to_texts(
            spark,
            EDGE_CASE_TEXTS,
            lambda text: token_count(text, vocabulary(file_name)),
        )
        assert token_counts == list(map(counter, EDGE_CASE_TEXTS))
    with pytest.raises(ValueError, match="must end in"):
        token_count("text", "words.txt")


def test_handles_empty_input(spark):
    histogram = length_histogram(documents(spark, []))
    assert (
        not values(histogram)
        + values(truncated_totals(histogram, [8]))
        + values(length_quantiles(histogram, [0.5]))
    )
