"""Detect benchmark items that have leaked into a corpus, either verbatim or lightly edited.

Item-sized windows of every document are embedded with CGK random walks and hashed by sampling. LSH
tables are added until the target recall is met on test passages with the maximum allowed edits.
Every collision is verified by exact edit distance, so there are no false positives, and a verbatim
copy always collides.

Embedding is the expensive step, so a bigram filter skips windows that cannot contain an item: an
edit destroys at most two of an item's bigrams, and nearly all windows have too few matching ones.

The corpus is only scanned. The benchmark is sent to tasks in size-bounded blocks, one scan per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import union_all
from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    sizes_to_bounds,
    concat_ranges,
    word_hashes,
)
from tallyhouse.llm.cgk import CgkHashTable, find_closest_passage, apply_random_edits
from tallyhouse.llm.steps import filter_by_ids, materialize_result, make_text_udf

_LEAKS_TYPE = (
    "array<struct<item_id: long, item_words: long, edits: long, end_word: long>>"
)
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("item_id", "item_words", "edits", "end_word"), pa.int64()))
)

_LETTER_OR_DIGIT = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# In scripts without spaces, each character is a word. Non-ASCII symbols delimit words like ASCII ones.
_UNSPACED_SCRIPT_OR_SYMBOL = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\p{L}\p{N}\p{M}\x00-\x7F]"
)

_MAX_PART_WORDS = 64
_LENGTH_RATIO = 1.25
_WINDOW_BATCH_SIZE = 512
_MAX_REPETITIONS = 256


@dataclass(frozen=True)
class LeakSearch:
    """Detects passages that are within ``edit_rate`` edits per word of a benchmark item.

    Case, punctuation and whitespace are ignored. ``recall`` is the target for passages exactly at the
    edit limit; closer matches have higher recall. Items with fewer than ``min_words`` words, including
    null and empty ones, are skipped because they would match by chance. The benchmark is processed
    in blocks of roughly ``block_bytes`` of text.
    """

    edit_rate: float = 0.25
    recall: float = 0.98
    min_words: int = 5
    block_bytes: int = 1 << 20

    def find(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document and leaked item: ``doc_id``, ``item_id``, ``item_words``, ``edits``.

        ``end_word`` is the word offset at which the closest passage ends; ties go to the first passage.
        Null and empty texts never match. Each row of ``documents`` is searched independently, even if
        ids repeat, while ``benchmark`` rows are deduplicated. Other columns are ignored.
        The result is empty if either input is empty.
        """
        udfs = self._searches(benchmark)
        return union_all(
            [
                materialize_result(documents.select("doc_id", F.inline(udf("text"))))
                for udf in udfs
            ]
        )

    def clean(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop rows whose ``text`` contains a leak as reported by ``find``, preserving all columns."""
        udfs = self._searches(benchmark)
        is_clean = F.size(next(udfs)("text")) == 0
        # The remaining blocks materialise only the keys of contaminated rows, to avoid copying the corpus.
        key = "_" * (max(map(len, documents.columns)) + 1)
        row_key = F.struct("doc_id", F.xxhash64("text").alias("version")).alias(key)
        matches = [
            materialize_result(
                documents.filter(F.size(udf("text")) > 0).select(row_key)
            )
            for udf in udfs
        ]
        if matches:
            documents = filter_by_ids(
                documents.select("*", row_key), union_all(matches), keep=False, key=key
            ).drop(key)
        return documents.filter(is_clean)

    def allowed_edits(self, n_words: int) -> int:
        """Return the maximum edit distance allowed for an item of ``n_words`` words."""
        return int(self.edit_rate * n_words + 1e-9)

    def _searches(self, benchmark: DataFrame) -> Iterator[Callable[[str], Column]]:
        items = benchmark.select("item_id", "text").distinct()
        n_blocks = (
            items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ) // self.block_bytes + 1
        for block_id in range(n_blocks):
            block = items.filter(
                F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id
            ).toArrow()
            index = _BenchmarkIndex(
                block.sort_by([("item_id", "ascending"), ("text", "ascending")]), self
            )
            yield make_text_udf(index.leaks, _LEAKS_TYPE, chunk_bytes=1 << 22)


class _ItemPart(NamedTuple):
    """A slice of the benchmark item at index ``item``, starting at word ``offset``."""

    item: int
    offset: int
    words: np.ndarray


class _BenchmarkIndex:
    """A search index over one block of the benchmark.

    Long items are indexed in parts. If an item matches within the edit rate, so does at least one of
    its parts, and a collision with any part triggers verification of the whole item.
    """

    def __init__(self, block: pa.Table, detector: LeakSearch):
        self._search = detector
        self._ids = block["item_id"].to_pylist()
        self._items = _hash_normalized_words(block["text"].combine_chunks())
        parts = []
        for item in np.flatnonzero(
            self._items.sizes >= max(detector.min_words, 1)
        ).tolist():
            chunks = np.array_split(
                self._items.row(item), -(-len(self._items.row(item)) // _MAX_PART_WORDS)
            )
            offsets = sizes_to_bounds(np.array([len(chunk) for chunk in chunks]))
            parts += [
                _ItemPart(item, offset, chunk) for offset, chunk in zip(offsets, chunks)
            ]
        parts.sort(key=lambda part: len(part.words))
        length_groups = groupby(
            parts, lambda part: int(log(len(part.words), _LENGTH_RATIO))
        )
        self._classes = [
            _LengthBucket(list(group), detector) for _, group in length_groups
        ]

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaked items for each text."""
        words = _hash_normalized_words(texts)
        bigrams = _hash_bigrams(words.values)
        candidates = sorted(
            {
                candidate
                for bucket in self._classes
                for candidate in bucket.suspects(words, bigrams)
            }
        )
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (row, item), group in groupby(candidates, lambda candidate: candidate[:2]):
            pattern = self._items.row(item).tolist()
            text = words.row(row)
            closest = []
            for start, end in _merge_candidate_ranges(
                [start for _, _, start in group], len(pattern)
            ):
                edits, end_offset = find_closest_passage(
                    pattern, text[start:end].tolist()
                )
                closest.append((edits, start + end_offset))
            if min(closest)[0] <= self._search.allowed_edits(len(pattern)):
                matches[row].append((self._ids[item], len(pattern), *min(closest)))
        return pa.array(matches, _LEAKS_ARROW_TYPE)


class _LengthBucket:
    """A group of item parts of similar length. The shortest part determines the window width."""

    def __init__(self, parts: list[_ItemPart], detector: LeakSearch):
        self._parts = parts
        lengths = [len(part.words) for part in parts]
        self._width = min(lengths)
        self._reach = max(length + detector.allowed_edits(length) for length in lengths)
        self._fewest_pairs = min(
            length - 1 - 2 * detector.allowed_edits(length) for length in lengths
        )

        bigrams = np.concatenate([_hash_bigrams(part.words) for part in parts])
        self._has_pair = np.zeros(1 << (32 * len(bigrams)).bit_length(), bool)
        self._has_pair[bigrams & len(self._has_pair) - 1] = True
        self._repetitions = self._repeat_until_recall(detector)

    def suspects(
        self, words: RaggedArray, bigrams: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield a candidate (row, item, estimated start of the item in the row) for each collision."""
        starts = self._possible_starts(bigrams, len(words.values))
        for row, start, part_index in self._collisions(
            words, starts, self._repetitions
        ):
            part = self._parts[part_index]
            yield row, part.item, int(start - words.bounds[row] - part.offset)

    def _possible_starts(self, bigrams: np.ndarray, n_words: int) -> np.ndarray:
        """Return the start positions with enough matching bigrams within the maximum match length."""
        if self._fewest_pairs <= 0:
            return np.arange(n_words)
        hits = np.flatnonzero(self._has_pair.take(bigrams & len(self._has_pair) - 1))
        last = hits[self._fewest_pairs - 1 :]
        first = hits[: len(last)]
        previous = np.append(-1, hits)[: len(last)]
        earliest = np.maximum(last + 2 - self._reach, previous + 1)
        return concat_ranges(earliest, np.maximum(first + 1 - earliest, 0))

    def _collisions(
        self, words: RaggedArray, starts: np.ndarray, tables: list[CgkHashTable]
    ) -> set[tuple]:
        """Return the (row, start, part index) tuples that collide in any of the LSH tables."""
        collisions = set()
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = starts[offset : offset + _WINDOW_BATCH_SIZE]
            rows = np.searchsorted(words.bounds, batch, side="right") - 1
            indices = batch[:, None] + np.arange(self._width)
            windows = np.where(
                indices < words.bounds[rows + 1, None],
                words.values.take(indices, mode="clip"),
                0,
            )
            hits = np.hstack([table.collisions(windows) for table in tables])
            window, part = np.divmod(
                np.unique(hits[0] * len(self._parts) + hits[1]), len(self._parts)
            )
            collisions.update(
                zip(rows[window].tolist(), batch[window].tolist(), part.tolist())
            )
        return collisions

    def _repeat_until_recall(self, detector: LeakSearch) -> list[CgkHashTable]:
        """Add LSH tables until the miss rate on test passages is at most half of ``1 - recall``."""
        rng = np.random.default_rng(self._width)
        n_trials = round(4 / (1 - detector.recall))
        missed = []
        for part_index in rng.integers(len(self._parts), size=n_trials).tolist():
            words = self._parts[part_index].words
            missed.append(
                (
                    part_index,
                    apply_random_edits(words, detector.allowed_edits(len(words)), rng),
                )
            )

        sequences = np.stack([part.words[: self._width] for part in self._parts])
        padding = np.ones(self._reach, np.uint64)
        tables = []
        while len(missed) > 2:
            if len(tables) == _MAX_REPETITIONS:
                raise ValueError(
                    f"a recall of {detector.recall} is out of reach at an edit rate of {detector.edit_rate}"
                )
            tables.append(CgkHashTable(sequences, rng))
            texts = [np.concatenate([padding, passage]) for _, passage in missed]
            trials = RaggedArray(
                np.concatenate(texts),
                sizes_to_bounds(np.array([len(text) for text in texts])),
            )
            starts = self._possible_starts(
                _hash_bigrams(trials.values), len(trials.values)
            )
            detected = {
                (row, part)
                for row, _, part in self._collisions(trials, starts, tables[-1:])
            }
            missed = [
                trial
                for row, trial in enumerate(missed)
                if (row, trial[0]) not in detected
            ]
        return tables


def _hash_normalized_words(texts: pa.Array) -> RaggedArray:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNSPACED_SCRIPT_OR_SYMBOL, r" \1 "
    )
    return word_hashes(normalized, _LETTER_OR_DIGIT)


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    return (words[:-1] * HASH_MULTIPLIER + words[1:]).view(np.int64)


def _merge_candidate_ranges(starts: list[int], n_words: int) -> list[list[int]]:
    """Return disjoint ranges covering every passage near a candidate start. ``starts`` must be sorted."""
    merged: list[list[int]] = []
    for start in starts:
        low = max(start - n_words, 0)
        high = start + 2 * n_words
        if merged and low <= merged[-1][1]:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged
