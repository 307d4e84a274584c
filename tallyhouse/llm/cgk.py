"""Locality-sensitive hashing for word edit distance (Chakraborty, Goldenberg and Koucký, 2016).

At each step, a random walk emits the current word and then advances or stays, based on a hash of
the word and the step. Walks over two similar sequences diverge at an edit, eventually realign, and
match from there on. This embeds edit distance into Hamming distance, for which sampling a few
positions is a locality-sensitive hash (LSH).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallyhouse.llm.arrays import HASH_MULTIPLIER, mix64, concat_ranges

NUM_WALKS = 8
SAMPLINGS_PER_WALK = 16
POSITIONS_PER_SAMPLING = 3


class CgkHashTable:
    """An LSH table that indexes sequences using several independent random walks and samplings.

    ``sequences`` has one row of word hashes per sequence. Query windows must have the same width.
    """

    def __init__(self, sequences: np.ndarray, rng: np.random.Generator):
        # A walk advances every other step on average. Sample from separate segments of the walk,
        # since adjacent steps often repeat the same word.
        segment_len = -(-2 * sequences.shape[1] // POSITIONS_PER_SAMPLING)
        shape = (POSITIONS_PER_SAMPLING, SAMPLINGS_PER_WALK, NUM_WALKS)
        self._sampled = (
            rng.integers(segment_len, size=shape)
            + segment_len * np.arange(shape[0])[:, None, None]
        )
        self._coins = (
            rng.integers(
                1 << 64, size=(segment_len * shape[0], NUM_WALKS, 1), dtype=np.uint64
            )
            | 1
        )
        self._salts = rng.integers(1 << 64, size=(*shape[1:], 1), dtype=np.uint64)

        keys = self._keys(sequences).ravel()
        order = np.argsort(keys)
        self._sorted_keys = keys[order]
        self._sequences = (order % len(sequences)).astype(np.int32)
        self._shift = np.uint64(64 - (8 * len(keys)).bit_length())
        self._is_used = np.zeros(1 << 64 - int(self._shift), bool)
        self._is_used[keys >> self._shift] = True

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings, indexed by (step, walk, window) and zero-padded past a window's end."""
        padded = np.zeros((len(windows), len(self._coins)), np.uint64)
        padded[:, : windows.shape[1]] = windows
        positions = np.tile(np.arange(len(windows)) * padded.shape[1], (NUM_WALKS, 1))
        embedded = np.empty((len(self._coins), NUM_WALKS, len(windows)), np.uint64)
        for words, multipliers in zip(embedded, self._coins):
            padded.take(positions, out=words, mode="clip")
            positions += (words * multipliers).view(np.int64) < 0
        return embedded

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and sequence indices that collide in any sampling. Pairs may repeat."""
        keys = self._keys(windows).ravel()
        candidates = np.flatnonzero(
            self._is_used.take((keys >> self._shift).view(np.int64))
        )
        starts = np.searchsorted(self._sorted_keys, keys[candidates])
        sizes = (
            np.searchsorted(self._sorted_keys, keys[candidates], side="right") - starts
        )
        return (
            np.repeat(candidates % len(windows), sizes),
            self._sequences[concat_ranges(starts, sizes)],
        )

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        embedded, keys = self.embed(windows), self._salts
        for steps in self._sampled:
            keys = keys * HASH_MULTIPLIER + embedded[steps, np.arange(NUM_WALKS)]
        return keys


def apply_random_edits(
    words: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with ``n_edits`` random insertions, substitutions or deletions, for measuring recall."""
    random_words = mix64(rng.integers(1 << 63, size=n_edits, dtype=np.uint64))
    positions = rng.choice(len(words), n_edits, replace=False)
    edit_types = rng.integers(3, size=n_edits)
    slots = np.column_stack([np.zeros_like(words), words])
    slots[positions, np.minimum(edit_types, 1)] = np.where(
        edit_types == 2, 0, random_words
    )
    return slots[slots != 0]


def find_closest_passage(
    pattern: Sequence[int], words: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match for ``pattern`` in ``words``.

    Uses Myers' bit-parallel algorithm (1999), with Python integers as arbitrary-length bit vectors.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    mask = (1 << len(pattern)) - 1
    high_bit = len(pattern) - 1
    v_pos, v_neg, distance = mask, 0, len(pattern)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        equal = match_masks.get(word, 0) | v_neg
        diagonal = ((equal & v_pos) + v_pos) ^ v_pos | equal
        h_pos = v_neg | ~(diagonal | v_pos) & mask
        h_neg = v_pos & diagonal
        distance += (h_pos >> high_bit) - (h_neg >> high_bit)
        v_pos = (h_neg << 1 | ~(diagonal | h_pos << 1)) & mask
        v_neg = diagonal & h_pos << 1 & mask
        if distance < best[0]:
            best = (distance, end)
    return best
