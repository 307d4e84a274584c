"""Text fingerprints sensitive to both reordering and rewording (Order MinHash; Marçais et al., 2019).

Standard MinHash treats a text as a set of k-mers, so shuffled or heavily repeated text matches its
original. Order MinHash tags each k-mer with its occurrence number, selects the few smallest under
each hash function, and hashes them together in text order. Two texts share a signature only if they
select the same k-mers in the same order, so the similarity tracks their edit distance.

Fingerprinting is a projection and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import RaggedArray, code_points, hash_tuples, find_run_starts
from tallyhouse.llm.steps import make_text_udf

_BASE = np.uint32(0x9E3779B1)
_CELLS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class OrderMinHash:
    """Computes ``n_signatures`` hashes, each over ``tuple_length`` selected k-mers of ``k`` code points."""

    k: int = 8
    tuple_length: int = 2
    n_signatures: int = 64
    seed: int = 0

    def fingerprint(self, text: Column | str) -> Column:
        """Return the signatures of the full text as a binary column, four bytes per signature.

        The result depends only on the text, so duplicate rows match. Null text is treated as empty. A k-mer
        starts at every code point, with padding at the end, so texts shorter than ``k`` are still distinguished.
        """
        return make_text_udf(self._fingerprints, "binary", chunk_bytes=1 << 17)(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching signatures, from 0 to 1."""
        signatures = [
            F.regexp_extract_all(F.hex(side), F.lit(".{8}"), 0)
            for side in (left, right)
        ]
        return (
            F.size(F.array_remove(F.zip_with(*signatures, lambda a, b: a == b), False))
            / self.n_signatures
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        kmers = _hash_with_occurrence(self._kmers(texts))
        hash_seeds = hash_tuples(
            np.full(self.n_signatures, self.seed), np.arange(self.n_signatures)
        )
        multipliers = hash_seeds.astype(np.uint32)[:, None] | np.uint32(1)

        selected = np.zeros(
            (self.tuple_length, len(texts), self.n_signatures), np.uint32
        )
        for row in np.flatnonzero(kmers.sizes > self.k):
            row_kmers = kmers.row(row)[: -self.k]
            selected[:, row] = row_kmers[
                np.sort(self._smallest(row_kmers, multipliers), axis=0)
            ]
        signatures = hash_tuples(*selected).astype("<u4")
        return pa.array([signature.tobytes() for signature in signatures], pa.binary())

    def _kmers(self, texts: pa.Array) -> RaggedArray:
        """Hash the k-mer at each position, including the ``k`` padding positions after each text."""
        padded = code_points(texts, after="\0" * self.k)
        hashes = padded.values.copy()
        for shift in range(1, self.k):
            hashes *= _BASE
            hashes[:-shift] += padded.values[shift:]
        return RaggedArray(hashes, padded.bounds)

    def _smallest(self, kmers: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return the positions of the smallest k-mer hashes under each multiplier, one column per multiplier."""
        positions = np.empty((self.tuple_length, len(multipliers)), np.intp)
        batch_size = max(1, _CELLS_PER_BATCH // len(kmers))
        for start in range(0, len(multipliers), batch_size):
            permuted = multipliers[start : start + batch_size] * kmers
            multiplier_idx = np.arange(len(permuted))
            for min_positions in positions[:, start : start + batch_size]:
                min_positions[:] = permuted.argmin(axis=1)
                permuted[multiplier_idx, min_positions] = 0xFFFFFFFF
        return positions


def _hash_with_occurrence(kmers: RaggedArray) -> RaggedArray:
    """Rehash each k-mer with the count of its earlier occurrences in the same text."""
    sort_keys = kmers.values.astype(np.uint64) << np.uint64(32) | np.arange(
        len(kmers.values), dtype=np.uint64
    )
    for start, end in zip(kmers.bounds[:-1].tolist(), kmers.bounds[1:].tolist()):
        sort_keys[start:end].sort()
    is_repeat = np.zeros(len(sort_keys), bool)
    is_repeat[1:] = (sort_keys[1:] ^ sort_keys[:-1]) < (1 << 32)
    is_repeat[kmers.bounds[:-1]] = False

    repeat_idx = np.flatnonzero(is_repeat)
    ordinals = np.arange(len(repeat_idx))
    run_starts = find_run_starts(repeat_idx - ordinals)
    occurrence = (
        1
        + ordinals
        - np.repeat(run_starts, np.diff(run_starts, append=len(repeat_idx)))
    )

    hashes = _mix32(kmers.values)
    repeat_positions = sort_keys[repeat_idx].astype(np.uint32)
    hashes[repeat_positions] = _mix32(
        hashes[repeat_positions] + occurrence.astype(np.uint32) * _BASE
    )
    return RaggedArray(hashes, kmers.bounds)


def _mix32(values: np.ndarray) -> np.ndarray:
    """Apply the 32-bit MurmurHash3 finalizer."""
    values = (values ^ (values >> 16)) * np.uint32(0x85EBCA6B)
    values = (values ^ (values >> 13)) * np.uint32(0xC2B2AE35)
    return values ^ (values >> 16)
