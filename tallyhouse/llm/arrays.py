"""Flat-array representations of texts (words or code points) for vectorised batch processing."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20
# Per-row overhead counted towards the chunk size, in addition to the text.
ROW_BYTES = 64

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Lookup table of word bytes: everything except ASCII whitespace.
NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length rows stored in a flat array: row n is ``values[bounds[n]:bounds[n + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at ``index``."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def sums(self, weights: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Sum ``weights``, an array aligned with ``values``, by row. Empty rows sum to 0."""
        totals = np.zeros((len(self.bounds) - 1, *weights.shape[1:]), dtype)
        non_empty = np.flatnonzero(self.sizes)
        totals[non_empty] = np.add.reduceat(
            weights, self.bounds[non_empty], dtype=dtype
        )
        return totals

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def ragged_from_arrow(lists: pa.ListArray | pa.ChunkedArray) -> RaggedArray:
    """Convert an Arrow column of numeric lists to a ``RaggedArray``."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return RaggedArray(
        values,
        sizes_to_bounds(pc.list_value_length(lists).to_numpy(zero_copy_only=False)),
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into slices of roughly ``chunk_bytes`` each. Always returns at least one slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    starts = find_run_starts(sizes_to_bounds(sizes)[:-1] // chunk_bytes).tolist() or [0]
    return [slice(*bounds) for bounds in pairwise([*starts, len(texts)])]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_tuples(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each row of the integer columns. Column order matters."""
    hashes = HASH_MULTIPLIER
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64, copy=False))
    return hashes


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the hashes, several times faster than a plain ``argsort``.

    Packing each index into its hash's low bits and sorting by value gives an almost sorted order.
    The final merge sort then needs only a single pass.
    """
    mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)) & mask
    ).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text with one space appended. Nulls are treated as empty."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    bounds = sizes_to_bounds(pc.binary_length(padded).to_numpy())
    return RaggedArray(
        np.frombuffer(padded.buffers()[2] or b"", np.uint8, bounds[-1]), bounds
    )


def code_points(texts: pa.Array, after: str) -> RaggedArray:
    """Return the code points of each text with ``after`` appended. Nulls are treated as empty."""
    padded = [(text or "") + after for text in texts.to_pylist()]
    points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return RaggedArray(
        points, sizes_to_bounds(np.array([len(text) for text in padded], np.int64))
    )


def word_hashes(texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE) -> RaggedArray:
    """Compute a 64-bit hash of each word in each text, after ASCII lowercasing. Nulls have no words."""
    content = utf8_bytes(pc.ascii_lower(texts))
    padded = content.values.tobytes() + b" " * 8
    in_word = np.frombuffer(padded.translate(is_word_byte.tobytes()), bool)
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]

    # Read words eight bytes at a time through a strided view with a uint64 at every byte offset.
    blocks = np.ndarray(len(content.values), "<u8", padded, strides=(1,))
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * HASH_MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for pos in range(8, _LONG_WORD_BYTES, 8):
        rest = lengths[pending] - pos
        hashes[pending] = mix64(
            hashes[pending]
            + (blocks[starts[pending] + pos] & _LOW_BYTE_MASKS[rest.clip(0, 8)])
        )
        pending = pending[rest > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(padded[starts[i] : starts[i] + lengths[i]])
    return RaggedArray(hashes, np.searchsorted(starts, content.bounds))
