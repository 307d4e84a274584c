"""Counts keyed by 64-bit hash, aggregated with a Spark shuffle and stored as sorted, memory-mapped arrays.

The leading bits of a hash determine its shard. Records are shuffled as one compressed bundle per task
chunk and shard, at about five bytes per record. One row per record would take five times as much.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    argsort_hashes,
    sizes_to_bounds,
    hash_tuples,
    find_run_starts,
)

BUNDLES = "shard int, records binary"

# A task splits its records into at most 2 ** FAN_OUT_BITS bundles. Tiny bundles are slow and compress poorly.
FAN_OUT_BITS = 10

_NO_BUNDLES = pa.schema({"shard": pa.int32(), "records": pa.binary()}).empty_table()
_ENTRIES_PER_SLOT = 16

# Linux allows about 65,000 memory mappings per process, and a worker opens several tables.
_MOST_MAPPED_SHARDS = 8192


class HashCounts(NamedTuple):
    """Columnar records with ``keys`` and ``amounts`` columns, sorted by their distinct ``hashes``."""

    hashes: np.ndarray
    keys: list[np.ndarray]
    amounts: list[np.ndarray]

    @classmethod
    def summed(
        cls, keys: Sequence[np.ndarray], amounts: Sequence[np.ndarray] | None = None
    ) -> HashCounts:
        """Group by ``keys`` and sum ``amounts``, or count rows if no amounts are given."""
        hashes = hash_tuples(*keys)
        order = argsort_hashes(hashes)
        starts = find_run_starts(hashes[order])
        if amounts is None:
            totals = [np.diff(starts, append=len(order))]
        else:
            totals = [
                np.add.reduceat(column[order], starts, dtype=np.int64)
                for column in amounts
            ]
        first_indices = order[starts]
        return cls(
            hashes[first_indices],
            [column[first_indices] for column in keys],
            list(map(_downcast, totals)),
        )

    @classmethod
    def from_bundles(cls, bundles: pa.Table, n_keys: int, n_amounts: int) -> HashCounts:
        """Decode bundles and sum their records by key. Null bundles are skipped."""
        decompressor = zstandard.ZstdDecompressor()
        by_widths = defaultdict(list)
        n_columns = n_keys + n_amounts
        for bundle in bundles["records"].drop_null().to_pylist():
            widths = bundle[:n_columns]
            content = decompressor.decompressobj().decompress(bundle[n_columns:])
            by_widths[widths].append(
                np.frombuffer(content, np.uint8).reshape(sum(widths), -1)
            )
        chunks = [[np.empty(0, np.uint8)] for _ in range(n_columns)]
        for widths, planes in by_widths.items():
            for column, column_planes in zip(
                chunks, np.split(np.hstack(planes), np.cumsum(list(widths))[:-1])
            ):
                column.append(
                    np.stack(list(column_planes), axis=1)
                    .view(f"<u{len(column_planes)}")
                    .ravel()
                )
        columns = [np.concatenate(column) for column in chunks]
        return cls.summed(columns[:n_keys], columns[n_keys:])

    def to_bundles(self, shard_bits: int) -> pa.Table:
        """Encode the records as one compressed bundle per non-empty shard.

        Each byte plane of each column is compressed separately. Small first keys are sorted into runs.
        """
        shards = (self.hashes >> np.uint64(64 - shard_bits)).view(np.int64)
        sort_keys = shards.view(np.uint64) << np.uint64(20) | self.keys[0].astype(
            np.uint64
        ).clip(max=(1 << 20) - 1)
        order = argsort_hashes(sort_keys << np.uint64(44 - shard_bits))
        columns = [
            _downcast(column).take(order) for column in (*self.keys, *self.amounts)
        ]
        widths = bytes(column.itemsize for column in columns)
        planes = [
            plane.copy()
            for column in columns
            for plane in column[:, None].view(np.uint8).T
        ]
        starts = find_run_starts(shards)
        compressor = zstandard.ZstdCompressor(level=1)
        bundles = []
        for start, end in pairwise([*starts.tolist(), len(shards)]):
            stream = compressor.compressobj(size=len(planes) * (end - start))
            blocks = [widths]
            for plane in planes:
                blocks += [
                    stream.compress(plane[start:end]),
                    stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
                ]
            bundles.append(b"".join([*blocks, stream.flush()]))
        return pa.table(
            {
                "shard": shards[starts].astype(np.int32),
                "records": pa.array(bundles, pa.binary()),
            }
        )


@dataclass(frozen=True)
class ShufflePlan:
    """A multi-stage shuffle. ``steps`` holds the number of leading hash bits each stage partitions by.

    One shuffle handles up to ``2 ** FAN_OUT_BITS`` shards. Beyond that, intermediate stages partially
    aggregate the records and repartition them on more bits. This keeps bundles large and bounds the
    number of records that a shard receives for a hot key.
    """

    steps: Sequence[int]

    @classmethod
    def to_shards(cls, shard_bits: int) -> ShufflePlan:
        """Build a plan that splits ``shard_bits`` evenly across the fewest possible stages."""
        n_steps = ceil(shard_bits / FAN_OUT_BITS)
        return cls(
            [ceil(shard_bits * step / n_steps) for step in range(1, n_steps + 1)]
        )

    def bundled(self, records: HashCounts) -> pa.Table:
        """Bundle the records for the first shuffle stage."""
        return records.to_bundles(self.steps[0])

    def reduce(
        self,
        bundles: DataFrame,
        n_keys: int,
        n_amounts: int,
        reducer: Callable[[int, HashCounts], HashCounts | None],
    ) -> DataFrame:
        """Call ``reducer`` on each shard's aggregated records, including empty shards, and bundle its output."""

        def combine(df: DataFrame, current_bits: int, next_bits: int) -> DataFrame:
            n_tasks = 1 << (self.steps[-1] - current_bits)
            salted = df.withColumn(
                "shard", F.col("shard") * n_tasks + F.spark_partition_id() % n_tasks
            )
            return self._by_shard(
                salted,
                lambda t: HashCounts.from_bundles(t, n_keys, n_amounts).to_bundles(
                    next_bits
                ),
            )

        def reduce_shard(table: pa.Table) -> pa.Table:
            result = reducer(
                table["shard"][0].as_py(),
                HashCounts.from_bundles(table, n_keys, n_amounts),
            )
            return _NO_BUNDLES if result is None else self.bundled(result)

        for current_bits, next_bits in pairwise(self.steps):
            bundles = combine(bundles, current_bits, next_bits)
        all_shards = bundles.sparkSession.range(1 << self.steps[-1], numPartitions=1)
        return self._by_shard(
            bundles.union(all_shards.select(F.col("id").cast("int"), F.lit(None))),
            reduce_shard,
        )

    def _by_shard(
        self, bundles: DataFrame, func: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        return (
            bundles.repartitionById(1 << self.steps[-1], "shard")
            .groupBy("shard")
            .applyInArrow(func, BUNDLES)
        )


class Shard(NamedTuple):
    """A file of sorted hashes, each mapped to a row of values.

    The hash bits after the shard prefix select a slot, and ``directory`` holds the slot offsets, so
    only the following bits are stored, in ``tails``. Values have low cardinality and are dictionary-encoded:
    ``codes`` index into ``palette``, whose row 0 is all zeros. ``summary`` is writer-defined metadata.
    """

    directory: np.ndarray
    tails: np.ndarray
    codes: np.ndarray
    palette: np.ndarray
    summary: np.ndarray

    @classmethod
    def build(
        cls,
        hashes: np.ndarray,
        values: Sequence[np.ndarray],
        summary: np.ndarray,
        shard_bits: int,
        tail_dtype: type,
    ) -> Shard:
        """Build a shard from sorted hashes. With 32-bit tails, the false positive rate is under 4 per billion."""
        slot_bits = max((len(hashes) // _ENTRIES_PER_SLOT).bit_length(), 1)
        slots, tails = _split_hashes(
            hashes, shard_bits, slot_bits, np.dtype(tail_dtype)
        )
        directory = sizes_to_bounds(
            np.bincount(slots, minlength=1 << slot_bits)
        ).astype(np.int32)
        indices, codes = distinct(hash_tuples(*values))
        palette = np.pad(
            np.column_stack([column[indices].astype(np.int64) for column in values]),
            ((1, 0), (0, 0)),
        )
        return cls(
            directory, tails, _downcast(codes + 1), _downcast(palette.ravel()), summary
        )

    @classmethod
    def mapped(cls, path: str) -> Shard:
        """Memory-map a local file. Its pages are read on demand and shared by all workers on the host."""
        with pa.memory_map(path) as file:
            return cls._decoded(file)

    @classmethod
    def read(cls, url: str) -> Shard:
        """Memory-map a shard from a mounted filesystem, or load it into memory from any other store."""
        filesystem, path = _resolve_filesystem(url)
        with filesystem.open_input_file(path) as file:
            return cls._decoded(file)

    @classmethod
    def _decoded(cls, file: pa.NativeFile) -> Shard:
        return cls(
            *[
                column.values.to_numpy()
                for column in pa.ipc.open_file(file).get_batch(0).columns
            ]
        )

    def write(self, url: str) -> None:
        """Write to a temporary file and rename it, so failed or duplicate tasks cannot corrupt the shard."""
        filesystem, path = _resolve_filesystem(url)
        row = pa.record_batch(
            [pa.ListArray.from_arrays([0, len(array)], array) for array in self],
            list(self._fields),
        )
        temp_path = f"{path}.{uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, row.schema
        ) as file:
            file.write_batch(row)
        filesystem.move(temp_path, path)

    def codes_of(self, hashes: np.ndarray, shard_bits: int) -> np.ndarray:
        """Return each hash's palette index, or 0 if absent, using a binary search within its slot."""
        if not len(self.tails):
            return np.zeros(len(hashes), np.intp)
        slots, tails = _split_hashes(
            hashes, shard_bits, len(self.directory).bit_length() - 1, self.tails.dtype
        )
        positions = self.directory.take(slots).astype(np.intp)
        ends = self.directory.take(slots + 1).astype(np.intp)
        for bit in reversed(range(int((ends - positions).max()).bit_length())):
            probes = np.minimum(positions + (1 << bit), ends)
            positions += (probes - positions) * (self.tails.take(probes - 1) < tails)
        is_found = (positions < ends) & (
            self.tails.take(positions, mode="clip") == tails
        )
        return self.codes.take(positions, mode="clip") * is_found


class ShardedHashTable:
    """A sharded table in a local directory. Shards beyond ``max_mapped`` are memory-mapped only while in use."""

    def __init__(
        self,
        table_dir: str,
        shard_bits: int,
        n_values: int,
        max_mapped: int = _MOST_MAPPED_SHARDS,
    ):
        self._paths = [
            shard_path(table_dir, number) for number in range(1 << shard_bits)
        ]
        self._mapped = list(map(Shard.mapped, self._paths[:max_mapped]))
        self._shard_bits = shard_bits
        self._n_values = n_values
        self._value_type, self.summary = np.uint8, 0
        for shard in map(self._shard, range(len(self._paths))):
            self._value_type = np.promote_types(self._value_type, shard.palette.dtype)
            self.summary += shard.summary

    def look_up(self, *keys: np.ndarray) -> np.ndarray:
        """Return a row of values for each row of the key columns, or zeros for missing keys."""
        hashes = hash_tuples(*keys)
        order = argsort_hashes(hashes)
        hashes = hashes[order]
        shards = hashes >> np.uint64(64 - self._shard_bits)
        values = np.empty((len(hashes), self._n_values), self._value_type)
        for start, end in pairwise([*find_run_starts(shards).tolist(), len(hashes)]):
            shard = self._shard(shards[start])
            codes = shard.codes_of(hashes[start:end], self._shard_bits)
            values[start:end] = shard.palette.reshape(-1, self._n_values).take(
                codes, axis=0
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return values.take(inverse_order, axis=0)

    def _shard(self, number: int) -> Shard:
        return (
            self._mapped[number]
            if number < len(self._mapped)
            else Shard.mapped(self._paths[number])
        )


def shard_path(table_dir: str, number: int) -> str:
    """Return the path of a shard file within the table directory."""
    return f"{table_dir}/{number:06d}.arrow"


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash and the inverse indices, as in ``np.unique``."""
    order = argsort_hashes(hashes)
    starts = find_run_starts(hashes[order])
    inverse = np.empty(len(hashes), np.intp)
    inverse[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    return order[starts], inverse


def _resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URL to an Arrow filesystem and path, mapping the s3a and s3n schemes to s3."""
    if url.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), url.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", url))


def _split_hashes(
    hashes: np.ndarray, shard_bits: int, slot_bits: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    in_shard = hashes << np.uint64(shard_bits)
    tails = in_shard << np.uint64(slot_bits) >> np.uint64(64 - 8 * dtype.itemsize)
    return (in_shard >> np.uint64(64 - slot_bits)).view(np.int64), tails.astype(dtype)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)
