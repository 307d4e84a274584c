"""Query hash tables that are too large for a single worker by shuffling the keys to the shards.

Rows are partitioned into chunks. A dry run of the map function records the keys each chunk looks up,
and each distinct key becomes one request. A task opens a single shard and serves its requests. Each
chunk then receives a subset of the tables, which gives the same result as the full tables would.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    CHUNK_BYTES,
    ROW_BYTES,
    RaggedArray,
    hash_tuples,
    ragged_from_arrow,
)
from tallyhouse.llm.hash_arrays import ShardedHashTable, Shard, shard_path
from tallyhouse.llm.steps import Workspace, prepare_workers

_REQUEST_SCHEMA = "chunk long, table string, hash long"
_RESPONSE_SCHEMA = f"{_REQUEST_SCHEMA}, entry array<long>"

# Every chunk requests the hot keys, so cap the number of chunks that one task serves.
_CHUNKS_PER_TASK = 1 << 20


class StoredTable(NamedTuple):
    """A table stored at ``url`` as ``2 ** shard_bits`` shards, with ``n_values`` values per entry."""

    url: str
    shard_bits: int
    n_values: int

    def summary(self, spark: SparkSession) -> np.ndarray:
        """Return the element-wise sum of the shard summaries."""

        def read_summaries(shard_ids: pa.Array) -> pa.Array:
            return pa.array(
                [
                    self._shard(shard_id).summary.tolist()
                    for shard_id in shard_ids.to_pylist()
                ]
            )

        exploded = spark.range(1 << self.shard_bits).select(
            F.posexplode(F.arrow_udf(read_summaries, "array<long>")("id"))
        )
        return np.array(
            [total for _, total in sorted(exploded.groupBy("pos").sum("col").collect())]
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        """Look up requests for a single ``shard``, returning those whose ``hash`` is found with their ``entry``."""
        shard = self._shard(requests["shard"][0].as_py())
        codes = shard.codes_of(
            requests["hash"].to_numpy().view(np.uint64), self.shard_bits
        )
        values = (
            shard.palette.reshape(-1, self.n_values)
            .take(codes, axis=0)
            .astype(np.int64)
        )
        entries = RaggedArray(
            values.ravel(), np.arange(len(codes) + 1) * self.n_values
        ).to_arrow()
        return (
            requests.select(["chunk", "table", "hash"])
            .append_column("entry", entries)
            .filter(codes > 0)
        )

    def _shard(self, shard_id: int) -> Shard:
        return Shard.read(shard_path(self.url, shard_id))


class TableSubset:
    """A subset of a table's entries, queried like ``ShardedHashTable``. Records requested hashes in ``asked``."""

    def __init__(self, responses: pa.Table, n_values: int, summary: np.ndarray):
        hashes = responses["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        # Append an all-zero sentinel entry for missing keys.
        self._hashes = np.pad(hashes[order], (0, 1))
        self._values = np.pad(
            ragged_from_arrow(responses["entry"]).values.reshape(-1, n_values)[order],
            ((0, 1), (0, 0)),
        )
        self.summary = summary
        self.asked = np.empty(0, np.uint64)

    def look_up(self, *keys: np.ndarray) -> np.ndarray:
        """Return the values for each row of the key columns, or zeros for a missing key."""
        hashes = hash_tuples(*keys)
        self.asked = np.append(self.asked, hashes)
        indices = np.searchsorted(self._hashes[:-1], hashes)
        return self._values[np.where(self._hashes[indices] == hashes, indices, -1)]


Tables = Mapping[str, ShardedHashTable | TableSubset]


def map_with_lookups(
    df: DataFrame,
    func: Callable[[pa.StructArray, Tables], pa.Table],
    schema: StructType | str,
    lookup_rounds: Sequence[Mapping[str, StoredTable]],
    workspace: Workspace,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows with about ``chunk_bytes`` of ``text``, passing the tables keyed by name.

    Tables are queried in ``lookup_rounds``: the keys that ``func`` looks up in one round may depend on
    the results of earlier rounds. The returned DataFrame reads from the workspace.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    tables = {
        name: table
        for round_tables in lookup_rounds
        for name, table in round_tables.items()
    }
    summaries = {name: table.summary(spark) for name, table in tables.items()}
    chunks = _assign_chunks(df, chunk_bytes, workspace).groupBy("chunk")

    def process_chunk(
        chunk: pa.Table, entries: pa.Table
    ) -> tuple[pa.Table, dict[str, TableSubset]]:
        subsets = {
            name: TableSubset(
                entries.filter(pc.equal(entries["table"], name)),
                table.n_values,
                summaries[name],
            )
            for name, table in tables.items()
        }
        return func(chunk["row"].combine_chunks(), subsets), subsets

    def build_requests(responses: DataFrame, names: Sequence[str]) -> DataFrame:
        def dry_run(chunk: pa.Table, entries: pa.Table) -> pa.Table:
            _, subsets = process_chunk(chunk, entries)
            return pa.concat_tables(
                _build_lookup_requests(chunk["chunk"][0], name, subsets[name].asked)
                for name in names
            )

        return chunks.cogroup(responses.groupBy("chunk")).applyInArrow(
            dry_run, _REQUEST_SCHEMA
        )

    responses = spark.createDataFrame([], _RESPONSE_SCHEMA)
    for round_tables in lookup_rounds:
        responses = responses.union(
            workspace.keep(
                _resolve_lookups(
                    build_requests(responses, list(round_tables)), round_tables
                )
            )
        )
    return chunks.cogroup(responses.groupBy("chunk")).applyInArrow(
        lambda chunk, entries: process_chunk(chunk, entries)[0], schema
    )


def _assign_chunks(df: DataFrame, chunk_bytes: int, workspace: Workspace) -> DataFrame:
    """Assign each ``row`` a ``chunk`` by a materialized row id, so duplicates spread out and retries are deterministic."""
    numbered = df.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")
    )
    row_size = F.coalesce(F.octet_length("row.text"), F.lit(0)) + ROW_BYTES
    materialized, n_bytes = workspace.keep_measured(numbered, F.sum(row_size))
    return materialized.select(
        "row", F.pmod(F.xxhash64("number"), n_bytes // chunk_bytes + 1).alias("chunk")
    )


def _build_lookup_requests(
    chunk_id: pa.Scalar, table_name: str, hashes: np.ndarray
) -> pa.Table:
    hashes = np.unique(hashes).view(np.int64)
    return pa.table(
        {
            "chunk": pa.repeat(chunk_id, len(hashes)),
            "table": pa.repeat(table_name, len(hashes)),
            "hash": hashes,
        }
    )


def _resolve_lookups(
    requests: DataFrame, tables: Mapping[str, StoredTable]
) -> DataFrame:
    shard_exprs = [
        F.when(
            F.col("table") == name, F.shiftrightunsigned("hash", 64 - table.shard_bits)
        )
        for name, table in tables.items()
    ]
    routed = requests.withColumns(
        {
            "shard": F.coalesce(*shard_exprs),
            "lot": F.floor(F.col("chunk") / _CHUNKS_PER_TASK),
        }
    )
    return routed.groupBy("table", "shard", "lot").applyInArrow(
        lambda batch: tables[batch["table"][0].as_py()].answer(batch), _RESPONSE_SCHEMA
    )
