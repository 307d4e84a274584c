"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.graph.propagation import find_min_ancestors
from tallyhouse.llm.arrays import CHUNK_BYTES, chunk_slices
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import Scratch

# An id table with this many rows takes about 100 MB on an executor.
MAX_BROADCAST_IDS = 4_000_000

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(Scratch):
    """Scratch space that deletes a step's shuffle files as soon as its output is written.

    Spark would otherwise retain them until the next garbage collection, and on a full corpus the
    shuffle files from a few steps add up to several times the input size.
    """

    def keep(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().keep(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_result(df: DataFrame) -> DataFrame:
    """Write a DataFrame to storage that outlives the calling function, and read it back."""
    return Workspace(df.sparkSession).keep(df)


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, using salting to handle skewed keys.

    Rows that share a key are spread across partitions by hashing ``salt_by``. Each lookup row is
    replicated only for the salts that occur with its key, so rare keys add no overhead.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), get_shuffle_partitions(df.sparkSession))
    )
    replicated_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def filter_by_ids(
    df: DataFrame, ids: DataFrame, keep: bool, key: str = "doc_id"
) -> DataFrame:
    """Keep the rows whose ``key`` is in ``ids``, or drop them if ``keep`` is false.

    ``ids`` is counted, so it should already be materialized. A small id table is broadcast to avoid
    shuffling the text; a large one uses a shuffle join.
    """
    ids = ids.select(key)
    join_ids = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return df.join(join_ids, key, "left_semi" if keep else "left_anti")


def components(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each ``doc_id`` in the id pairs with ``component_id``, the minimum id in its connected component."""
    directed_edges = pairs.toDF("src", "dst")
    edges = directed_edges.union(directed_edges.select("dst", "src"))
    return find_min_ancestors(edges, workspace, symmetric=True).toDF(
        "doc_id", "component_id"
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and limit the Arrow batch size.

    Each batch is copied several times off-heap. At Spark's default of 64 MB these copies dominate
    worker memory, so a lower limit is set unless the session already configures one.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4_000_000)
    package_dir = Path(__file__).resolve().parents[1]
    archive = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-tasks.zip"
    )
    # If the package is not a directory, it was imported from an archive that Spark already ships.
    if package_dir.is_dir() and not archive.exists():
        archive.parent.mkdir(exist_ok=True)
        with ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.write(module, module.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes a text array and, optionally, additional arrays.

    Each batch is split into chunks of about ``chunk_bytes`` of text to bound the size of the arrays
    that ``func`` allocates. Individual texts are never split.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = chunk_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [
                func(*(column[chunk_slice] for column in columns))
                for chunk_slice in slices
            ]
        )

    prepare_workers(SparkSession.active())
    return F.arrow_udf(apply_in_chunks, return_type)
