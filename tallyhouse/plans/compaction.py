"""Compact the small files created by repeated appends, leaving the table's data unchanged."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import BucketedWindow
from tallyhouse.plans.office import COMPACTION, BackOffice
from tallyhouse.schemas import get_field_names
from tallyhouse.sources.dated_tables import DatePartitionedTable
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import BUSINESS_DATE

TARGET_FILE_BYTES = 128 << 20


def compact_store(office: BackOffice, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact the ledger, notifications and error log tables. Safe to rerun after an interruption."""
    with office.logging_failures(COMPACTION):
        for table in (office.payments, office.notifications, office.error_log):
            compact(table, target_bytes)


def compact(table: DatePartitionedTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Merge files until each leaf partition has at most one file under half the target size.

    A leaf partition is a day, or a subpartition of a day. Only days that need compaction are
    rewritten, and within them only the append folders that contain a small file. Merging shrinks the
    data by an unknown factor, so if the output is still small, the next pass merges twice as much per file.
    """
    for attempt in count():
        with Scratch(table.store.spark) as scratch:
            files = scratch.keep(table.files())
            small_files = files.filter(2 * F.col("length") < target_bytes).withColumn(
                "day", F.struct(BUSINESS_DATE)
            )
            fragmented_partitions = (
                small_files.groupBy("day", "leaf").count().filter(F.col("count") > 1)
            )
            folders_df = scratch.keep(
                small_files.join(fragmented_partitions, "day", "left_semi")
                .select("folder")
                .distinct()
            )
            folders = [row.folder for row in folders_df.collect()]
            if not folders:
                return
            n_files = F.greatest(
                F.floor(F.sum("length") / (target_bytes << attempt)), F.lit(1)
            )
            leaf_partitions = (
                files.join(folders_df, "folder")
                .groupBy("leaf")
                .agg(n_files.alias("n_files"))
            )
            _merge_files(
                table,
                folders,
                *scratch.keep_measured(leaf_partitions, F.sum("n_files")),
            )


def _merge_files(
    table: DatePartitionedTable,
    folders: list[str],
    leaf_partitions: DataFrame,
    n_files: int,
) -> None:
    """Rewrite the folders with one task per output file, hashing each leaf partition's rows across its files."""
    file_offsets = (
        BucketedWindow.over(leaf_partitions, [], ["leaf"])
        .with_running_sum(n_so_far=F.col("n_files"))
        .rows()
    )
    partition_id = (
        F.col("n_so_far")
        - 1
        - F.pmod(F.xxhash64(*get_field_names(table.fields)), F.col("n_files"))
    )
    rows = table.read_placed(folders).join(file_offsets, "leaf")
    table.rewrite(
        folders, rows, lambda df: df.repartitionById(n_files, partition_id.cast("int"))
    )
