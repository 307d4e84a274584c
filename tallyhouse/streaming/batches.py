"""Micro-batch writers that update stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.office import BackOffice, get_stream_module
from tallyhouse.sources.store import StagingArea, Store
from tallyhouse.sources.tables import (
    BUSINESS_DATE,
    DailyOverwriteTable,
    list_partition_dates,
)


def build_batch_writer(
    store: Store,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each micro-batch and its ID. Failures may replay a batch."""
    return stream_df.writeStream.option(
        "checkpointLocation", _get_stream_dir(store, stream_name)
    ).foreachBatch(process_batch)


def build_two_phase_writer(
    office: BackOffice,
    stream_name: str,
    stream_df: DataFrame,
    prepare: Callable[[DataFrame, str], None],
    publish: Callable[[StagingArea, str], None],
) -> DataStreamWriter:
    """Build a writer that stages each micro-batch's output with ``prepare`` and commits it with ``publish``.

    The prepared directory is created by one atomic rename and is never prepared twice. A replayed batch
    only publishes the remaining files, so its full output is written exactly once wherever it failed.
    Failures are recorded in the error log before they stop the stream.
    """
    store = office.store

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prepared_dir = f"{_get_stream_dir(store, stream_name)}/prepared/{batch_id}"
        with office.logging_failures(get_stream_module(stream_name)), StagingArea(
            store
        ) as staging:
            store.write_once(prepared_dir, lambda path: prepare(batch_df, path))
            publish(staging, prepared_dir)

    return build_batch_writer(store, stream_name, stream_df, process_batch)


def build_partition_overwrite_writer(
    office: BackOffice,
    table: DailyOverwriteTable,
    stream_df: DataFrame,
    merge: Callable[[DataFrame], tuple[DataFrame, Sequence[date]]],
) -> DataStreamWriter:
    """Build a writer that overwrites the partitions a batch affects. ``merge`` returns their full contents and dates."""

    def prepare(batch_df: DataFrame, staged_dir: str) -> None:
        merged_df, affected_days = merge(batch_df)
        table.stage(merged_df, staged_dir)
        for empty_day in set(affected_days) - set(
            list_partition_dates(table.store, staged_dir)
        ):
            table.store.fs.make_folder(f"{staged_dir}/{BUSINESS_DATE}={empty_day}")

    def publish(staging: StagingArea, prepared_dir: str) -> None:
        table.swap_in(
            staging, prepared_dir, list_partition_dates(table.store, prepared_dir)
        )

    return build_two_phase_writer(office, table.name, stream_df, prepare, publish)


def _get_stream_dir(store: Store, stream_name: str) -> str:
    return store.path(f"_streams/{stream_name}")
