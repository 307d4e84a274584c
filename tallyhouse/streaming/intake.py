"""Streaming ingestion. The batch jobs are idempotent, so each micro-batch simply runs one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.bank_refresh import apply_feed_backlog
from tallyhouse.plans.intake import ingest_notifications, ingest_payments
from tallyhouse.plans.office import BackOffice
from tallyhouse.sources.bank_feed import drop_headers
from tallyhouse.streaming.batches import build_batch_writer


def build_payment_ingest_writer(
    office: BackOffice, requests: DataFrame, tran_types: DataFrame
) -> DataStreamWriter:
    """Build a writer that stores or logs each payment request exactly once, even if late or redelivered."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingest_payments(office, batch_df, tran_types)

    return build_batch_writer(office.store, "payment_intake", requests, process_batch)


def build_notification_ingest_writer(
    office: BackOffice, requests: DataFrame, accounts: DataFrame
) -> DataStreamWriter:
    """Build a writer that stores or logs each notification request exactly once, even if late or redelivered."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingest_notifications(office, batch_df, accounts)

    return build_batch_writer(office.store, "notice_intake", requests, process_batch)


def build_feed_ingest_writer(office: BackOffice, feed: DataFrame) -> DataStreamWriter:
    """Build a writer that merges incoming files from ``read_feed_stream`` into the bank master."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        apply_feed_backlog(office, drop_headers(batch_df))

    return build_batch_writer(office.store, "feed_intake", feed, process_batch)
