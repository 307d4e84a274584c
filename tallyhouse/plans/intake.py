"""Ingest payments and notifications.

Each request is written with its id to either the target table or the error log. Ingestion skips
requests already present in either, so it is idempotent: rerunning after an interruption creates no
duplicate rows or log entries and leaves no gaps in the id sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.operators.error_log import Module, build_log_entries
from tallyhouse.operators.intake import (
    REQUEST_KEY,
    filter_accepted,
    check_notice_requests,
    check_outcome_notices,
    check_payment_requests,
    filter_rejected,
    deduplicate_requests,
)
from tallyhouse.operators.ordered import assign_ids
from tallyhouse.operators.settlement import filter_previous_day
from tallyhouse.plans.office import (
    NOTIFICATION_INGEST,
    OUTCOME_NOTIFICATIONS,
    PAYMENT_INGEST,
    BackOffice,
)
from tallyhouse.schemas import NOTIFICATIONS, get_field_names
from tallyhouse.sources.dated_tables import SequencedTable
from tallyhouse.sources.scratch import Scratch, materialize
from tallyhouse.sources.store import StagingArea


def ingest_payments(
    office: BackOffice, requests: DataFrame, tran_types: DataFrame
) -> DataFrame:
    """Append valid requests to the ledger in request order, log rejects and return the new rows."""
    validate = partial(check_payment_requests, tran_types=tran_types)
    return _ingest(office, requests, validate, office.payments, PAYMENT_INGEST)


def ingest_notifications(
    office: BackOffice, requests: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Append valid requests to the notifications table, log rejects and return the new rows. Sends nothing."""
    validate = partial(check_notice_requests, accounts=accounts)
    return _ingest(
        office, requests, validate, office.notifications, NOTIFICATION_INGEST
    )


def ingest_backlog(
    office: BackOffice,
    requests: DataFrame,
    tran_types: DataFrame,
    on_stored: Callable[[date], None] | None = None,
) -> None:
    """Ingest payment requests as one batch per request date, oldest first.

    All days are validated, assigned ids and staged together to avoid repeating the work per day. Each
    day is then published in turn: first its payments, then a call to ``on_stored``, then its rejects.
    """
    with (
        office.logging_failures(PAYMENT_INGEST),
        Scratch(office.spark) as scratch,
        StagingArea(office.store) as ledger_staging,
        StagingArea(office.store) as log_staging,
    ):
        first_id = office.payments.next_id()
        new_requests = _filter_new_requests(
            office, requests, office.payments, PAYMENT_INGEST
        )
        validated = scratch.keep(check_payment_requests(new_requests, tran_types))
        accepted = filter_accepted(validated).withColumn(
            "batch_date", F.to_date("tran_date")
        )
        new_payments = assign_ids(
            accepted, "tran_id", ["batch_date", "request_id"], first_id
        )
        staged_payments = office.payments.stage_days(new_payments, ledger_staging)
        log_entries = build_reject_log_entries(validated, PAYMENT_INGEST, "tran_date")
        staged_rejects = office.error_log.stage_days(log_entries, log_staging)
        office.payments.expect_next_id(first_id)
        for day in sorted(staged_payments.keys() | staged_rejects.keys()):
            if day in staged_payments:
                ledger_staging.publish(*staged_payments[day])
            if on_stored:
                on_stored(day)
            if day in staged_rejects:
                log_staging.publish(*staged_rejects[day])


def summarise_daily_ingestion(office: BackOffice) -> DataFrame:
    """Summarise accepted and rejected payment requests per day from the ledger and the error log."""
    accepted = office.payments.read().filter(F.col("request_id").isNotNull())
    rejected = _read_rejected_requests(office, PAYMENT_INGEST).withColumnRenamed(
        "requested_at", "tran_date"
    )
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy(F.to_date("tran_date").alias("batch_date"))
        .agg(
            F.count("tran_id").alias("n_accepted"),
            F.count_if(F.col("tran_id").isNull()).alias("n_rejected"),
            F.min("tran_id").alias("first_tran_id"),
            F.max("tran_id").alias("last_tran_id"),
            total("tran_amount").alias("amount"),
        )
    )


def record_outcome_notifications(
    office: BackOffice, payments: DataFrame, accounts: DataFrame, now: datetime
) -> DataFrame:
    """Record a notification for each of yesterday's failed or pending payments.

    Returns the notifications, each with its payment's ``tran_id``. That id is not stored, so unlike
    the other jobs in this module, this one is not idempotent: a rerun creates duplicate notifications.
    """
    with office.logging_failures(OUTCOME_NOTIFICATIONS):
        validated = materialize(
            check_outcome_notices(
                filter_previous_day(payments, now.date()), accounts, now
            )
        )
        first_id = office.notifications.next_id()
        notifications = assign_ids(
            filter_accepted(validated), "not_id", ["tran_id"], first_id
        )
        office.notifications.append(notifications, first_id)
        office.error_log.append(
            build_reject_log_entries(
                validated, OUTCOME_NOTIFICATIONS, "not_date", "tran_id"
            )
        )
        return notifications.select("tran_id", *get_field_names(NOTIFICATIONS))


def build_reject_log_entries(
    validated: DataFrame,
    module: Module,
    time_column: str,
    key_column: str = "request_id",
) -> DataFrame:
    """Build an error log entry for each rejected row, identified by ``key_column``."""
    return build_log_entries(
        filter_rejected(validated),
        module,
        F.col(time_column),
        F.col("fault"),
        F.col(key_column),
    )


def _ingest(
    office: BackOffice,
    requests: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    table: SequencedTable,
    module: Module,
) -> DataFrame:
    with office.logging_failures(module), Scratch(office.spark) as scratch:
        first_id = table.next_id()
        new_requests = _filter_new_requests(office, requests, table, module)
        validated, n_rejected = scratch.keep_measured(
            validate(new_requests), F.count("fault")
        )
        table.append(
            assign_ids(
                filter_accepted(validated), table.id_column, ["request_id"], first_id
            ),
            first_id,
        )
        if n_rejected:
            office.error_log.append(
                build_reject_log_entries(validated, module, table.time_column)
            )
    return table.read_from(first_id)


def _filter_new_requests(
    office: BackOffice, requests: DataFrame, table: SequencedTable, module: Module
) -> DataFrame:
    """Deduplicate the requests and drop those already stored or logged.

    Only partitions for the request dates are read, and the id range filter lets Parquet skip most of their data.
    """
    by_day = requests.groupBy(F.to_date("requested_at"))
    id_ranges = by_day.agg(F.min("request_id"), F.max("request_id")).collect()
    if not id_ranges:
        return requests
    days, min_ids, max_ids = zip(*id_ranges)
    accepted = table.read(days).select(
        "request_id", F.col(table.time_column).alias("requested_at")
    )
    rejected = _read_rejected_requests(office, module, days)
    processed = accepted.unionByName(rejected).filter(
        F.col("request_id").between(min(min_ids), max(max_ids))
    )
    return deduplicate_requests(requests).join(processed, REQUEST_KEY, "left_anti")


def _read_rejected_requests(
    office: BackOffice, module: Module, days: Collection[date] | None = None
) -> DataFrame:
    log_entries = office.error_log.read(days).filter(
        F.col("module_name") == module.name
    )
    request_id = F.col("error_line_no").try_cast("long").alias("request_id")
    return log_entries.select(
        request_id, F.col("error_date").alias("requested_at")
    ).dropna()
