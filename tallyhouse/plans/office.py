"""Back-office tables and reports, stored under a single output folder."""

from __future__ import annotations

import traceback
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.bank_master import UNTOUCHED
from tallyhouse.operators.error_log import Module, build_log_entries
from tallyhouse.operators.settlement import DEFAULT_BANK_GROUP, with_bank_group
from tallyhouse.plans.report_folder import ReportFolder
from tallyhouse.plans.status_tables import StatusTables
from tallyhouse.schemas import DATE_TYPE, INTEGER_TYPE, STRING_TYPE, Field
from tallyhouse.sources.dated_tables import SubpartitionSpec, LogTable, SequencedTable
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import AppendTable, SnapshotTable

# The module name and error code that identify each job in the error log.
PAYMENT_INGEST = Module("payment_ingest", -20455)
BANK_REFRESH = Module("bank_master_refresh", -20455)
BULK_LOAD = Module("bulk_load", -20455)
NOTIFICATION_INGEST = Module("notification_ingest", -20300)
OUTCOME_NOTIFICATIONS = Module("outcome_notifications", -20300)
STATUS_SPLIT = Module("status_split", -20300)
TOTALS_EXPORT = Module("daily_totals_export", -20300)
DETAIL_EXPORT = Module("bank_status_export", -20300)
REPORT_REPAIR = Module("report_repair", -20300)
PENDING_SETTLEMENT = Module("pending_settlement", -20300)
COMPACTION = Module("store_compaction", -20300)

# Stored with each row ingested from a request, so that redeliveries can be deduplicated.
_REQUEST_ID_FIELD = Field("request_id", INTEGER_TYPE, optional=True)

# Audit columns for each bank: the date of the latest feed file that listed it, and the latest merge action.
_MERGE_AUDIT_FIELDS = (
    Field("last_feed_date", DATE_TYPE, optional=True),
    Field("action", STRING_TYPE, optional=True, default=UNTOUCHED),
)


def get_stream_module(name: str) -> Module:
    """Return the error log module for the streaming job that maintains the named table."""
    return Module(f"stream_{name}", -20300)


class BackOffice:
    """The stored tables and the report folder under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = store = Store(spark, root)
        self.bank_groups = SnapshotTable(store, "bank_groups", schemas.BANK_GROUPS)
        self.payments = SequencedTable(
            store,
            "payments",
            (*schemas.PAYMENTS, _REQUEST_ID_FIELD),
            id_column="tran_id",
            time_column="tran_date",
            first_id=schemas.FIRST_PAYMENT_ID,
            grouping=SubpartitionSpec("bank_group", self._with_bank_group),
        )
        self.notifications = SequencedTable(
            store,
            "notifications",
            (*schemas.NOTIFICATIONS, _REQUEST_ID_FIELD),
            id_column="not_id",
            time_column="not_date",
            first_id=schemas.FIRST_NOTIFICATION_ID,
        )
        self.banks = SnapshotTable(
            store, "banks", (*schemas.BANKS, *_MERGE_AUDIT_FIELDS)
        )
        self.accounts = AppendTable(store, "accounts", schemas.ACCOUNTS)
        self.error_log = LogTable(
            store, "error_log", schemas.ERROR_LOG, time_column="error_date"
        )
        self.status = StatusTables(store)
        self.reports = ReportFolder(store, self._log_refused_name)

    def take_over(self, data_dir: str, *table_names: str) -> Self:
        """Seed the stored tables from the named input tables. Each table is seeded only once.

        The ledger is partitioned using the ``bank_groups`` loaded before its first row was written. If
        none were loaded, every bank is in the default group.
        """
        target_overrides = {
            "status_rows": self.status,
            "report_file_lines": self.reports,
        }
        for name in table_names:
            if name != "bank_groups" or self.payments.is_empty():
                (target_overrides.get(name) or getattr(self, name)).open_with(
                    read_table(self.spark, data_dir, name)
                )
        return self

    def payments_to(self, bank: str, days: Collection[date] | None = None) -> DataFrame:
        """Return the payments to one bank, reading only the partitions of its bank group."""
        group_row = self.bank_groups.read().filter(F.col("bank_name") == bank).first()
        group_payments = self.payments.read(
            days, group_row.bank_group if group_row else DEFAULT_BANK_GROUP
        )
        return group_payments.filter(F.col("tran_to_bank") == bank)

    def quarantine(self, source_name: str, fields: Sequence[Field]) -> AppendTable:
        """Return the quarantine table that holds a source's rejected rows for manual review."""
        return AppendTable(self.store, f"quarantine/{source_name}", fields)

    def log_error(
        self, module: Module, message: str, location: str, batch: str | None = None
    ) -> None:
        """Append an error log entry with the current timestamp. A named ``batch`` is written at most once."""
        now = timestamp_literal(datetime.now().replace(microsecond=0))
        single_row_df = self.spark.range(1, numPartitions=1)
        self.error_log.append(
            build_log_entries(
                single_row_df, module, now, F.lit(message), F.lit(location)
            ),
            batch,
        )

    @contextmanager
    def logging_failures(self, module: Module) -> Iterator[None]:
        """Write any exception to the error log under ``module``, then re-raise it."""
        try:
            yield
        except Exception as error:
            frame = traceback.extract_tb(error.__traceback__)[-1]
            location = f"{Path(frame.filename).name}:{frame.lineno}"
            try:
                self.log_error(module, f"{type(error).__name__}: {error}", location)
            except Exception as logging_error:
                error.add_note(
                    f"The error log could not be written either: {logging_error}"
                )
            raise

    def _with_bank_group(self, payments: DataFrame) -> DataFrame:
        return with_bank_group(payments, self.bank_groups.read(), "tran_to_bank")

    def _log_refused_name(self, name: str, alias: str) -> None:
        self.log_error(
            DETAIL_EXPORT,
            f"written as {alias}, since this name is too long: {name}",
            "reports",
        )
