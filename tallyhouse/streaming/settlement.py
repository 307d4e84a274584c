"""Streaming status split and bank totals, updated incrementally instead of in the next morning's batch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.money import total
from tallyhouse.operators.settlement import (
    filter_dated,
    compute_daily_totals,
    filter_successful,
)
from tallyhouse.plans.office import BackOffice
from tallyhouse.schemas import INTEGER_TYPE, STRING_TYPE, TOTAL_TYPE, Field
from tallyhouse.sources.tables import DailyOverwriteTable, collect_distinct_dates
from tallyhouse.streaming.batches import (
    build_two_phase_writer,
    build_partition_overwrite_writer,
)

BANK_TOTAL_FIELDS = (
    Field("bank_name", STRING_TYPE),
    Field("n_payments", INTEGER_TYPE),
    Field("total_tran_amount", TOTAL_TYPE),
)


def build_status_split_writer(
    office: BackOffice, payments: DataFrame
) -> DataStreamWriter:
    """Build a writer that appends each routed payment to its status table, partitioned by payment date.

    Payments are accepted however late they arrive. This replaces the morning batch split; the
    exports read the same tables either way.
    """
    status_tables = office.status
    return build_two_phase_writer(
        office, "status_split", payments, status_tables.stage, status_tables.move_in
    )


def get_totals_table(office: BackOffice) -> DailyOverwriteTable:
    """Return the output table of ``build_totals_writer``."""
    return DailyOverwriteTable(office.store, "daily_bank_totals", BANK_TOTAL_FIELDS)


def build_totals_writer(office: BackOffice, payments: DataFrame) -> DataStreamWriter:
    """Build a writer that adds each micro-batch's successful payments to the daily bank totals."""
    table = get_totals_table(office)

    def merge_batch(batch_df: DataFrame) -> tuple[DataFrame, list[date]]:
        affected_dates = collect_distinct_dates(batch_df, "tran_date")
        totals = (
            table.read(affected_dates)
            .unionByName(compute_daily_totals(batch_df))
            .groupBy("business_date", "bank_name")
            .agg(
                F.sum("n_payments").alias("n_payments"),
                total("total_tran_amount").alias("total_tran_amount"),
            )
        )
        return totals, affected_dates

    required_columns = [
        "tran_date",
        "tran_to_bank",
        "tran_status",
        "tran_amount",
        "tran_charges",
    ]
    return build_partition_overwrite_writer(
        office,
        table,
        filter_successful(filter_dated(payments)).select(*required_columns),
        merge_batch,
    )
