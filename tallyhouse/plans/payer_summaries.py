"""Store daily payer sketches per bank so that distinct-payer reports can avoid scanning the ledger."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import is_on_days
from tallyhouse.operators.sketches import build_payer_sketches
from tallyhouse.schemas import BINARY_TYPE, INTEGER_TYPE, STRING_TYPE, Field
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import DailyOverwriteTable

PAYER_SUMMARY_FIELDS = (
    Field("bank_name", STRING_TYPE),
    Field("n_payments", INTEGER_TYPE),
    Field("payers", BINARY_TYPE),
)


def refresh_payer_summaries(
    store: Store, payments: DataFrame, days: Collection[date]
) -> DailyOverwriteTable:
    """Overwrite the summaries for the given days, leave other days unchanged, and return the table."""
    table = DailyOverwriteTable(store, "payer_summaries", PAYER_SUMMARY_FIELDS)
    table.replace(
        build_payer_sketches(payments.filter(is_on_days("tran_date", days))), days
    )
    return table
