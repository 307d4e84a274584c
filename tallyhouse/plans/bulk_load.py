"""Bulk load staged rows with preassigned keys, enforcing the target tables' key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import (
    LOADED,
    validate_staged_accounts,
    validate_staged_payments,
)
from tallyhouse.plans.office import BULK_LOAD, BackOffice
from tallyhouse.schemas import ACCOUNTS, INTEGER_TYPE, PAYMENTS, STRING_TYPE, Field
from tallyhouse.sources.scratch import Scratch, materialize
from tallyhouse.sources.tables import AppendTable

_OUTCOME_FIELDS = (Field("n_copies", INTEGER_TYPE), Field("outcome", STRING_TYPE))


def load_payments(
    office: BackOffice, staged: DataFrame, tran_types: DataFrame
) -> DataFrame:
    """Append staged payments with an unused ID and a known type; return every row's outcome."""
    with office.logging_failures(BULK_LOAD), Scratch(office.spark) as scratch:
        outcomes = materialize(
            validate_staged_payments(
                staged, office.payments.read(), tran_types, scratch.keep
            )
        )
        valid_payments = _quarantine_rejects(
            outcomes,
            office.quarantine("staged_payments", (*PAYMENTS, *_OUTCOME_FIELDS)),
        )
        office.payments.append(valid_payments)
    return outcomes


def load_accounts(office: BackOffice, staged: DataFrame) -> DataFrame:
    """Append staged accounts with an unused account number; return every row's outcome."""
    with office.logging_failures(BULK_LOAD), Scratch(office.spark) as scratch:
        outcomes = materialize(
            validate_staged_accounts(staged, office.accounts.read(), scratch.keep)
        )
        office.accounts.append(
            _quarantine_rejects(
                outcomes,
                office.quarantine("staged_accounts", (*ACCOUNTS, *_OUTCOME_FIELDS)),
            )
        )
    return outcomes


def _quarantine_rejects(outcomes: DataFrame, quarantine: AppendTable) -> DataFrame:
    """Quarantine rejected rows before anything is loaded, and return the valid rows."""
    is_loaded = F.col("outcome") == LOADED
    quarantine.append(outcomes.filter(~is_loaded))
    return outcomes.filter(is_loaded)
