"""Detect duplicate payments, duplicate notifications and retries of failed payments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import seconds_between
from tallyhouse.operators.as_of import join_next_events
from tallyhouse.operators.notices import JOIN_KEYS
from tallyhouse.operators.ordered import BucketedWindow
from tallyhouse.operators.settlement import has_status, filter_successful

PAYMENT_MATCH_KEYS = ["tran_from_account", "tran_to_account", "tran_amount"]


def find_duplicates_within_interval(
    df: DataFrame,
    match_keys: Sequence[str],
    time_column: str,
    id_column: str,
    within_seconds: int,
) -> DataFrame:
    """Return rows at most ``within_seconds`` after one with the same keys, with its ID as ``previous_<id_column>``.

    Only consecutive rows are compared, so a burst of duplicates yields a chain rather than all pairs.
    """
    gap = seconds_between(F.col("previous")[time_column], F.col(time_column))
    return (
        BucketedWindow.over(
            df.select(*match_keys, time_column, id_column).dropna(),
            match_keys,
            [time_column, id_column],
        )
        .with_previous("previous")
        .rows()
        .filter(gap <= within_seconds)
        .select(
            id_column,
            F.col("previous")[id_column].alias(f"previous_{id_column}"),
            gap.cast("long").alias("gap_seconds"),
            *match_keys,
        )
    )


def find_duplicate_payments(payments: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Return successful or pending payments that repeat the same accounts and amount within the interval."""
    return find_duplicates_within_interval(
        payments.filter(has_status("S", "P")),
        PAYMENT_MATCH_KEYS,
        "tran_date",
        "tran_id",
        within_seconds,
    )


def find_duplicate_notifications(
    notifications: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Return notifications that repeat the same account, amount and status within the interval."""
    return find_duplicates_within_interval(
        notifications, JOIN_KEYS, "not_date", "not_id", within_seconds
    )


def match_retries(payments: DataFrame, within_seconds: int = 86_400) -> DataFrame:
    """Match each failed payment to the next successful one with the same accounts and amount, if any."""
    columns = [
        *PAYMENT_MATCH_KEYS,
        F.col("tran_date").alias("at"),
        F.col("tran_id").alias("id"),
    ]
    matched = join_next_events(
        payments.filter(has_status("F")).select(*columns),
        filter_successful(payments).select(*columns).dropna(),
        PAYMENT_MATCH_KEYS,
        {"retry": F.lit(True)},
        within_seconds,
        same_instant=False,
    )
    return matched.select(
        F.col("id").alias("tran_id"),
        "tran_from_account",
        "tran_amount",
        F.col("retry.id").alias("retry_tran_id"),
        seconds_between(F.col("at"), F.col("retry.at"))
        .cast("long")
        .alias("wait_seconds"),
    )
