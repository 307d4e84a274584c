"""Exact decimal arithmetic and report formatting for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import TOTAL_TYPE


def debit_amount() -> Column:
    """Return the total debited from the payer: amount plus charges, or null if either is null."""
    return F.col("tran_amount") + F.col("tran_charges")


def total(money: Column | str) -> Column:
    """Return the exact sum of the non-null values, or null if there are none."""
    return F.sum(money).cast(TOTAL_TYPE)


def money_text(money: Column) -> Column:
    """Format a two-decimal value without redundant zeros: 100, 10.5, .5, -.5 and 0."""
    text = money.cast("string")
    trim_length = (
        F.when(text.endswith(".00"), 3).when(text.endswith("0"), 1).otherwise(0)
    )
    trimmed = F.substring(text, 1, F.length(text) - trim_length)
    return F.when(
        F.abs(money) < 1, F.replace(trimmed, F.lit("0."), F.lit("."))
    ).otherwise(trimmed)


def log_amount() -> Column:
    """Log-transform the payment amount to reduce the effect of outliers: ln(1 + |amount|)."""
    return F.log1p(F.abs(F.col("tran_amount").cast("double")))
