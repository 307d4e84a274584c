"""Core daily close transformations: filter by day, route by status and aggregate per bank."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import business_day, is_on_days
from tallyhouse.functions.money import debit_amount, total
from tallyhouse.functions.text import empty_to_null

# Maps status codes to routes. Payments with any other code are not routed.
ROUTES = {"S": "SUCCESS", "F": "FAILURE", "P": "PENDING"}

DEFAULT_BANK_GROUP = "BANK_GROUP_DEFAULT"


def has_status(*codes: str) -> Column:
    """Check whether a payment's status exactly matches one of the codes."""
    return F.col("tran_status").isin(*codes)


def route() -> Column:
    """Return a payment's route, or null if its status is unmapped."""
    return F.coalesce(
        *[F.when(has_status(code), name) for code, name in ROUTES.items()]
    )


def bank_name() -> Column:
    """Return the bank name used for reporting, unchanged except that an empty string becomes null."""
    return empty_to_null("tran_to_bank").alias("bank_name")


def business_date() -> Column:
    """Return a payment's calendar date."""
    return F.to_date("tran_date").alias("business_date")


def filter_dated(payments: DataFrame) -> DataFrame:
    """Return payments with a non-null date."""
    return payments.filter(F.col("tran_date").isNotNull())


def filter_successful(payments: DataFrame) -> DataFrame:
    """Return successful payments."""
    return payments.filter(has_status("S"))


def filter_previous_day(
    df: DataFrame, run_date: date, date_column: str = "tran_date"
) -> DataFrame:
    """Return rows from the calendar day before the run date."""
    return df.filter(is_on_days(date_column, [business_day(run_date)]))


def route_payments(payments: DataFrame) -> DataFrame:
    """Add a ``route`` column, dropping payments whose status has no route."""
    return payments.filter(has_status(*ROUTES)).withColumn("route", route())


def compute_bank_totals(payments: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Sum amount plus charges per bank. A payment is excluded from the sum if either value is null."""
    return payments.groupBy(*group_columns, bank_name()).agg(
        total(debit_amount()).alias("total_tran_amount")
    )


def compute_daily_totals(payments: DataFrame) -> DataFrame:
    """Compute the count and total of successful payments per day and bank."""
    return (
        filter_successful(filter_dated(payments))
        .groupBy(business_date(), bank_name())
        .agg(
            F.count("*").alias("n_payments"),
            total(debit_amount()).alias("total_tran_amount"),
        )
    )


def get_banks_per_route(payments: DataFrame) -> DataFrame:
    """Return the distinct route and bank pairs, including null banks."""
    return (
        route_payments(payments)
        .select("route", bank_name().alias("tran_to_bank"))
        .distinct()
    )


def get_bank_detail(
    payments: DataFrame, route_name: str, bank: str, run_date: date
) -> DataFrame:
    """Return the payments in a bank's report for the given route and run date."""
    codes = [code for code, name in ROUTES.items() if name == route_name]
    if not codes:
        raise ValueError(
            f"the route must be one of {', '.join(ROUTES.values())}: {route_name!r}"
        )
    return filter_previous_day(payments, run_date).filter(
        has_status(*codes) & (F.col("tran_to_bank") == bank)
    )


def with_bank_group(
    df: DataFrame, bank_groups: DataFrame, bank_column: str
) -> DataFrame:
    """Add ``bank_group`` by joining on ``bank_column``; unmatched and null banks get the default group."""
    group_lookup = bank_groups.select(
        F.col("bank_name").alias(bank_column), "bank_group"
    )
    bank_group = F.coalesce("bank_group", F.lit(DEFAULT_BANK_GROUP)).alias("bank_group")
    return df.join(group_lookup, bank_column, "left").select(*df.columns, bank_group)
