"""Daily close: write the status tables, then export the totals and detail files from them.

Each step processes any number of business days in a single pass and overwrites only those days,
so the close can be rerun for any day.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import business_day, day_of, start_of_day
from tallyhouse.functions.money import debit_amount, total
from tallyhouse.functions.rows import create_string_df
from tallyhouse.operators.intake import filter_accepted, check_payment_requests
from tallyhouse.operators.report_lines import (
    count_details,
    parse_totals,
    parse_business_date,
)
from tallyhouse.operators.settlement import ROUTES, bank_name
from tallyhouse.plans.intake import ingest_payments
from tallyhouse.plans.office import (
    DETAIL_EXPORT,
    STATUS_SPLIT,
    TOTALS_EXPORT,
    BackOffice,
)
from tallyhouse.plans.report_folder import TOTALS_FILES, FileCallback, build_report_glob
from tallyhouse.session import run_parallel_jobs
from tallyhouse.sources.store import JobProgress
from tallyhouse.sources.tables import collect_distinct_dates

SUCCESS = ROUTES["S"]


def split_days(office: BackOffice, payments: DataFrame, days: Sequence[date]) -> None:
    """Copy the payments for the given days into the status tables without modifying the ledger."""
    with office.logging_failures(STATUS_SPLIT):
        office.status.replace(payments, days)


def export_totals(
    office: BackOffice, days: Sequence[date], on_file: FileCallback | None = None
) -> None:
    """Write the totals files for the given days from the success table."""
    with office.logging_failures(TOTALS_EXPORT):
        office.reports.write_totals(
            office.status.by_route[SUCCESS].read(days), days, on_file
        )


def export_details(
    office: BackOffice, days: Sequence[date], on_file: FileCallback | None = None
) -> None:
    """Write the detail files for the given days from the status tables."""
    with office.logging_failures(DETAIL_EXPORT):
        office.reports.write_details(office.status.read(days), days, on_file)


def build_close_steps(
    office: BackOffice,
    payments: DataFrame,
    run_date: date,
    resume: bool = False,
    on_file: FileCallback | None = None,
) -> dict[str, Callable[[], None]]:
    """Return the ordered steps for one close attempt. Each step records its own completion."""
    days = [business_day(run_date)]
    progress = JobProgress(office.store, f"close/{run_date}", resume)
    steps = {
        "split": partial(split_days, office, payments, days),
        "totals": partial(export_totals, office, days, on_file),
        "details": partial(export_details, office, days, on_file),
    }
    return {name: partial(progress.run, name, step) for name, step in steps.items()}


def close_day(
    office: BackOffice,
    payments: DataFrame,
    run_date: date,
    resume: bool = False,
    on_file: FileCallback | None = None,
) -> None:
    """Close the day before the run date.

    With ``resume``, continue the latest attempt instead of starting over. If that attempt wrote the
    status tables, the reports are built from those rows even if the ledger has since changed.
    """
    for step in build_close_steps(office, payments, run_date, resume, on_file).values():
        step()


def close_days(office: BackOffice, payments: DataFrame, days: Sequence[date]) -> None:
    """Close multiple business days in one batch, with the same result as closing each separately.

    The sentinel date 9999-12-31 is split like any other day, but it has no following run date to use
    in file names, so its reports are skipped and an error is logged.
    """
    if days:
        split_days(office, payments, days)
    if date.max in days:
        office.log_error(
            TOTALS_EXPORT,
            "no reports: no run date follows this day",
            str(date.max),
            "last-day",
        )
    if report_days := [day for day in days if day < date.max]:
        run_parallel_jobs(
            office.spark,
            lambda export: export(office, report_days),
            [export_totals, export_details],
        )


def backfill(office: BackOffice, payments: DataFrame) -> None:
    """Close every day that has at least one payment."""
    close_days(office, payments, collect_distinct_dates(payments, "tran_date"))


def reprocess_late_payments(
    office: BackOffice, requests: DataFrame, tran_types: DataFrame, run_date: date
) -> DataFrame:
    """Ingest late-arriving requests dated before the run date and rerun the close for their days.

    Returns the old and new totals for each day and bank with late successful payments.
    """
    late_requests = requests.filter(F.col("requested_at") < start_of_day(run_date))
    ingest_payments(office, late_requests, tran_types)
    # Derive the days and late rows from the requests, so a rerun recovers from a failure after ingestion.
    days = collect_distinct_dates(
        filter_accepted(check_payment_requests(late_requests, tran_types)), "tran_date"
    )
    close_days(office, office.payments.read(days), days)
    late_payments = office.payments.read(days).join(
        late_requests, "request_id", "left_semi"
    )
    is_late = F.col("request_id").isNotNull()
    return (
        office.status.by_route[SUCCESS]
        .read(days)
        .join(late_payments.select("tran_id", "request_id"), "tran_id", "left")
        .groupBy("business_date", bank_name())
        .agg(
            F.count_if(is_late).alias("n_late"),
            total(F.when(~is_late, debit_amount())).alias("old_total"),
            total(debit_amount()).alias("new_total"),
        )
        .filter(F.col("n_late") > 0)
    )


def reconcile(office: BackOffice, run_date: date | None = None) -> DataFrame:
    """Compare the status tables with the report files by day, route and bank, for one or all run dates.

    Tables and files are read independently, so data present on only one side is also included.
    """
    group_keys = ["business_date", "route", "bank_name"]
    table_stats = (
        office.status.read([business_day(run_date)] if run_date else None)
        .groupBy("business_date", "route", bank_name())
        .agg(
            F.count("*").alias("stored_rows"),
            total(debit_amount()).alias("stored_total"),
        )
    )
    detail_counts = office.reports.details(run_date, tally=count_details)
    reported_totals = parse_totals(office.reports.totals(run_date)).withColumns(
        {"route": F.lit(SUCCESS), "totals_rows": F.lit(1)}
    )
    return (
        table_stats.unionByName(detail_counts, allowMissingColumns=True)
        .unionByName(reported_totals, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.sum("n_rows").alias("exported_rows"),
            F.count("n_rows").alias("detail_files"),
            F.count("totals_rows").alias("totals_rows"),
            total("stored_total").alias("stored_total"),
            total("total_tran_amount").alias("reported_total"),
        )
        .fillna(0, subset=["stored_rows", "exported_rows"])
    )


def find_discrepancies(office: BackOffice, run_date: date | None = None) -> DataFrame:
    """Return the ``reconcile`` rows where the report files do not match the status tables."""
    expected_row_count = F.when(F.col("bank_name").isNull(), 0).otherwise(
        F.col("stored_rows")
    )
    expects_totals_row = (F.col("route") == SUCCESS) & (F.col("stored_rows") > 0)
    return reconcile(office, run_date).filter(
        (F.col("exported_rows") != expected_row_count)
        | (F.col("totals_rows") != expects_totals_row.cast("long"))
        | ~F.col("reported_total").eqNullSafe(
            F.when(expects_totals_row, F.col("stored_total"))
        )
    )


def summarise_closed_days(office: BackOffice) -> DataFrame:
    """Return one row per closed day with metrics for its status tables and report files."""
    metrics = {
        **{
            f"{route.lower()}_rows": F.sum(
                F.when(F.col("route") == route, F.col("stored_rows"))
            )
            for route in ROUTES.values()
        },
        "totals_rows": F.sum("totals_rows"),
        "total_tran_amount": total("reported_total"),
        "detail_files": F.sum("detail_files"),
        "detail_rows": F.sum("exported_rows"),
    }
    # A closed day with no routed payments can only be identified by its totals file.
    file_names = fnmatch.filter(
        office.reports.names(), build_report_glob(TOTALS_FILES, None)
    )
    closed_days = create_string_df(office.spark, "name", file_names).select(
        parse_business_date(F.col("name")).alias("business_date")
    )
    run_date = F.when(
        F.col("business_date") < day_of(date.max), F.date_add("business_date", 1)
    )
    return (
        reconcile(office)
        .unionByName(closed_days, allowMissingColumns=True)
        .groupBy("business_date")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select("business_date", run_date.alias("run_date"), *metrics)
        .fillna(0, subset=[name for name in metrics if name != "total_tran_amount"])
    )
