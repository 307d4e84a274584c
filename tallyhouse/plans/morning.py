"""Run the four morning jobs in dependency order rather than at fixed times."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import business_day
from tallyhouse.plans.bank_refresh import refresh_banks
from tallyhouse.plans.close import build_close_steps
from tallyhouse.plans.office import BackOffice
from tallyhouse.plans.report_folder import DETAIL_FILES, TOTALS_FILES
from tallyhouse.session import run_parallel_jobs

DONE = "done"
SKIPPED = "skipped"
FAILED = "failed"


class JobReport(NamedTuple):
    """A job's outcome, the current row count of its output, and the exception if it failed."""

    job: str
    outcome: str
    n_rows: int
    failure: Exception | None = None


def run_morning_jobs(
    office: BackOffice,
    payments: DataFrame,
    feed_folder: str,
    run_date: date,
    line_ending: str = "\n",
) -> list[JobReport]:
    """Refresh the bank master and close the previous day.

    Failures are logged and reported instead of raised. The close does not depend on the bank master,
    so it runs even if the refresh fails. The reports depend on the split and are skipped if it fails.
    """
    steps = build_close_steps(office, payments, run_date)

    def count_report_rows(kind: str) -> int:
        return (
            office.reports.manifest(run_date, kind).agg(F.sum("n_rows")).first()[0] or 0
        )

    row_counters = {
        "refresh": lambda: office.banks.read().count(),
        "split": lambda: office.status.read([business_day(run_date)]).count(),
        "totals": lambda: count_report_rows(TOTALS_FILES),
        "details": lambda: count_report_rows(DETAIL_FILES),
    }

    def run_job(job: str) -> JobReport:
        outcome, failure = DONE, None
        try:
            if job in steps:
                steps[job]()
            elif not refresh_banks(office, feed_folder, run_date, line_ending):
                outcome = SKIPPED
        except Exception as error:
            outcome, failure = FAILED, error
        return JobReport(job, outcome, row_counters[job](), failure)

    refresh_report, split_report = run_parallel_jobs(
        office.spark, run_job, ["refresh", "split"]
    )
    if split_report.outcome == FAILED:
        return [
            refresh_report,
            split_report,
            JobReport("totals", SKIPPED, 0),
            JobReport("details", SKIPPED, 0),
        ]
    return [
        refresh_report,
        split_report,
        *run_parallel_jobs(office.spark, run_job, ["totals", "details"]),
    ]
