"""Refresh the bank master table from the feed folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_of
from tallyhouse.operators.bank_feed import (
    REJECT_COLUMNS,
    summarise_files,
    parse_dated_feed,
    get_rejected_lines,
)
from tallyhouse.operators.bank_master import upsert_banks
from tallyhouse.plans.office import BANK_REFRESH, BackOffice
from tallyhouse.schemas import STRING_TYPE, Field
from tallyhouse.sources.bank_feed import feed_file_name, read_feed
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import BUSINESS_DATE, DailyOverwriteTable

REJECTED_LINE_FIELDS = tuple(Field(name, STRING_TYPE) for name in REJECT_COLUMNS)


class DuplicateBankNameError(ValueError):
    """Raised when a feed file's valid lines contain a duplicate bank name. The whole file is skipped."""

    def __init__(self, day: date):
        super().__init__(f"a bank name comes twice in {feed_file_name(day)}")


def get_feed_quarantine_table(office: BackOffice) -> DailyOverwriteTable:
    """Return the table of each day's rejected feed lines and their rejection reasons."""
    return DailyOverwriteTable(
        office.store, "quarantine/bank_feed", REJECTED_LINE_FIELDS
    )


def refresh_banks(
    office: BackOffice, feed_folder: str, run_date: date, line_separator: str = "\n"
) -> bool:
    """Apply the run date's feed file and return whether it exists. A missing file is not an error."""
    with office.logging_failures(BANK_REFRESH):
        if not FileSystem(office.spark, feed_folder).exists(
            f"{feed_folder}/{feed_file_name(run_date)}"
        ):
            return False
        if _merge_feed_lines(
            office, read_feed(office.spark, feed_folder, run_date, line_separator)
        ):
            raise DuplicateBankNameError(run_date)
        return True


def apply_feed_backlog(office: BackOffice, lines: DataFrame) -> None:
    """Apply the lines of any number of complete feed files in one merge, logging each skipped file.

    Files may arrive out of order or be replayed; an older file never overwrites a newer one's changes.
    """
    with office.logging_failures(BANK_REFRESH):
        for day in _merge_feed_lines(office, lines):
            message = str(DuplicateBankNameError(day))
            office.log_error(
                BANK_REFRESH, message, feed_file_name(day), batch=f"feed-{day}"
            )


def _merge_feed_lines(office: BackOffice, lines: DataFrame) -> list[date]:
    """Quarantine rejected lines, upsert valid files and return the dates of files with duplicate bank names."""
    with Scratch(office.spark) as scratch:
        parsed = scratch.keep(parse_dated_feed(lines))
        # Safe to collect: one row per file, and at most one file per calendar day.
        summaries = summarise_files(parsed).collect()
        rejected_lines = get_rejected_lines(parsed).withColumnRenamed(
            "feed_date", BUSINESS_DATE
        )
        get_feed_quarantine_table(office).replace(
            rejected_lines, [summary.feed_date for summary in summaries]
        )
        valid_dates = [
            day_of(summary.feed_date)
            for summary in summaries
            if summary.n_accepted and not summary.n_repeated_names
        ]
        if valid_dates:
            updates = parsed.filter(
                F.col("reason").isNull() & F.col("feed_date").isin(valid_dates)
            )
            office.banks.write(upsert_banks(office.banks.read(), updates, scratch.keep))
    return sorted(
        summary.feed_date for summary in summaries if summary.n_repeated_names
    )
