"""Validate the report files against the status tables record by record, and regenerate invalid files.

Neither job reads the ledger, and both tolerate missing or corrupt files.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import ONE_DAY, business_day, format_file_date
from tallyhouse.functions.rows import create_string_df, union_all
from tallyhouse.functions.text import percent_encode
from tallyhouse.operators.report_lines import (
    DETAIL_HEADER,
    DETAIL_FILE_STEM,
    TOTALS_HEADER,
    compare_records,
    detail_file_name,
    detail_files,
    format_detail_line,
    build_detail_records,
    totals_file_name,
    build_totals_records,
)
from tallyhouse.plans.close import SUCCESS
from tallyhouse.plans.office import REPORT_REPAIR, BackOffice
from tallyhouse.plans.report_folder import DETAIL_FILES, TOTALS_FILES
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.text_files import collect_file_names, compute_lines_per_part

CREATED = "created"
KEPT = "kept"
REPLACED = "replaced"
WITHDRAWN = "withdrawn"


def diff_report_records(office: BackOffice) -> DataFrame:
    """Return each ``file_name`` and ``line`` where ``n_found`` in the files differs from the tables' ``n_expected``."""
    status_rows = office.status.read().filter(F.col("tran_to_bank") != "")
    details = status_rows.select(
        detail_file_name(), format_detail_line(quoted=True).alias("line")
    )
    totals = build_totals_records(office.status.by_route[SUCCESS].read()).select(
        details.columns
    )
    comparison = compare_records(details.union(totals), office.reports.records())
    return comparison.filter(F.col("n_expected") != F.col("n_found")).drop("is_first")


def repair_reports(
    office: BackOffice,
    run_date: date | None = None,
    bank: str | None = None,
    kinds: Collection[str] = (TOTALS_FILES, DETAIL_FILES),
) -> DataFrame:
    """Repair the report files to match the status tables, for the days present in those tables.

    Returns each ``file_name`` with the ``action`` taken and its resulting ``n_rows``. A file is kept if
    it has its header and the expected records in any order. Detail files with no source rows are
    archived. The repair can be limited to one run date, specific report kinds, or one bank's detail files.
    """
    with office.logging_failures(REPORT_REPAIR):
        days = [day for day in office.status.days() if day < date.max]
        if run_date:
            days = [day for day in days if day == business_day(run_date)]
        actions: dict[str, str] = {}
        if TOTALS_FILES in kinds and bank is None:
            expected_records = build_totals_records(
                office.status.by_route[SUCCESS].read(days)
            )
            expected_names = [totals_file_name(day) for day in days]
            actions |= _rewrite_invalid_files(
                office,
                expected_names,
                TOTALS_HEADER,
                expected_records,
                office.reports.totals(run_date),
            )
        if DETAIL_FILES in kinds:
            actions |= _repair_details(office, days, run_date, bank)

        actions_df = union_all(
            create_string_df(
                office.spark,
                "file_name",
                [name for name in actions if actions[name] == action],
            ).withColumn("action", F.lit(action))
            for action in (CREATED, KEPT, REPLACED, WITHDRAWN)
        )
        return actions_df.join(
            office.reports.manifest(run_date), "file_name", "left"
        ).fillna(0, "n_rows")


def _repair_details(
    office: BackOffice, days: list[date], run_date: date | None, bank: str | None
) -> dict[str, str]:
    status_rows, prefix = office.status.read(days), ""
    if bank is not None:
        status_rows = status_rows.filter(F.col("tran_to_bank") == bank)
        prefix = (
            office.spark.range(1).select(percent_encode(F.lit(bank))).first()[0] + "_"
        )
    with Scratch(office.spark) as scratch:
        manifest, n_lines = scratch.keep_measured(
            detail_files(status_rows), F.sum("n_rows")
        )
        expected_records = build_detail_records(
            status_rows, manifest, compute_lines_per_part(office.spark, n_lines)
        )
        actions = _rewrite_invalid_files(
            office,
            collect_file_names(manifest),
            DETAIL_HEADER,
            expected_records,
            office.reports.details(run_date),
        )

    suffixes = tuple(
        f"_{DETAIL_FILE_STEM}_{format_file_date(day + ONE_DAY)}.CSV" for day in days
    )
    stale_candidates = [name for name in office.reports.names() if name not in actions]
    stale_names = [
        name
        for name in stale_candidates
        if name.startswith(prefix) and name.endswith(suffixes)
    ]
    office.reports.withdraw(stale_names)
    return actions | dict.fromkeys(stale_names, WITHDRAWN)


def _rewrite_invalid_files(
    office: BackOffice,
    expected_names: list[str],
    header: str,
    expected_records: DataFrame,
    actual_records: DataFrame,
) -> dict[str, str]:
    """Rewrite missing or invalid files, and return the action taken for each expected file."""
    is_valid_record = (F.col("n_expected") == F.col("n_found")) & (
        ~F.col("is_first") | (F.col("line") == header)
    )
    is_valid_file = (F.every(is_valid_record) & F.some("is_first")).alias("is_sound")
    valid_names = set(
        collect_file_names(
            compare_records(expected_records, actual_records)
            .groupBy("file_name")
            .agg(is_valid_file)
            .filter("is_sound")
        )
    )

    actions = dict.fromkeys(expected_names, KEPT)
    if invalid_names := [name for name in expected_names if name not in valid_names]:
        records_to_write = expected_records.join(
            create_string_df(office.spark, "file_name", invalid_names),
            "file_name",
            "left_semi",
        )
        existing_names = office.reports.publish(records_to_write, header, invalid_names)
        actions |= {
            name: REPLACED if name in existing_names else CREATED
            for name in invalid_names
        }
    return actions
