"""Tests for the daily close, verified against its output files."""

from __future__ import annotations

import csv
from datetime import date

import pytest

from tallyhouse.operators.report_lines import DETAIL_HEADER, count_details
from tallyhouse.plans import report_folder
from tallyhouse.plans.close import (
    backfill,
    close_day,
    summarise_closed_days,
    find_discrepancies,
    export_totals,
    reprocess_late_payments,
    reconcile,
    split_days,
)
from tallyhouse.plans.layout import write_by_bank_group
from tallyhouse.plans.morning import run_morning_jobs
from tallyhouse.plans.office import BackOffice
from tallyhouse.queries.common import SimulatedInterrupt
from tallyhouse.schemas import PAYMENT_COLUMNS
from tallyhouse.sources import text_files
from tests.support import (
    make_dataframe,
    to_local_path,
    with_read_counter,
    outage,
    make_payment,
    make_payment_request,
    settings,
    values,
)

RUN_DATE = date(2024, 1, 16)
DAY = date(2024, 1, 15)
TOTALS_FILE = "DAILY_BANK_AMOUNT_RPT_16_01_2024.CSV"
SUCCESS_FILE = "ALDER BANK_SUCCESS_TRAN_DTLS_16_01_2024.CSV"


@pytest.fixture
def ledger(spark):
    rows = [
        make_payment(1, tran_date="2024-01-15 00:00:00"),
        make_payment(
            2, tran_date="2024-01-15 23:59:59", tran_amount="10.25", tran_charges="0.25"
        ),
        make_payment(3, tran_charges=None),
        make_payment(4, tran_to_bank='BIRCH, "B"/C', tran_amount=None),
        make_payment(5, tran_to_bank=None, tran_amount="0.25", tran_charges="0.25"),
        make_payment(6, tran_status="F"),
        make_payment(7, tran_status="P"),
        make_payment(8, tran_status="s"),
        make_payment(9, tran_date=None),
        make_payment(10, tran_date="2024-01-14 23:59:59", tran_status="P"),
        make_payment(11, tran_date="2024-01-16 00:00:00", tran_status=None),
    ]
    return make_dataframe(spark, "payments", rows)


def files(office):
    """Map each file name in the report directory to its contents, including hidden files."""
    return {
        path.name: path.read_bytes().decode()
        for path in to_local_path(office.reports.path).iterdir()
    }


def test_close_writes_exact_file_names_and_contents(office, ledger):
    close_day(office, ledger, RUN_DATE)
    header = (
        "tran_id,tran_amount,tran_date,tran_from_account,tran_to_account,tran_to_bank,"
        "ifsc_code,tran_status,tran_type_id,tran_charges,status\n"
    )
    assert files(office) == {
        TOTALS_FILE: 'BANK_NAME,TOTAL_TRAN_AMOUNT\n,.5\nALDER BANK,112.5\n"BIRCH, ""B""/C",\n',
        SUCCESS_FILE: header
        + "1,100,15-JAN-24,1,2,ALDER BANK,ALDER000001,S,1,2,\n"
        + "2,10.25,15-JAN-24,1,2,ALDER BANK,ALDER000001,S,1,.25,\n"
        + "3,100,15-JAN-24,1,2,ALDER BANK,ALDER000001,S,1,,\n",
        "BIRCH%2C %22B%22%2FC_SUCCESS_TRAN_DTLS_16_01_2024.CSV": header
        + '4,,15-JAN-24,1,2,"BIRCH, ""B""/C",ALDER000001,S,1,2,\n',
        "ALDER BANK_FAILURE_TRAN_DTLS_16_01_2024.CSV": header
        + "6,100,15-JAN-24,1,2,ALDER BANK,ALDER000001,F,1,2,\n",
        "ALDER BANK_PENDING_TRAN_DTLS_16_01_2024.CSV": header
        + "7,100,15-JAN-24,1,2,ALDER BANK,ALDER000001,P,1,2,\n",
    }


def test_empty_day_writes_empty_tables_and_header_only_report(spark, office, ledger):
    close_day(office, ledger, date(2024, 3, 1))
    assert files(office) == {
        "DAILY_BANK_AMOUNT_RPT_01_03_2024.CSV": "BANK_NAME,TOTAL_TRAN_AMOUNT\n"
    }
    for table in office.status.by_route.values():
        assert spark.read.parquet(table.path).columns == PAYMENT_COLUMNS


def test_repeated_table_creation_preserves_split_rows(spark, office, ledger):
    office.status.create_like(ledger)
    split_days(office, ledger, [DAY])
    office.status.create_like(ledger)
    assert values(
        spark.read.parquet(office.store.path("success_tran_dtls")), "tran_id"
    ) == [1, 2, 3, 4, 5]


def test_rerun_overwrites_only_its_own_output_and_archives_old_files(office, ledger):
    close_day(office, ledger, DAY)
    close_day(office, ledger, RUN_DATE)
    (to_local_path(office.reports.path) / "NOTES_16_01_2024.CSV").write_text(
        "somebody else's"
    )
    before = files(office)

    close_day(office, ledger.replace("P", "S", subset="tran_status"), RUN_DATE)

    after = files(office)
    stale_file = "ALDER BANK_PENDING_TRAN_DTLS_16_01_2024.CSV"
    changed_files = {
        name for name in before | after if before.get(name) != after.get(name)
    }
    assert changed_files == {TOTALS_FILE, SUCCESS_FILE, stale_file}
    assert stale_file not in after
    assert values(office.status.by_route["PENDING"].read(), "tran_id") == [10]
    (archived_path,) = to_local_path(office.store.root).glob(
        f"_superseded/*/reports/{stale_file}"
    )
    assert archived_path.read_text() == before[stale_file]


def test_interrupted_close_resumes_from_stored_rows(spark, office, ledger, tmp_path):
    published = []

    def interrupt_after_two_files(name):
        published.append(name)
        if len(published) == 2:
            raise SimulatedInterrupt

    baseline_office = BackOffice(spark, str(tmp_path / "unbroken"))
    close_day(baseline_office, ledger, RUN_DATE)
    with pytest.raises(SimulatedInterrupt):
        close_day(office, ledger, RUN_DATE, on_file=interrupt_after_two_files)
    assert files(office) == {name: files(baseline_office)[name] for name in published}

    close_day(
        BackOffice(spark, office.store.root), ledger.limit(0), RUN_DATE, resume=True
    )
    assert files(office) == files(baseline_office)
    assert not list(to_local_path(office.store.path("_staging")).iterdir())


def test_backfill_matches_daily_closes_and_is_idempotent(
    spark, office, ledger, tmp_path
):
    baseline_office = BackOffice(spark, str(tmp_path / "one by one"))
    for day in (15, 16, 17):
        close_day(baseline_office, ledger, date(2024, 1, day))
    backfill(office, ledger)
    backfill(office, ledger)
    assert files(office) == files(baseline_office)
    assert values(office.status.read()) == values(baseline_office.status.read())


def test_backfill_splits_sentinel_date_and_logs_skipped_export(spark, office):
    backfill(
        office,
        make_dataframe(
            spark,
            "payments",
            [make_payment(1), make_payment(2, tran_date="9999-12-31")],
        ),
    )
    assert values(office.status.read(), "tran_id") == [1, 2]
    assert set(files(office)) == {TOTALS_FILE, SUCCESS_FILE}
    assert values(summarise_closed_days(office)) == [
        (DAY, RUN_DATE, 1, 0, 0, 1, 102, 1, 1),
        (date.max, None, 1, 0, 0, 0, None, 0, 0),
    ]
    assert values(office.error_log.read(), "error_line_no") == ["9999-12-31"]


def test_large_csv_round_trips_through_multipart_write_and_split_read(
    spark, office, monkeypatch
):
    statuses = [None, "a\nb", '"\n\n"', "é"]
    rows = [make_payment(n, status=statuses[n % 4]) for n in range(400)] + [
        make_payment(400, tran_status="F")
    ]
    split_days(office, make_dataframe(spark, "payments", rows), [DAY])
    monkeypatch.setattr(text_files, "LARGEST_PART", 30)
    office.reports.write_details(office.status.read(), [DAY])

    report_path = to_local_path(office.reports.path) / SUCCESS_FILE
    with report_path.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == DETAIL_HEADER.split(",")
    assert sorted((int(r[0]), r[-1]) for r in records) == [
        (n, statuses[n % 4] or "") for n in range(400)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        assert values(office.reports.manifest(), "n_rows") == [1, 400]


def test_writes_complete_files_on_filesystem_without_concat_support(
    spark, tmp_path, monkeypatch
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shared.link./office", tmp_path.as_uri()
    )
    office = BackOffice(spark, "viewfs://shared/office")
    split_days(
        office,
        make_dataframe(spark, "payments", [make_payment(n) for n in range(50)]),
        [DAY],
    )
    monkeypatch.setattr(text_files, "LARGEST_PART", 7)
    office.reports.write_details(office.status.read(), [DAY])

    header, *lines = (tmp_path / "reports" / SUCCESS_FILE).read_text().splitlines()
    assert header == DETAIL_HEADER
    assert sorted(int(line.split(",")[0]) for line in lines) == list(range(50))


def test_unmerged_part_files_are_not_published(spark, office, monkeypatch):
    split_days(
        office,
        make_dataframe(spark, "payments", [make_payment(n) for n in range(50)]),
        [DAY],
    )
    monkeypatch.setattr(text_files, "LARGEST_PART", 7)
    monkeypatch.setattr(text_files, "_join_by_offset", lambda *_: None)
    with pytest.raises(OSError, match="not as long as its parts"):
        office.reports.write_details(office.status.read(), [DAY])
    assert not office.reports.names()


def test_255_byte_file_name_is_not_truncated(spark, office):
    close_day(
        office,
        make_dataframe(
            spark, "payments", [make_payment(1, tran_to_bank="€" * 24 + "é")]
        ),
        RUN_DATE,
    )
    name = "%E2%82%AC" * 24 + "%C3%A9_SUCCESS_TRAN_DTLS_16_01_2024.CSV"
    assert len(name) == 255 and set(files(office)) == {TOTALS_FILE, name}
    assert office.error_log.read().isEmpty()


def test_bank_names_exceeding_file_name_limit_get_distinct_files(spark, office):
    banks = ["𝔸" * 29 + suffix for suffix in "XY"]
    rows = [make_payment(n, tran_to_bank=bank) for n, bank in enumerate(banks)]
    close_day(office, make_dataframe(spark, "payments", rows), RUN_DATE)
    assert values(reconcile(office), "bank_name", "exported_rows") == [
        (bank, 1) for bank in banks
    ]
    assert len(files(office)) == 3
    full_names = [
        f"{'%F0%9D%94%B8' * 29}{suffix}_SUCCESS_TRAN_DTLS_16_01_2024.CSV"
        for suffix in "XY"
    ]
    assert values(office.reports.manifest(), "file_name") == [*full_names, TOTALS_FILE]
    assert values(office.error_log.read(), "module_name") == ["bank_status_export"] * 2


def test_reconciliation_detects_missing_record(office, ledger):
    close_day(office, ledger, RUN_DATE)
    report_path = to_local_path(office.reports.path) / SUCCESS_FILE
    report_path.write_text(
        "".join(report_path.read_text().splitlines(keepends=True)[:-1])
    )
    discrepancies_df = find_discrepancies(office, RUN_DATE)
    assert values(discrepancies_df, "bank_name", "stored_rows", "exported_rows") == [
        ("ALDER BANK", 3, 2)
    ]


def test_closed_day_summary_reads_each_detail_line_once(
    spark, office, ledger, monkeypatch
):
    backfill(office, ledger)
    read_counter = spark.sparkContext.accumulator(0)

    def read_lines_with_counter(spark, directory, pattern):
        lines_df = text_files.read_lines(spark, directory, pattern)
        return (
            with_read_counter(lines_df, read_counter)
            if "TRAN_DTLS" in pattern
            else lines_df
        )

    monkeypatch.setattr(report_folder, "read_lines", read_lines_with_counter)
    assert values(summarise_closed_days(office), "detail_files", "detail_rows") == [
        (0, 0),
        (1, 1),
        (4, 6),
    ]
    assert read_counter.value == sum(
        text.count("\n") for name, text in files(office).items() if "TRAN_DTLS" in name
    )


def test_detail_counts_handle_multiline_duplicate_and_malformed_records(spark, office):
    def get_verified_counts():
        counts_df = office.reports.details(tally=count_details)
        assert values(counts_df) == values(count_details(office.reports.details()))
        return values(counts_df, "bank_name", "n_rows")

    assert get_verified_counts() == []
    rows = [
        make_payment(1),
        make_payment(1),
        make_payment(None),
        make_payment(2, tran_to_bank=None),
        make_payment(3, tran_to_bank=""),
    ]
    backfill(office, make_dataframe(spark, "payments", rows))
    assert get_verified_counts() == [("ALDER BANK", 3)]

    # Simulate corruption: an empty line and a line truncated inside a quoted field.
    report_path = to_local_path(office.reports.path) / SUCCESS_FILE
    report_path.write_text(
        report_path.read_text() + '\n4,100,15-JAN-24,1,2,ALDER BANK,"AL\n'
    )
    assert get_verified_counts() == [(None, 1), ("ALDER BANK", 4)]

    multiline_rows = [
        make_payment(5, tran_to_bank="ASH\nBANK"),
        make_payment(6, status="a\n\nb"),
    ]
    backfill(office, make_dataframe(spark, "payments", rows + multiline_rows))
    assert get_verified_counts() == [("ALDER BANK", 4), ("ASH\nBANK", 1)]


def test_late_payments_reprocess_only_affected_days(spark, office, ledger):
    office.payments.append(ledger)
    requests = [
        make_payment_request(1, requested_at="2024-01-14 10:00:00"),
        make_payment_request(
            2, requested_at="2024-01-13 10:00:00", ifsc="TWELVE LONG!"
        ),
        make_payment_request(3),
    ]
    types_df = make_dataframe(spark, "tran_types", [(1, "CARD")])
    # The first run fails after storing the requests but before closing the affected days.
    with outage(3), pytest.raises(OSError, match="outage"):
        reprocess_late_payments(
            office,
            make_dataframe(spark, "payment_requests", requests),
            types_df,
            RUN_DATE,
        )
    assert office.payments.next_id() == 13
    changed_totals_df = reprocess_late_payments(
        office, make_dataframe(spark, "payment_requests", requests), types_df, RUN_DATE
    )

    assert values(changed_totals_df) == [
        (date(2024, 1, 14), "ALDER BANK", 1, None, 102)
    ]
    assert values(office.status.read(), "tran_id") == [10, 12]
    assert {name[-14:] for name in files(office)} == {"15_01_2024.CSV"}


def test_failed_split_is_logged_and_skips_reports(office, ledger, tmp_path):
    job_results = run_morning_jobs(
        office, ledger.drop("tran_amount"), str(tmp_path), RUN_DATE
    )
    assert [result.outcome for result in job_results] == [
        "skipped",
        "failed",
        "skipped",
        "skipped",
    ]
    assert values(office.error_log.read(), "module_name", "error_no") == [
        ("status_split", -20300)
    ]


def test_failed_totals_export_is_logged(office):
    with outage(1), pytest.raises(OSError, match="outage"):
        export_totals(office, [DAY])
    assert values(office.error_log.read(), "module_name", "error_no") == [
        ("daily_totals_export", -20300)
    ]


def test_date_and_bank_group_partition_is_directly_readable(spark, office, ledger):
    write_by_bank_group(
        office.store,
        ledger,
        make_dataframe(spark, "bank_groups", [("ALDER BANK", "BANK_GROUP_1")]),
    )
    partition_path = (
        "payments_by_bank_group/business_date=2024-01-15/bank_group=BANK_GROUP_DEFAULT"
    )
    partition_df = spark.read.parquet(office.store.path(partition_path))
    assert partition_df.columns == PAYMENT_COLUMNS
    assert values(partition_df, "tran_id") == [4, 5]
