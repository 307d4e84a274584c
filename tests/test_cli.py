"""End-to-end CLI tests covering arguments, output files and exit codes."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.cli import main
from tests.support import (
    make_arrow_table,
    to_local_path,
    outage,
    make_payment,
    make_payment_request,
    values,
    write_tables,
)


@pytest.fixture
def folders(office, tmp_path):
    feed = {"16": ["HEADER", "BIRCH BANK"], "17": ["HEADER", "ELM BANK", "ELM BANK"]}
    input_dir = write_tables(
        tmp_path / "input",
        payments=[make_payment(1), make_payment(2, tran_date="2024-01-16 01:00:00")],
        payment_requests=[
            make_payment_request(1),
            make_payment_request(2, requested_at="2024-01-15 09:00:00"),
            make_payment_request(3, from_account=8, tran_status="F"),
        ],
        staged_payments=[make_payment(50)],
        tran_types=[(1, "CARD")],
        staged_accounts=[(8, 800)],
        notification_requests=[(1, "2024-01-16 09:00:00", 8)],
        banks=[(301, "ALDER BANK")],
        bank_feed_lines=[
            (f"NEW_BANK_DTLS_{day}_01_2024.CSV", n, line)
            for day, lines in feed.items()
            for n, line in enumerate(lines, 1)
        ],
    )
    return ["--input", input_dir, "--output", office.store.root]


def read_first_totals_line(office, date_suffix):
    return (
        (
            to_local_path(office.reports.path)
            / f"DAILY_BANK_AMOUNT_RPT_{date_suffix}.CSV"
        )
        .read_text()
        .splitlines()[1]
    )


def test_morning_command_runs_all_jobs(office, folders, capsys):
    assert main(["morning", "--run-date", "2024-01-16", *folders]) == 0
    assert capsys.readouterr().out.splitlines() == [
        "refresh: done, 2 rows",
        "split: done, 1 rows",
        "totals: done, 1 rows",
        "details: done, 1 rows",
    ]
    assert read_first_totals_line(office, "16_01_2024") == "ALDER BANK,102"


def test_reconcile_detects_modified_total(office, folders):
    run_args = ["--run-date", "2024-01-16", *folders]
    assert main(["close-day", *run_args]) == main(["reconcile", *run_args]) == 0
    totals_path = (
        to_local_path(office.reports.path) / "DAILY_BANK_AMOUNT_RPT_16_01_2024.CSV"
    )
    totals_path.write_text(totals_path.read_text().replace("102", "102.01"))
    assert main(["reconcile", *run_args]) == 1


def test_backlog_propagates_to_partitioned_table_and_notifications(
    spark, office, folders
):
    for job in ("load-accounts", "ingest-backlog", "lay-out"):
        assert main([job, *folders]) == 0
    assert main(["notify-outcomes", "--run-date", "2024-01-17", *folders]) == 0
    partitioned_df = spark.read.parquet(office.store.path("payments_by_bank_group"))
    assert values(partitioned_df, "tran_id") == [1, 2, 3, 4, 5]
    assert values(office.notifications.read(), "account_no", "tran_status") == [
        (8, "F")
    ]


def test_failed_bank_refresh_is_reported_without_blocking_daily_close(
    office, folders, capsys
):
    assert main(["ingest-payments", *folders]) == 0
    assert main(["morning", "--run-date", "2024-01-17", *folders]) == 1
    assert "comes twice" in capsys.readouterr().err
    assert read_first_totals_line(office, "17_01_2024") == "ALDER BANK,204"
    assert values(office.error_log.read(), "error_no") == [-20455]


def test_jobs_read_upstream_job_output(office, folders):
    for job in (
        "load-accounts",
        "ingest-notices",
        "load-payments",
        "catch-up-banks",
        "backfill",
    ):
        assert main([job, *folders]) == 0
    assert values(office.notifications.read(), "cust_phno") == [800]
    assert values(office.banks.read(), "bank_name") == ["ALDER BANK", "BIRCH BANK"]
    assert read_first_totals_line(office, "16_01_2024") == "ALDER BANK,204"

    assert main(["reclose-late", "--run-date", "2024-01-16", *folders]) == 0
    assert read_first_totals_line(office, "16_01_2024") == "ALDER BANK,306"


@pytest.mark.parametrize(
    ("stream", "table", "n_rows"),
    [
        ("payments", "payments", 3),
        ("notices", "error_log", 1),
        ("banks", "banks/version=2", 2),
        ("split", "success_tran_dtls", 1),
        ("totals", "daily_bank_totals", 1),
        ("failures", "failure_rates", 2),
        ("notice-pairs", "notice_pairs", 1),
        ("error-bursts", "error_bursts", 1),
    ],
)
def test_stream_processes_available_files(
    spark, office, folders, tmp_path, stream, table, n_rows
):
    input_rows = {
        "payments": make_payment(9),
        "payment_requests": make_payment_request(9),
        "notifications": (9, "2024-01-15 12:00:05", 1, "100", "S"),
        "notification_requests": (9, "2024-01-15 12:00:05", 1),
        "error_log": ("split", 1, "2024-01-15 12:00:05"),
    }
    inbox = tmp_path / "inbox"
    for name, row in input_rows.items():
        pq.write_to_dataset(make_arrow_table(name, [row]), inbox / name)
    (inbox / "bank_feed").mkdir()
    (inbox / "bank_feed" / "NEW_BANK_DTLS_18_01_2024.CSV").write_text(
        "HEADER\nFIR BANK\n"
    )

    assert main(["watch", stream, "--inbox", str(inbox), *folders]) == 0
    assert spark.read.parquet(office.store.path(table)).count() == n_rows


def test_query_saves_result(spark, folders, tmp_path):
    assert (
        main(
            [
                "query",
                "daily_bank_totals",
                *folders[:2],
                "--save",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "result"))) == [("ALDER BANK", 102)]


def test_query_accepts_date_and_bank_only_when_supported(spark, folders, tmp_path):
    filter_args = ["--run-date", "2024-01-17", "--bank", "ALDER BANK"]
    assert (
        main(
            [
                "query",
                "bank_day_detail",
                *folders[:2],
                *filter_args,
                "--save",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "result")), "tran_id") == [2]
    with pytest.raises(SystemExit):
        main(["query", "daily_bank_totals", *folders[:2], *filter_args])


def test_bank_refresh_handles_crlf_line_endings(office, folders, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "NEW_BANK_DTLS_16_01_2024.CSV").write_bytes(
        b"HEADER\r\nALDER BANK,,,,,,A\r\nBIRCH\r\n"
    )
    feed_args = ["--feed", str(tmp_path / "feed"), "--crlf"]
    assert (
        main(["refresh-banks", "--run-date", "2024-01-16", *feed_args, *folders]) == 0
    )
    assert values(office.banks.read(), "bank_name", "status") == [
        ("ALDER BANK", "A"),
        ("BIRCH", None),
    ]


def test_close_and_repair_jobs_run_individually(office, folders, capsys):
    run_args = ["--run-date", "2024-01-16", *folders]
    for n_files, job in enumerate(["split", "export-totals", "export-details"]):
        assert main([job, *run_args]) == 0
        assert len(office.reports.names()) == n_files
    for report in to_local_path(office.reports.path).iterdir():
        report.write_text("damaged for the test\n")
    assert main(["repair-reports", "--only", "totals", *run_args]) == 0
    assert main(["repair-reports", "--bank", "ALDER BANK", *folders]) == 0
    assert capsys.readouterr().out.splitlines() == ["replaced: 1 files"] * 2
    assert read_first_totals_line(office, "16_01_2024") == "ALDER BANK,102"


def test_migrated_back_office_appends_stream_errors_and_prunes_partitions(
    spark, office, tmp_path
):
    input_dir = write_tables(
        tmp_path / "old office",
        payments=[
            make_payment(1, tran_status="P"),
            make_payment(2, tran_to_bank="ELM BANK"),
        ],
        staged_payments=[make_payment(1)],
        bank_groups=[("ALDER BANK", "BANK_GROUP_1")],
        error_log=[("old job", 1, "2023-01-01")] * 2,
    )
    io_args = ["--input", input_dir, "--output", office.store.root]
    for job in ("take-over", "settle-pending", "compact", "take-over"):
        assert main([job, *io_args]) == 0
    pq.write_to_dataset(
        make_arrow_table("payments", [make_payment(9)]), tmp_path / "inbox" / "payments"
    )
    with outage(1), pytest.raises(StreamingQueryException):
        main(["watch", "totals", "--inbox", str(tmp_path / "inbox"), *io_args])
    assert values(office.error_log.read(), "module_name") == [
        "old job",
        "old job",
        "stream_daily_bank_totals",
    ]

    (other_group_file,) = to_local_path(office.payments.path).glob(
        "*/*/bank_group=BANK_GROUP_DEFAULT/part-*"
    )
    other_group_file.write_text("damaged for the test")
    filter_args = [
        "--run-date",
        "2024-01-16",
        "--bank",
        "ALDER BANK",
        "--route",
        "SUCCESS",
    ]
    assert (
        main(
            [
                "bank-payments",
                *filter_args,
                *io_args,
                "--save",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "result")), "tran_id") == [1]
