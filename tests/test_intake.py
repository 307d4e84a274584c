"""Tests for payment and notification ingestion, bulk loads, failure recovery and idempotency."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.plans.bulk_load import load_accounts, load_payments
from tallyhouse.plans.intake import (
    ingest_backlog,
    ingest_notifications,
    ingest_payments,
    record_outcome_notifications,
)
from tallyhouse.queries.common import SimulatedInterrupt
from tests.support import (
    make_dataframe,
    to_local_path,
    outage,
    make_payment,
    make_payment_request,
    values,
)


@pytest.fixture
def types(spark):
    return make_dataframe(
        spark, "tran_types", [(1, "CARD"), (2, "REFUND"), (3, "REFUND")]
    )


@pytest.fixture
def accounts(spark):
    # All contact details in this file are synthetic.
    return make_dataframe(
        spark, "accounts", [(1, 900, "a@example.com"), (2, None, None), (None, 7, None)]
    )


def test_ingest_appends_valid_requests_and_logs_rejects(spark, office, types):
    office.payments.append(
        make_dataframe(
            spark, "payments", [make_payment(5), make_payment(40, tran_date=None)]
        )
    )
    requests = [
        make_payment_request(9, tran_type="card"),
        make_payment_request(3, amount="1.005"),
        make_payment_request(3, amount="1.005"),
        make_payment_request(4, tran_type="REFUND", ifsc="TWELVE LONG!"),
        make_payment_request(5, tran_charges="9999999999.995"),
    ]
    ingested_df = ingest_payments(
        office, make_dataframe(spark, "payment_requests", requests), types
    )

    assert values(
        ingested_df, "tran_id", "request_id", "tran_amount", "tran_type_id", "status"
    ) == [
        (41, 3, Decimal("1.01"), 1, None),
        (42, 9, Decimal("100"), None, None),
    ]
    assert values(spark.read.parquet(office.payments.path), "tran_id") == [
        5,
        40,
        41,
        42,
    ]
    assert values(
        office.error_log.read(), "error_line_no", "error_no", "status", "error_msg"
    ) == [
        ("4", -20455, "A", "value too large for ifsc; type name fits several types"),
        ("5", -20455, "A", "value too large for tran_charges"),
    ]


def test_rerun_completes_ingest_interrupted_before_logging(
    spark, office, types, monkeypatch
):
    requests_df = make_dataframe(
        spark,
        "payment_requests",
        [make_payment_request(1), make_payment_request(2, tran_type="REFUND")],
    )

    def raise_interrupt(*_):
        raise SimulatedInterrupt

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(office.error_log, "append", raise_interrupt)
        ingest_payments(office, requests_df, types)
    for _ in range(2):
        assert ingest_payments(office, requests_df, types).isEmpty()
        assert values(office.payments.read(), "tran_id") == [1110001]
        assert values(office.error_log.read(), "error_line_no") == ["2"]


@pytest.fixture
def requests(spark):
    return make_dataframe(
        spark,
        "payment_requests",
        [
            make_payment_request(
                10 * (4 - day) + n,
                requested_at=f"2024-02-0{day} 08:00:00",
                tran_type=tran_type,
            )
            for day in (1, 2, 3)
            for n, tran_type in enumerate(["CARD", "REFUND", "CARD"])
        ],
    )


@pytest.mark.parametrize("failing_move", [1, 7, 8, 9, 11])
def test_backlog_ids_stay_contiguous_after_rename_failure(
    office, requests, types, failing_move
):
    with outage(failing_move), pytest.raises(OSError, match="outage"):
        ingest_backlog(office, requests, types)
    ingest_backlog(office, requests, types)
    assert values(office.payments.read(), "tran_id") == list(range(1110001, 1110007))
    assert values(office.error_log.read(), "error_line_no")[:-1] == ["11", "21", "31"]


def test_backlog_resumes_without_duplicates_or_id_gaps(office, requests, types):
    def interrupt_on_second_day(day):
        if day == date(2024, 2, 2):
            raise SimulatedInterrupt

    with pytest.raises(SimulatedInterrupt):
        ingest_backlog(office, requests, types, on_stored=interrupt_on_second_day)
    assert values(office.payments.read(), "request_id") == [20, 22, 30, 32]
    assert values(office.error_log.read(), "error_line_no") == ["31"]

    ingest_backlog(office, requests, types)
    expected_ids = list(enumerate([30, 32, 20, 22, 10, 12], 1110001))
    assert values(office.payments.read(), "tran_id", "request_id") == expected_ids
    assert values(office.error_log.read(), "error_line_no") == ["11", "21", "31"]


def test_failed_ingest_logs_and_raises_without_writing_payments(spark, office, types):
    with pytest.raises(AnalysisException):
        ingest_payments(
            office,
            make_dataframe(spark, "payment_requests", [make_payment_request(1)]),
            types.drop("type_id"),
        )
    (entry,) = office.error_log.read().collect()
    assert (entry.module_name, entry.error_no, entry.status) == (
        "payment_ingest",
        -20455,
        "A",
    )
    assert entry.error_msg.startswith("AnalysisException")
    assert len(entry.error_msg) <= 512
    assert office.payments.is_empty()


def test_failed_notification_ingest_is_logged(spark, office, accounts):
    with pytest.raises(AnalysisException):
        ingest_notifications(
            office,
            make_dataframe(spark, "notification_requests", []),
            accounts.drop("account_no"),
        )
    assert values(office.error_log.read(), "module_name", "error_no") == [
        ("notification_ingest", -20300)
    ]


def test_ingest_prunes_error_log_partitions_to_batch_dates(spark, office, types):
    office.error_log.append(
        make_dataframe(spark, "error_log", [("payment_ingest", 1, "2023-05-05")])
    )
    for old_file in to_local_path(office.error_log.path).rglob("part-*"):
        old_file.write_text("damaged for the test")
    ingested_df = ingest_payments(
        office,
        make_dataframe(spark, "payment_requests", [make_payment_request(1)]),
        types,
    )
    assert ingested_df.count() == 1


def test_contact_fields_fall_back_independently_and_unknown_accounts_are_rejected(
    spark, office, accounts
):
    contacts = [
        (1, None, None),
        (1, 800, ""),
        (1, None, " "),
        (2, None, None),
        (3, 800, "x"),
        (None, 800, "x"),
    ]
    requests = [
        (n, "2024-01-16 09:00:00", account, "5", "F", "ALDER BANK", phone, email)
        for n, (account, phone, email) in enumerate(contacts)
    ]
    ingested_df = ingest_notifications(
        office, make_dataframe(spark, "notification_requests", requests), accounts
    )

    assert values(ingested_df, "not_id", "cust_phno", "cust_email") == [
        (1, 900, "a@example.com"),
        (2, 800, "a@example.com"),
        (3, 900, " "),
        (4, None, None),
    ]
    assert values(
        office.error_log.read(), "error_line_no", "error_no", "error_msg"
    ) == [
        ("4", -20300, "no account numbered 3"),
        ("5", -20300, "account number is missing"),
    ]


def test_outcome_notifications_are_stored_and_unknown_payers_logged(
    spark, office, accounts
):
    payments = [
        make_payment(1),
        make_payment(2, tran_status="P"),
        make_payment(3, tran_status="F", tran_from_account=9),
        make_payment(4, tran_status="F", tran_date="2024-01-14 12:00:00"),
    ]
    record_outcome_notifications(
        office,
        make_dataframe(spark, "payments", payments),
        accounts,
        datetime(2024, 1, 16, 6),
    )
    assert values(
        office.notifications.read(), "not_id", "tran_status", "cust_phno"
    ) == [(1, "P", 900)]
    assert values(office.error_log.read(), "error_line_no", "error_no") == [
        ("3", -20300)
    ]


def test_bulk_load_enforces_unique_ids_and_is_idempotent(spark, office, types):
    office.payments.append(make_dataframe(spark, "payments", [make_payment(50)]))
    staged_rows = [
        make_payment(7),
        make_payment(7),
        make_payment(None),
        make_payment(50, tran_amount="1"),
        make_payment(60),
        make_payment(60, tran_status="F"),
        make_payment(70, tran_type_id=9),
    ]
    load_payments(office, make_dataframe(spark, "staged_payments", staged_rows), types)
    quarantined_df = spark.read.parquet(office.store.path("quarantine/staged_payments"))
    assert values(quarantined_df, "tran_id", "outcome") == [
        (None, "null_id"),
        (50, "already_stored"),
        (60, "conflicting_id"),
        (60, "conflicting_id"),
        (70, "unknown_type"),
    ]

    load_payments(office, make_dataframe(spark, "staged_payments", staged_rows), types)
    assert values(office.payments.read(), "tran_id", "tran_amount") == [
        (7, 100),
        (50, 100),
    ]
    assert office.payments.next_id() == 51


def test_null_account_numbers_do_not_cause_key_conflicts(spark, office, accounts):
    office.accounts.append(accounts)
    staged_rows = [
        (None, 1),
        (None, 2),
        (1, 3),
        (5, 4, ""),
        (5, 4, None),
        (6, 5),
        (6, 6),
    ]
    load_accounts(office, make_dataframe(spark, "staged_accounts", staged_rows))
    assert values(office.accounts.read(), "account_no") == [None, None, None, 1, 2, 5]
