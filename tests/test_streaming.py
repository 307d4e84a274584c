"""Test streaming jobs with late-arriving data, duplicate deliveries and mid-batch failures."""

from __future__ import annotations

import os
import time
from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources.bank_feed import feed_file_name
from tallyhouse.streaming import intake, monitors, settlement
from tallyhouse.streaming.inbox import (
    run_available_now,
    read_feed_stream,
    read_table_stream,
)
from tests.support import (
    make_arrow_table,
    make_dataframe,
    with_read_counter,
    outage,
    make_payment,
    make_payment_request,
    values,
)


class Inbox:
    def __init__(self, spark, base_dir, name):
        self._folder = base_dir / name
        self._name = name
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_table_stream(spark, str(self._folder), name)

    def land(self, *rows):
        pq.write_table(
            make_arrow_table(self._name, rows),
            self._folder / f"{next(self._numbers)}.parquet",
        )


def run_with_rename_failure(writer, failing_move):
    """Inject a rename failure into the next micro-batch, then restart the query."""
    with outage(failing_move), pytest.raises(StreamingQueryException, match="outage"):
        run_available_now(writer)
    run_available_now(writer)


@pytest.mark.parametrize("failing_move", [1, 2])
def test_requests_are_ingested_exactly_once_despite_duplicates_and_failure(
    spark, office, tmp_path, failing_move
):
    inbox = Inbox(spark, tmp_path, "payment_requests")
    writer = intake.build_payment_ingest_writer(
        office, inbox.stream, make_dataframe(spark, "tran_types", [(1, "CARD")])
    )
    valid_request = make_payment_request(7)
    invalid_request = make_payment_request(8, ifsc="TWELVE LONG!")
    inbox.land(valid_request, invalid_request)
    run_with_rename_failure(writer, failing_move)
    inbox.land(
        valid_request,
        invalid_request,
        make_payment_request(1, requested_at="2020-01-01 00:00:00"),
    )
    run_available_now(writer)

    assert values(office.payments.read(), "tran_id", "request_id") == [
        (1110001, 7),
        (1110002, 1),
    ]
    assert values(office.error_log.read(), "error_msg") == [
        "OSError: outage made up for the test",
        "value too large for ifsc",
    ]


@pytest.mark.parametrize("failing_move", [1, 2, 3, 4])
def test_totals_are_correct_after_mid_batch_failure(
    spark, office, tmp_path, failing_move
):
    inbox = Inbox(spark, tmp_path, "payments")
    writer = settlement.build_totals_writer(office, inbox.stream)
    inbox.land(
        make_payment(1),
        make_payment(2, tran_date="2024-01-10 08:00:00"),
        make_payment(3, tran_date="2024-01-12"),
    )
    run_available_now(writer)
    assert values(settlement.get_totals_table(office).read(), "total_tran_amount") == [
        102,
        102,
        102,
    ]

    inbox.land(
        make_payment(4),
        make_payment(5, tran_date="2024-01-10 09:00:00", tran_charges=None),
    )
    run_with_rename_failure(writer, failing_move)
    totals = settlement.get_totals_table(office).read()
    assert values(totals, "business_date", "n_payments", "total_tran_amount") == [
        (date(2024, 1, 10), 2, 102),
        (date(2024, 1, 12), 1, 102),
        (date(2024, 1, 15), 2, 204),
    ]
    assert values(office.error_log.read(), "module_name", "error_no") == [
        ("stream_daily_bank_totals", -20300)
    ]


def test_status_split_failure_between_table_writes_creates_no_duplicates(
    spark, office, tmp_path
):
    inbox = Inbox(spark, tmp_path, "payments")
    inbox.land(
        make_payment(1),
        make_payment(2, tran_status="F"),
        make_payment(3, tran_status="P"),
    )
    run_with_rename_failure(
        settlement.build_status_split_writer(office, inbox.stream), 3
    )
    stored_routes = values(office.status.read(), "tran_id", "route")
    assert stored_routes == [(1, "SUCCESS"), (2, "FAILURE"), (3, "PENDING")]
    assert values(office.error_log.read(), "module_name", "error_no") == [
        ("stream_status_split", -20300)
    ]


def test_files_with_old_modification_time_are_processed_exactly_once(
    spark, office, tmp_path
):
    inbox = Inbox(spark, tmp_path, "payments")
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    writers = settlement.build_status_split_writer(
        office, inbox.stream
    ), intake.build_feed_ingest_writer(office, read_feed_stream(spark, str(feed_dir)))
    for index, days_old in enumerate([0, 30, 0]):
        inbox.land(make_payment(index))
        feed_file = feed_dir / feed_file_name(date(2024, 1, 10 + index))
        feed_file.write_text(f"HEADER\nBANK {index}\n")
        for input_file in (feed_file, tmp_path / "payments" / f"{index}.parquet"):
            os.utime(input_file, (time.time(), time.time() - days_old * 86_400))
        for writer in writers:
            run_available_now(writer)
    assert values(office.status.read(), "tran_id") == [0, 1, 2]
    assert values(office.banks.read(), "bank_name") == ["BANK 0", "BANK 1", "BANK 2"]


def test_out_of_order_feed_file_does_not_overwrite_newer_data(spark, office, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    writer = intake.build_feed_ingest_writer(
        office, read_feed_stream(spark, str(feed_dir))
    )
    for day, lines in [
        (16, "ALDER BANK,NEW ST"),
        (2, "ALDER BANK,OLD ST\nBIRCH BANK,OLD ST"),
    ]:
        (feed_dir / feed_file_name(date(2024, 1, day))).write_text(f"HEADER\n{lines}\n")
        run_available_now(writer)
    assert values(
        office.banks.read(), "bank_id", "bank_name", "bank_address", "last_feed_date"
    ) == [
        (301, "ALDER BANK", "NEW ST", date(2024, 1, 16)),
        (302, "BIRCH BANK", "OLD ST", date(2024, 1, 2)),
    ]


def test_pairs_match_once_across_midnight_regardless_of_arrival_order(
    spark, office, tmp_path
):
    payments = Inbox(spark, tmp_path, "payments")
    notifications = Inbox(spark, tmp_path, "notifications")
    writer = monitors.build_notification_pair_writer(
        office, payments.stream, notifications.stream
    )
    notifications.land((1, "2024-01-16 00:10:00", 1, "100", "S"))
    run_available_now(writer)
    payments.land(make_payment(7, tran_date="2024-01-15 23:30:00"))
    run_with_rename_failure(writer, 3)
    notifications.land(
        (2, "2024-01-16 00:30:00", 1, "100", "S"),
        (3, "2024-01-16 00:30:01", 1, "100", "S"),
    )
    run_available_now(writer)
    pairs = monitors.get_notification_pair_table(office).read()
    assert values(pairs, "tran_id", "not_id", "delay_seconds") == [
        (7, 1, 2400),
        (7, 2, 3600),
    ]


def test_pairing_reads_each_input_row_once(spark, office, tmp_path):
    payments = Inbox(spark, tmp_path, "payments")
    notifications = Inbox(spark, tmp_path, "notifications")
    read_counter = spark.sparkContext.accumulator(0)
    writer = monitors.build_notification_pair_writer(
        office,
        with_read_counter(payments.stream, read_counter),
        with_read_counter(notifications.stream, read_counter),
    )
    for n in (1, 2):
        payments.land(make_payment(n))
        notifications.land((n, "2024-01-15 12:00:05", 1, "100", "S"))
        run_available_now(writer)
    assert values(
        monitors.get_notification_pair_table(office).read(), "tran_id", "not_id"
    ) == [(1, 1), (1, 2), (2, 1), (2, 2)]
    assert read_counter.value == 4


def test_pairing_skips_nulls_and_preserves_duplicates_and_sentinel_dates(
    spark, office, tmp_path
):
    payments = Inbox(spark, tmp_path, "payments")
    notifications = Inbox(spark, tmp_path, "notifications")
    writer = monitors.build_notification_pair_writer(
        office, payments.stream, notifications.stream
    )
    pairs = monitors.get_notification_pair_table(office)
    required_columns = [
        "tran_id",
        "tran_date",
        "tran_from_account",
        "tran_amount",
        "tran_status",
    ]
    payments.land(*[make_payment(9) | {column: None} for column in required_columns])
    notifications.land(
        (9, "2024-01-15 12:00:00", 1, None, "S"),
        (9, "2024-01-15 12:00:00", 1, "100", None),
    )
    run_available_now(writer)
    assert values(pairs.read()) == []

    timestamps = [
        datetime.min,
        datetime(2024, 1, 15, 12),
        datetime(9999, 12, 31, 23, 59, 59),
    ]
    payments.land(
        make_payment(1),
        *[
            make_payment(n, tran_date=timestamp)
            for n, timestamp in enumerate(timestamps)
        ],
    )
    run_available_now(writer)
    notifications.land(
        *[(n, timestamp, 1, "100", "S") for n, timestamp in enumerate(timestamps)]
    )
    run_available_now(writer)
    assert values(pairs.read(), "tran_id", "not_id") == [(0, 0), (1, 1), (1, 1), (2, 2)]


def test_streams_handle_sentinel_dates(spark, office, tmp_path):
    sentinel_dates = [datetime.min, datetime(9999, 12, 31, 23, 59, 59)]
    payments = Inbox(spark, tmp_path, "payments")
    error_log = Inbox(spark, tmp_path, "error_log")
    payments.land(
        *[
            make_payment(n, tran_date=timestamp)
            for n, timestamp in enumerate(sentinel_dates)
        ]
    )
    error_log.land(*[("split", 1, timestamp) for timestamp in sentinel_dates])
    run_available_now(monitors.build_failure_rate_writer(office, payments.stream))
    run_available_now(monitors.build_error_burst_writer(office, error_log.stream))
    assert values(monitors.get_failure_rate_table(office).read(), "n_payments") == [
        1,
        1,
        1,
        1,
    ]
    assert values(monitors.get_error_burst_table(office).read(), "n_errors") == [1, 1]


def test_late_error_merges_two_bursts_without_leaving_stale_rows(
    spark, office, tmp_path
):
    inbox = Inbox(spark, tmp_path, "error_log")
    writer = monitors.build_error_burst_writer(office, inbox.stream)
    table = monitors.get_error_burst_table(office)
    inbox.land(("split", 1, "2024-01-15 23:57:00"), ("split", 1, "2024-01-16 00:07:00"))
    run_available_now(writer)
    assert values(table.read(), "n_errors") == [1, 1]
    inbox.land(("split", 1, "2024-01-16 00:02:00"))
    run_available_now(writer)
    assert values(table.read(), "started_at", "ended_at", "n_errors") == [
        (datetime(2024, 1, 15, 23, 57), datetime(2024, 1, 16, 0, 7), 3)
    ]
