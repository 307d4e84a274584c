"""Reading feed files and merging them into the master. All feed lines are made up for the tests."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.plans.bank_refresh import (
    DuplicateBankNameError,
    apply_feed_backlog,
    get_feed_quarantine_table,
    refresh_banks,
)
from tallyhouse.sources import text_files
from tallyhouse.sources.bank_feed import feed_file_name, read_feed, restore_feed
from tests.support import make_dataframe, to_local_path, settings, values

DAY = date(2024, 1, 16)
EXISTING_BANKS = [
    (301, "ALDER BANK", "OLD ST", 1, 2, "a@example.com", "b@example.com", "A"),
    (302, "BIRCH BANK", "OLD ST", 1, 2, "a@example.com", "b@example.com", "A"),
]


@pytest.fixture
def feed(spark, office, tmp_path):
    office.banks.write(make_dataframe(spark, "banks", EXISTING_BANKS))
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


def deliver(feed_dir, feed_date, *lines):
    (feed_dir / feed_file_name(feed_date)).write_text(
        "\n".join(["HEADER", *lines]), encoding="utf-8"
    )


def master(office):
    return values(office.banks.read().drop("last_feed_date", "action"))


def test_refresh_idempotently_upserts_valid_lines_and_quarantines_invalid_lines(
    office, feed
):
    deliver(
        feed,
        DAY,
        "ALDER BANK,NEW ROAD,111",
        "CEDAR BANK,MAIN ST,+1,-02,c@example.com,d@example.com,A,extra",
        "BIRCH BANK,MAIN ST,n/a",
        'ELM BANK,"1, MAIN ST",5',
        "N" * 31,
        ",MAIN ST,5",
    )
    for _ in range(2):
        assert refresh_banks(office, str(feed), DAY)
        assert master(office) == [
            (301, "ALDER BANK", "NEW ROAD", 111, None, None, None, None),
            EXISTING_BANKS[1],
            (
                303,
                "CEDAR BANK",
                "MAIN ST",
                1,
                -2,
                "c@example.com",
                "d@example.com",
                "A",
            ),
        ]
        assert values(
            get_feed_quarantine_table(office).read(), "bad_field", "reason"
        ) == [
            ("bank_name", "missing"),
            ("bank_name", "too_long"),
            ("phone_no_1", "not_integer"),
            ("phone_no_1", "not_integer"),
        ]


def test_missing_feed_file_is_noop_and_logs_no_error(office, feed):
    deliver(feed, date(2024, 1, 15), "ALDER BANK,YESTERDAY'S ROAD")
    assert not refresh_banks(office, str(feed), DAY)
    assert not refresh_banks(office, str(feed / "nowhere"), DAY)
    assert master(office) == EXISTING_BANKS
    assert office.error_log.read().isEmpty()


def test_duplicate_bank_name_rejects_entire_file(office, feed):
    deliver(
        feed, DAY, "ALDER BANK,NEW ROAD", "CEDAR BANK,ONE ST", "CEDAR BANK,OTHER ST"
    )
    with pytest.raises(DuplicateBankNameError):
        refresh_banks(office, str(feed), DAY)
    assert master(office) == EXISTING_BANKS
    assert values(office.error_log.read(), "module_name", "error_no") == [
        ("bank_master_refresh", -20455)
    ]


def test_backfill_assigns_ids_by_file_date_and_is_idempotent(spark, office, feed):
    deliver(feed, date(2023, 12, 30), "ZELKOVA BANK,FIRST ST")
    deliver(feed, date(2024, 1, 2), "ZELKOVA BANK,SECOND ST", "CEDAR BANK")
    deliver(feed, date(2024, 1, 3), "ZELKOVA BANK,SKIPPED ST", "ELM BANK", "ELM BANK")
    for _ in range(2):
        apply_feed_backlog(office, read_feed(spark, str(feed)))
        inserted_banks = [row[:3] for row in master(office)[2:]]
        assert inserted_banks == [
            (303, "ZELKOVA BANK", "SECOND ST"),
            (304, "CEDAR BANK", None),
        ]
        assert values(office.error_log.read(), "error_line_no") == [
            "NEW_BANK_DTLS_03_01_2024.CSV"
        ]


def test_multi_partition_round_trip_drops_only_header(spark, office, monkeypatch):
    lines = ["HEADER", *(["", "HEADER", f"BANK É {i}"][i % 3] for i in range(300))]
    archive_df = make_dataframe(
        spark,
        "bank_feed_lines",
        [("big.csv", line_no, line) for line_no, line in enumerate(lines, 1)],
    )
    monkeypatch.setattr(text_files, "SMALLEST_PART", 25)
    feed_dir = restore_feed(archive_df.repartition(3), office.store)

    assert (to_local_path(feed_dir) / "big.csv").read_text(
        encoding="utf-8"
    ) == "\n".join(lines) + "\n"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        assert values(read_feed(spark, feed_dir), "line") == sorted(lines[1:])


def test_read_feed_supports_custom_line_endings(spark, feed):
    (feed / feed_file_name(DAY)).write_bytes(b"HEADER\r\nALDER BANK\r\n")
    assert values(read_feed(spark, str(feed), DAY, line_end="\r\n"), "line") == [
        "ALDER BANK"
    ]
