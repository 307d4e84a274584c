"""Test that compaction, settlement and report repair preserve unaffected files and recover from failures."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from random import Random
from shutil import copytree

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.plans.close import backfill, split_days
from tallyhouse.plans.compaction import compact
from tallyhouse.plans.office import BackOffice
from tallyhouse.plans.pending import settle_pending
from tallyhouse.plans.report_repair import diff_report_records, repair_reports
from tests.support import (
    make_dataframe,
    to_local_path,
    outage,
    make_payment,
    settings,
    snapshot_inodes,
    values,
)

DAY = date(2024, 1, 15)


def count_files_per_partition(table, smaller_than=float("inf")):
    files = [
        file
        for file in to_local_path(table.path).rglob("part-*")
        if file.stat().st_size < smaller_than
    ]
    return Counter(
        file.relative_to(to_local_path(table.path)).parts[1:-1] for file in files
    )


@pytest.fixture(scope="module")
def fragmented(spark, tmp_path_factory):
    """Build a ledger with one single-file partition, plus three appends with two bank groups and a null date each."""
    office = BackOffice(spark, str(tmp_path_factory.mktemp("fragmented")))
    office.bank_groups.write(
        make_dataframe(spark, "bank_groups", [("ALDER BANK", "BANK GROUP: 1")])
    )
    office.payments.append(
        make_dataframe(spark, "payments", [make_payment(1, tran_date="2024-01-02")])
    )
    for n in (7, 10, 13):
        rows = [
            make_payment(n),
            make_payment(n + 1, tran_to_bank=None),
            make_payment(n + 2, tran_date=None),
        ]
        office.payments.append(make_dataframe(spark, "payments", rows))
    return office


@pytest.mark.parametrize("failing_move", [1, 3, 5, 7, 10, 12])
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    fragmented, office, failing_move
):
    copytree(to_local_path(fragmented.store.root), to_local_path(office.store.root))
    unaffected_inodes = snapshot_inodes(f"{office.payments.path}/last_id=1")
    with outage(failing_move), pytest.raises(OSError, match="outage"):
        compact(office.payments)
    assert office.payments.next_id() == 16
    compact(office.payments)
    assert values(office.payments.read_laid_out()) == values(
        fragmented.payments.read_laid_out()
    )
    assert list(count_files_per_partition(office.payments).values()) == [1] * 4
    assert office.store.fs.names(office.payments.path) == ["last_id=1", "last_id=15"]
    assert snapshot_inodes(f"{office.payments.path}/last_id=1") == unaffected_inodes


def test_compaction_uses_target_file_size_and_keeps_log_appendable(spark, office):
    rng, log = Random(0), office.error_log
    for batch in ("opening", None, None, None, None, None):
        entries = [
            ("job", 1, "2024-01-15", rng.randbytes(100).hex()) for _ in range(40)
        ]
        log.append(make_dataframe(spark, "error_log", entries * 2), batch)
    rows_before = values(log.read())
    compact(log, target_bytes=25_000)
    assert values(log.read()) == rows_before
    assert count_files_per_partition(
        log
    ).total() == 2 and not count_files_per_partition(log, smaller_than=12_500)

    compacted_inodes = snapshot_inodes(log.path)
    compact(log, target_bytes=25_000)
    log.open_with(make_dataframe(spark, "error_log", entries))
    assert snapshot_inodes(log.path) == compacted_inodes
    log.append(make_dataframe(spark, "error_log", entries))
    assert log.read([DAY]).count() == len(rows_before) + 40


@pytest.mark.parametrize("failing_move", [2, 4, 6, 8])
def test_settlement_recovers_from_failure_and_is_idempotent(
    spark, office, failing_move
):
    days = ["2024-01-15"] * 4 + ["2024-01-16", None, "2024-01-02"]
    pending = [
        make_payment(n, tran_status="P", tran_date=day) for n, day in enumerate(days)
    ]
    office.payments.append(
        make_dataframe(spark, "payments", [*pending, make_payment(7, tran_status="F")])
    )
    split_days(office, office.payments.read(), [DAY])
    unaffected_inodes = snapshot_inodes(
        f"{office.payments.path}/last_id=7/business_date=2024-01-02"
    )
    status_updates = zip([0, 0, 1, 2, 2, 3, 4, 5, 7, None], "SSFSFsSFSS")
    updates_df = make_dataframe(
        spark,
        "staged_payments",
        [make_payment(n, tran_status=s, tran_amount="1") for n, s in status_updates],
    )

    with outage(failing_move), pytest.raises(OSError, match="outage"):
        settle_pending(office, updates_df)
    settle_pending(office, updates_df)
    assert values(office.payments.read(), "tran_id", "tran_status") == list(
        enumerate("SFPPSFPF")
    )
    assert set(values(office.payments.read(), "tran_amount")) == {100}
    expected_routes = [
        (0, "SUCCESS"),
        (1, "FAILURE"),
        (2, "PENDING"),
        (3, "PENDING"),
        (7, "FAILURE"),
    ]
    assert values(office.status.read(), "tran_id", "route") == expected_routes

    settled_inodes = snapshot_inodes(office.store.root)
    assert values(settle_pending(office, updates_df)) == [
        (2, "conflicting"),
        (3, "unanswered"),
        (6, "unanswered"),
    ]
    assert (
        snapshot_inodes(office.store.root) == settled_inodes
        and unaffected_inodes.items() <= settled_inodes.items()
    )


@pytest.mark.parametrize(
    ("broadcast_limit", "join"), [(-1, "SortMergeJoin"), ("4k", "BroadcastHashJoin")]
)
def test_settlement_joins_full_ledger_rows_to_status_updates_once(
    spark, office, monkeypatch, broadcast_limit, join
):
    office.payments.append(
        make_dataframe(
            spark, "payments", [make_payment(n, tran_status="P") for n in range(5000)]
        )
    )
    split_days(office, office.payments.read(), [DAY])
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path):
        if "tran_amount" in writer._df.columns:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        settle_pending(
            office, make_dataframe(spark, "staged_payments", [make_payment(7)])
        )
    assert re.findall(r"\w+Join", "".join(plans)) == [join]
    assert values(office.status.by_route["SUCCESS"].read(), "tran_id") == [7]


def test_settlement_splits_day_by_status_across_appends_with_null_and_duplicate_ids(
    spark, office
):
    office.payments.append(
        make_dataframe(
            spark, "payments", [make_payment(n, tran_status="P") for n in (None, 1, 2)]
        )
    )
    split_days(office, office.payments.read(), [DAY])
    late_rows = [
        make_payment(1, tran_status="F"),
        make_payment(3),
        make_payment(4, tran_status=None),
    ]
    office.payments.append(make_dataframe(spark, "payments", late_rows))
    unaffected_inodes = snapshot_inodes(f"{office.payments.path}/last_id=4")

    outcomes = settle_pending(
        office,
        make_dataframe(
            spark,
            "staged_payments",
            [make_payment(None), make_payment(1), make_payment(1)],
        ),
    )
    assert values(outcomes) == [(None, "unanswered"), (1, "settled"), (2, "unanswered")]
    expected_routes = [
        (None, "PENDING"),
        (1, "SUCCESS"),
        (1, "SUCCESS"),
        (2, "PENDING"),
        (3, "SUCCESS"),
    ]
    assert values(office.status.read(), "tran_id", "route") == expected_routes
    expected_statuses = [(None, "P"), (1, "F"), (1, "S"), (2, "P"), (3, "S"), (4, None)]
    assert values(office.payments.read(), "tran_id", "tran_status") == expected_statuses
    assert snapshot_inodes(f"{office.payments.path}/last_id=4") == unaffected_inodes


def test_missing_and_corrupt_reports_are_detected_and_regenerated(spark, office):
    banks = ["ASH", "ASH", "ELM", "FIR", "FIR"]
    backfill(
        office,
        make_dataframe(
            spark,
            "payments",
            [make_payment(n, tran_to_bank=bank) for n, bank in enumerate(banks)],
        ),
    )
    reports_dir = to_local_path(office.reports.path)
    ash, elm, fir, oak = (
        reports_dir / f"{bank}_SUCCESS_TRAN_DTLS_16_01_2024.CSV"
        for bank in ("ASH", "ELM", "FIR", "OAK")
    )
    original_contents = {path: path.read_text() for path in (elm, fir)}
    header, *records = ash.read_text().splitlines(keepends=True)
    ash.write_text("".join([header, *reversed(records)]))
    elm.rename(oak)
    fir.write_text(original_contents[fir][:-9])
    (reports_dir / "notes.txt").write_text("somebody else's\n")
    unaffected_inodes = {
        path: inode
        for path, inode in snapshot_inodes(office.reports.path).items()
        if path not in map(str, (fir, oak))
    }

    assert values(diff_report_records(office)) == [
        (elm.name, "2,100,15-JAN-24,1,2,ELM,ALDER000001,S,1,2,", 1, 0),
        (fir.name, "4,100,15-JAN-24,1,2,FIR,ALDER00000", 0, 1),
        (fir.name, "4,100,15-JAN-24,1,2,FIR,ALDER000001,S,1,2,", 1, 0),
        (oak.name, "2,100,15-JAN-24,1,2,ELM,ALDER000001,S,1,2,", 0, 1),
    ]
    assert values(repair_reports(office)) == [
        (ash.name, "kept", 2),
        ("DAILY_BANK_AMOUNT_RPT_16_01_2024.CSV", "kept", 3),
        (elm.name, "created", 1),
        (fir.name, "replaced", 2),
        (oak.name, "withdrawn", 0),
    ]
    repaired_inodes = snapshot_inodes(office.reports.path)
    assert {
        path: path.read_text() for path in original_contents
    } == original_contents and unaffected_inodes.items() <= repaired_inodes.items()
    assert set(values(repair_reports(office), "action")) == {"kept"}
    assert snapshot_inodes(office.reports.path) == repaired_inodes and not oak.exists()


def test_failed_repair_is_logged(spark, office):
    split_days(office, make_dataframe(spark, "payments", [make_payment(1)]), [DAY])
    with outage(1), pytest.raises(OSError, match="outage"):
        repair_reports(office)
    assert values(office.error_log.read(), "module_name", "error_no") == [
        ("report_repair", -20300)
    ]
