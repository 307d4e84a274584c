"""Reports and audits on tables small enough to work out by hand. All rows are made up for the tests.

A query and its SQL can share a misreading; these figures come from neither.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from hashlib import md5

import pytest
from tallyhouse.queries.catalogue import discover_queries
from tallyhouse.sources.inputs import read_table
from tests.support import make_payment, values, write_tables

ALDER, BIRCH = "ALDER BANK", "BIRCH BANK"
JAN = partial(date, 2024, 1)
DEC = partial(date, 2023, 12)

# Payment defaults: amount 100, charges 2, from account 1 to ALDER BANK, at noon on 2024-01-15.
TABLES = {
    "payments": [
        make_payment(1, tran_date="2023-12-31 10:00:00", tran_amount="50"),
        make_payment(
            2,
            tran_date="2024-01-05 10:00:00",
            tran_status="P",
            tran_amount="7",
            ifsc_code="short",
        ),
        make_payment(
            3,
            tran_date="2024-01-14 10:00:00",
            tran_from_account=3,
            tran_amount="400",
            tran_charges="4",
        ),
        make_payment(6, tran_date="2024-01-15 11:00:00", tran_status="F"),
        make_payment(7),
        make_payment(8, tran_date="2024-01-15 12:00:30", tran_charges=None),
        make_payment(
            9,
            tran_date="2024-01-15 13:00:00",
            tran_to_bank=BIRCH,
            tran_amount="10",
            tran_type_id=5,
        ),
        make_payment(
            11,
            tran_status="F",
            tran_from_account=3,
            tran_to_bank="",
            tran_amount="1",
            ifsc_code=None,
        ),
        make_payment(12, tran_status="s", tran_amount="3"),
    ],
    "staged_payments": [
        make_payment(7),
        make_payment(7, tran_status="F"),
        make_payment(20),
        make_payment(None),
    ],
    "tran_types": [(1, "CARD")],
    "bank_groups": [(ALDER, "BANK_GROUP_1")],
    "accounts": [(1, 900, "new@example.com"), (3, 903, None)],
    "staged_accounts": [(3,), (4,), (None,), (None,)],
    "notifications": [
        (1, "2024-01-15 11:00:10", 1, "100", "F", ALDER, 900, "old@example.com"),
        (2, "2024-01-15 11:00:50", 1, "100", "F", ALDER, 900, "old@example.com"),
        (3, "2024-01-15 12:00:10", 1, "100", "S", ALDER, 900, "new@example.com"),
    ],
    "notification_requests": [(1, "2024-01-16 09:00:00", 77)],
    "banks": [
        (301, ALDER, "OLD ST", *[None] * 4, "A"),
        (302, " alder bank"),
        (303, BIRCH, *[None] * 5, "I"),
    ],
    "bank_feed_lines": [
        (f"NEW_BANK_DTLS_{day}_01_2024.CSV", *numbered)
        for day, lines in {
            12: [f"{ALDER},OLD ST,,,,,A"],
            13: [f"{ALDER},OLD ST,,,,,A"],
            14: [BIRCH, BIRCH],
            16: [f"{ALDER},NEW ST", f"{BIRCH},,no phone"],
        }.items()
        for numbered in enumerate(["HEADER", *lines], 1)
    ],
    "error_log": [
        ("split", 1, "2024-01-15 06:00:00", "first", None, "C"),
        ("split", 1, "2024-01-15 07:00:00", "second", None, "A"),
        ("split", 1, "2024-01-15 08:00:00", None, None, "A"),
    ],
}

ARGUMENTS = {
    "bank_day_detail": {"bank": ALDER},
    "feed_arrival_audit": {"first": JAN(14), "last": JAN(16)},
    "random_pick": {"seed": 5, "n": 3},
}
_SAMPLED_IDS = sorted(
    [1, 2, 3, 6, 7, 8, 9, 11, 12],
    key=lambda tran_id: md5(f"5:{tran_id}".encode()).hexdigest(),
)

# For each query: the columns to compare ("*" for all), followed by the expected rows in order.
EXPECTED = {
    "active_banks": [
        "route tran_to_bank",
        ("FAILURE", None),
        ("FAILURE", ALDER),
        ("SUCCESS", ALDER),
        ("SUCCESS", BIRCH),
    ],
    "bank_day_detail": ["tran_id", 7, 8],
    "pending_ageing": ["*", (ALDER, 0, 0, 1, 0, 7, 2)],
    "monthly_bank_rollup": [
        "grain month_start n_payments total_tran_amount",
        ("all", None, 5, 570),
        *[
            (grain, *row)
            for grain in ("bank", "group")
            for row in [(DEC(1), 1, 52), (JAN(1), 1, 12), (JAN(1), 3, 506)]
        ],
        ("month", DEC(1), 1, 52),
        ("month", JAN(1), 4, 518),
    ],
    "bank_totals_trend": [
        "*",
        (DEC(31), ALDER, 52, None, 52, 52, 1),
        (JAN(14), ALDER, 404, None, 404, 404, 1),
        (JAN(15), ALDER, 102, 404, 506, 506, 1),
        (JAN(15), BIRCH, 12, None, 12, 12, 2),
    ],
    "charges_by_type": [
        "*",
        (DEC(1), 1, "CARD", 1, 0, 2, 0.04),
        (JAN(1), 1, "CARD", 3, 1, 6, 0.012),
        (JAN(1), 5, None, 1, 0, 2, 0.2),
    ],
    "account_statement": [
        "tran_id line_no debit running_debit",
        (1, 1, 52, 52),
        (3, 1, 404, 404),
        (7, 1, 102, 102),
        (8, 2, None, 102),
        (9, 3, 12, 114),
    ],
    "top_payers_per_bank": [
        "*",
        (ALDER, 1, 3, 1, 404),
        (ALDER, 2, 1, 2, 154),
        (BIRCH, 1, 1, 1, 12),
    ],
    "error_log_summary": [
        "error_day n_errors n_open last_msg",
        (JAN(15), 3, 2, "second"),
    ],
    "bank_feed_changes": [
        "*",
        (301, ALDER, "bank_address", "OLD ST", "NEW ST"),
        (301, ALDER, "status", "A", None),
    ],
    "bank_master_history": [
        "valid_from valid_to bank_address",
        (JAN(12), JAN(16), "OLD ST"),
        (JAN(16), None, "NEW ST"),
    ],
    "bank_master_duplicates": ["*", (ALDER, 2, 2, 301)],
    "feed_arrival_audit": [
        "*",
        (JAN(14), "failed", 2, 2, 1),
        (JAN(15), "missing", 0, 0, 0),
        (JAN(16), "usable", 2, 1, 0),
    ],
    "foreign_key_violations": [
        "*",
        ("notification_requests", "account_no", 77, 1),
        ("payments", "tran_type_id", 5, 1),
    ],
    "unique_key_violations": ["*", ("account_no", 3, 1, 1), ("tran_id", 7, 1, 2)],
    "staged_ledger_diff": ["*", (7, "", 1, "S"), (7, "tran_status", 1, "S")],
    "split_control_totals": [
        "*",
        (DEC(31), "SUCCESS", 1, 50, 2, 1),
        (JAN(5), "PENDING", 1, 7, 2, 1),
        (JAN(14), "SUCCESS", 1, 400, 4, 1),
        (JAN(15), "FAILURE", 2, 101, 4, 2 / 6),
        (JAN(15), "SUCCESS", 3, 210, 4, 3 / 6),
        (JAN(15), "UNROUTED", 1, 3, 2, 1 / 6),
    ],
    "report_omissions": [
        "tran_id not_routed not_in_totals not_in_details",
        (8, False, True, False),
        (11, False, False, True),
        (12, True, False, False),
    ],
    "bank_group_balance": [
        "*",
        ("BANK_GROUP_1", 1, 7, ALDER, 7, 7 / 9),
        ("BANK_GROUP_DEFAULT", 2, 2, None, 1, 2 / 9),
    ],
    "tran_id_gaps": ["gap_start gap_end n_missing", (4, 5, 2), (10, 10, 1)],
    "random_pick": ["pick_no tran_id", *enumerate(_SAMPLED_IDS[:3], 1)],
    "unlisted_bank_audit": [
        "bank_name finding n_payments amount",
        (None, "no_bank", 1, 1),
        (BIRCH, "inactive", 1, 10),
    ],
    "ifsc_audit": [
        "tran_id finding usual_bank",
        (2, "malformed", None),
        (9, "other_bank", ALDER),
        (11, "missing", None),
    ],
    "duplicate_payments": ["tran_id previous_tran_id gap_seconds", (8, 7, 30)],
    "duplicate_notices": ["not_id previous_not_id gap_seconds", (2, 1, 40)],
    "failed_payment_retries": [
        "tran_id retry_tran_id wait_seconds",
        (6, 7, 3600),
        (11, None, None),
    ],
    "unnotified_failures": ["tran_id finding phone_no", (11, "no_notice", 903)],
    "contact_history": [
        "run_no cust_email n_notices matches_account",
        (1, "old@example.com", 2, False),
        (2, "new@example.com", 1, True),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)

    def run_query(name):
        result_df = discover_queries()[name](
            spark, input_dir, **ARGUMENTS.get(name, {})
        )
        columns = EXPECTED[name][0]
        return values(
            result_df, *(result_df.columns if columns == "*" else columns.split())
        )

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXPECTED[name][1:]
