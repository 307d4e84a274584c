"""Compare order-dependent queries with reference SQL on skewed data that exercises every partition boundary."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pytest

from tallyhouse.queries import audits, reports
from tests.support import assert_results_equal, make_payment, run_sql, write_tables


@pytest.fixture(scope="module")
def flooded(tmp_path_factory):
    """Write skewed data: one payer and payee, near-identical amounts, few timestamps and long runs of one status."""
    rng = Random(6)
    timestamps = [
        datetime(2024, 1, 1) + timedelta(minutes=30 * rng.randrange(500))
        for _ in range(40)
    ]
    status_by_ts = {ts: rng.choice("SFFFP") for ts in timestamps}
    payments = [
        make_payment(
            n,
            tran_date=ts,
            tran_status=status_by_ts[ts] if n % 400 else "S",
            tran_amount=100 + n % 9 // 8,
        )
        for n, ts in enumerate(rng.choices(timestamps, k=4000))
    ]
    notifications = [
        (
            n,
            ts + timedelta(minutes=ts.day % 4 * 30),
            1,
            "100",
            "F",
            None,
            900 if n % 200 == 0 else None,
        )
        for n, ts in enumerate(rng.choices(timestamps, k=2000))
    ]
    return write_tables(
        tmp_path_factory.mktemp("flooded"),
        payments=payments,
        notifications=notifications,
    )


@pytest.mark.parametrize(
    ("module", "name"),
    [
        (reports, "account_statement"),
        (audits, "duplicate_payments"),
        (audits, "duplicate_notices"),
        (audits, "failed_payment_retries"),
        (audits, "unnotified_failures"),
        (audits, "contact_history"),
    ],
)
def test_query_matches_sql_on_skewed_data(spark, flooded, module, name):
    expected = run_sql(flooded, getattr(module, f"{name.upper()}_SQL"))
    assert expected.num_rows
    assert_results_equal(getattr(module, name)(spark, flooded), expected)


def test_daily_ranks_match_sql_with_many_banks_and_ties(spark, tmp_path):
    amounts = [None, "-5", "0", "7", "7", "7", "9"]
    payments = [
        make_payment(n, tran_to_bank=f"BANK {n}", tran_amount=amounts[n % 7])
        for n in range(2000)
    ]
    input_dir = write_tables(tmp_path, payments=payments)
    assert_results_equal(
        reports.bank_totals_trend(spark, input_dir),
        run_sql(input_dir, reports.BANK_TOTALS_TREND_SQL),
    )
