"""Test sketch estimates against exact results, using groups large enough to force approximation."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tallyhouse.operators import sketches
from tallyhouse.plans.payer_summaries import refresh_payer_summaries
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.tables import collect_distinct_dates
from tests.support import data_dir, make_dataframe, make_payment, values


def crowded(spark):
    return spark.range(60_000, numPartitions=5).selectExpr(
        "CAST(exp(pmod(xxhash64(id), 1000) / 90) - 3 AS DECIMAL(20, 2)) AS tran_amount",
        "TIMESTAMP_NTZ '2024-01-01 08:00:00' + make_dt_interval(CAST(id % 4 * 3 AS INT)) AS tran_date",
        "pmod(xxhash64(id, 1), 40000) AS tran_from_account",
        "CAST(pow(pmod(xxhash64(id, 2), 100000) / 100000, 8) * 1e6 AS BIGINT) AS tran_to_account",
        "CASE WHEN id % 9 > 0 THEN 'ALDER BANK' END AS tran_to_bank",
        "'S' AS tran_status",
    )


@pytest.fixture(params=["supplied", "awkward", "crowded"])
def payments(request, spark, awkward_dir):
    if request.param == "crowded":
        return crowded(spark)
    return read_table(
        spark,
        awkward_dir if request.param == "awkward" else data_dir("sf0.01"),
        "payments",
    )


def test_distinct_payer_estimates_are_within_tolerance(payments):
    payers = defaultdict(list)
    for row in payments.dropna(subset=["tran_date", "tran_from_account"]).collect():
        payers[row.tran_date.date(), row.tran_to_bank or None].append(
            row.tran_from_account
        )

    estimates = sketches.estimate_distinct_payers(
        sketches.build_payer_sketches(payments)
    ).collect()
    assert len(estimates) == len(payers)
    for day, bank, n_payments, daily_estimate, weekly_estimate in estimates:
        weekly_payers = {
            payer
            for offset in range(7)
            for payer in payers[day - timedelta(days=offset), bank]
        }
        assert n_payments == len(payers[day, bank])
        assert daily_estimate == pytest.approx(len(set(payers[day, bank])), rel=0.05)
        assert weekly_estimate == pytest.approx(len(weekly_payers), rel=0.05)


def test_incremental_sketch_refresh_matches_full_rebuild(spark, office):
    df = crowded(spark)
    first_date, *later_dates = collect_distinct_dates(df, "tran_date")
    refresh_payer_summaries(office.store, df, [first_date, later_dates[0]])
    incremental_df = refresh_payer_summaries(office.store, df, later_dates).read()
    assert max(map(len, values(incremental_df, "payers"))) < 33_000
    rebuilt_df = sketches.build_payer_sketches(df)
    assert values(sketches.estimate_distinct_payers(incremental_df)) == values(
        sketches.estimate_distinct_payers(rebuilt_df)
    )


def test_repeat_payments_do_not_change_distinct_payer_estimates(spark):
    def collect_estimates(payments_df):
        return values(
            sketches.estimate_distinct_payers(
                sketches.build_payer_sketches(payments_df)
            ).drop("n_payments")
        )

    df = crowded(spark)
    assert collect_estimates(df.coalesce(1)) == collect_estimates(
        df.union(df.sample(0.5, seed=1)).repartition(7)
    )


def test_quantiles_are_input_amounts_within_rank_tolerance(payments):
    groups = defaultdict(list)
    for row in (
        payments.filter("tran_status = 'S'")
        .dropna(subset=["tran_date", "tran_amount"])
        .collect()
    ):
        groups[row.tran_date.date().replace(day=1), row.tran_to_bank or None].append(
            row.tran_amount
        )

    estimates = sketches.estimate_amount_quantiles(payments).collect()
    assert len(estimates) == len(groups)
    for month, bank, n, *quantiles in estimates:
        amounts = sorted(groups[month, bank])
        assert n == len(amounts)
        assert quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.002 * n + 1)
                <= probability * n
                <= max_rank + (0.002 * n + 1)
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    rows = [
        make_payment(n, tran_amount=f"999999999999999999.{n:02}") for n in range(100)
    ]
    (quantiles,) = values(
        sketches.estimate_amount_quantiles(make_dataframe(spark, "payments", rows)),
        "p50",
        "p95",
        "p99",
    )
    assert [str(amount)[-2:] for amount in quantiles] == ["49", "94", "98"]


def test_finds_all_frequent_payees_with_exact_counts(payments):
    counts = Counter(
        values(payments.dropna(subset="tran_to_account"), "tran_to_account")
    )
    n_total = counts.total()
    expected = sorted(
        (payee, n, n_total) for payee, n in counts.items() if 500 * n >= n_total
    )
    assert expected
    assert values(sketches.find_frequent_payees(payments)) == expected
