"""Tests for model accuracy on holdout days and for data leakage from the holdout set."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.models.error_wordings import group_faults
from tallyhouse.models.segments import segment_payers
from tallyhouse.models.unusual import rank_anomalies
from tallyhouse.models.volume import forecast_volumes
from tallyhouse.sources.inputs import read_table
from tests.support import data_dir, make_dataframe, make_payment, values

HISTORY_FILTER = "tran_date < DATE '2024-01-08'"


@pytest.fixture(scope="module")
def supplied():
    return data_dir("sf0.01")


def write_ledger_with_modified_future(spark, input_dir, output_dir, column, value_expr):
    """Write a copy of the ledger with one column modified outside the training period."""
    payments_df = read_table(spark, input_dir, "payments")
    modified_col = F.expr(f"if({HISTORY_FILTER}, {column}, {value_expr})").cast(
        payments_df.schema[column].dataType
    )
    payments_df.withColumn(column, modified_col).repartition(3).write.parquet(
        f"{output_dir}/payments.parquet"
    )
    return str(output_dir)


def to_indexed_pandas(df, *index_cols):
    return df.toPandas().set_index(list(index_cols)).sort_index()


@pytest.mark.parametrize("wrong_date", ["1970-01-01", "2023-11-22"])
def test_forecast_is_robust_to_one_misdated_payment(spark, supplied, wrong_date):
    payments_df = read_table(spark, supplied, "payments")
    with_outlier_df = payments_df.union(
        make_dataframe(spark, "payments", [make_payment(1, tran_date=wrong_date)])
    )
    totals = [
        sum(values(forecast_volumes(df, date(2024, 1, 8)), "n_forecast"))
        for df in (payments_df, with_outlier_df)
    ]
    assert totals[1] == pytest.approx(totals[0], rel=0.001)


def test_forecast_reproduces_exact_weekly_seasonality(spark):
    weekday_counts = [9, 5, 5, 5, 7, 1, 0]
    days = [
        datetime(2024, 1, 1) + timedelta(days=n)
        for n in range(21)
        for _ in range(weekday_counts[n % 7])
    ]
    payments_df = make_dataframe(
        spark,
        "payments",
        [make_payment(n, tran_date=day) for n, day in enumerate(days)],
    )
    forecast = values(
        forecast_volumes(payments_df, date(2024, 1, 22)), "business_date", "n_forecast"
    )
    assert [n for _, n in forecast] == pytest.approx(weekday_counts)


def test_identical_payers_share_one_segment(spark):
    payments_df = make_dataframe(
        spark, "payments", [make_payment(n, tran_from_account=n) for n in range(3)]
    )
    assert len(set(values(segment_payers(payments_df), "segment"))) == 1


def test_anomalies_outrank_normal_payments_and_report_main_signal(spark):
    rng = Random(4)
    history_rows = [
        make_payment(
            100 * payer + n,
            tran_from_account=payer,
            tran_amount=rng.randint(80, 120) * (1000 if payer == 6 else 1),
            tran_to_account=1000 + n if payer == 7 else 2,
            tran_date=datetime(2023, 12, 1, 12) + timedelta(days=n),
        )
        for payer in range(1, 21)
        for n in range(40)
    ]
    scoring_rows = [
        make_payment(1, tran_from_account=1, tran_amount="100000"),
        make_payment(2, tran_from_account=2, tran_to_account=77),
        make_payment(3, tran_from_account=3, tran_to_bank="BIRCH BANK"),
        make_payment(4, tran_from_account=4, tran_date="2024-01-15 03:00:00"),
        make_payment(5, tran_from_account=99),
        make_payment(6, tran_from_account=6, tran_amount="100000"),
        make_payment(7, tran_from_account=7, tran_to_account=77),
        make_payment(8, tran_from_account=8),
        make_payment(9, tran_from_account=9, tran_amount=None),
    ]
    accounts_df = make_dataframe(
        spark, "accounts", [(payer,) for payer in range(1, 21)]
    )
    payments_df = make_dataframe(spark, "payments", history_rows + scoring_rows)
    ranked_pdf = to_indexed_pandas(
        rank_anomalies(payments_df, accounts_df, date(2024, 1, 16)), "rank"
    )

    assert list(ranked_pdf.index) == list(range(1, 10))
    assert ranked_pdf.score.is_monotonic_decreasing
    top_pdf = ranked_pdf.head(5)
    signals = dict(zip(top_pdf.tran_id, top_pdf.main_signal))
    assert signals == {1: "amount", 2: "payee", 3: "bank", 4: "hour", 5: "payer"}
    assert ranked_pdf.score.tail(4).max() < 0.5 < 2.5 < top_pdf.score.min()


def test_error_messages_are_grouped_by_template(spark):
    rng = Random(5)

    def make_name():
        return "".join(rng.choices("abcdefgh", k=6))

    def make_number():
        return rng.randrange(99)

    # The messages and the noise applied to them are synthetic.
    templates = {
        "disk <*> is full after <*> blocks": lambda: f"disk {make_name()} is full after {make_number()} blocks",
        "cannot copy <*> to <*> right now": lambda: f"cannot copy {make_name()} to {make_name()} right now",
        "cannot move <*> to <*> right now": lambda: f"cannot move {make_name()} to {make_name()} right now",
        "value <*> isn't a number": lambda: f"value '{make_name()} {make_name()}' isn't a number",
        "timed out": lambda: "timed out",
    }
    suffixes = ["", "", "", "\nretry 3 failed", "; passed on by the caller" * 30]
    messages = [
        (make_message() + rng.choice(suffixes))[:512]
        for make_message in templates.values()
        for _ in range(40)
    ]
    rare_message = "something that happened just once"
    entries = [
        ("job", 1, "2024-01-15", text)
        for text in [*messages, rare_message, None, " ; "]
    ]
    groups_df = group_faults(make_dataframe(spark, "error_log", entries))
    assert dict(values(groups_df, "wording", "n_errors")) == {
        **dict.fromkeys(templates, 40),
        rare_message: 1,
        None: 2,
    }
