"""Test physical plans for the pushdown, pruning and shuffle behaviour that jobs need at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest
from tallyhouse.operators.intake import fill_contacts
from tallyhouse.queries.catalogue import discover_queries
from tests.support import (
    UNSCALABLE_PLAN_PATTERN,
    data_dir,
    make_dataframe,
    make_payment,
    settings,
)

QUERIES = discover_queries()


def get_executed_plan(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark):
    return lambda name: get_executed_plan(QUERIES[name](spark, data_dir("sf0.001")))


def test_daily_totals_push_down_filters_and_prune_columns(plan):
    plan_text = plan("daily_bank_totals")
    for pushed_filter in (
        "GreaterThanOrEqual(tran_date",
        "LessThanOrEqual(tran_date",
        "EqualTo(tran_status,S)",
    ):
        assert pushed_filter in plan_text
    assert re.search(r"ReadSchema: struct<(.*)>", plan_text)[1].count(":") == 5
    assert "partial_sum" in plan_text


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("detail_lines", 0),
        ("schema_conform", 0),
        ("report_omissions", 0),
        ("daily_bank_totals", 1),
        ("account_statement", 1),
        ("duplicate_payments", 1),
        ("failed_payment_retries", 1),
        ("tran_id_gaps", 1),
        ("contact_history", 2),
    ],
)
def test_no_unnecessary_shuffles(plan, name, n_shuffles):
    plan_text = plan(name)
    assert len(re.findall(r"\bExchange ", plan_text)) == n_shuffles
    assert not UNSCALABLE_PLAN_PATTERN.search(plan_text)


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*Partial", plan("top_payers_per_bank"))
    assert "TakeOrderedAndProject" in plan("random_pick")


def test_feed_line_is_split_once(plan):
    assert plan("bank_feed_read").count("split(") == 1


def test_only_first_block_of_feed_file_is_shuffled(plan):
    (exchange_subplan,) = re.findall(
        r"\bExchange (.*?)FileScan", plan("bank_feed_read"), re.DOTALL
    )
    assert re.search(r"file_block_start\S* = 0", exchange_subplan)


def test_plan_check_detects_unpartitioned_window(spark):
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_executed_plan(spark.range(9).selectExpr("rank() OVER (ORDER BY -id)"))
    )


def test_ledger_read_lists_only_requested_date_partition(spark, office):
    office.payments.append(
        make_dataframe(
            spark,
            "payments",
            [make_payment(1), make_payment(2, tran_date="2024-01-02")],
        )
    )
    (input_file,) = office.payments.read([date(2024, 1, 15)]).inputFiles()
    assert "business_date=2024-01-15" in input_file
