"""Tests for the graph jobs on long chains and random graphs."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tallyhouse.graph.flow_rank import compute_flow_scores
from tallyhouse.graph.rings import find_rings
from tallyhouse.graph.shared_contacts import find_contact_groups
from tallyhouse.graph.trace import trace_funds
from tallyhouse.queries import network
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.scratch import Scratch
from tests.support import (
    assert_results_equal,
    data_dir,
    make_dataframe,
    make_payment,
    run_sql,
    values,
    write_tables,
)


def make_payments_from_edges(edges):
    return [
        make_payment(n, tran_from_account=src, tran_to_account=dst)
        for n, (src, dst) in enumerate(edges)
    ]


@pytest.fixture
def steps(monkeypatch):
    """Return a list that records one entry per table written to scratch storage."""
    writes, original_keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df: writes.append(1) or original_keep(scratch, df),
    )
    return writes


def test_long_contact_chain_converges_to_one_group_in_few_steps(spark, steps):
    account_numbers = Random(1).sample(range(10, 5000), 1000)
    # Synthetic contacts: adjacent accounts alternately share a phone number and an email address.
    chain = [
        (account, n // 2, f"{(n + 1) // 2}@example.com")
        for n, account in enumerate(account_numbers)
    ]
    groups_df = find_contact_groups(
        make_dataframe(
            spark, "accounts", [*chain, (1, None, " "), (2, None, " "), (None, 0)]
        )
    )
    group_sizes = values(groups_df.select("group_id", "group_size").distinct())
    assert group_sizes == [(1, 1), (2, 1), (min(account_numbers), 1000)]
    assert len(steps) < 30


def test_long_cycle_converges_to_one_ring_in_few_steps(spark, steps):
    rings_df = find_rings(
        make_dataframe(
            spark,
            "payments",
            make_payments_from_edges(pairwise([*range(1000), 0, 5000])),
        )
    )
    assert values(rings_df) == [(account, 0, 1000, 1) for account in range(1000)]
    assert len(steps) < 50


def test_long_payment_chain_is_traced_in_few_steps(spark, steps):
    accounts = Random(3).sample(range(5000), 1201)
    # Each pair of payments shares a timestamp. The 1001st predates its predecessor, so the trace stops before it.
    timestamps = [
        datetime(2024, 1, 1) + timedelta(minutes=n // 2 * (n != 1000))
        for n in range(1200)
    ]
    rows = [
        row | {"tran_date": ts}
        for row, ts in zip(make_payments_from_edges(pairwise(accounts)), timestamps)
    ]
    reached_df = trace_funds(
        make_dataframe(spark, "payments", rows), source=accounts[0]
    )
    assert values(reached_df, "account_no", "reached_at") == sorted(
        zip(accounts[1:1001], timestamps)
    )
    assert len(steps) < 50


def test_rings_and_traces_match_transitive_closure_on_random_graph(spark, tmp_path):
    rng = Random(2)
    edges = [
        (src, max(0, src + rng.randint(-3, 5))) for src in rng.choices(range(60), k=160)
    ]
    rows = [
        row
        | {
            "tran_date": datetime(
                2024, 1, 1 + row["tran_from_account"] // 8 + rng.randrange(3)
            )
        }
        for row in make_payments_from_edges(edges)
    ]
    input_dir = write_tables(tmp_path, payments=rows)
    expected = run_sql(input_dir, network.PAYMENT_RINGS_SQL)
    assert len(set(expected["ring_id"].to_pylist())) > 3
    assert_results_equal(network.payment_rings(spark, input_dir), expected)
    assert_results_equal(
        network.funds_trace(spark, input_dir),
        run_sql(input_dir, network.FUNDS_TRACE_SQL),
    )


def test_longer_path_with_earlier_arrival_extends_trace(spark):
    dated_edges = [
        (1, 4, 9),
        (1, 2, 2),
        (2, 3, 2),
        (3, 4, 3),
        (4, 5, 4),
        (2, 6, 1),
        (5, 1, 5),
    ]
    rows = [
        make_payment(
            n,
            tran_from_account=src,
            tran_to_account=dst,
            tran_date=datetime(2024, 1, day),
        )
        for n, (src, dst, day) in enumerate(dated_edges)
    ]
    reached = values(
        trace_funds(make_dataframe(spark, "payments", rows), source=1),
        "account_no",
        "reached_at",
    )
    assert [(account, ts.day) for account, ts in reached] == [
        (2, 2),
        (3, 2),
        (4, 3),
        (5, 4),
    ]


def solve_exact_scores(payments_df):
    """Compute exact flow scores by solving the PageRank linear system."""
    edges_df = payments_df.filter(
        "tran_status = 'S' AND tran_from_account <> tran_to_account"
    )
    edges = values(edges_df, "tran_from_account", "tran_to_account")
    index = {
        account: n
        for n, account in enumerate(
            sorted({account for edge in edges for account in edge})
        )
    }
    adjacency = np.zeros((len(index), len(index)))
    for payer, payee in edges:
        adjacency[index[payee], index[payer]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(zip(index, np.linalg.solve(coefficients, np.full(len(index), 0.15))))


def test_flow_scores_match_exact_solution_on_sample_ledger(spark):
    payments_df = read_table(spark, data_dir("sf0.001"), "payments")
    assert dict(values(compute_flow_scores(payments_df))) == pytest.approx(
        solve_exact_scores(payments_df), rel=1e-3
    )


def test_flow_scores_match_exact_solution_with_rank_sink(spark):
    edges = [(n, 0) for n in range(3, 30)] + [
        (0, 1),
        (1, 2),
        (2, 0),
        (3, 99),
        (3, 99),
        (4, 4),
        (5, None),
    ]
    payments_df = make_dataframe(spark, "payments", make_payments_from_edges(edges))
    assert dict(values(compute_flow_scores(payments_df))) == pytest.approx(
        solve_exact_scores(payments_df), rel=1e-3
    )


def test_flow_scores_avoid_broadcast_joins(spark, monkeypatch):
    plans, original_keep = [], Scratch.keep

    def keep_and_capture_plan(scratch, df):
        materialised_df = original_keep(scratch, df)
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialised_df

    monkeypatch.setattr(Scratch, "keep", keep_and_capture_plan)
    payments_df = make_dataframe(
        spark, "payments", make_payments_from_edges([(1, 2), (1, 3), (2, 3), (3, 4)])
    )
    assert dict(values(compute_flow_scores(payments_df))) == pytest.approx(
        solve_exact_scores(payments_df), rel=1e-3
    )
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
