"""Shared helpers for the graph algorithms. Every iteration materializes its result."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import union_all
from tallyhouse.operators.settlement import filter_successful
from tallyhouse.sources.scratch import Scratch, materialize


def build_transfer_edges(payments: DataFrame) -> DataFrame:
    """Build edges (``src``, ``dst``, ``at``) from successful payments, excluding self-loops."""
    return (
        filter_successful(payments)
        .filter(F.col("tran_from_account") != F.col("tran_to_account"))
        .select(
            F.col("tran_from_account").alias("src"),
            F.col("tran_to_account").alias("dst"),
            F.col("tran_date").alias("at"),
        )
    )


def propagate_min_values(
    seeds: DataFrame,
    build_messages: Callable[[DataFrame, DataFrame], DataFrame],
    scratch: Scratch,
) -> DataFrame:
    """Update each key's ``value`` to the minimum it has received, iterating until convergence.

    ``seeds`` holds the initial messages; its columns other than ``value`` form the key.
    ``build_messages`` receives the full state and the rows improved by the last iteration, both with
    the previous value in ``before``, and returns new messages with the schema of ``seeds``.
    """
    keys = [name for name in seeds.columns if name != "value"]
    is_improved = F.col("before").isNull() | (F.col("value") < F.col("before"))
    candidates = seeds.withColumn(
        "before", F.lit(None).cast(seeds.schema["value"].dataType)
    )
    while True:
        min_values = candidates.groupBy(*keys).agg(
            F.min("value").alias("value"), F.min("before").alias("before")
        )
        state, n_improved = scratch.keep_measured(min_values, F.count_if(is_improved))
        if not n_improved:
            return state.drop("before")
        previous_state = state.withColumn("before", F.col("value"))
        candidates = previous_state.unionByName(
            build_messages(state, state.filter(is_improved)), allowMissingColumns=True
        )


def find_min_ancestors(
    edges: DataFrame, scratch: Scratch, by: Sequence[str] = (), symmetric: bool = False
) -> DataFrame:
    """Return the minimum ancestor, as ``value``, of each ``node`` with an incoming edge.

    A node counts as its own ancestor. The ``by`` columns identify independent graphs. In addition to
    its neighbours' labels, a node receives the label of its current minimum ancestor (pointer jumping),
    so long chains converge in roughly O(log n) iterations. Set ``symmetric`` if every edge has a
    reverse edge: a node then also sends an improved label to its previous minimum ancestor.
    """

    def build_messages(state: DataFrame, improved: DataFrame) -> DataFrame:
        shortcuts = state.select(
            *by, F.col("value").alias("src"), F.col("node").alias("dst")
        )
        messages = [
            _send_messages(improved, edges, by),
            _send_messages(state, shortcuts, by),
        ]
        if symmetric:
            messages.append(
                improved.select(*by, F.col("before").alias("node"), "value").dropna()
            )
        return union_all(messages)

    seeds = edges.select(
        *by, F.col("dst").alias("node"), F.least("src", "dst").alias("value")
    )
    return propagate_min_values(seeds, build_messages, scratch)


def with_group_id_and_size(
    members: DataFrame, group_col: str, id_col: str, size_col: str
) -> DataFrame:
    """Replace ``group_col`` with the group's ID (its smallest ``account_no``) and size."""
    members = materialize(members)
    group_stats = members.groupBy(group_col).agg(
        F.min("account_no").alias(id_col), F.count("*").alias(size_col)
    )
    return members.join(materialize(group_stats), group_col).drop(group_col)


def _send_messages(values: DataFrame, edges: DataFrame, by: Sequence[str]) -> DataFrame:
    senders = values.select(*by, F.col("node").alias("src"), "value")
    return edges.join(senders, [*by, "src"]).select(
        *by, F.col("dst").alias("node"), "value"
    )
