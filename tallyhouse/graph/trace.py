"""Trace funds along time-ordered payment paths, e.g. for a recall or an investigation."""

from __future__ import annotations

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import union_all
from tallyhouse.graph.propagation import propagate_min_values, build_transfer_edges
from tallyhouse.operators.as_of import join_next_events
from tallyhouse.sources.scratch import Scratch, materialize

# Most traces converge within this many iterations and never need shortcut edges.
STEPS_BEFORE_SHORTCUTS = 12


def trace_funds(payments: DataFrame, source: int | None = None) -> DataFrame:
    """Return each account reachable by funds from ``source``, with the earliest possible arrival time.

    Funds propagate only through payments made at or after their arrival. ``source`` defaults to the
    most frequent payer. Each iteration expands only the accounts whose arrival time just improved.
    """
    edges = build_transfer_edges(payments).dropna().withColumn("arrival", F.col("at"))
    with Scratch(payments.sparkSession) as scratch:
        payers = scratch.keep(edges.groupBy("src").count())
        if source is None:
            source = payers.agg(
                F.min_by("src", F.struct(-F.col("count"), "src"))
            ).first()[0]
        source_account = F.lit(source).cast("long")
        candidate_edges = edges.filter(F.col("dst") != source_account)
        # Most payees are sinks, so exclude them from the loop and reach them in one final step.
        payer_edges = scratch.keep(
            candidate_edges.join(payers.select(F.col("src").alias("dst")), "dst")
        )
        initial_arrivals = _select_arrivals(
            payer_edges.filter(F.col("src") == source_account)
        )
        payers_reached = propagate_min_values(
            initial_arrivals, _TemporalPaths(payer_edges, scratch).offers, scratch
        )
        arrivals = _select_arrivals(
            candidate_edges.filter(F.col("src") == source_account)
        ).union(_propagate_arrivals(payers_reached, candidate_edges))
        reached = arrivals.groupBy(F.col("node").alias("account_no")).agg(
            F.min("value").alias("reached_at")
        )
        return materialize(
            reached.select(
                "account_no", source_account.alias("source_account"), "reached_at"
            )
        )


class _TemporalPaths:
    """Time-ordered paths from ``src`` to ``dst``, with departure time ``at`` and arrival time ``arrival``.

    Initially each path is a single payment. Long traces add shortcut edges by path doubling: each payment
    is linked to its payee's next payment, and every later iteration joins each shortcut to its successor.
    A long chain therefore converges in roughly O(log n) iterations. Every shortcut represents a real
    chain of payments, so the result is unchanged.
    """

    def __init__(self, payments: DataFrame, scratch: Scratch):
        self._ways = [payments.select("src", "at", "dst", "arrival")]
        self._scratch = scratch
        self._longest: DataFrame | None = None
        self._n_steps = 0

    def offers(self, reached: DataFrame, frontier: DataFrame) -> DataFrame:
        """Return candidate arrival times for accounts one payment or shortcut away from the frontier."""
        self._n_steps += 1
        if self._n_steps == STEPS_BEFORE_SHORTCUTS:
            self._add(self._with_successors(reached))
        elif self._longest is not None:
            self._add(self._doubled(self._longest))
        return _propagate_arrivals(frontier, union_all(self._ways))

    def _add(self, shortcuts: DataFrame) -> None:
        materialized, n_extendable = self._scratch.keep_measured(
            shortcuts, F.count("next")
        )
        self._ways.append(materialized.drop("id", "next"))
        self._longest = materialized if n_extendable else None

    def _with_successors(self, reached: DataFrame) -> DataFrame:
        """Return payments to unreached accounts, each with the ``id`` of its payee's ``next`` payment."""
        unreached_edges = (
            self._ways[0]
            .join(reached, F.col("dst") == F.col("node"), "left_anti")
            .distinct()
        )
        unreached_edges = self._scratch.keep(unreached_edges).withColumn(
            "id", F.col("dst")
        )
        arrivals, departures = (
            unreached_edges.withColumn("account", F.col(side))
            for side in ("dst", "src")
        )
        joined = join_next_events(
            arrivals,
            departures,
            ["account"],
            {"next": F.lit(True)},
            inf,
            same_instant=True,
        )
        successor = F.struct(F.col("dst").alias("src"), "next.at", "next.id")
        return joined.withColumns(
            {
                "id": F.struct("src", "at", "id"),
                "next": F.when(F.col("next").isNotNull(), successor),
            }
        ).drop("account")

    @staticmethod
    def _doubled(shortcuts: DataFrame) -> DataFrame:
        first_half = shortcuts.select("id", "src", "at", F.col("next").alias("middle"))
        second_half = shortcuts.select(
            F.col("id").alias("middle"), "dst", "arrival", "next"
        )
        return first_half.join(second_half, "middle").drop("middle")


def _select_arrivals(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("node"), F.col("arrival").alias("value"))


def _propagate_arrivals(reached: DataFrame, edges: DataFrame) -> DataFrame:
    return _select_arrivals(
        edges.join(
            reached, (F.col("src") == F.col("node")) & (F.col("at") >= F.col("value"))
        )
    )
