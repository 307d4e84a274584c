"""PageRank on the payment graph, scoring accounts by direct and indirect incoming traffic.

Every account starts with one unit of rank mass and propagates all its mass, damped, to its payees.
Redistributing mass from dangling nodes (accounts with no payees) would scale all scores equally, so
it is skipped and the scores are instead normalized to sum to the number of accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import union_all
from tallyhouse.graph.propagation import build_transfer_edges
from tallyhouse.sources.scratch import Scratch

DAMPING = 0.85


def compute_flow_scores(payments: DataFrame, tolerance: float = 9e-4) -> DataFrame:
    """Compute each account's PageRank ``score``, with a relative error of at most about ``tolerance``.

    Once no account's residual exceeds ``tolerance``, the mass any account has yet to receive is at
    most that fraction of its total from the initial mass. The bound therefore holds for each score,
    not just on average.
    """
    spark = payments.sparkSession
    with Scratch(spark) as scratch:
        edges = scratch.keep(
            build_transfer_edges(payments)
            .groupBy("src", "dst")
            .agg(F.count("*").alias("n"))
        )
        payers = scratch.keep(edges.groupBy("src").agg(F.sum("n").alias("n_paid")))
        edge_weight = (DAMPING * F.col("n") / F.col("n_paid")).alias("share")
        transitions = scratch.keep(
            edges.join(_disable_broadcast(payers), "src").select(
                "src", "dst", edge_weight
            )
        )
        # Most payees are sinks, so exclude them from the loop and compute their scores afterwards.
        payer_transitions = scratch.keep(
            transitions.join(
                _disable_broadcast(payers.select(F.col("src").alias("dst"))), "dst"
            )
        )

        residuals = [
            payers.select(F.col("src").alias("node"), F.lit(1.0).alias("units"))
        ]
        max_residual = 1.0
        while max_residual > tolerance:
            residual, max_residual = scratch.keep_measured(
                _add(_propagate_flow(residuals[-1], payer_transitions)), F.max("units")
            )
            residuals.append(residual)

        inflows = _propagate_flow(scratch.keep(_add(*residuals)), transitions)
        total_inflows = _add(inflows, residuals[0].withColumn("units", F.lit(0.0)))
        weights = total_inflows.select(
            F.col("node").alias("account_no"), (1 + F.col("units")).alias("weight")
        )
        weights, mean_weight = Scratch(spark).keep_measured(weights, F.avg("weight"))
    return weights.select(
        "account_no", F.try_divide("weight", F.lit(float(mean_weight))).alias("score")
    )


def _disable_broadcast(accounts: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table with one row per account, so neither side is broadcast.

    Account numbers compress so well that a million of them look small on disk. Broadcasts go
    through the driver, and the loop would create a new one in each of its dozens of iterations.
    """
    return accounts.hint("shuffle_hash")


def _propagate_flow(node_mass: DataFrame, transitions: DataFrame) -> DataFrame:
    joined = transitions.join(
        _disable_broadcast(node_mass), F.col("src") == F.col("node")
    )
    return joined.select(
        F.col("dst").alias("node"), (F.col("units") * F.col("share")).alias("units")
    )


def _add(*dfs: DataFrame) -> DataFrame:
    return union_all(dfs).groupBy("node").agg(F.sum("units").alias("units"))
