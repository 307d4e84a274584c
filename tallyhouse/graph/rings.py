"""Detect rings: strongly connected components (SCCs) in the graph of successful payments.

Accounts in an SCC share the same minimum ancestor and minimum descendant. If those two are the
same node, the account belongs to that node's SCC. Each pass extracts these components and removes
edges whose endpoints differ in either label. This splits the remainder into progressively smaller
subgraphs, which the next pass processes in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import union_all
from tallyhouse.graph.propagation import (
    find_min_ancestors,
    build_transfer_edges,
    with_group_id_and_size,
)
from tallyhouse.sources.scratch import Scratch

# Keep trimming while each iteration removes at least this fraction of the edges.
TRIM_THRESHOLD = 0.5

_MIN_LONG = -(2**63)


def find_rings(payments: DataFrame) -> DataFrame:
    """Return each account in a ring with its ``ring_id``, ``ring_size`` and in-ring payment count."""
    with Scratch(payments.sparkSession) as scratch:
        # Sequentially numbered accounts in a chain would be resolved one per pass. Hashing
        # randomizes their order, and xxhash64 is collision-free for a single long.
        edges, n_edges = scratch.keep_measured(
            build_transfer_edges(payments)
            .groupBy(F.col("src").alias("account_no"), "dst")
            .agg(F.count("*").alias("n_payments"))
            .withColumns({"src": F.xxhash64("account_no"), "dst": F.xxhash64("dst")}),
            F.count("*"),
        )
        rings = _find_strong_components(edges.select("src", "dst"), n_edges, scratch)
        members = (
            _filter_internal_edges(edges, rings, "ring")
            .groupBy("account_no", "ring")
            .agg(F.sum("n_payments").alias("n_ring_payments"))
        )
        members_with_stats = with_group_id_and_size(
            members, "ring", "ring_id", "ring_size"
        )
    return members_with_stats.select(
        "account_no", "ring_id", "ring_size", "n_ring_payments"
    )


def _find_strong_components(
    edges: DataFrame, n_edges: int, scratch: Scratch
) -> DataFrame:
    """Assign a ``ring`` label to every ``node`` on a cycle. Other nodes may also be labelled."""
    components = [edges.toDF("node", "ring").limit(0)]
    while True:
        edges, n_edges, pivot = _trim_sources_and_sinks(edges, n_edges, scratch)
        if not n_edges:
            return union_all(components)
        labels = scratch.keep(
            _find_min_ancestors_and_descendants(edges, pivot, scratch)
        )
        components.append(
            labels.filter(F.col("up") == F.col("down")).select(
                "node", F.col("up").alias("ring")
            )
        )
        unassigned = labels.filter(F.col("up") != F.col("down"))
        edges = _filter_internal_edges(edges, unassigned, "up", "down").select(
            "src", "dst"
        )


def _find_min_ancestors_and_descendants(
    edges: DataFrame, pivot: int, scratch: Scratch
) -> DataFrame:
    """Find each node's minimum ancestor (``up``) and descendant (``down``), ordering the pivot first.

    The pivot is most likely in the largest component, which is then extracted in this pass instead
    of being reprocessed in several.
    """

    def xor_node_id(node: Column) -> Column:
        return node.bitwiseXOR(F.lit(pivot ^ _MIN_LONG))

    src = xor_node_id(F.col("src"))
    dst = xor_node_id(F.col("dst"))
    bidirectional = F.stack(
        F.lit(2), F.lit("up"), src, dst, F.lit("down"), dst, src
    ).alias("side", "src", "dst")
    min_ancestors = find_min_ancestors(
        edges.select(bidirectional), scratch, by=["side"]
    )
    return min_ancestors.groupBy(xor_node_id(F.col("node")).alias("node")).agg(
        *[
            xor_node_id(F.min(F.when(F.col("side") == s, F.col("value")))).alias(s)
            for s in ("up", "down")
        ]
    )


def _trim_sources_and_sinks(
    edges: DataFrame, n_edges: int, scratch: Scratch
) -> tuple[DataFrame, int, int]:
    """Drop the edges of source and sink nodes, which cannot be on a cycle.

    Returns the remaining edges, their count and the pivot: the node maximizing in-degree * out-degree.
    """
    endpoints = F.stack(F.lit(2), "src", F.lit(1.0), "dst", F.lit(0.0)).alias(
        "node", "pays"
    )
    degree_product = (F.sum("pays") * F.sum(1 - F.col("pays"))).alias("paths")
    while True:
        interior_nodes = (
            edges.select(endpoints)
            .groupBy("node")
            .agg(degree_product)
            .filter(F.col("paths") > 0)
        )
        interior_nodes, pivot = scratch.keep_measured(
            interior_nodes, F.max_by("node", "paths")
        )
        edges, n_remaining = scratch.keep_measured(
            _filter_internal_edges(edges, interior_nodes.select("node")), F.count("*")
        )
        if not 0 < n_remaining <= (1 - TRIM_THRESHOLD) * n_edges:
            return edges, n_remaining, pivot
        n_edges = n_remaining


def _filter_internal_edges(
    edges: DataFrame, nodes: DataFrame, *label_cols: str
) -> DataFrame:
    """Keep edges whose endpoints are both in ``nodes`` and have the same labels."""
    edges_from_nodes = edges.join(nodes.withColumnRenamed("node", "src"), "src")
    return edges_from_nodes.join(
        nodes.withColumnRenamed("node", "dst"), ["dst", *label_cols]
    )
