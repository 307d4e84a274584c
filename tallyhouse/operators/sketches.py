"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.ordered import BucketedWindow
from tallyhouse.operators.settlement import (
    bank_name,
    business_date,
    filter_dated,
    filter_successful,
)
from tallyhouse.schemas import AMOUNT_TYPE
from tallyhouse.sources.scratch import Scratch, materialize

# A sketch retains the 4096 smallest hashes: exact up to that many payers, within 1.6% beyond.
LG_SKETCH_ENTRIES = 12

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Amounts below this magnitude round-trip through a double without losing cent precision.
_MAX_EXACT_DOUBLE_AMOUNT = 1e13


def build_payer_sketches(payments: DataFrame) -> DataFrame:
    """Return the payment count and a ``payers`` sketch of at most 33 kB per day and bank.

    Unlike a HyperLogLog estimate, a theta sketch depends only on the set of payers, not on
    row order or partitioning.
    """
    return (
        filter_dated(payments)
        .filter(F.col("tran_from_account").isNotNull())
        .groupBy(business_date(), bank_name())
        .agg(
            F.count("*").alias("n_payments"),
            F.theta_sketch_agg("tran_from_account", LG_SKETCH_ENTRIES).alias("payers"),
        )
    )


def estimate_distinct_payers(sketches: DataFrame) -> DataFrame:
    """Estimate each bank's daily and trailing 7-day distinct payer counts from the sketches alone."""
    week_window = (
        Window.partitionBy("bank_name")
        .orderBy(F.unix_date("business_date"))
        .rangeBetween(-6, 0)
    )
    weekly_sketch = F.theta_union_agg("payers", LG_SKETCH_ENTRIES).over(week_window)
    return sketches.select(
        "business_date",
        "bank_name",
        "n_payments",
        F.theta_sketch_estimate("payers").alias("day_payers"),
        F.theta_sketch_estimate(weekly_sketch).alias("week_payers"),
    )


def estimate_amount_quantiles(
    payments: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate quantiles of successful payment amounts per month and bank, without interpolation.

    The sketch uses doubles. In the rare case that a quantile is too large to retain cent
    precision, its group falls back to exact ranking.
    """
    group_key = F.struct(
        month_start("tran_date").alias("month_start"), bank_name()
    ).alias("group")
    amounts = (
        filter_successful(filter_dated(payments))
        .select(group_key, "tran_amount")
        .dropna(subset="tran_amount")
    )
    approx_quantiles = F.percentile_approx(
        F.col("tran_amount").cast("double"), list(quantiles.values()), QUANTILE_ACCURACY
    )
    estimates = materialize(
        amounts.groupBy("group").agg(
            F.count("*").alias("n_payments"), approx_quantiles.alias("estimates")
        )
    )
    has_cent_precision = F.forall(
        "estimates", lambda estimate: F.abs(estimate) < _MAX_EXACT_DOUBLE_AMOUNT
    )
    quantile_columns = [
        F.get("estimates", i).cast(AMOUNT_TYPE).alias(name)
        for i, name in enumerate(quantiles)
    ]
    result = estimates.filter(has_cent_precision).select(
        "group", "n_payments", *quantile_columns
    )
    fallback_groups = estimates.filter(~has_cent_precision).drop("estimates")
    if not fallback_groups.isEmpty():
        result = result.unionByName(
            _compute_exact_quantiles(amounts.join(fallback_groups, "group"), quantiles)
        )
    return result.select("group.*", "n_payments", *quantiles)


def _compute_exact_quantiles(
    amounts: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    amount_counts = materialize(
        amounts.groupBy("group", "n_payments", "tran_amount").count()
    )
    window = BucketedWindow.over(amount_counts, ["group"], ["tran_amount"])
    ranked = window.with_running_sum(position=F.col("count")).rows()
    cumulative_share = F.col("position") / F.col("n_payments")
    return ranked.groupBy("group", "n_payments").agg(
        *[
            F.min(F.when(cumulative_share >= q, F.col("tran_amount"))).alias(name)
            for name, q in quantiles.items()
        ]
    )


def find_frequent_payees(payments: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return payees whose share of all payments with a non-null payee is at least ``min_support``.

    The first pass uses a fixed number of counters to find candidates with no false negatives, and
    the second counts only those candidates. The long tail of rare payees is never shuffled.
    """
    payees = payments.select(F.col("tran_to_account").alias("account_no")).dropna()
    # Per-task counters are merged in one place, so coalesce to avoid one set per input block.
    n_tasks = 4 * payments.sparkSession.sparkContext.defaultParallelism
    candidates = (
        payees.coalesce(n_tasks).freqItems(["account_no"], min_support / 2).first()[0]
    )
    is_candidate = F.expr(
        f"account_no IN ({', '.join(map(str, candidates)) or 'NULL'})"
    )
    # Group all other payees under a null key so that the same pass also yields the total.
    counts = payees.groupBy(
        F.when(is_candidate, F.col("account_no")).alias("account_no")
    ).count()
    counts, n_total = Scratch(payments.sparkSession).keep_measured(
        counts, F.sum("count")
    )
    return (
        counts.filter(
            F.col("account_no").isNotNull() & (F.col("count") / n_total >= min_support)
        )
        .withColumnRenamed("count", "est_payments")
        .withColumn("n_total", F.lit(n_total).cast("long"))
    )
