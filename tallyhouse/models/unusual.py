"""Rank a day's payments by how far they deviate from each payer's historical behavior.

Each deviation is measured as surprisal: the negative log probability of an outcome at least as
rare for that payer. The anomaly score is the sum of the surprisals. A payer who often pays new
payees is therefore not flagged for another, and one with little history is mostly compared with
the population.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import business_day, start_of_day
from tallyhouse.functions.money import log_amount
from tallyhouse.operators.ordered import assign_ids
from tallyhouse.operators.settlement import filter_previous_day
from tallyhouse.sources.scratch import Scratch, materialize

BEHAVIOR_FEATURES = ("payee", "bank", "hour")
HOURS_PER_BUCKET = 6

# Weight of the population prior, as a pseudo-count of payments per payer.
PRIOR_PAYMENTS = 3

# Amounts are heavy-tailed regardless of history length, and unusually small ones carry less risk.
MAX_DEGREES_OF_FREEDOM = 10
SMALL_AMOUNT_WEIGHT = 0.5

# Surprisal for a payer missing from the accounts table, equivalent to a probability of about 1/20.
UNKNOWN_PAYER_SURPRISAL = 3.0

_PAYER_COLUMN = "tran_from_account"
_OUTPUT_COLUMNS = [
    "tran_id",
    "tran_date",
    _PAYER_COLUMN,
    "tran_to_account",
    "tran_to_bank",
    "tran_amount",
]


def rank_anomalies(
    payments: DataFrame, accounts: DataFrame, run_date: date
) -> DataFrame:
    """Return all previous-day payments with ``rank``, ``score``, score components and ``main_signal``."""
    with Scratch(payments.sparkSession) as scratch:
        daily_payments = filter_previous_day(payments, run_date).select(
            *_OUTPUT_COLUMNS
        )
        history = payments.filter(
            F.col("tran_date") < start_of_day(business_day(run_date))
        )
        amount_stats = scratch.keep(_aggregate_amount_stats(history))
        feature_counts = scratch.keep(_count_feature_values(history))
        profiles = scratch.keep(
            _build_payer_profiles(
                daily_payments, amount_stats, feature_counts, accounts
            )
        )

        components = {
            "amount": _amount_surprisal(amount_stats),
            **{feature: _behavior_surprisal(feature) for feature in BEHAVIOR_FEATURES},
            "payer": F.when(F.col("is_listed"), 0.0).otherwise(UNKNOWN_PAYER_SURPRISAL),
        }
        components = {
            name: F.round(F.coalesce(expr, F.lit(0.0)), 6)
            for name, expr in components.items()
        }
        signals = [
            F.struct(expr.alias("part"), F.lit(name).alias("name"))
            for name, expr in components.items()
        ]
        scored = materialize(
            _with_feature_counts(daily_payments, feature_counts)
            .join(profiles, _PAYER_COLUMN, "left")
            .fillna(0, subset=amount_stats.columns[1:])
            .select(
                *_OUTPUT_COLUMNS,
                "n_earlier",
                *[expr.alias(f"{name}_surprise") for name, expr in components.items()],
                F.round(sum(components.values()), 6).alias("score"),
                F.greatest(*signals)["name"].alias("main_signal"),
            )
        )
    with_sort_key = scored.withColumn(
        "descending", -F.col("score").cast("decimal(18,6)")
    )
    return assign_ids(with_sort_key, "rank", ["descending", "tran_id"], 1).select(
        "rank", *scored.columns
    )


def _hash_behavior_features() -> dict[str, Column]:
    """Return a hash expression per behavior feature. Hashing lets null be treated as a regular value."""
    hour_bucket = F.floor(F.hour("tran_date") / HOURS_PER_BUCKET)
    return dict(
        zip(
            BEHAVIOR_FEATURES,
            map(F.xxhash64, ("tran_to_account", "tran_to_bank", hour_bucket)),
        )
    )


def _count_feature_values(history: DataFrame) -> DataFrame:
    unpivoted = history.withColumns(_hash_behavior_features()).unpivot(
        _PAYER_COLUMN, list(BEHAVIOR_FEATURES), "habit", "choice"
    )
    return unpivoted.groupBy(_PAYER_COLUMN, "habit", "choice").agg(
        F.count("*").alias("times")
    )


def _with_feature_counts(
    daily_payments: DataFrame, feature_counts: DataFrame
) -> DataFrame:
    df = daily_payments.withColumns(_hash_behavior_features())
    for feature in BEHAVIOR_FEATURES:
        counts = feature_counts.filter(F.col("habit") == feature).select(
            _PAYER_COLUMN,
            F.col("choice").alias(feature),
            F.col("times").alias(f"{feature}_times"),
        )
        df = df.join(counts, [_PAYER_COLUMN, feature], "left")
    return df


def _aggregate_amount_stats(history: DataFrame) -> DataFrame:
    log_value = log_amount()
    return history.groupBy(_PAYER_COLUMN).agg(
        F.count("*").alias("n_earlier"),
        F.count(log_value).alias("n_sizes"),
        F.sum(log_value).alias("size_sum"),
        F.sum(log_value * log_value).alias("square_sum"),
    )


def _build_payer_profiles(
    daily_payments: DataFrame,
    amount_stats: DataFrame,
    feature_counts: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Build a profile for each of the day's payers, so payments need only one join on the payer."""
    is_singleton = F.col("times") == 1
    singleton_counts = feature_counts.groupBy(_PAYER_COLUMN).agg(
        *[
            F.count_if(is_singleton & (F.col("habit") == feature)).alias(
                f"{feature}_one_offs"
            )
            for feature in BEHAVIOR_FEATURES
        ]
    )
    known_accounts = accounts.select(
        F.col("account_no").alias(_PAYER_COLUMN), F.lit(True).alias("is_listed")
    )
    payers = daily_payments.select(_PAYER_COLUMN).distinct()
    return (
        payers.join(amount_stats, _PAYER_COLUMN, "left")
        .join(singleton_counts, _PAYER_COLUMN, "left")
        .join(known_accounts, _PAYER_COLUMN, "left")
    )


def _behavior_surprisal(feature: str) -> Column:
    """Return a feature's surprisal, using the payer's singleton rate as the probability of an unseen value."""
    tail_count = (
        F.coalesce(f"{feature}_times", F.lit(0)) + F.col(f"{feature}_one_offs") + 1
    )
    return F.greatest(F.log((F.col("n_earlier") + 1) / tail_count), F.lit(0.0))


def _amount_surprisal(amount_stats: DataFrame) -> Column:
    """Return the surprisal of the log amount under a Student's t-distribution fitted per payer."""
    global_moments = [
        F.try_divide(F.sum(name), F.sum("n_sizes"))
        for name in ("size_sum", "square_sum")
    ]
    prior_mean, prior_mean_square = (
        F.lit(value).cast("double")
        for value in amount_stats.agg(*global_moments).first()
    )

    weight = F.col("n_sizes") + PRIOR_PAYMENTS
    mean = (F.col("size_sum") + PRIOR_PAYMENTS * prior_mean) / weight
    variance = (
        F.col("square_sum") + PRIOR_PAYMENTS * prior_mean_square
    ) / weight - mean * mean
    # Floor the variance so a change of a few percent doesn't flag a payer who always pays the same amount.
    squared_z_score = F.pow(log_amount() - mean, 2) / F.greatest(variance, F.lit(0.01))
    degrees_of_freedom = F.least(weight, F.lit(MAX_DEGREES_OF_FREEDOM))
    surprisal = (
        (degrees_of_freedom + 1) / 2 * F.log1p(squared_z_score / degrees_of_freedom)
    )
    return surprisal * F.when(log_amount() < mean, SMALL_AMOUNT_WEIGHT).otherwise(1.0)
