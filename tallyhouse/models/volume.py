"""Forecast each bank's daily number of successful payments.

The forecast is the expected total volume for the weekday multiplied by the bank's share. High-volume
banks use their own share for that weekday, while low-volume banks are shrunk towards their weekly
share. All estimates use exponential decay to give recent days more weight.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_of, start_of_day
from tallyhouse.operators.settlement import business_date, filter_successful
from tallyhouse.sources.scratch import materialize

HALF_LIFE_DAYS = 28

# Expected weekday payment count at which bank-level and global seasonality get equal weight.
CREDIBLE_PAYMENTS = 1000.0

# History starts once the cumulative share of payments exceeds this. Earlier payments are assumed misdated.
OUTLIER_SHARE = 0.001

# Longer gaps without payments are treated as missing data rather than zero-volume days.
MAX_GAP_DAYS = 14


def forecast_volumes(
    payments: DataFrame, start_date: date, n_days: int = 7
) -> DataFrame:
    """Return ``n_forecast``, based on history before ``start_date``, alongside the ledger's ``n_actual``."""
    forecast_dates = [start_date + timedelta(days=n) for n in range(n_days)]
    daily_counts = materialize(
        filter_successful(payments)
        .filter(F.col("tran_date") < start_of_day(start_date + timedelta(days=n_days)))
        .filter(F.col("tran_to_bank").isNotNull())
        .groupBy(F.col("tran_to_bank").alias("bank_name"), business_date())
        .agg(F.count("*").alias("n_actual"))
    )
    age = F.datediff(day_of(start_date), "business_date")
    weekday = F.weekday("business_date")
    weighted_count = F.col("n_actual") * F.pow(0.5, age / HALF_LIFE_DAYS)
    weekday_totals = F.array(
        *[F.sum(F.when(weekday == k, weighted_count).otherwise(0.0)) for k in range(7)]
    )
    history = daily_counts.filter(age > 0)

    # Safe to collect: one row per calendar day.
    counts_by_age = dict(history.groupBy(age).sum("n_actual").collect())
    global_totals = _sum_by_weekday(counts_by_age, start_date)
    weekday_means = _mean_volume_by_weekday(counts_by_age, start_date)

    weekly_share = F.coalesce(
        F.try_divide("volume", F.lit(sum(global_totals))), F.lit(0.0)
    )
    expected = weekly_share * F.get(F.lit(global_totals), weekday)
    seasonal_factor = (F.get("by_weekday", weekday) + CREDIBLE_PAYMENTS) / (
        expected + CREDIBLE_PAYMENTS
    )
    return (
        history.groupBy("bank_name")
        .agg(F.sum(weighted_count).alias("volume"), weekday_totals.alias("by_weekday"))
        .withColumn("business_date", F.explode(F.array(*map(day_of, forecast_dates))))
        .join(daily_counts.filter(age <= 0), ["bank_name", "business_date"], "left")
        .select(
            "bank_name",
            "business_date",
            F.coalesce("n_actual", F.lit(0)).alias("n_actual"),
            (
                F.get(F.lit(weekday_means), weekday) * weekly_share * seasonal_factor
            ).alias("n_forecast"),
        )
    )


def _sum_by_weekday(counts_by_age: dict[int, int], start_date: date) -> list[float]:
    sums = [0.0] * 7
    for age, count in sorted(counts_by_age.items()):
        sums[(start_date.weekday() - age) % 7] += count * 0.5 ** (age / HALF_LIFE_DAYS)
    return sums


def _mean_volume_by_weekday(
    counts_by_age: dict[int, int], start_date: date
) -> list[float]:
    """Return the weighted mean volume per weekday over the days the ledger covers, including zero-volume days."""
    ages_desc = sorted(counts_by_age, reverse=True)
    outlier_cutoff = OUTLIER_SHARE * sum(counts_by_age.values())
    active_ages = [
        age
        for age, cumulative in zip(
            ages_desc, accumulate(map(counts_by_age.get, ages_desc))
        )
        if cumulative > outlier_cutoff
    ]
    covered_counts = {age: counts_by_age[age] for age in active_ages}
    for older, newer in pairwise([*active_ages, 0]):
        if older - newer - 1 <= MAX_GAP_DAYS:
            covered_counts |= dict.fromkeys(range(newer + 1, older), 0)

    volumes = _sum_by_weekday(covered_counts, start_date)
    weights = _sum_by_weekday(dict.fromkeys(covered_counts, 1), start_date)
    overall_mean = sum(volumes) / sum(weights) if any(weights) else 0.0
    return [
        volume / weight if weight else overall_mean
        for volume, weight in zip(volumes, weights)
    ]
