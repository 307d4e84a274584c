"""Estimate the fee schedule from the ledger as the median charge per transaction type and amount band.

A table of medians makes no assumptions about rates, floors or caps, is robust to waived fees, can be
fitted in a single scan and is interpretable by the people who set the fees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import log_amount
from tallyhouse.sources.scratch import materialize

# Aggregation levels from finest to coarsest: whether to group by transaction type, and the number
# of bands per natural-log unit of the amount.
LEVELS = ((True, 8), (True, 2), (True, 0), (False, 2), (False, 0))
MIN_PAYMENTS = 5

# Charges are quantized into log-scale buckets about 0.5% wide.
_STEPS_PER_LOG_UNIT = 200


def fit_fee_schedule(history: DataFrame) -> DataFrame:
    """Compute ``median_charge`` and ``n_payments`` for each ``cell`` with enough non-null charges."""
    charge = F.greatest(F.col("tran_charges").cast("double"), F.lit(0.0))
    charge_bucket = F.round(F.log1p(charge) * _STEPS_PER_LOG_UNIT).alias("step")
    counts = (
        history.filter(F.col("tran_charges").isNotNull())
        .groupBy("tran_type_id", _finest_band().alias("band"), charge_bucket)
        .agg(F.count("*").alias("n"))
    )
    median = F.round(
        F.expm1(F.percentile("step", 0.5, F.col("n")) / _STEPS_PER_LOG_UNIT), 2
    )
    return materialize(
        counts.withColumn("cell", F.explode(F.array(*_cells(F.col("band")))))
        .groupBy("cell")
        .agg(median.alias("median_charge"), F.sum("n").alias("n_payments"))
        .filter((F.col("n_payments") >= MIN_PAYMENTS) | _is_coarsest_level())
    )


def estimate_charges(payments: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add ``est_charges`` from the finest-grained schedule cell that matches each payment."""
    # The coarsest level is a single cell, which needs no join.
    fallback_charge = (
        schedule.filter(_is_coarsest_level()).agg(F.max("median_charge")).first()[0]
        or 0.0
    )
    joined, estimate_cols = payments, []
    for level, cell in enumerate(_cells(_finest_band())[:-1]):
        fees = schedule.select(
            F.col("cell").alias(f"cell_{level}"),
            F.col("median_charge").alias(f"guess_{level}"),
        )
        joined = joined.join(fees, cell == F.col(f"cell_{level}"), "left")
        estimate_cols.append(f"guess_{level}")
    return joined.select(
        *payments.columns,
        F.coalesce(*estimate_cols, F.lit(fallback_charge)).alias("est_charges"),
    )


def _is_coarsest_level() -> Column:
    return F.col("cell.level") == len(LEVELS) - 1


def _finest_band() -> Column:
    """Return the finest amount band, or null for null or zero amounts, which do not predict the fee."""
    return F.when(F.col("tran_amount") != 0, F.floor(log_amount() * LEVELS[0][1]))


def _cells(finest_band: Column) -> list[Column]:
    null_key = F.lit(None).cast("long")
    return [
        F.struct(
            F.lit(level).alias("level"),
            (F.col("tran_type_id") if by_type else null_key).alias("tran_type_id"),
            (
                F.floor(finest_band * n_bands / LEVELS[0][1]) if n_bands else null_key
            ).alias("band"),
        )
        for level, (by_type, n_bands) in enumerate(LEVELS)
    ]
