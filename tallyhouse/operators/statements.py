"""Multi-day ledger reports. Each aggregates before ranking or joining."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_of, start_of_day, month_start
from tallyhouse.functions.money import debit_amount, total
from tallyhouse.operators.ordered import BucketedWindow
from tallyhouse.operators.settlement import (
    bank_name,
    filter_dated,
    compute_daily_totals,
    has_status,
    filter_successful,
    with_bank_group,
)
from tallyhouse.schemas import TOTAL_TYPE
from tallyhouse.sources.scratch import materialize


def count_pending_by_age(payments: DataFrame, run_date: date) -> DataFrame:
    """Count each bank's pending payments dated before the run date, bucketed by age in calendar days."""
    age = F.datediff(day_of(run_date), F.to_date("tran_date"))
    return (
        payments.filter(has_status("P") & (F.col("tran_date") < start_of_day(run_date)))
        .groupBy(bank_name())
        .agg(
            F.count_if(age == 1).alias("n_1_day"),
            F.count_if(age.between(2, 7)).alias("n_2_to_7"),
            F.count_if(age.between(8, 30)).alias("n_8_to_30"),
            F.count_if(age > 30).alias("n_older"),
            total("tran_amount").alias("pending_amount"),
            F.min(F.struct("tran_date", "tran_id"))["tran_id"].alias("oldest_tran_id"),
        )
    )


def compute_monthly_rollup(payments: DataFrame, bank_groups: DataFrame) -> DataFrame:
    """Roll up successful payments by month, bank group and bank; ``grain`` is each row's aggregation level."""
    levels = ["month_start", "bank_group", "bank_name"]
    daily_totals = compute_daily_totals(payments).withColumn(
        "month_start", month_start("business_date")
    )
    # A rollup of empty input returns no rows, so add a zero-count row to guarantee a grand total.
    placeholder = payments.sparkSession.range(1, numPartitions=1).toDF("n_payments")
    grain = F.get(
        F.lit(["bank", "group", "month", "all"]), F.bit_count(F.grouping_id())
    )
    return (
        with_bank_group(daily_totals, bank_groups, "bank_name")
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup(*levels)
        .agg(
            grain.alias("grain"),
            F.sum("n_payments").alias("n_payments"),
            total("total_tran_amount").alias("total_tran_amount"),
        )
        .filter((F.col("n_payments") > 0) | (F.col("grain") == "all"))
        .select("grain", *levels, "n_payments", "total_tran_amount")
    )


def compute_totals_trend(payments: DataFrame) -> DataFrame:
    """Compute each bank's daily, previous-day, trailing 7-day and month-to-date totals, and its daily rank."""
    day_total = F.col("day_total")
    daily_totals = (
        compute_daily_totals(payments)
        .withColumnRenamed("total_tran_amount", "day_total")
        .drop("n_payments")
    )
    # Days per bank are bounded, but bank name spellings per day are not, so ranking needs a bucketed window.
    with_sort_key = materialize(daily_totals).withColumn("descending", -day_total)
    is_first_of_tie = ~F.col("previous.descending").eqNullSafe(F.col("descending"))
    ranked = (
        BucketedWindow.over(
            with_sort_key, ["business_date"], ["descending", "bank_name"]
        )
        .with_previous("previous")
        .with_running_sum(place=F.when(day_total.isNotNull(), 1))
        .with_last_known(day_rank=F.when(is_first_of_tie, F.col("place")))
        .rows()
    )
    bank_window = Window.partitionBy("bank_name").orderBy("day_no")
    frames = {
        "previous_total": bank_window.rangeBetween(-1, -1),
        "week_total": bank_window.rangeBetween(-6, 0),
        "month_to_date": bank_window.partitionBy(
            "bank_name", month_start("business_date")
        ),
    }
    return ranked.withColumn("day_no", F.unix_date("business_date")).select(
        "business_date",
        "bank_name",
        day_total,
        *[
            F.sum(day_total).over(frame).cast(TOTAL_TYPE).alias(name)
            for name, frame in frames.items()
        ],
        F.col("day_rank").cast("int"),
    )


def compute_fee_income(payments: DataFrame, tran_types: DataFrame) -> DataFrame:
    """Compute total charges and the charge-to-amount ratio of successful payments per month and type."""
    has_amount_and_charges = (
        F.col("tran_amount").isNotNull() & F.col("tran_charges").isNotNull()
    )
    total_charges, total_amount = (
        F.sum(F.when(has_amount_and_charges, F.col(name))).cast("double")
        for name in ("tran_charges", "tran_amount")
    )
    metrics = {
        "n_payments": F.count("*"),
        "n_uncharged": F.count_if(F.col("tran_charges").isNull()),
        "charges": total("tran_charges"),
        "charge_rate": F.try_divide(total_charges, total_amount),
    }
    per_type = (
        filter_successful(filter_dated(payments))
        .groupBy(month_start("tran_date").alias("month_start"), "tran_type_id")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    enriched = _with_type_name(per_type, tran_types)
    return enriched.select("month_start", "tran_type_id", "type_name", *metrics)


def build_payer_statements(payments: DataFrame, tran_types: DataFrame) -> DataFrame:
    """Build each payer's monthly statements of successful payments, with line numbers and a running debit."""
    lines = (
        filter_successful(filter_dated(payments))
        .filter(F.col("tran_from_account").isNotNull())
        .select(
            "tran_id",
            F.col("tran_from_account").alias("account_no"),
            month_start("tran_date").alias("month_start"),
            "tran_date",
            "tran_type_id",
            debit_amount().alias("debit"),
        )
    )
    numbered = (
        BucketedWindow.over(
            lines, ["account_no", "month_start"], ["tran_date", "tran_id"]
        )
        .with_running_sum(line_no=F.lit(1), running_debit=F.col("debit"))
        .rows()
    )
    return _with_type_name(numbered, tran_types).select(
        "tran_id",
        "account_no",
        "month_start",
        "line_no",
        "tran_date",
        "type_name",
        F.col("debit").cast(TOTAL_TYPE),
        F.col("running_debit").cast(TOTAL_TYPE),
    )


def get_top_payers(payments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each bank's ``top_n`` payers by total value of successful payments.

    Filtering on the rank lets each task shuffle only its local top N rows per bank.
    """
    rank_window = Window.partitionBy("bank_name").orderBy(
        F.desc("total_tran_amount"), "account_no"
    )
    return (
        filter_successful(payments)
        .filter(F.col("tran_from_account").isNotNull() & debit_amount().isNotNull())
        .groupBy(bank_name(), F.col("tran_from_account").alias("account_no"))
        .agg(
            F.count("*").alias("n_payments"),
            total(debit_amount()).alias("total_tran_amount"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("bank_name", "place", "account_no", "n_payments", "total_tran_amount")
    )


def _with_type_name(df: DataFrame, tran_types: DataFrame) -> DataFrame:
    return df.join(
        tran_types.withColumnRenamed("type_id", "tran_type_id"), "tran_type_id", "left"
    )
