"""Checks for key and not-null constraints, which Parquet tables cannot enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import empty_to_null
from tallyhouse.schemas import PAYMENT_COLUMNS
from tallyhouse.sources.scratch import MaterialiseFn, materialize

LOADED = "loaded"


def find_missing_values(df: DataFrame, column: str) -> DataFrame:
    """Return rows where a required column is null."""
    return df.filter(F.col(column).isNull())


def find_orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return each ``missing_key`` absent from the parent, with its ``n_rows``. Null keys are ignored."""
    child_keys = child.select(F.col(foreign_key).alias("missing_key")).dropna()
    key_counts = child_keys.groupBy("missing_key").agg(F.count("*").alias("n_rows"))
    parent_keys = parent.select(F.col(parent_column).alias("missing_key"))
    return key_counts.join(parent_keys, "missing_key", "left_anti")


def find_duplicate_keys(stored: DataFrame, staged: DataFrame, key: str) -> DataFrame:
    """Return each ``key_value`` duplicated in the union of both tables. Null keys are ignored."""
    keys = stored.select(key, F.lit(True).alias("stored")).union(
        staged.select(key, F.lit(False))
    )
    return (
        keys.dropna()
        .groupBy(F.col(key).alias("key_value"))
        .agg(
            F.count_if("stored").alias("n_stored"),
            F.count_if(~F.col("stored")).alias("n_staged"),
        )
        .filter(F.col("n_stored") + F.col("n_staged") > 1)
    )


def validate_staged_payments(
    staged: DataFrame,
    payments: DataFrame,
    tran_types: DataFrame,
    materialize_fn: MaterialiseFn = materialize,
) -> DataFrame:
    """Return each distinct staged payment with its ``n_copies`` and load ``outcome``."""
    known_types = tran_types.select(F.col("type_id")).distinct()
    outcome = (
        F.when(F.col("tran_id").isNull(), "null_id")
        .when(F.col("is_stored"), "already_stored")
        .when(~F.col("is_stored"), "conflicting_id")
        .when(
            F.col("tran_type_id").isNotNull() & F.col("type_id").isNull(),
            "unknown_type",
        )
        .otherwise(LOADED)
    )
    return (
        _deduplicate_and_flag_conflicts(staged, payments, "tran_id", materialize_fn)
        .join(known_types, F.col("tran_type_id") == F.col("type_id"), "left")
        .select(*staged.columns, "n_copies", outcome.alias("outcome"))
    )


def validate_staged_accounts(
    staged: DataFrame, accounts: DataFrame, materialize_fn: MaterialiseFn = materialize
) -> DataFrame:
    """Return each distinct staged account with its ``n_copies`` and load ``outcome``."""
    cleaned = staged.withColumn("email", empty_to_null("email"))
    outcome = (
        F.when(F.col("is_stored"), "already_stored")
        .when(~F.col("is_stored"), "conflicting_number")
        .otherwise(LOADED)
    )
    flagged = _deduplicate_and_flag_conflicts(
        cleaned, accounts, "account_no", materialize_fn
    )
    return flagged.select(*staged.columns, "n_copies", outcome.alias("outcome"))


def _deduplicate_and_flag_conflicts(
    staged: DataFrame, stored: DataFrame, key: str, materialize_fn: MaterialiseFn
) -> DataFrame:
    """Deduplicate identical rows and flag key conflicts.

    ``is_stored`` is true if a stored row has the key, false if only other staged rows do, and
    null if there is no conflict.
    """
    deduplicated = materialize_fn(
        staged.groupBy(*staged.columns).agg(F.count("*").alias("n_copies"))
    )
    staged_keys = deduplicated.select(key).dropna()
    stored_keys = stored.select(key).join(staged_keys.distinct(), key, "left_semi")
    conflicts = find_duplicate_keys(stored_keys, staged_keys, key).select(
        F.col("key_value").alias(key), (F.col("n_stored") > 0).alias("is_stored")
    )
    return deduplicated.join(materialize_fn(conflicts), key, "left")


def diff_against_ledger(staged: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare staged rows with the stored payment that has the same id.

    ``changed_columns`` is an empty string for an exact duplicate.
    """
    deduplicated = staged.groupBy(*PAYMENT_COLUMNS).agg(F.count("*").alias("n_copies"))
    changed_columns = [
        F.when(~F.col(f"staged.{name}").eqNullSafe(F.col(f"stored.{name}")), name)
        for name in PAYMENT_COLUMNS
        if name != "tran_id"
    ]
    diff = F.struct(
        "tran_id",
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
        F.col("stored.tran_status").alias("stored_status"),
    )
    # Grouping directly by tran_id would reuse the join's partitioning and leave a hot key in one partition.
    return (
        deduplicated.alias("staged")
        .join(payments.alias("stored"), "tran_id")
        .groupBy(diff.alias("finding"))
        .agg(F.sum("n_copies").alias("n_staged"))
        .select(
            "finding.tran_id",
            "finding.changed_columns",
            "n_staged",
            "finding.stored_status",
        )
    )
