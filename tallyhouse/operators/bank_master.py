"""Apply feed lines to the bank master. ``lines`` always refers to the feed's applicable lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import ascii_upper
from tallyhouse.operators.ordered import assign_ids
from tallyhouse.schemas import FIRST_BANK_ID
from tallyhouse.sources.scratch import MaterialiseFn, materialize

DETAIL_COLUMNS = [
    "bank_address",
    "phone_no_1",
    "phone_no_2",
    "email_1",
    "email_2",
    "status",
]
UNTOUCHED = "untouched"


def upsert_banks(
    master: DataFrame, lines: DataFrame, materialize_fn: MaterialiseFn = materialize
) -> DataFrame:
    """Return the master after upserting any number of feed files, as if applied sequentially.

    A line overwrites the details of every row with the exact same name, including with nulls,
    unless the row's ``last_feed_date`` is later. New banks get ids in order of first feed date,
    then name. No rows are deleted. ``action`` records the result for each row.
    """
    if "last_feed_date" not in master.columns:
        master = master.withColumn("last_feed_date", F.lit(None).cast("date"))
    update_columns = [*DETAIL_COLUMNS, "last_feed_date"]
    latest_record = F.max_by(
        F.struct(*DETAIL_COLUMNS, F.col("feed_date").alias("last_feed_date")),
        "feed_date",
    )
    existing_names = (
        master.select("bank_name").distinct().withColumn("is_listed", F.lit(True))
    )
    updates = materialize_fn(
        lines.groupBy("bank_name")
        .agg(latest_record.alias("new"), F.min("feed_date").alias("first_fed"))
        .join(existing_names, "bank_name", "left")
    )

    incoming = F.col("new")
    should_update = incoming["last_feed_date"] >= F.coalesce(
        "last_feed_date", incoming["last_feed_date"]
    )
    existing_banks = master.join(updates, "bank_name", "left").select(
        "bank_id",
        "bank_name",
        *[
            F.when(should_update, incoming[name]).otherwise(F.col(name)).alias(name)
            for name in update_columns
        ],
        F.when(should_update, "updated").otherwise(UNTOUCHED).alias("action"),
    )

    next_id = master.agg(
        F.coalesce(F.max("bank_id") + 1, F.lit(FIRST_BANK_ID))
    ).first()[0]
    unmatched = updates.filter(F.col("is_listed").isNull())
    new_banks = assign_ids(
        unmatched, "bank_id", ["first_fed", "bank_name"], next_id
    ).select("bank_id", "bank_name", "new.*", F.lit("inserted").alias("action"))
    return existing_banks.unionByName(new_banks)


def find_field_changes(master: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per existing bank and field that a single file's lines would change."""
    comparisons = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(f"old.{name}").cast("string").alias("old_value"),
            F.col(f"new.{name}").cast("string").alias("new_value"),
        )
        for name in DETAIL_COLUMNS
    ]
    return (
        master.alias("old")
        .join(lines.alias("new"), "bank_name")
        .select("bank_id", "bank_name", F.inline(F.array(*comparisons)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def build_bank_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a bank's details were unchanged.

    Each name has at most one line per day, so window partition size is bounded by the number of days.
    """
    window = Window.partitionBy("bank_name").orderBy("feed_date")
    details = F.struct(*DETAIL_COLUMNS)
    return (
        lines.withColumn("changed", ~details.eqNullSafe(F.lag(details).over(window)))
        .filter("changed")
        .select(
            "bank_name",
            F.col("feed_date").alias("valid_from"),
            F.lead("feed_date").over(window).alias("valid_to"),
            *DETAIL_COLUMNS,
        )
    )


def find_duplicate_names(master: DataFrame) -> DataFrame:
    """Find duplicate bank names in the master, ignoring padding and ASCII case.

    A feed line updates all exact name matches and no other spellings, so duplicates either lose
    their distinguishing details or fall out of sync.
    """
    variants = (
        master.filter(F.col("bank_name").isNotNull())
        .groupBy(
            ascii_upper(F.trim("bank_name")).alias("common_name"),
            "bank_name",
            *DETAIL_COLUMNS,
        )
        .agg(F.count("*").alias("n_rows"), F.min("bank_id").alias("bank_id"))
    )
    return (
        variants.groupBy("common_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_variants"),
            F.min("bank_id").alias("first_bank_id"),
        )
        .filter(F.col("n_rows") > 1)
    )
