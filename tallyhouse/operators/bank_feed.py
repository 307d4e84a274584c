"""Parse bank feed lines into typed rows and determine which can be applied."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_of
from tallyhouse.functions.rows import evaluate_once
from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.schemas import BANK_FEED, get_field_names
from tallyhouse.sources.bank_feed import feed_date

REJECT_COLUMNS = ["file_name", "line", "bad_field", "reason"]


def parse_feed(lines: DataFrame) -> DataFrame:
    """Add the seven typed fields, and the first ``bad_field`` with its ``reason``, if any.

    Lines are split on every comma: quotes and spaces are kept literally, missing fields are null
    and extra fields are ignored.
    """
    tokens = evaluate_once(F.split("line", ",", len(BANK_FEED) + 1))
    raw_columns = {
        field.name: F.get("pieces", index) for index, field in enumerate(BANK_FEED)
    }
    is_phone = F.col("bad_field").isin(
        [field.name for field in BANK_FEED if field.pattern]
    )
    reason = F.when(is_phone, "not_integer").when(~is_phone, "too_long")
    return (
        conform_to_schema(
            lines.withColumn("pieces", tokens).withColumns(raw_columns), BANK_FEED
        )
        .withColumn(
            "bad_field", evaluate_once(F.substring_index("bad_columns", ",", 1))
        )
        .select(*lines.columns, *raw_columns, "bad_field", reason.alias("reason"))
    )


def get_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the file name and fields of lines that conform to the schema."""
    return parsed.filter(F.col("reason").isNull()).select(
        "file_name", *get_field_names(BANK_FEED)
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return lines that have a rejection reason."""
    return parsed.filter(F.col("reason").isNotNull())


def parse_dated_feed(lines: DataFrame) -> DataFrame:
    """Parse files with valid names, adding ``feed_date`` and using the bank master's column names.

    Lines without a bank name conform to the schema but cannot match a bank, so they are rejected here.
    """
    dated_lines = lines.withColumn(
        "feed_date", evaluate_once(feed_date(F.col("file_name")))
    ).dropna(subset="feed_date")
    is_name_missing = F.col("bank_name").isNull()
    rejection_columns = {
        "bad_field": F.coalesce("bad_field", F.when(is_name_missing, "bank_name")),
        "reason": F.coalesce("reason", F.when(is_name_missing, "missing")),
    }
    email_renames = {"email_id_1": "email_1", "email_id_2": "email_2"}
    return (
        parse_feed(dated_lines)
        .withColumns(rejection_columns)
        .withColumnsRenamed(email_renames)
    )


def summarise_files(parsed: DataFrame) -> DataFrame:
    """Return ``n_lines``, ``n_accepted`` and ``n_repeated_names`` for each non-empty dated file."""
    counts_by_name = parsed.groupBy("feed_date", "bank_name").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
    )
    return counts_by_name.groupBy("feed_date").agg(
        F.sum("lines").alias("n_lines"),
        F.sum("accepted").alias("n_accepted"),
        F.count_if(F.col("accepted") > 1).alias("n_repeated_names"),
    )


def get_applicable_lines(parsed: DataFrame) -> DataFrame:
    """Return accepted lines, excluding files with duplicate bank names as the correct line is ambiguous."""
    failed_dates = (
        summarise_files(parsed)
        .filter(F.col("n_repeated_names") > 0)
        .select("feed_date")
    )
    # Safe to broadcast: there is at most one file, and so one row, per calendar day.
    return parsed.filter(F.col("reason").isNull()).join(
        F.broadcast(failed_dates), "feed_date", "left_anti"
    )


def audit_file_arrivals(
    parsed: DataFrame, file_names: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Classify each day's file as ``missing``, ``failed`` or ``usable`` over the inclusive date range."""
    date_range = F.explode(F.sequence(day_of(start_date), day_of(end_date))).alias(
        "feed_date"
    )
    calendar = parsed.sparkSession.range(1, numPartitions=1).select(date_range)
    arrivals = (
        file_names.select("file_name")
        .distinct()
        .select(
            feed_date(F.col("file_name")).alias("feed_date"),
            F.lit(True).alias("arrived"),
        )
    )
    outcome = (
        F.when(F.col("arrived").isNull(), "missing")
        .when(F.col("n_repeated_names") > 0, "failed")
        .otherwise("usable")
    )
    return (
        calendar.join(arrivals, "feed_date", "left")
        .join(summarise_files(parsed), "feed_date", "left")
        .select(
            "feed_date",
            outcome.alias("outcome"),
            "n_lines",
            "n_accepted",
            "n_repeated_names",
        )
        .fillna(0)
    )
