"""Build and summarise entries for the shared error log."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import seconds_between, time_bucket
from tallyhouse.schemas import ERROR_LOG

OPEN_STATUS = "A"


class Module(NamedTuple):
    """The module name and error code that identify a job in the log."""

    name: str
    error_no: int


def build_log_entries(
    df: DataFrame, module: Module, timestamp: Column, message: Column, location: Column
) -> DataFrame:
    """Build one open log entry per row, truncating text to the column widths so logging cannot fail."""
    values = {
        "module_name": F.lit(module.name),
        "error_no": F.lit(module.error_no),
        "error_date": timestamp,
        "error_msg": message,
        "error_line_no": location,
        "status": F.lit(OPEN_STATUS),
    }
    columns = []
    for field in ERROR_LOG:
        value = values[field.name].cast(field.data_type)
        columns.append(
            (F.substring(value, 1, field.width) if field.width else value).alias(
                field.name
            )
        )
    return df.select(*columns)


def summarise_errors(error_log: DataFrame) -> DataFrame:
    """Return counts, first and last timestamps and the latest message per day, module and error code."""
    message = F.when(
        F.col("error_msg").isNotNull(), F.struct("error_date", "error_msg")
    )
    return error_log.groupBy(
        F.to_date("error_date").alias("error_day"), "module_name", "error_no"
    ).agg(
        F.count("*").alias("n_errors"),
        F.count_if(F.col("status") == OPEN_STATUS).alias("n_open"),
        F.min("error_date").alias("first_at"),
        F.max("error_date").alias("last_at"),
        F.max(message)["error_msg"].alias("last_msg"),
    )


def to_singleton_bursts(error_log: DataFrame) -> DataFrame:
    """Convert each log row to a single-error burst for ``merge_bursts``."""
    return error_log.select(
        "module_name",
        F.col("error_date").alias("started_at"),
        F.col("error_date").alias("ended_at"),
        F.lit(1).cast("long").alias("n_errors"),
    )


def merge_bursts(bursts: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each module's bursts that overlap or are at most ``gap_seconds`` apart.

    Bursts that start in the same ``gap_seconds`` time bucket always merge, so they are pre-aggregated.
    The window then processes at most one row per bucket, regardless of a module's error volume.
    """
    aggregations = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_errors").alias("n_errors"),
    )
    bucket = time_bucket(F.col("started_at"), gap_seconds).alias("slot")
    window = Window.partitionBy("module_name").orderBy("slot")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.groupBy("module_name", bucket)
        .agg(*aggregations)
        .withColumn(
            "after_gap",
            seconds_between(max_previous_end, F.col("started_at")) > gap_seconds,
        )
        .withColumn("burst", F.count_if("after_gap").over(window))
        .groupBy("module_name", "burst")
        .agg(*aggregations)
        .drop("burst")
    )
