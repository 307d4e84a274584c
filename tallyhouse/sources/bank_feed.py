"""Bank feed source: one comma-separated file per day, with a header line and no quoting.

The files are read as text because Spark's CSV reader drops empty lines and cannot return the raw
line. Both are needed to account for every input line.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_file_date
from tallyhouse.functions.text import percent_decode, percent_encode
from tallyhouse.sources.store import StagingArea, Store
from tallyhouse.sources.text_files import (
    prepare_archived_lines,
    collect_file_names,
    read_lines,
    stage_files,
)

# Daily file names must match NEW_BANK_DTLS_<DD_MM_YYYY>.CSV exactly.
FEED_FILE_STEM = "NEW_BANK_DTLS"
_FEED_FILE_PATTERN = (
    rf"\A{FEED_FILE_STEM}_([0-9]{{2}})_([0-9]{{2}})_(?!0000)([0-9]{{4}})\.CSV\z"
)


def feed_file_name(day: date) -> str:
    """Return the feed file name for a date."""
    return f"{FEED_FILE_STEM}_{format_file_date(day)}.CSV"


def feed_date(file_name: Column) -> Column:
    """Parse the date from a feed file name, returning null if the name or date is invalid."""
    iso_date = F.regexp_replace(file_name, _FEED_FILE_PATTERN, "$3-$2-$1")
    return F.when(file_name.rlike(_FEED_FILE_PATTERN), iso_date.try_cast("date"))


def read_feed(
    spark: SparkSession, feed_dir: str, day: date | None = None, line_end: str = "\n"
) -> DataFrame:
    """Read ``file_name`` and ``line`` from all feed files, or one day's file, skipping headers.

    A missing file yields no rows. Pass ``line_end`` for files with CRLF line endings.
    """
    file_glob = feed_file_name(day) if day else "*"
    return drop_headers(read_lines(spark, feed_dir, file_glob, line_end))


def drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop the first line of each file, regardless of content. Repeated headers are treated as data."""
    # The header can only be in a file's first block, so the other blocks skip the shuffle.
    is_first_block = F.col("block") == 0
    sequenced_df = lines_df.filter(is_first_block).withColumn(
        "sequence", F.monotonically_increasing_id()
    )
    row_number = F.row_number().over(
        Window.partitionBy("file_name").orderBy("sequence")
    )
    first_blocks_df = (
        sequenced_df.withColumn("place", row_number)
        .filter(F.col("place") > 1)
        .select(lines_df.columns)
    )
    data_lines_df = first_blocks_df.union(lines_df.filter(~is_first_block))
    return data_lines_df.select(
        percent_decode(F.col("file_name")).alias("file_name"), "line"
    )


def read_archived_feed(archive_df: DataFrame, day: date | None = None) -> DataFrame:
    """Return the same output as ``read_feed`` from the archive table, which has one row per line."""
    if day:
        archive_df = archive_df.filter(F.col("file_name") == feed_file_name(day))
    return archive_df.filter(F.col("line_no") > 1).select("file_name", "line")


def restore_feed(
    archive_df: DataFrame, store: Store, days: Collection[date] | None = None
) -> str:
    """Restore archived feed files to the store, optionally only for ``days``, and return their directory.

    File name characters that would allow path traversal, hide the file from Spark or imply a
    compression codec are percent-encoded. ``read_feed`` decodes them back to the original names.
    """
    if days is not None:
        archive_df = archive_df.filter(
            F.col("file_name").isin([feed_file_name(day) for day in days])
        )
    encoded_name = F.regexp_replace(
        percent_encode("file_name", keep="-_"), r"\A_", "%5F"
    )
    encoded_name = F.regexp_replace(encoded_name, r"(?<=.)%2E(?=(CSV|csv)\z)", ".")
    file_names = collect_file_names(
        archive_df.select("file_name").distinct().withColumn("file_name", encoded_name)
    )
    target_dir = store.path("bank_feed")
    with StagingArea(store) as staging:
        staged_paths = stage_files(
            prepare_archived_lines(archive_df).withColumn("file_name", encoded_name),
            file_names,
            staging.staged,
        )
        for file_name, path in staged_paths.items():
            staging.publish(path, f"{target_dir}/{file_name}")
    return target_dir
