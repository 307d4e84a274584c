"""File stream sources, and helpers that replay stored data through them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise
from math import ceil
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tallyhouse.schemas import INPUT_TABLES, to_struct_type
from tallyhouse.sources.bank_feed import restore_feed
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.store import Store
from tallyhouse.sources.text_files import with_file_metadata

NUM_REPLAY_BATCHES = 3


def read_table_stream(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Stream Parquet files from a directory using the named input table's schema."""
    return (
        _build_stream_reader(spark)
        .schema(to_struct_type(INPUT_TABLES[table_name]))
        .parquet(input_dir)
    )


def read_feed_stream(
    spark: SparkSession, input_dir: str, line_sep: str = "\n"
) -> DataFrame:
    """Stream bank feed lines from a directory. Files are never split across micro-batches."""
    return with_file_metadata(
        _build_stream_reader(spark).text(input_dir, lineSep=line_sep)
    )


def _build_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a stream reader with effectively no file age limit.

    By default Spark ignores files modified over a week before the newest, which can skip moved files.
    """
    return spark.readStream.option("maxFileAge", "3650000d")


class ReplaySource:
    """Replays historical data by moving files into an inbox directory in batches, ordered by name.

    ``read_stream`` takes the inbox path and returns the ``stream`` that the query should consume.
    """

    def __init__(
        self,
        scratch: Scratch,
        staging_dir: str,
        read_stream: Callable[[str], DataFrame],
    ):
        self._fs = scratch.fs
        self._inbox = f"{scratch.path}/inbox"
        self._fs.make_folder(self._inbox)
        self.stream = read_stream(self._inbox)
        files = self._fs.glob(f"{staging_dir}/[^._]*")
        bounds = [
            ceil(len(files) * n / NUM_REPLAY_BATCHES)
            for n in range(NUM_REPLAY_BATCHES + 1)
        ]
        self._deliveries = [
            files[start:end] for start, end in pairwise(bounds) if start < end
        ]

    def deliver(self) -> bool:
        """Move the next batch of files into the inbox. Return False if none remain."""
        if not self._deliveries:
            return False
        for path in self._deliveries.pop(0):
            self._fs.move(path, f"{self._inbox}/{basename(path)}")
        return True


def replay_table(spark: SparkSession, data_dir: str, table_name: str) -> ReplaySource:
    """Create a source that replays an input table in stored order, including late and redelivered rows."""
    scratch = Scratch(spark)
    df = read_table(spark, data_dir, table_name)
    staging_dir = f"{scratch.path}/waiting"
    df.write.option("maxRecordsPerFile", ceil(df.count() / NUM_REPLAY_BATCHES)).parquet(
        staging_dir
    )
    return ReplaySource(
        scratch, staging_dir, lambda inbox: read_table_stream(spark, inbox, table_name)
    )


def replay_feed(spark: SparkSession, data_dir: str) -> ReplaySource:
    """Create a source that replays archived feed files in name order, which is not chronological."""
    scratch = Scratch(spark)
    staging_dir = restore_feed(
        read_table(spark, data_dir, "bank_feed_lines"), Store(spark, scratch.path)
    )
    return ReplaySource(
        scratch, staging_dir, lambda inbox: read_feed_stream(spark, inbox)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a query from its checkpoint, process all available data, and wait for it to stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_replay(writer: DataStreamWriter, sources: Sequence[ReplaySource]) -> None:
    """Process all replay batches, restarting the query from its checkpoint for each one."""
    while sum(source.deliver() for source in sources):
        run_available_now(writer)
