"""Read and write text files with exact names, splitting large files across parallel tasks."""

from __future__ import annotations

import shutil
from collections import defaultdict
from collections.abc import Iterable, Sequence
from hashlib import sha256
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rows import create_string_df, create_empty_df
from tallyhouse.functions.text import percent_decode
from tallyhouse.schemas import INTEGER_TYPE, STRING_TYPE, Field
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.filesystem import FileSystem, map_concurrently

# Bounds on the lines each task writes for a large file: roughly 10 to 200 MB of report text.
SMALLEST_PART = 100_000
LARGEST_PART = 2_000_000

_LOCATED_LINES = (
    Field("file_name", STRING_TYPE),
    Field("block", INTEGER_TYPE),
    Field("line", STRING_TYPE),
)


def read_lines(
    spark: SparkSession, folder: str, names: str = "*", line_end: str = "\n"
) -> DataFrame:
    """Read all lines, including empty ones, from the files that match the ``names`` glob pattern."""
    if not FileSystem(spark, folder).exists(folder):
        return create_empty_df(spark, _LOCATED_LINES)
    return with_file_metadata(
        spark.read.text(folder, lineSep=line_end, pathGlobFilter=names)
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` of a text scan with its ``file_name`` and ``block`` start offset."""
    return text_df.select(
        percent_decode(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def compute_lines_per_part(spark: SparkSession, n_lines: int) -> int:
    """Return a part size in lines that spreads the write across tasks, even if all lines belong to one file."""
    return min(
        max(n_lines // (4 * get_shuffle_partitions(spark)), SMALLEST_PART), LARGEST_PART
    )


def with_headers(lines_df: DataFrame, names: Iterable[str], header: str) -> DataFrame:
    """Add a header line to each of the named files. Its position is null, so it sorts first."""
    files_df = create_string_df(lines_df.sparkSession, "file_name", names)
    headers_df = files_df.select(
        "file_name", F.lit(0).alias("part"), F.lit(header).alias("line")
    )
    return lines_df.unionByName(headers_df, allowMissingColumns=True)


def stage_files(
    lines_df: DataFrame, names: Iterable[str], folder: str
) -> dict[str, str]:
    """Write complete text files under a new directory and return a mapping of file name to staged path.

    ``lines_df`` has the columns ``file_name`` (one of ``names``), ``part``, ``position`` and ``line``.
    Each file's lines are ordered by part and position. Parts are written by independent tasks, so
    assembling a file only requires concatenating bytes. Its size is validated afterwards.
    """
    spark = lines_df.sparkSession
    fs = FileSystem(spark, folder)
    # Stage files under a hash of their name, so only the final destination restricts valid names.
    keyed_df = lines_df.withColumn(
        "k", F.concat_ws("-", F.sha2("file_name", 256), "part")
    )
    _write_by_key(keyed_df, "position", f"{folder}/parts")

    parts = _list_parts_by_digest(fs, f"{folder}/parts")
    multipart_files = {
        digest: paths for digest, paths in parts.items() if len(paths) > 1
    }
    sizes = map_concurrently(
        lambda paths: [fs.size(path) for path in paths], multipart_files.values()
    )
    if fs.qualify(folder).startswith("file:"):
        _join_by_offset(spark, list(multipart_files.values()), sizes)
    elif fs.can_concat(folder):
        map_concurrently(fs.concat, multipart_files.values())
    elif multipart_files:
        _concat_by_copy(
            spark,
            [path for paths in multipart_files.values() for path in paths],
            f"{folder}/whole",
        )
        parts |= _list_parts_by_digest(fs, f"{folder}/whole")

    for digest, part_sizes in zip(multipart_files, sizes):
        if fs.size(parts[digest][0]) != sum(part_sizes):
            raise OSError(
                f"{parts[digest][0]} is not as long as its parts; is it shared with the executors?"
            )
    return {name: parts[sha256(name.encode()).hexdigest()][0] for name in names}


def prepare_archived_lines(archive_df: DataFrame) -> DataFrame:
    """Convert a table of ``file_name``, ``line_no`` and ``line`` to the input schema of ``stage_files``.

    Line 1 is reserved for the header and is left empty if a file has none.
    """
    header = F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line"))), F.lit(""))
    headers_df = archive_df.groupBy("file_name").agg(
        F.lit(1).alias("line_no"), header.alias("line")
    )
    part = F.floor(F.col("line_no") / SMALLEST_PART).alias("part")
    lines_df = headers_df.unionByName(archive_df.filter(F.col("line_no") > 1))
    return lines_df.select(
        "file_name", part, F.col("line_no").alias("position"), "line"
    )


def collect_file_names(df: DataFrame) -> list[str]:
    """Collect the distinct ``file_name`` values. The driver needs all of them to rename the files."""
    return [row.file_name for row in df.select("file_name").distinct().collect()]


def _write_by_key(lines_df: DataFrame, order: str, folder: str) -> None:
    # Fix the partition count: write cost for small files depends on their number, but AQE coalesces by size.
    repartitioned_df = lines_df.repartition(
        get_shuffle_partitions(lines_df.sparkSession), "k"
    )
    sorted_df = repartitioned_df.sortWithinPartitions("k", order).select("k", "line")
    sorted_df.write.partitionBy("k").text(folder, compression="none", lineSep="\n")


def _list_parts_by_digest(fs: FileSystem, folder: str) -> dict[str, list[str]]:
    parts_by_digest = defaultdict(list)
    for path in fs.glob(f"{folder}/k=*/part-*"):
        digest, _, part = path.split("/")[-2].removeprefix("k=").partition("-")
        parts_by_digest[digest].append((int(part), path))
    return {
        digest: [path for _, path in sorted(parts)]
        for digest, parts in parts_by_digest.items()
    }


def _concat_by_copy(spark: SparkSession, parts: Sequence[str], folder: str) -> None:
    """Concatenate each file's parts through a single writer, for file systems without in-place concat."""
    digest, part = (
        F.regexp_extract("path", r"k=(\w+)-(\d+)/[^/]+$", group) for group in (1, 2)
    )
    # Each part is written as one record. Strip its trailing newline, since the writer adds it back.
    content = F.substring("content", 1, F.length("content") - 1).cast("string")
    parts_df = (
        spark.read.format("binaryFile")
        .load(list(parts))
        .select(
            F.concat(digest, F.lit("-0")).alias("k"),
            F.struct(part.cast("long"), "path").alias("place"),
            content.alias("line"),
        )
    )
    _write_by_key(parts_df, "place", folder)


def _join_by_offset(
    spark: SparkSession, files: list[list[str]], sizes: list[list[int]]
) -> None:
    """Concatenate onto each file's first part, with one task copying each later part to its byte offset.

    Task retries are idempotent because they write the same bytes at the same offset.
    """

    def copy_part(copy_task: tuple[str, str, int]) -> None:
        source, target, offset = copy_task
        with open(source, "rb") as source_file, open(target, "r+b") as target_file:
            target_file.seek(offset)
            shutil.copyfileobj(source_file, target_file)

    copy_tasks = [
        (part.removeprefix("file:"), parts[0].removeprefix("file:"), offset)
        for parts, part_sizes in zip(files, sizes)
        for part, offset in zip(parts[1:], accumulate(part_sizes))
    ]
    if copy_tasks:
        spark.sparkContext.parallelize(copy_tasks, len(copy_tasks)).foreach(copy_part)
