"""Tables appended in batches, each partitioned by date: ``<batch>/business_date=<day>``.

Each batch is committed with one atomic rename, and reads for specific dates prune all other partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date
from posixpath import basename, dirname
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.rows import create_empty_df
from tallyhouse.schemas import (
    INTEGER_TYPE,
    STRING_TYPE,
    Field,
    get_field_names,
    to_struct_type,
)
from tallyhouse.sources.filesystem import map_concurrently
from tallyhouse.sources.store import StagingArea, Store
from tallyhouse.sources.tables import (
    BUSINESS_DATE,
    BUSINESS_DATE_FIELD,
    Table,
    list_partition_dates,
)

# A row's location: ``folder`` is its batch and date partition, ``leaf`` its date partition and any subpartition.
_LOCATION_FIELDS = (Field("folder", STRING_TYPE), Field("leaf", STRING_TYPE))


class StagedMove(NamedTuple):
    """A staged directory and the target path to publish it to."""

    staged: str
    target: str


class SubpartitionSpec(NamedTuple):
    """A partition level below the date, keyed by a string ``column`` that ``add`` adds to a DataFrame."""

    column: str
    add: Callable[[DataFrame], DataFrame]


class DatePartitionedTable(Table):
    """Base class for tables partitioned by the date of ``time_column``. Null dates get their own partition."""

    def __init__(
        self,
        store: Store,
        name: str,
        fields: Sequence[Field],
        time_column: str,
        grouping: SubpartitionSpec | None = None,
    ):
        super().__init__(store, name, fields)
        self.time_column = time_column
        self._grouping = grouping
        self._levels = (
            [BUSINESS_DATE_FIELD, Field(grouping.column, STRING_TYPE)]
            if grouping
            else [BUSINESS_DATE_FIELD]
        )
        self._rewrite = store.path(f"_rewrites/{name}")

    def read(
        self, days: Collection[date] | None = None, subpartition: str | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to the given dates or subpartition."""
        df = self.read_laid_out(days)
        if subpartition is not None:
            df = df.filter(F.col(self._grouping.column) == subpartition)
        return df.drop(*get_field_names(self._levels))

    def read_laid_out(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the table including ``business_date`` and any subpartition column."""
        return self._load(self._folders(days), *self._levels)

    def read_placed(self, partition_dirs: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) with the ``folder`` and ``leaf`` location columns."""
        paths = (
            self._folders()
            if partition_dirs is None
            else [f"{self.path}/{partition_dir}" for partition_dir in partition_dirs]
        )
        if not paths:
            return create_empty_df(self.store.spark, (*self.fields, *_LOCATION_FIELDS))
        df = self.store.spark.read.schema(to_struct_type(self.fields)).parquet(
            *paths, recursiveFileLookup=True
        )
        return df.select(*get_field_names(self.fields), *_location_columns())

    def folders_of(self, days: Collection[date]) -> list[str]:
        """Return the partition directories for the given dates, relative to the table path."""
        return [path.removeprefix(f"{self.path}/") for path in self._folders(days)]

    def files(self) -> DataFrame:
        """List each data file's ``folder``, ``leaf``, ``business_date`` and ``length`` without reading it."""
        if not self._folders():
            return create_empty_df(
                self.store.spark,
                (*_LOCATION_FIELDS, BUSINESS_DATE_FIELD, Field("length", INTEGER_TYPE)),
            )
        files_df = self.store.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        business_date = (
            F.regexp_extract("leaf", "=([^/]+)", 1)
            .try_cast("date")
            .alias(BUSINESS_DATE)
        )
        return files_df.select(*_location_columns(), "length").select(
            "folder", "leaf", business_date, "length"
        )

    def rewrite(
        self,
        partition_dirs: Sequence[str],
        df: DataFrame,
        repartition_fn: Callable | None = None,
        on_staged: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the rows in ``partition_dirs`` with ``df``, which must have a row for each of their dates.

        ``repartition_fn`` optionally distributes the rows across write tasks. The new files and a manifest
        of the old partitions are first committed together in one atomic rename. If the run fails after
        that, the next reader completes the swap, so no rows are lost or duplicated.

        ``on_staged`` is called with the rows read back from the new files, before the table is modified.
        If it raises, the table is left unchanged.
        """

        def stage_rewrite(rewrite_dir: str) -> None:
            self._write(df, f"{rewrite_dir}/new", repartition_fn)
            if on_staged:
                on_staged(
                    self._read_staged(f"{rewrite_dir}/new").select(
                        *get_field_names(self.fields)
                    )
                )
            for partition_dir in partition_dirs:
                self.store.fs.make_folder(
                    f"{rewrite_dir}/old/{basename(partition_dir)}/{dirname(partition_dir)}"
                )

        self._finish_rewrite()
        self.store.write_once(self._rewrite, stage_rewrite)
        self._finish_rewrite()

    def _finish_rewrite(self) -> None:
        """Swap in any pending partitions. Each goes into the last batch being rewritten for its date."""
        fs = self.store.fs
        if not fs.exists(self._rewrite):
            return
        with StagingArea(self.store) as staging:
            for pending_path in fs.glob(f"{self._rewrite}/new/{BUSINESS_DATE}=*"):
                partition = basename(pending_path)
                batch_dirs = fs.names(f"{self._rewrite}/old/{partition}")
                map_concurrently(
                    staging.supersede,
                    [
                        f"{self.path}/{batch_dir}/{partition}"
                        for batch_dir in batch_dirs
                    ],
                )
                staging.publish(
                    pending_path, f"{self.path}/{self._last_of(batch_dirs)}/{partition}"
                )
            affected_batches = {
                basename(path) for path in fs.glob(f"{self._rewrite}/old/*/*")
            }
            for batch_dir in filter(
                self._may_go, affected_batches.intersection(fs.names(self.path))
            ):
                if not self.store.values(f"{self.path}/{batch_dir}", BUSINESS_DATE):
                    staging.publish(
                        f"{self.path}/{batch_dir}",
                        f"{self._rewrite}/emptied/{batch_dir}",
                    )
            staging.supersede(self._rewrite)

    def _last_of(self, batch_dirs: Sequence[str]) -> str:
        return max(batch_dirs)

    def _may_go(self, batch_dir: str) -> bool:
        """Return whether a batch directory can be removed once empty, i.e. its name holds no needed state."""
        return False

    def _folders(self, days: Collection[date] | None = None) -> list[str]:
        self._finish_rewrite()
        if days is None:
            return [self.path] if self.store.fs.exists(self.path) else []
        return self.store.fs.glob(
            f"{self.path}/*/{BUSINESS_DATE}={{{','.join(map(str, days))}}}"
        )

    def _write(
        self,
        df: DataFrame,
        path: str,
        repartition_fn: Callable | None = None,
        measure: Column | None = None,
    ) -> Any:
        """Write partitioned Parquet and return the optional ``measure`` aggregate, observed in the same pass.

        Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        """
        partition_cols = get_field_names(self._levels)
        keyed_df = df.withColumn(BUSINESS_DATE, F.to_date(self.time_column))
        keyed_df = self._grouping.add(keyed_df) if self._grouping else keyed_df
        repartitioned_df = (
            repartition_fn(keyed_df)
            if repartition_fn
            else keyed_df.hint("rebalance", *partition_cols)
        )
        output_df = self._fit(repartitioned_df, *self._levels)
        observation = Observation()
        if measure is not None:
            output_df = output_df.observe(observation, measure.alias("measure"))
        output_df.write.partitionBy(*partition_cols).parquet(path)
        return None if measure is None else observation.get["measure"]

    def _read_staged(self, staged_dir: str) -> DataFrame:
        return self.store.spark.read.schema(
            to_struct_type([*self.fields, *self._levels])
        ).parquet(staged_dir)

    def _as_append(self, staging: StagingArea, day: date, batch_dir: str) -> StagedMove:
        """Move a staged partition into its own batch directory, so that one rename publishes both."""
        partition = f"{BUSINESS_DATE}={day}"
        staging.publish(
            f"{staging.staged}/{partition}", f"{staging.path}/{batch_dir}/{partition}"
        )
        return StagedMove(f"{staging.path}/{batch_dir}", f"{self.path}/{batch_dir}")


class LogTable(DatePartitionedTable):
    """A table with no primary key, whose batch directories are named ``batch=<name>``."""

    _UNNAMED = "batch=run-"

    def open_with(self, df: DataFrame) -> None:
        """Seed the table with its initial rows, unless it has already been seeded."""
        self.append(df, batch="opening")

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append rows. The write is idempotent if a ``batch`` name is given."""
        batch_dir = f"batch={batch}" if batch else self._UNNAMED + uuid4().hex
        self.store.write_once(
            f"{self.path}/{batch_dir}", lambda path: self._write(df, path)
        )

    def stage_days(self, df: DataFrame, staging: StagingArea) -> dict[date, StagedMove]:
        """Stage rows in one pass and return the move that publishes each date. Dates must be non-null."""
        self._write(df, staging.staged)
        days = list_partition_dates(self.store, staging.staged)
        return {
            day: self._as_append(staging, day, self._UNNAMED + uuid4().hex)
            for day in days
        }

    def _may_go(self, batch_dir: str) -> bool:
        return batch_dir.startswith(self._UNNAMED)


class SequencedTable(DatePartitionedTable):
    """A table with unique IDs, whose batch directories are named ``last_id=<n>`` after their maximum ID.

    The next ID therefore comes from one directory listing instead of a table scan, and advances
    atomically with the rename that publishes the rows.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        fields: Sequence[Field],
        id_column: str,
        time_column: str,
        first_id: int,
        grouping: SubpartitionSpec | None = None,
    ):
        super().__init__(store, name, fields, time_column, grouping)
        self.id_column = id_column
        self._first_id = first_id

    def is_empty(self) -> bool:
        """Return True if no rows have ever been appended."""
        return not self.store.values(self.path, "last_id")

    def next_id(self) -> int:
        """Return the maximum stored ID plus one, or ``first_id`` if the table is empty."""
        last_id = self.store.highest(self.path, "last_id")
        return self._first_id if last_id is None else last_id + 1

    def read_from(self, first_id: int) -> DataFrame:
        """Read the rows with an ID of at least ``first_id``, skipping older batches."""
        self._finish_rewrite()
        last_ids = [
            n for n in self.store.values(self.path, "last_id") if int(n) >= first_id
        ]
        df = self._load([f"{self.path}/last_id={last_id}" for last_id in last_ids])
        return df.filter(F.col(self.id_column) >= first_id)

    def open_with(self, df: DataFrame) -> None:
        """Seed the table with its initial rows if it is empty."""
        if self.is_empty():
            self.append(df)

    def expect_next_id(self, expected_next_id: int) -> None:
        """Raise if a concurrent job has appended rows since ``expected_next_id`` was read."""
        if self.next_id() != expected_next_id:
            raise RuntimeError(
                f"another job has added to {self.name} in the meantime; run this one again"
            )

    def append(self, df: DataFrame, expected_next_id: int | None = None) -> None:
        """Append rows atomically. Their IDs must not already exist in the table.

        If the IDs were assigned from ``next_id()``, pass that value as ``expected_next_id`` to detect write conflicts.
        """
        with StagingArea(self.store) as staging:
            last_id = self._write(df, staging.staged, measure=F.max(self.id_column))
            if expected_next_id is not None:
                self.expect_next_id(expected_next_id)
            if last_id is not None:
                staging.publish(staging.staged, f"{self.path}/last_id={last_id}")

    def stage_days(self, df: DataFrame, staging: StagingArea) -> dict[date, StagedMove]:
        """Stage rows in one pass and return the move that publishes each date. Dates must be non-null."""
        last_ids_df = (
            self._stage(df, staging).groupBy(BUSINESS_DATE).agg(F.max(self.id_column))
        )
        return {
            day: self._as_append(staging, day, f"last_id={last_id}")
            for day, last_id in last_ids_df.collect()
        }

    def _stage(self, df: DataFrame, staging: StagingArea) -> DataFrame:
        self._write(df, staging.staged)
        return self._read_staged(staging.staged)

    def _last_of(self, batch_dirs: Sequence[str]) -> str:
        return max(
            batch_dirs, key=lambda batch_dir: int(batch_dir.removeprefix("last_id="))
        )

    def _may_go(self, batch_dir: str) -> bool:
        # The batch named after the maximum ID sorts last for each of its dates, so it is never emptied.
        return True


def _location_columns() -> list[Column]:
    leaf_partition = F.regexp_extract(
        "_metadata.file_path", f".*/({BUSINESS_DATE}=.*)/", 1
    )
    partition_dir = F.regexp_extract(
        "_metadata.file_path", f".*/([^/]+/{BUSINESS_DATE}=[^/]+)/", 1
    )
    return [partition_dir.alias("folder"), leaf_partition.alias("leaf")]
