"""Parquet tables with append, partition overwrite and snapshot write modes, readable by any Parquet reader."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import create_empty_df
from tallyhouse.schemas import DATE_TYPE, Field, get_field_names, to_struct_type
from tallyhouse.sources.filesystem import map_concurrently
from tallyhouse.sources.store import StagingArea, Store

BUSINESS_DATE = "business_date"
BUSINESS_DATE_FIELD = Field(BUSINESS_DATE, DATE_TYPE)


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect the sorted distinct dates of a date or timestamp column. The date range bounds the result size."""
    dates_df = df.select(F.to_date(column).alias("day")).dropna().distinct()
    return sorted(row.day for row in dates_df.collect())


def list_partition_dates(store: Store, directory: str) -> list[date]:
    """Return the dates of the partitions directly under ``directory``."""
    return [date.fromisoformat(day) for day in store.values(directory, BUSINESS_DATE)]


class Table:
    """A directory of Parquet files in a store, with an explicit schema."""

    def __init__(self, store: Store, name: str, fields: Sequence[Field]):
        self.store = store
        self.name = name
        self.path = store.path(name)
        self.fields = tuple(fields)

    def _fit(self, df: DataFrame, *extra_fields: Field) -> DataFrame:
        """Conform a DataFrame to the table schema, filling missing optional columns with their defaults."""
        fields = (*self.fields, *extra_fields)
        input_columns = df.columns
        missing_fields = [field for field in fields if field.name not in input_columns]
        if missing_required := [
            field.name for field in missing_fields if not field.optional
        ]:
            raise ValueError(f"rows for {self.name} lack {', '.join(missing_required)}")
        return df.withColumns(
            {field.name: F.lit(field.default) for field in missing_fields}
        ).to(to_struct_type(fields))

    def _load(self, paths: Sequence[str], *extra_fields: Field) -> DataFrame:
        fields = (*self.fields, *extra_fields)
        if not paths:
            return create_empty_df(self.store.spark, fields)
        reader = self.store.spark.read.schema(to_struct_type(fields)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(*get_field_names(fields))


class AppendTable(Table):
    """An append-only table with one ``batch=<name>`` directory per append."""

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._load([self.path] if self.store.fs.exists(self.path) else [])

    def open_with(self, df: DataFrame) -> None:
        """Seed the table with its initial rows, unless it has already been seeded."""
        self.append(df, batch="opening")

    def append(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Append rows and return the stored batch. The write is idempotent if a ``batch`` name is given."""
        batch_dir = self._batch_folder(batch)
        self.store.write_once(batch_dir, self._fit(df).write.parquet)
        return self._load([batch_dir])

    def move_in(self, staging: StagingArea, staged_dir: str) -> None:
        """Publish ``staged_dir`` as a new batch if it still exists. Its files must match the table schema."""
        if self.store.fs.exists(staged_dir):
            staging.publish(staged_dir, self._batch_folder())

    def _batch_folder(self, batch: str | None = None) -> str:
        return f"{self.path}/batch={batch or 'b' + uuid4().hex}"


class DailyOverwriteTable(Table):
    """A table partitioned by ``business_date`` and overwritten one whole partition at a time."""

    def create_like(self, template_df: DataFrame) -> None:
        """Create an empty table from the columns of ``template_df``, unless the table already exists."""
        self.store.write_once(self.path, self._fit(template_df).limit(0).write.parquet)

    def days(self) -> list[date]:
        """Return the dates that have a partition."""
        return list_partition_dates(self.store, self.path)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given dates (all by default), including the ``business_date`` column."""
        stored_days = set(self.days())
        selected_days = stored_days if days is None else stored_days.intersection(days)
        paths = [f"{self.path}/{BUSINESS_DATE}={day}" for day in sorted(selected_days)]
        return self._load(paths, BUSINESS_DATE_FIELD)

    def stage(self, df: DataFrame, staged_dir: str, order: Sequence[str] = ()) -> None:
        """Write ``df`` to ``staged_dir`` with the table schema, partitioned by its ``business_date`` column.

        Each file is sorted by any columns in ``order``, so that filters on them can skip Parquet pages.
        """
        rebalanced_df = self._fit(df, BUSINESS_DATE_FIELD).hint(
            "rebalance", BUSINESS_DATE
        )
        rebalanced_df.sortWithinPartitions(BUSINESS_DATE, *order).write.partitionBy(
            BUSINESS_DATE
        ).parquet(staged_dir)

    def read_staged(self, staged_dir: str) -> DataFrame:
        """Read the rows written by ``stage``, including the ``business_date`` column."""
        return self.store.spark.read.schema(
            to_struct_type([*self.fields, BUSINESS_DATE_FIELD])
        ).parquet(staged_dir)

    def staged_files(self, staged_dir: str) -> DataFrame:
        """List the ``path`` and ``business_date`` of each file written by ``stage`` without reading it."""
        files_df = self.store.spark.read.load(
            staged_dir, "binaryFile", recursiveFileLookup=True
        )
        business_date = F.regexp_extract(
            "path", f".*/{BUSINESS_DATE}=([^/]+)/", 1
        ).try_cast("date")
        return files_df.select("path", business_date.alias(BUSINESS_DATE))

    def replace(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions for ``days`` with ``df``."""
        with StagingArea(self.store) as staging:
            self.stage(df, staging.staged)
            self.swap_in(staging, staging.staged, days)

    def swap_in(
        self, staging: StagingArea, staged_dir: str, days: Iterable[date]
    ) -> None:
        """Replace each date's partition with the one in ``staged_dir``, or drop it if none was staged.

        Spark's dynamic partition overwrite would instead leave stale rows for dates with no new data.
        """
        staged_partitions = set(self.store.fs.names(staged_dir))
        for day in days:
            partition = f"{BUSINESS_DATE}={day}"
            staging.supersede(f"{self.path}/{partition}")
            if partition in staged_partitions:
                staging.publish(f"{staged_dir}/{partition}", f"{self.path}/{partition}")

    def move_in(self, staging: StagingArea, staged_dir: str) -> None:
        """Append the files in ``staged_dir`` to their date partitions, keeping the existing files."""
        files = self.store.fs.glob(f"{staged_dir}/{BUSINESS_DATE}=*/part-*")
        map_concurrently(
            lambda path: staging.publish(
                path, self.path + path.removeprefix(staged_dir)
            ),
            files,
        )


class SnapshotTable(Table):
    """A table written as full ``version=<n>`` snapshots. The highest version is the current one."""

    def open_with(self, df: DataFrame) -> None:
        """Write the initial snapshot if none exists."""
        if not self.store.values(self.path, "version"):
            self.write(df)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        version = self.store.highest(self.path, "version")
        return self._load([f"{self.path}/version={version}"] if version else [])

    def write(self, df: DataFrame) -> None:
        """Write a new snapshot, which may be derived from the current one."""
        version = (self.store.highest(self.path, "version") or 0) + 1
        with StagingArea(self.store) as staging:
            self._fit(df).write.parquet(staging.staged)
            staging.publish(staging.staged, f"{self.path}/version={version}")
