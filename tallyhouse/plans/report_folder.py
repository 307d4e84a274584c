"""The output folder from which downstream consumers fetch the daily CSV reports."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from datetime import date
from hashlib import sha256

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import ONE_DAY, format_file_date
from tallyhouse.functions.rows import create_literal_df
from tallyhouse.operators.report_lines import (
    DETAIL_HEADER,
    DETAIL_FILE_STEM,
    TOTALS_HEADER,
    TOTALS_FILE_STEM,
    AggregateFn,
    count_records,
    detail_files,
    build_detail_records,
    assemble_csv_records,
    totals_file_name,
    build_totals_records,
)
from tallyhouse.operators.settlement import ROUTES
from tallyhouse.schemas import STRING_TYPE, Field
from tallyhouse.sources.filesystem import map_concurrently
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.store import StagingArea, Store
from tallyhouse.sources.tables import AppendTable
from tallyhouse.sources.text_files import (
    prepare_archived_lines,
    collect_file_names,
    compute_lines_per_part,
    read_lines,
    stage_files,
    with_headers,
)

# Called with a report's file name as soon as the file is fully published, e.g. to send it downstream.
FileCallback = Callable[[str], None]

# Report kinds, as glob patterns for the file name without its date suffix.
ALL_FILES = "*"
TOTALS_FILES = TOTALS_FILE_STEM
DETAIL_FILES = f"*_{DETAIL_FILE_STEM}"

# File name length in bytes that every file system supports. Some allow longer names.
SAFE_NAME_BYTES = 255

_DETAIL_NAME = re.compile(
    rf"[^_]+(_(?:{'|'.join(ROUTES.values())})_{DETAIL_FILE_STEM}_([0-9_]+)\.CSV)"
)
# File names that have no path separators and that Spark does not treat as hidden or compressed.
_PLAIN_NAME = re.compile(
    r"(?![_.])[\w %.-]+\.(?:csv|txt|bak)", re.ASCII | re.IGNORECASE
)
_STAND_INS = (Field("stand_in", STRING_TYPE), Field("proper_name", STRING_TYPE))


class ReportFolder:
    """A store's ``reports/`` folder, which only ever contains complete files under their final names.

    If the file system rejects a name as too long, the file is stored under an alias and
    ``on_name_rejected`` is called with the logical name and the alias. The ``report_names`` table
    stores this mapping, and all public methods accept and return logical names.
    """

    def __init__(self, store: Store, on_name_rejected: Callable[[str, str], None]):
        self._store = store
        self._on_refusal = on_name_rejected
        self._stand_ins = AppendTable(store, "report_names", _STAND_INS)
        self.path = store.path("reports")

    def open_with(self, archived_lines: DataFrame) -> None:
        """Restore the folder from a table of archived file lines, unless it already exists."""

        def restore_files(folder: str) -> None:
            names = collect_file_names(archived_lines)
            is_safe_name = {
                name: _PLAIN_NAME.fullmatch(name) and len(name) <= SAFE_NAME_BYTES
                for name in names
            }
            physical_names = {
                name: name if is_safe_name[name] else self._register(name)
                for name in names
            }
            self._store.fs.make_folder(folder)
            with StagingArea(self._store) as staging:
                staged_paths = stage_files(
                    prepare_archived_lines(archived_lines), names, staging.staged
                )
                map_concurrently(
                    lambda name: staging.publish(
                        staged_paths[name], f"{folder}/{physical_names[name]}"
                    ),
                    names,
                )

        self._store.write_once(self.path, restore_files)

    def write_totals(
        self,
        success_rows: DataFrame,
        days: Sequence[date],
        on_file: FileCallback | None = None,
    ) -> None:
        """Write each day's totals file, which has one line per bank."""
        names = [totals_file_name(day) for day in days]
        self.publish(build_totals_records(success_rows), TOTALS_HEADER, names, on_file)

    def write_details(
        self,
        status_rows: DataFrame,
        days: Sequence[date],
        on_file: FileCallback | None = None,
    ) -> None:
        """Write the detail files for the given days, and archive any for those days that no longer have rows."""
        with Scratch(self._store.spark) as scratch:
            manifest, n_lines = scratch.keep_measured(
                detail_files(status_rows), F.sum("n_rows")
            )
            names = collect_file_names(manifest)
            records = build_detail_records(
                status_rows,
                manifest,
                compute_lines_per_part(self._store.spark, n_lines),
            )
            existing_names = self.publish(records, DETAIL_HEADER, names, on_file)
        date_suffixes = {format_file_date(day + ONE_DAY) for day in days}
        stale_candidates = filter(
            None, map(_DETAIL_NAME.fullmatch, existing_names.difference(names))
        )
        self.withdraw(
            [match[0] for match in stale_candidates if match[2] in date_suffixes]
        )

    def publish(
        self,
        records: DataFrame,
        header: str,
        names: Collection[str],
        on_file: FileCallback | None = None,
    ) -> set[str]:
        """Write each named file with the header and its records. Return the folder's previous file names."""
        with StagingArea(self._store) as staging:
            staged_paths = stage_files(
                with_headers(records, names, header), names, staging.staged
            )
            existing_files = self._listing()

            def publish_file(name: str) -> None:
                if name in existing_files:
                    staging.supersede(f"{self.path}/{existing_files[name]}")
                self._move_in(staging, staged_paths[name], name)

            if on_file is None:
                map_concurrently(publish_file, names)
            else:
                for name in sorted(names):
                    publish_file(name)
                    on_file(name)
        return set(existing_files)

    def withdraw(self, names: Collection[str]) -> None:
        """Move the named files from the report folder to the archive."""
        if names:
            physical_names = self._listing()
            with StagingArea(self._store) as staging:
                map_concurrently(
                    staging.supersede,
                    [f"{self.path}/{physical_names[name]}" for name in names],
                )

    def names(self) -> list[str]:
        """Return the logical names of all files."""
        return list(self._listing())

    def records(
        self, pattern: str = "*", tally: AggregateFn | None = None
    ) -> DataFrame:
        """Read records, including headers, from files matching a glob pattern, aggregated by ``tally`` if given."""
        return assemble_csv_records(self._lines(pattern), tally=tally)

    def totals(self, run_date: date | None = None) -> DataFrame:
        """Read totals records, including headers, for one or all run dates."""
        return self.records(build_report_glob(TOTALS_FILES, run_date))

    def details(
        self, run_date: date | None = None, tally: AggregateFn | None = None
    ) -> DataFrame:
        """Read detail records, including headers, for one or all run dates, aggregated by ``tally`` if given."""
        return self.records(build_report_glob(DETAIL_FILES, run_date), tally)

    def manifest(
        self, run_date: date | None = None, kind: str = ALL_FILES
    ) -> DataFrame:
        """Return each ``file_name`` with its ``n_rows``, counted from the file and excluding the header."""
        counts = count_records(self._lines(build_report_glob(kind, run_date)))
        return counts.select("file_name", (F.col("n_records") - 1).alias("n_rows"))

    def _move_in(self, staging: StagingArea, staged_path: str, name: str) -> None:
        try:
            staging.publish(staged_path, f"{self.path}/{name}")
        except (OSError, Py4JJavaError):
            if len(name.encode()) <= SAFE_NAME_BYTES:
                raise
            alias = self._register(name)
            staging.publish(staged_path, f"{self.path}/{alias}")
            self._on_refusal(name, alias)

    def _register(self, name: str) -> str:
        """Register and return an alias for a file name. For detail files, a hash replaces the bank name."""
        digest = sha256(name.encode()).hexdigest()
        match = _DETAIL_NAME.fullmatch(name)
        alias = f"see-{digest}{match[1] if match else ''}"
        self._stand_ins.append(
            create_literal_df(self._store.spark, _STAND_INS, [(alias, name)]),
            f"see-{digest}",
        )
        return alias

    def _has_stand_ins(self) -> bool:
        return self._store.fs.exists(self._stand_ins.path)

    def _listing(self) -> dict[str, str]:
        """Return a mapping from each file's logical name to its physical name."""
        logical_names = (
            dict(self._stand_ins.read().collect()) if self._has_stand_ins() else {}
        )
        return {
            logical_names.get(name, name): name
            for name in self._store.fs.names(self.path)
        }

    def _lines(self, pattern: str) -> DataFrame:
        lines = read_lines(self._store.spark, self.path, pattern)
        if not self._has_stand_ins():
            return lines
        joined = lines.join(
            self._stand_ins.read(), F.col("file_name") == F.col("stand_in"), "left"
        )
        return joined.withColumn(
            "file_name", F.coalesce("proper_name", "file_name")
        ).select(lines.columns)


def build_report_glob(kind: str, run_date: date | None) -> str:
    """Build the glob pattern for a report kind, matching one or all run dates."""
    return f"{kind}_{format_file_date(run_date) if run_date else '??_??_????'}.CSV"
