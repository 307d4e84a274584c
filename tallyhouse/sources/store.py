"""An output directory with atomic writes that never deletes published data.

All output is written under ``_staging`` and then renamed into place. Data replaced by a rerun is
archived under ``_superseded`` as an audit trail; its retention policy is left to the owner.
Requires a file system with atomic renames and a single writer per table at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from posixpath import dirname

from pyspark.sql import SparkSession

from tallyhouse.sources.filesystem import FileSystem, TemporaryFolder


class Store:
    """The output directory at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.fs = FileSystem(spark, root)
        self.root = self.fs.qualify(root)

    def path(self, relative_path: str) -> str:
        """Resolve a relative path against the store root."""
        return f"{self.root}/{relative_path}"

    def values(self, directory: str, partition_key: str) -> list[str]:
        """Return the values of the ``<partition_key>=<value>`` partitions directly under ``directory``."""
        pairs = (name.partition("=") for name in self.fs.names(directory))
        return [value for name, _, value in pairs if name == partition_key]

    def highest(self, directory: str, partition_key: str) -> int | None:
        """Return the maximum value of an integer partition key, or None if there are no partitions."""
        return max(map(int, self.values(directory, partition_key)), default=None)

    def write_once(self, target: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a staging path and publish its output as ``target``. No-op if ``target`` exists."""
        if not self.fs.exists(target):
            with StagingArea(self) as staging:
                write_fn(staging.staged)
                staging.publish(staging.staged, target)


class StagingArea(TemporaryFolder):
    """A single writer's staging area. Write to ``staged``, then publish it all at once or path by path."""

    def __init__(self, store: Store):
        super().__init__(store.spark, store.path("_staging"))
        self.staged = f"{self.path}/staged"
        self._root = store.root
        self._archive = store.path(f"_superseded/{self.name}")
        self._folders: set[str] = set()

    def publish(self, source: str, target: str) -> None:
        """Move a fully written file or directory to ``target``, which must not exist."""
        parent_dir = dirname(target)
        if parent_dir not in self._folders:
            self.fs.make_folder(parent_dir)
            self._folders.add(parent_dir)
        self.fs.move(source, target)

    def supersede(self, target: str) -> None:
        """Move a published file or directory to the archive, if it exists."""
        if self.fs.exists(target):
            self.publish(target, self._archive + target.removeprefix(self._root))


class JobProgress:
    """Tracks the completed steps of a job attempt with markers in the store.

    Continues the latest attempt if ``resume`` is true, and starts a new one otherwise.
    """

    def __init__(self, store: Store, job: str, resume: bool):
        attempts_dir = store.path(f"_progress/{job}")
        latest_attempt = store.highest(attempts_dir, "attempt") or 0
        self._fs = store.fs
        self._folder = f"{attempts_dir}/attempt={latest_attempt if resume and latest_attempt else latest_attempt + 1}"
        self._fs.make_folder(self._folder)

    def run(self, step_name: str, step_fn: Callable[[], object]) -> None:
        """Run a step unless this attempt has already completed it."""
        marker = f"{self._folder}/{step_name}"
        if not self._fs.exists(marker):
            step_fn()
            self._fs.make_folder(marker)
