"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result there truncates its lineage, protects it from executor loss and gives the
optimizer accurate size statistics, so that it is broadcast only when it really is small. It also
matters for hot keys: adaptive query execution splits a skewed join of two tables, but not a join
whose other side comes directly from an aggregation.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources.filesystem import TemporaryFolder

# The function an operator uses to materialize a DataFrame: ``materialize`` or a job's own ``Scratch.keep``.
MaterialiseFn = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


class Scratch(TemporaryFolder):
    """A private directory for the intermediate tables of one unit of work."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_checkpoint_dir(spark)}/{spark.sparkContext.applicationId}"
        )

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame by writing it to Parquet and reading it back."""
        path = f"{self.path}/{uuid4().hex}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def keep_measured(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like ``keep``, but also return an aggregate metric observed in the same pass (0 for empty input)."""
        observation = Observation()
        materialized_df = self.keep(rows.observe(observation, metric.alias("measure")))
        return materialized_df, observation.get["measure"] or 0


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to files that outlive the call, for lazy results that still depend on it."""
    return Scratch(rows.sparkSession).keep(rows)
