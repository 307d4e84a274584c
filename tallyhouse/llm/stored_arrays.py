"""Save and load a classifier's arrays as a single Parquet row, on any file system Spark supports."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from tallyhouse.llm.arrays import ragged_from_arrow


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Flatten the arrays and write them to ``path``, which must not already exist."""
    row = {
        name: pa.ListArray.from_arrays([0, np.size(array)], np.ravel(array))
        for name, array in arrays.items()
    }
    spark.createDataFrame(pa.table(row)).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Read the flattened arrays from ``path``, keyed by name."""
    table = spark.read.parquet(path).toArrow()
    return {name: ragged_from_arrow(table[name]).values for name in table.column_names}
