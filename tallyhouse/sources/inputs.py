"""Input tables, each stored as one Parquet file or directory and read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import INPUT_TABLES, to_struct_type
from tallyhouse.sources.filesystem import FileSystem


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return spark.read.schema(to_struct_type(INPUT_TABLES[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return FileSystem(spark, data_dir).exists(f"{data_dir}/{table_name}.parquet")
