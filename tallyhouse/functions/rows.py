"""Helpers for building and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import Field


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, however many downstream filters reference it.

    Predicate pushdown inlines a column's full expression at every reference. A generator blocks
    that pushdown, even if it yields only a single row.
    """
    return F.explode(F.array(expr))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, fields: Sequence[Field], rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so reading it needs no Python worker."""
    if not rows:
        return create_empty_df(spark, fields)
    structs = [
        F.struct(
            *[
                F.lit(value).cast(f.data_type).alias(f.name)
                for f, value in zip(fields, row)
            ]
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def create_string_df(
    spark: SparkSession, column_name: str, values: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame of strings, encoded as one JSON literal in the query plan."""
    values_array = F.from_json(F.lit(json.dumps(list(values))), "array<string>")
    return spark.range(1, numPartitions=1).select(
        F.explode(values_array).alias(column_name)
    )


def create_empty_df(spark: SparkSession, fields: Iterable[Field]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    columns = [
        f"CAST(NULL AS {field.data_type.simpleString()}) AS `{field.name}`"
        for field in fields
    ]
    return spark.range(1).selectExpr(*columns).limit(0)
