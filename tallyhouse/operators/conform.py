"""Conform raw values to a declared schema without raising on invalid data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import empty_to_null, matches_whole
from tallyhouse.schemas import Field


def conform_to_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Apply the fields' types, widths and defaults, and list invalid columns in ``bad_columns``.

    Empty strings become null, and monetary values are rounded half away from zero. Invalid values
    become null rather than being truncated. ``bad_columns`` is a comma-separated list in the order
    of ``fields``, or null if all values are valid. Other columns pass through unchanged.
    """
    dtypes = dict(df.dtypes)
    conformed, violations = {}, []
    for field in fields:
        if field.name not in dtypes:
            conformed[field.name] = F.lit(field.default).cast(field.data_type)
            continue
        raw = (
            empty_to_null(field.name)
            if dtypes[field.name] == "string"
            else F.col(field.name)
        )
        conformed[field.name] = _fit(raw, field)
        violations.append(
            F.when(raw.isNotNull() & conformed[field.name].isNull(), field.name)
        )
    return df.withColumns(
        {**conformed, "bad_columns": empty_to_null(F.concat_ws(",", *violations))}
    )


def _fit(raw: Column, field: Field) -> Column:
    value = raw.try_cast(field.data_type)
    if field.width is not None:
        value = F.when(F.length(raw) <= field.width, value)
    if field.pattern is not None:
        value = F.when(matches_whole(raw, field.pattern), value)
    return value
