"""Helpers for comparing results against reference SQL and building small test tables."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schemas import INPUT_TABLES, to_struct_type
from tallyhouse.sources.filesystem import FileSystem

# Matches physical plans with Cartesian or nested loop joins, scalar Python UDFs, or single-partition window sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in a directory."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            path = Path(input_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_results_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats to 12 significant digits."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    unexpected = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not (
        unexpected or missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"


def make_arrow_table(table_name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an input table from tuples or dicts. Omitted fields are null; timestamps and decimals may be strings."""
    schema = to_arrow_schema(to_struct_type(INPUT_TABLES[table_name]))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    typed_records = [
        {key: _coerce_value(value, schema.field(key).type) for key, value in r.items()}
        for r in records
    ]
    return pa.Table.from_pylist(typed_records, schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build an input table with ``make_arrow_table`` and return it as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_struct_type(INPUT_TABLES[table_name])
    )


def write_tables(directory: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            directory / f"{table_name}.parquet",
        )
    return str(directory)


def make_payment(tran_id: int, **changes: object) -> dict:
    """Build a successful payment dated 2024-01-15, with ``changes`` overriding the defaults."""
    defaults = {
        "tran_id": tran_id,
        "tran_amount": "100",
        "tran_date": "2024-01-15 12:00:00",
        "tran_from_account": 1,
        "tran_to_account": 2,
        "tran_to_bank": "ALDER BANK",
        "ifsc_code": "ALDER000001",
        "tran_status": "S",
        "tran_type_id": 1,
        "tran_charges": "2",
    }
    return defaults | changes


def make_payment_request(request_id: int, **changes: object) -> dict:
    """Build a valid payment request dated 2024-01-16, with ``changes`` overriding the defaults."""
    defaults = {
        "request_id": request_id,
        "requested_at": "2024-01-16 09:00:00",
        "amount": "100",
        "from_account": 1,
        "to_account": 2,
        "to_bank": "ALDER BANK",
        "ifsc": "ALDER000001",
        "tran_status": "S",
        "tran_type": "CARD",
        "tran_charges": "2",
    }
    return defaults | changes


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as scalars if exactly one column is requested. Nulls sort first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``read_counter`` each time a row is read."""

    def record_read() -> bool:
        read_counter.add(1)
        return True

    return df.where(F.udf(record_read, "boolean").asNondeterministic()())


def to_local_path(path: str) -> Path:
    """Convert a store path to a local ``Path`` by stripping the ``file:`` scheme."""
    return Path(path.removeprefix("file:"))


def snapshot_inodes(path: str) -> dict[str, int]:
    """Map each file under a directory to its inode, so tests can detect rewrites."""
    return {
        str(file): file.stat().st_ino
        for file in to_local_path(path).rglob("*")
        if file.is_file()
    }


@contextmanager
def outage(failing_move: int) -> Iterator[None]:
    """Make ``FileSystem.move`` raise ``OSError`` on call number ``failing_move`` (1-based)."""
    original_move = FileSystem.move
    call_counter = count(1)

    def move_or_fail(fs: FileSystem, source: str, target: str) -> None:
        if next(call_counter) == failing_move:
            raise OSError("outage made up for the test")
        original_move(fs, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystem, "move", move_or_fail)
        yield


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _coerce_value(value: object, arrow_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(arrow_type):
        return Decimal(value)
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    return value


def _to_row_multiset(table: pa.Table) -> Counter:
    columns = [
        (
            [None if v is None else f"{v + 0.0:.12g}" for v in column.to_pylist()]
            if pa.types.is_floating(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return Counter(zip(*columns))
