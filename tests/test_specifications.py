"""Test each query against its reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.queries.catalogue import discover_queries
from tallyhouse.queries.intake import ACCEPTED_NOTICES_SQL
from tallyhouse.queries.live import ACCEPTED_PAYMENTS_SQL, FED_BANKS_SQL
from tallyhouse.queries.upkeep import ROWS_PER_STORED_DAY_SQL
from tests.support import (
    UNSCALABLE_PLAN_PATTERN,
    assert_results_equal,
    data_dir,
    run_sql,
)

QUERIES = discover_queries()
REFERENCE_SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Queries whose generated IDs depend on batching, mapped to (ID column, table, reference SQL for the other columns).
NONDETERMINISTIC_ID_QUERIES = {
    "stream_payment_ingest": ("tran_id", "payments", ACCEPTED_PAYMENTS_SQL),
    "stream_notification_ingest": ("not_id", "notifications", ACCEPTED_NOTICES_SQL),
    "stream_bank_master": ("bank_id", "banks", FED_BANKS_SQL),
}
QUERIES_WITHOUT_SQL = sorted(
    QUERIES.keys()
    - REFERENCE_SQL_BY_QUERY.keys()
    - NONDETERMINISTIC_ID_QUERIES.keys()
    - {"store_compaction"}
)
DATASETS = ["supplied", "awkward", "empty"]


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir):
    return {"supplied": data_dir("sf0.001"), "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a query on small tables uses only one core.

    A case also fails if its result, or any table it writes, has an unscalable physical plan.
    """
    original_write = DataFrameWriter.parquet

    def assert_scalable_plan(df):
        assert not UNSCALABLE_PLAN_PATTERN.search(
            df._jdf.queryExecution().executedPlan().toString()
        )

    def check_plan_and_write(writer, path):
        assert_scalable_plan(writer._df)
        original_write(writer, path)

    def run_query(name, tables):
        result = QUERIES[name](spark, folders[tables])
        assert_scalable_plan(result)
        return result.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(
        max_workers=5
    ) as pool, pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", DATASETS)
@pytest.mark.parametrize("name", REFERENCE_SQL_BY_QUERY)
def test_result_matches_reference_sql(results, folders, name, tables):
    assert_results_equal(
        results[name, tables].result(),
        run_sql(folders[tables], REFERENCE_SQL_BY_QUERY[name]),
    )


@pytest.mark.parametrize("tables", DATASETS)
@pytest.mark.parametrize("name", NONDETERMINISTIC_ID_QUERIES)
def test_streamed_rows_match_reference_sql_and_get_new_unique_ids(
    results, folders, name, tables
):
    id_column, table, sql = NONDETERMINISTIC_ID_QUERIES[name]
    result = results[name, tables].result()
    assert_results_equal(result.drop_columns(id_column), run_sql(folders[tables], sql))

    ids = result[id_column].to_pylist()
    existing_ids = run_sql(folders[tables], f"SELECT {id_column} FROM {table}")[
        0
    ].to_pylist()
    new_ids = set(ids) - set(existing_ids) if table == "banks" else ids
    assert len(set(ids)) == len(ids)
    assert all(new_id > max(existing_ids, default=0) for new_id in new_ids)


@pytest.mark.parametrize("tables", DATASETS)
@pytest.mark.parametrize("name", ["store_compaction"])
def test_compacted_partitions_match_reference_sql_and_have_one_file_each(
    results, folders, name, tables
):
    result = results[name, tables].result()
    assert_results_equal(
        result.select(range(4)), run_sql(folders[tables], ROWS_PER_STORED_DAY_SQL)
    )
    assert set(result["files_after"].to_pylist()) <= {1}
    assert max(result["files_before"].to_pylist(), default=4) == 4


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_are_empty_iff_input_is_empty(results, name, tables):
    assert (results[name, tables].result().num_rows == 0) == (tables == "empty")
