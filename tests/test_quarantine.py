"""Test that data quality checks write complete rejected rows to quarantine for later retrieval."""

from __future__ import annotations

from tallyhouse.queries.audits import REQUIRED, not_null_violations
from tallyhouse.queries.banks import BANK_FEED_REJECTS_SQL, bank_feed_rejects
from tests.support import assert_results_equal, run_sql


def read_quarantine(spark, output_dir, table_name):
    return spark.read.parquet(str(output_dir / "quarantine" / table_name)).drop("batch")


def test_not_null_violations_are_quarantined(spark, awkward_dir, tmp_path):
    not_null_violations(spark, awkward_dir, str(tmp_path))
    for table, column in REQUIRED:
        violations = run_sql(
            awkward_dir, f"SELECT * FROM {table} WHERE {column} IS NULL"
        )
        assert_results_equal(read_quarantine(spark, tmp_path, table), violations)


def test_invalid_feed_lines_are_quarantined(spark, awkward_dir, tmp_path):
    bank_feed_rejects(spark, awkward_dir, str(tmp_path))
    assert_results_equal(
        read_quarantine(spark, tmp_path, "bank_feed_lines"),
        run_sql(awkward_dir, BANK_FEED_REJECTS_SQL),
    )
