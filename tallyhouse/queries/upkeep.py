"""Queries for migrating an existing back office and maintaining its tables and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.functions.rows import union_all
from tallyhouse.operators.report_lines import DETAIL_HEADER, TOTALS_HEADER
from tallyhouse.plans.close import split_days
from tallyhouse.plans.compaction import TARGET_FILE_BYTES, compact
from tallyhouse.plans.intake import ingest_payments
from tallyhouse.plans.pending import settle_pending
from tallyhouse.plans.report_repair import diff_report_records, repair_reports
from tallyhouse.queries.common import (
    DETAIL_FILE_SQL,
    PAYMENT_REQUESTS_CTE,
    csv_field_sql,
    detail_line_sql,
    money_text_sql,
    create_office,
)
from tallyhouse.schemas import PAYMENT_COLUMNS
from tallyhouse.session import run_parallel_jobs
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import collect_distinct_dates

# Derive the expected records from the status tables and compare their counts with the report files.
_RECORDS_CTE = f"""
stored AS (
    SELECT *, CAST(tran_date AS DATE) AS business_date, nullif(tran_to_bank, '') AS bank_name,
           strftime(CAST(tran_date AS DATE) + 1, '%d_%m_%Y') || '.CSV' AS ending
    FROM status_rows WHERE tran_date IS NOT NULL AND route IN ('SUCCESS', 'FAILURE', 'PENDING')),
expected AS (
    SELECT {DETAIL_FILE_SQL} AS file_name, {detail_line_sql(quoted=True)} AS line
    FROM stored WHERE bank_name IS NOT NULL
    UNION ALL
    SELECT 'DAILY_BANK_AMOUNT_RPT_' || ending,
           concat({csv_field_sql("bank_name")}, ',', {money_text_sql("sum(tran_amount + tran_charges)")})
    FROM stored WHERE route = 'SUCCESS' GROUP BY ending, bank_name),
differences AS (
    SELECT file_name, line, count(*) - count(line_no) AS n_expected, count(line_no) AS n_found
    FROM (SELECT * FROM expected UNION ALL BY NAME SELECT * FROM report_file_lines WHERE line_no > 1)
    GROUP BY ALL HAVING n_expected <> n_found)"""


def close_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the status tables with the report files, returning records missing or duplicated on one side."""
    return diff_report_records(
        create_office(spark).take_over(data_dir, "status_rows", "report_file_lines")
    )


CLOSE_RECONCILIATION_SQL = f"WITH {_RECORDS_CTE} SELECT * FROM differences"


def report_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate missing or corrupt reports in a working copy and return the action taken for each file."""
    return repair_reports(
        create_office(spark).take_over(data_dir, "status_rows", "report_file_lines")
    )


REPORT_REPAIR_SQL = f"""
WITH {_RECORDS_CTE},
needed AS (
    SELECT file_name, count(line) AS n_rows,
           if(starts_with(file_name, 'DAILY_BANK_'), '{TOTALS_HEADER}', '{DETAIL_HEADER}') AS header
    FROM (SELECT * FROM expected UNION ALL SELECT 'DAILY_BANK_AMOUNT_RPT_' || ending, NULL FROM stored)
    GROUP BY file_name),
found AS (SELECT file_name, max(line) FILTER (line_no = 1) AS first_line FROM report_file_lines GROUP BY 1)
SELECT file_name,
       CASE WHEN needed.file_name IS NULL THEN 'withdrawn' WHEN found.file_name IS NULL THEN 'created'
            WHEN first_line = header AND file_name NOT IN (SELECT file_name FROM differences) THEN 'kept'
            ELSE 'replaced' END AS action, coalesce(n_rows, 0) AS n_rows
FROM needed FULL JOIN found USING (file_name)
WHERE needed.file_name IS NOT NULL OR right(file_name, 25) IN (SELECT '_TRAN_DTLS_' || ending FROM stored)"""


def pending_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply staged outcomes to the pending payments and return the resulting stored row for each."""
    office = create_office(spark).take_over(data_dir, "payments")
    ledger = office.payments.read()
    split_days(office, ledger, collect_distinct_dates(ledger, "tran_date"))
    outcomes = settle_pending(office, read_table(spark, data_dir, "staged_payments"))
    routes = office.status.read().select("tran_id", "route")
    stored_payments = (
        office.payments.read().join(outcomes, "tran_id").join(routes, "tran_id", "left")
    )
    return stored_payments.select(*PAYMENT_COLUMNS, "outcome", "route")


PENDING_SETTLEMENT_SQL = """
WITH answers AS (
    SELECT tran_id, string_agg(DISTINCT tran_status) AS answer FROM staged_payments
    WHERE tran_status IN ('S', 'F') GROUP BY tran_id)
SELECT p.* REPLACE (if(answer IN ('S', 'F'), answer, 'P') AS tran_status),
       CASE WHEN answer IS NULL THEN 'unanswered' WHEN answer IN ('S', 'F') THEN 'settled'
            ELSE 'conflicting' END AS outcome,
       CASE WHEN tran_date IS NULL THEN NULL WHEN answer = 'S' THEN 'SUCCESS'
            WHEN answer = 'F' THEN 'FAILURE' ELSE 'PENDING' END AS route
FROM payments p LEFT JOIN answers USING (tran_id) WHERE p.tran_status = 'P'"""


def store_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the ledger and error log, ingest the requests, and count migrated and new rows per partition."""
    office = create_office(spark).take_over(
        data_dir, "bank_groups", "payments", "error_log"
    )
    group_keys = ["table_name", "business_date", "bank_group"]

    def count_by_partition(count_column: str) -> DataFrame:
        ledger = office.payments.read_laid_out().withColumn(
            "table_name", F.lit("payments")
        )
        error_log = office.error_log.read_laid_out().select(
            F.lit("error_log"), "business_date", F.lit(None)
        )
        return (
            ledger.select(group_keys)
            .union(error_log)
            .groupBy(group_keys)
            .agg(F.count("*").alias(count_column))
        )

    counts_before = materialize(count_by_partition("n_before"))
    ingest_payments(
        office,
        *(
            read_table(spark, data_dir, name)
            for name in ("payment_requests", "tran_types")
        ),
    )
    combined_counts = counts_before.unionByName(
        count_by_partition("n_after"), allowMissingColumns=True
    ).fillna(0)
    return combined_counts.groupBy(group_keys).agg(
        F.sum("n_before").alias("n_taken_over"),
        (F.sum("n_after") - F.sum("n_before")).alias("n_added"),
    )


STORE_TAKEOVER_SQL = f"""
WITH {PAYMENT_REQUESTS_CTE}
SELECT table_name, CAST(moment AS DATE) AS business_date, bank_group,
       count(*) - count(request_id) AS n_taken_over, count(request_id) AS n_added
FROM (SELECT 'payments' AS table_name, tran_date AS moment,
             coalesce(bank_group, 'BANK_GROUP_DEFAULT') AS bank_group, request_id
      FROM (SELECT * FROM payments UNION ALL BY NAME SELECT * FROM accepted)
      LEFT JOIN bank_groups ON bank_name = tran_to_bank
      UNION ALL SELECT 'error_log', error_date, NULL, NULL FROM error_log
      UNION ALL SELECT 'error_log', requested_at, NULL, request_id FROM requests WHERE fault IS NOT NULL)
GROUP BY ALL"""


def store_compaction(
    spark: SparkSession,
    data_dir: str,
    target_bytes: int = TARGET_FILE_BYTES,
    n_appends: int = 4,
) -> DataFrame:
    """Write the ledger and error log in several appends, compact them, and return daily statistics."""
    office = create_office(spark)

    def load_and_compact(table_name: str) -> DataFrame:
        table = getattr(office, table_name)
        source_df = read_table(spark, data_dir, table_name)
        for bucket in range(n_appends):
            table.append(
                source_df.filter(
                    F.pmod(F.xxhash64(*source_df.columns), n_appends) == bucket
                )
            )
        files_before = materialize(
            table.files().select("business_date", F.lit(1).alias("before"))
        )
        compact(table, target_bytes)

        files_after = table.files().select("business_date", F.lit(1).alias("after"))
        amount = (
            F.col("tran_amount")
            if "tran_amount" in source_df.columns
            else F.lit(None).cast("decimal")
        )
        stored_df = table.read_laid_out().select(
            "business_date", F.lit(1).alias("row"), amount.alias("amount")
        )
        combined_df = stored_df.unionByName(files_before, True).unionByName(
            files_after, True
        )
        return combined_df.groupBy(
            F.lit(table_name).alias("table_name"), "business_date"
        ).agg(
            F.count("row").alias("n_rows"),
            total("amount").alias("amount"),
            F.count("before").alias("files_before"),
            F.count("after").alias("files_after"),
        )

    return union_all(
        run_parallel_jobs(spark, load_and_compact, ["payments", "error_log"])
    )


# Expected output of ``store_compaction``, excluding the file counts.
ROWS_PER_STORED_DAY_SQL = """
SELECT table_name, CAST(moment AS DATE) AS business_date, count(*) AS n_rows,
       CAST(sum(tran_amount) AS DECIMAL(31, 2)) AS amount
FROM (SELECT 'payments' AS table_name, tran_date AS moment, tran_amount FROM payments
      UNION ALL SELECT 'error_log', error_date, NULL FROM error_log)
GROUP BY ALL"""
